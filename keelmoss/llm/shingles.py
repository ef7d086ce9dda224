"""Word shingle sets for a chunk of texts, with sketches, LSH band keys and parity bitmaps for similarity search."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelmoss.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    changes,
    lengths_to_run_ids,
    ranges,
    mix64,
)
from keelmoss.llm.words import Words

_MIN_PARITY_BITS = 1024

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """Shingle hashes per text. The set for text ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Hash the distinct ``width``-word shingles of ASCII-lowercased texts. Fewer words form a single shingle."""
        words = Words.of(pc.ascii_lower(texts))
        text_idx = lengths_to_run_ids(words.counts)
        # Zero-pad between texts so that a short text's only shingle does not include words from the next text.
        padded = np.zeros(len(text_idx) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(text_idx)) + width * text_idx] = words.hashes()
        rolling = padded[:-width].copy()
        for step in range(1, width):
            rolling *= GOLDEN_RATIO_64
            rolling += padded[step : step - width]
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        hashes = mix64(
            rolling[ranges(words.bounds[:-1] + width * np.arange(len(texts)), counts)]
        )
        text_idx = lengths_to_run_ids(counts)
        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        distinct = changes(hashes) | changes(text_idx)
        return cls(
            hashes[distinct],
            np.searchsorted(text_idx[distinct], np.arange(len(texts) + 1)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        """Return one array of hashes per set."""
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]

    def sketches(self, bins: int) -> np.ndarray:
        """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017): a row of ``bins`` minima per set.

        Each pass hashes every shingle to a bin and a value, and earlier passes take precedence. A set is done once
        all its bins are filled, which takes one pass for a large set. After ``bins`` passes, each further pass maps
        all shingles to one fixed bin, so every bin of a non-empty set is filled. Two sketches match in a bin with
        probability equal to the sets' Jaccard similarity, and the number of matching bins obeys Chernoff bounds.
        """
        sizes = self.sizes
        minima = np.full((len(sizes), bins), _EMPTY, np.uint64)
        unfilled = np.flatnonzero(sizes)
        for pass_idx in range(2 * bins):
            if not len(unfilled):
                break
            shingles = self.hashes[ranges(self.bounds[unfilled], sizes[unfilled])]
            rehashed = mix64(shingles + (pass_idx + 1) * GOLDEN_RATIO_64 % (1 << 64))
            bin_idx = (
                ((rehashed & 0xFFFFFFFF) * bins >> 32).view(np.int64)
                if pass_idx < bins
                else pass_idx - bins
            )
            flat_idx = np.repeat(unfilled * bins, sizes[unfilled]) + bin_idx
            np.minimum.at(minima.reshape(-1), flat_idx, rehashed >> 20 | pass_idx << 44)
            unfilled = unfilled[minima[unfilled].max(axis=1) == _EMPTY]
        return minima

    def band_keys(self, bands: int, bins_per_band: int) -> np.ndarray:
        """Return a row of LSH band keys per set. Two sets share a key if their sketches match across that band."""
        keys = np.arange(bands, dtype=np.uint64)
        for minima in (
            self.sketches(bands * bins_per_band)
            .reshape(-1, bands, bins_per_band)
            .transpose(2, 0, 1)
        ):
            keys = mix64(keys * GOLDEN_RATIO_64 + minima)
        return keys.view(np.int64)

    def parities(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one parity bitmap per set, as concatenated bytes and their offsets. Each shingle flips one bit.

        Shared shingles cancel, so the Hamming distance of two bitmaps never exceeds the size of their sets' symmetric
        difference. Each bitmap has at least two bits per shingle, so it is equally informative for long texts.
        """
        bits = 1 << np.ceil(
            np.log2(np.maximum(2 * self.sizes, _MIN_PARITY_BITS))
        ).astype(np.int64)
        offsets = lengths_to_offsets(bits)
        set_idx = lengths_to_run_ids(self.sizes)
        flips = np.bincount(
            offsets[set_idx] + (self.hashes.view(np.int64) & bits[set_idx] - 1),
            minlength=offsets[-1],
        )
        return np.packbits(flips.astype(np.uint8) & 1), offsets // 8


def hamming_distances(bitmaps: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return each parity bitmap's Hamming distance to ``other``, XOR-folding the wider to the narrower's width."""
    width = min(bitmaps.shape[1], len(other))
    left, right = (
        np.bitwise_xor.reduce(rows.reshape(len(rows), -1, width), axis=1)
        for rows in (bitmaps, other[None])
    )
    return np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
