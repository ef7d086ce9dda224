"""Binary quantisation of vectors, and multi-index hashing to find all codes within a Hamming radius."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from keelmoss.llm.arrays import lengths_to_offsets, ranges

WORD_BITS = 64

# A cell groups the buckets of a hash table that differ only in this many low-order bits.
_CELL_BITS = 16
_ITQ_ITERATIONS = 20


def learn_rotation(sample: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Learn an orthogonal projection to ``bits`` dimensions with iterative quantisation (ITQ).

    From a random start, it reduces quantisation error by alternately taking signs and fitting the rotation to them.
    """

    def orthogonalise(matrix: np.ndarray) -> np.ndarray:
        left, _, right = np.linalg.svd(matrix, full_matrices=False)
        return left @ right

    rotation = orthogonalise(
        np.random.default_rng(seed).standard_normal((sample.shape[1], bits))
    )
    for _ in range(_ITQ_ITERATIONS):
        # Adding the previous rotation preserves it in directions that the sample does not span.
        rotation = orthogonalise(sample.T @ np.sign(sample @ rotation) + rotation)
    return rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Encode each vector as the signs of its rotated components, packed into a row of 64-bit words."""
    return np.packbits(vectors[:, : len(rotation)] @ rotation > 0, axis=1).view(
        np.uint64
    )


def compute_search_radii(bits: int, margin: float) -> np.ndarray:
    """Return the search radius for each Hamming distance, widened to allow for quantisation noise.

    Bit mismatches are modelled as binomial, and ``margin`` is the number of standard deviations to allow.
    """
    distances = np.arange(bits + 1)
    return np.minimum(
        distances + margin * np.sqrt(distances * (1 - distances / bits)) + 1, bits
    ).astype(np.int32)


class _BitFlipMasks:
    """All bit masks of a given width, sorted by popcount."""

    def __init__(self, bits: int) -> None:
        self._values = np.argsort(np.bitwise_count(np.arange(1 << bits)), kind="stable")
        self._ends = np.cumsum(np.bincount(np.bitwise_count(self._values)))

    def up_to(self, max_flips: int) -> np.ndarray:
        return self._values[: self._ends.take(max_flips, mode="clip")]


@dataclass(frozen=True)
class Substrings:
    """Multi-index hashing layout: codes are split into substrings of ``width`` bits, each with its own hash table.

    Two codes that differ in fewer than ``tables * (f + 1)`` bits differ in at most ``f`` bits of some substring.
    Probing all tables with up to ``f`` flipped bits therefore finds every code within that distance. Each table is
    partitioned into *cells* by all but the lowest ``local_bits`` bits of the substring.
    """

    tables: int
    width: int
    local_bits: int

    @classmethod
    def sized_for(cls, bits: int, num_codes: int) -> "Substrings":
        """Choose a layout with about one bucket per code, so each probe returns about one false positive."""
        width = min(max(num_codes.bit_length(), 8), 32)
        return cls(bits // width, width, min(width, _CELL_BITS))

    @cached_property
    def _cell_flips(self) -> _BitFlipMasks:
        return _BitFlipMasks(self.width - self.local_bits)

    def values(self, codes: np.ndarray) -> np.ndarray:
        """Return one row of substring values per code."""
        bits = np.unpackbits(
            codes.view(np.uint8), axis=1, count=self.tables * self.width
        )
        return bits.reshape(len(codes), self.tables, self.width) @ (
            1 << np.arange(self.width)
        )

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket id in every table. Dropping the local bits of a bucket id gives its cell id."""
        return np.arange(self.tables) << self.width | self.values(codes)

    def probes(
        self, buckets: np.ndarray, max_flips: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For one code, return the nearest bucket of each cell within ``max_flips``, and the flips remaining there."""
        cell_masks = self._cell_flips.up_to(max_flips)
        remaining_flips = max_flips - np.bitwise_count(cell_masks).astype(np.int32)
        return (buckets[:, None] ^ cell_masks << self.local_bits).ravel(), np.tile(
            remaining_flips, self.tables
        )


class CellIndex:
    """The codes of one cell, indexed by bucket."""

    def __init__(
        self, substrings: Substrings, codes: np.ndarray, buckets: np.ndarray
    ) -> None:
        self._words = np.ascontiguousarray(codes.T)
        self._flips = _BitFlipMasks(substrings.local_bits)
        self._mask = (1 << substrings.local_bits) - 1
        self._rows = np.argsort(buckets & self._mask)
        self._sizes = np.bincount(buckets & self._mask, minlength=self._mask + 1)
        self._filled, self._starts = self._sizes > 0, lengths_to_offsets(self._sizes)

    def probe(
        self, code: np.ndarray, bucket: int, max_flips: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices within ``max_flips`` of ``bucket``, and their full Hamming distances to ``code``."""
        buckets = bucket & self._mask ^ self._flips.up_to(max_flips)
        buckets = buckets.compress(self._filled.take(buckets))
        row_indices = self._rows.take(
            ranges(self._starts.take(buckets), self._sizes.take(buckets))
        )
        return row_indices, np.bitwise_count(
            self._words.take(row_indices, axis=1) ^ code[:, None]
        ).sum(axis=0, dtype=np.int32)
