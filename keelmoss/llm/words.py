"""Vectorised word splitting and hashing for batches of texts, avoiding a Python object per word."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash

from keelmoss.llm.arrays import (
    GOLDEN_RATIO_64,
    pack_binary_runs,
    lengths_to_offsets,
    changes,
    flatten_text_bytes,
    ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_BULK_HASH_BYTES = 32
_CACHE_BYTES = 64 << 20


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a public tokenizer file on the submitting machine. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``. Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls.of_bytes(*flatten_text_bytes(texts))

    @classmethod
    def of_bytes(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        """Like :meth:`of`, for texts concatenated into one byte buffer."""
        is_word_byte = (data != 32) & (data - 9 > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(data, starts, lengths, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        first_block = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = mix64(first_block + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _MAX_BULK_HASH_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.pick(pending).to_arrow().to_pylist()),
            np.uint64,
        )
        return hashes

    def pick(self, indices: np.ndarray | slice) -> "Words":
        """Return the selected words, treated as a single text."""
        starts = self.starts[indices]
        return Words(
            self.data, starts, self.lengths[indices], np.array([0, len(starts)])
        )

    def spelled(self) -> np.ndarray:
        """Return the concatenated bytes of the words."""
        return self.data[ranges(self.starts, self.lengths)]

    def to_arrow(self) -> pa.Array:
        """Return an Arrow array with one binary value per word."""
        return pack_binary_runs(self.spelled(), lengths_to_offsets(self.lengths))


class WordCache:
    """A direct-mapped cache of one numeric row per word, limited to 64 MB. A slot collision evicts the old entry.

    Most words in a corpus are repeats, so the expensive computation runs for only a small fraction of them.
    """

    def __init__(
        self, compute_fn: Callable[[Words], np.ndarray], width: int, dtype: type
    ) -> None:
        slot_bits = (
            _CACHE_BYTES // (8 + width * np.dtype(dtype).itemsize)
        ).bit_length() - 1
        self._compute = compute_fn
        self._shift = 64 - slot_bits
        self._keys = np.zeros(1 << slot_bits, np.uint64)
        self._rows = np.zeros((1 << slot_bits, width), dtype)

    def rows(self, words: Words) -> np.ndarray:
        """Return the row for each word. Cache misses are computed once per distinct word."""
        keys = words.hashes() | 1
        slots = (keys >> self._shift).view(np.int64)
        rows = self._rows.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_indices = np.empty(len(unique_keys), np.int64)
            new_indices[inverse] = misses
            rows[misses] = self._compute(words.pick(new_indices))[inverse]
            new_indices = new_indices[changes(slots[new_indices])]
            self._keys[slots[new_indices]] = keys[new_indices]
            self._rows[slots[new_indices]] = rows[new_indices]
        return rows

    def clear(self) -> None:
        """Invalidate all cache entries."""
        self._keys[:] = 0
