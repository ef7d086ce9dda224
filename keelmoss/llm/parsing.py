"""Locally consistent parsing of texts into a hierarchy of hashed phrases.

At each level, runs of equal symbols are first collapsed so that adjacent symbols differ. Deterministic coin tossing
(Cole and Vishkin) then reduces the symbols to six colours, with adjacent colours still distinct, and a phrase starts
at each local maximum. The hash of a phrase's symbols identifies it and becomes a symbol of the next level.

A phrase boundary depends on the six surrounding symbols and not on its offset. Identical passages are therefore
parsed identically at every level, apart from a few phrases at either end.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from keelmoss.llm.arrays import GOLDEN_RATIO_64, changes, flatten_text_bytes, mix64

# Four rounds reduce 2**64 colours to 128, 14, 8 and finally 6.
_COIN_TOSS_ROUNDS = 4


@dataclass(frozen=True)
class ParseLevel:
    """The phrases of one level: hashes (``names``), text indices (``texts``), and byte ``starts`` and ``lengths``."""

    height: int
    names: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _compute_colours(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Repeatedly recolour each symbol by the index and value of its lowest bit that differs from its predecessor."""
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = symbols ^ np.roll(symbols, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & (~diff_bits + 1)
        symbols = 2 * np.bitwise_count(lowest_bit - 1) + ((symbols & lowest_bit) != 0)
    return symbols


def _find_phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return each phrase's start index. A phrase has at least two symbols unless its text has only one."""
    colours = _compute_colours(symbols, text_starts)
    is_start = np.zeros(len(symbols) + 1, bool)
    is_start[1:-2] = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    is_start[text_starts - 1] = is_start[text_starts + 1] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def _hash_phrases(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each phrase's symbols."""
    sizes = np.diff(starts, append=len(symbols))
    hashes = symbols[starts] + sizes.view(np.uint64)
    active, offset = np.flatnonzero(sizes > 1), 1
    while len(active):
        hashes[active] = (
            hashes[active] * GOLDEN_RATIO_64 + symbols[starts[active] + offset]
        )
        offset += 1
        active = active[np.flatnonzero(sizes[active] > offset)]
    return mix64(hashes)


def parse(texts: pa.Array) -> Iterator[ParseLevel]:
    """Yield parse levels from height 1 until each text is a single root phrase. Null and empty texts are skipped."""
    data, offsets = flatten_text_bytes(texts)
    active = np.flatnonzero(np.diff(offsets))
    symbols = data.astype(np.uint64)
    positions = np.arange(len(data))
    text_starts = offsets[active]
    height = 0
    while len(active):
        is_run_start = changes(symbols)
        is_run_start[text_starts] = True
        runs = np.flatnonzero(is_run_start)
        symbols = mix64(
            symbols[runs]
            + np.diff(runs, append=len(symbols)).view(np.uint64) * GOLDEN_RATIO_64
        )
        text_starts = np.searchsorted(runs, text_starts)

        phrase_starts = _find_phrase_starts(symbols, text_starts)
        symbols = _hash_phrases(symbols, phrase_starts)
        positions = positions[runs[phrase_starts]]
        height = height + 1
        counts = np.diff(
            np.searchsorted(phrase_starts, text_starts), append=len(phrase_starts)
        )
        text_idx = np.repeat(active, counts)
        ends = np.minimum(np.append(positions[1:], len(data)), offsets[text_idx + 1])
        yield ParseLevel(
            height, symbols, text_idx, positions - offsets[text_idx], ends - positions
        )

        if (counts == 1).any():
            unfinished = np.repeat(counts > 1, counts)
            symbols = symbols[unfinished]
            positions = positions[unfinished]
            active = active[counts > 1]
            counts = counts[counts > 1]
        text_starts = np.cumsum(counts) - counts
