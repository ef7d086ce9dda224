"""Split texts into sentences of symbols and find the maximum-sum span of each from per-symbol scores."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from keelmoss.llm.arrays import changes, lengths_to_run_ids, sliding_minimum
from keelmoss.llm.string_kernel import END, SPACE, SubsequenceKernel

# Code points, up to CJK punctuation, that are not letters, marks or numbers. Each run collapses to one space.
_IS_BLANK = np.array(
    [
        point != END and unicodedata.category(chr(point))[0] not in "LMN"
        for point in range(0x3042)
    ]
)

# A span's symbols plus the trailing context that its subsequences can reach, and the length of the span itself.
TextSpan = tuple[str, int]

# Scores are summed in fixed point, so that a sum's rounding never depends on the preceding texts.
_FIXED_POINT_SCALE = 1 << 20
_BARRIER = 1 << 34


def segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment delimited by ``offsets``. Segments must be non-empty."""
    segment_idx = lengths_to_run_ids(np.diff(offsets))
    max_idx = np.flatnonzero(
        values == np.maximum.reduceat(values, offsets[:-1])[segment_idx]
    )
    return max_idx[changes(segment_idx[max_idx])]


@dataclass(frozen=True)
class Sentences:
    """Sentence ``i`` is ``symbols[bounds[i]:bounds[i + 1]]``, and text ``j`` starts at sentence ``text_bounds[j]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, kernel: SubsequenceKernel) -> "Sentences":
        """Lowercase each text, pad it with a space at both ends, and split it into one or more sentences.

        A new sentence starts at a line break, or at whitespace after a full stop, question mark or exclamation mark.
        """
        points, starts = kernel.symbols(
            [f" {(text or '').lower()} " for text in texts.to_pylist()]
        )
        prev = points[:-1]
        is_boundary = np.append(points == ord("\n"), True)
        is_boundary[1:-1] |= (points[1:] <= SPACE) & (
            (prev == ord(".")) | (prev == ord("?")) | (prev == ord("!"))
        )
        is_boundary[starts] = True
        is_blank = _IS_BLANK.take(points, mode="clip")
        keep_idx = np.flatnonzero(~(is_blank & np.roll(is_blank, -1)))
        offsets = np.unique(np.searchsorted(keep_idx, np.flatnonzero(is_boundary)))
        return cls(
            np.where(is_blank, SPACE, points)[keep_idx],
            offsets,
            np.searchsorted(offsets, np.searchsorted(keep_idx, starts)),
        )

    def best_stretches(
        self, scores: np.ndarray, max_len: int, top_k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sum, start and end of the best span in each of the ``top_k`` best sentences, one row per text.

        A span is up to ``max_len`` consecutive symbols in a sentence. It starts and ends at a space, or anywhere far
        from one, so every symbol is in some span. Sums are padded with -inf if a text has under ``top_k`` sentences.
        """
        # Apply a large penalty at each sentence start, so no span scores higher by starting in an earlier sentence.
        scaled = np.rint(scores * _FIXED_POINT_SCALE).astype(np.int64)
        penalised = scaled.copy()
        penalised[self.bounds[:-1]] -= _BARRIER
        prefix_sums = np.cumsum(penalised)
        is_word_char = self.symbols > SPACE
        radius = max_len // 3
        mid_word_penalty = (
            is_word_char
            & ~sliding_minimum(np.pad(is_word_char, radius), 2 * radius + 1)
        ) * _BARRIER
        start_costs = np.append(
            np.zeros(max_len - 1, np.int64), prefix_sums - scaled + mid_word_penalty
        )
        best_ending_at = (
            prefix_sums
            - np.roll(mid_word_penalty, -1)
            - sliding_minimum(start_costs, max_len)
        )

        last_idx = segment_argmax(best_ending_at, self.bounds)
        remaining_sums = best_ending_at[last_idx] / _FIXED_POINT_SCALE
        sums = []
        ends = []
        for _ in range(top_k):
            best_sentences = segment_argmax(remaining_sums, self.text_bounds)
            sums.append(remaining_sums[best_sentences])
            ends.append(last_idx[best_sentences] + 1)
            remaining_sums[best_sentences] = -np.inf
        ends = np.column_stack(ends)
        lengths = 1 + np.lib.stride_tricks.sliding_window_view(start_costs, max_len)[
            ends - 1, ::-1
        ].argmin(axis=-1)
        return np.column_stack(sums), ends - lengths, ends

    def spelled(self, start: int, end: int) -> str:
        """Decode ``symbols[start:end]`` to a string."""
        return self.symbols[start:end].tobytes().decode("utf-32-le")
