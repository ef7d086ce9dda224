"""A gap-weighted subsequence kernel for text, its Nystrom approximation, and an SVM trained on the Nystrom features.

Strings are encoded as arrays of *symbols* and concatenated, each padded with at least ``kernel.reach`` ``END`` symbols.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from keelmoss.llm.arrays import lengths_to_offsets, lengths_to_run_ids, ranges

END, SPACE = 0, 32

_HASH_MULTIPLIER = 0x9E3779B1
_FILTER_BITS = 19
_ROWS_PER_BLOCK = 2048
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class SubsequenceKernel:
    """String similarity based on shared subsequences (Lodhi et al., 2002). Spaces count as symbols.

    A subsequence has ``shortest`` to ``longest`` symbols. It may skip up to ``max_skipped`` symbols in total, and each
    skipped symbol multiplies its weight by ``decay``. It may also skip up to that many at every step, with no penalty,
    if all gaps are the same size. Gaps are not allowed next to a matched space, which preserves word boundaries.
    Subsequences are identified by 32-bit hashes.
    """

    shortest: int = 4
    longest: int = 6
    max_skipped: int = 2
    decay: float = 0.8

    @property
    def reach(self) -> int:
        """Maximum distance between the first and last symbols of a subsequence."""
        return (self.longest - 1) * (self.max_skipped + 1)

    def weight(self, gaps: Sequence[int]) -> float:
        """Return the weight of an occurrence, given the number of symbols skipped at each step."""
        if len(set(gaps)) == 1 and gaps[0] <= self.max_skipped:
            return 1.0
        return self.decay ** sum(gaps) if sum(gaps) <= self.max_skipped else 0.0

    def symbols(self, strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the strings and their offsets, including ``END`` padding."""
        padding = chr(END) * self.reach
        encoded = padding.join([*strings, ""]).encode("utf-32-le")
        return np.frombuffer(encoded, np.uint32), lengths_to_offsets(
            [len(string) + self.reach for string in strings]
        )

    def further_gaps(self, gaps: tuple[int, ...]) -> list[tuple[int, ...]]:
        """Return the valid gap patterns that extend ``gaps`` by one step."""
        candidates = ((*gaps, gap) for gap in range(self.max_skipped + 1))
        return [
            pattern
            for pattern in candidates
            if len(pattern) < self.longest and self.weight(pattern)
        ]

    def features(self, string: str) -> Counter:
        """Map a short string's subsequences to their total weights. The kernel is the dot product of two such maps."""
        weights = Counter()
        stack = [(symbol, pos, ()) for pos, symbol in enumerate(string)]
        while stack:
            subsequence, last_pos, gaps = stack.pop()
            if len(subsequence) >= self.shortest:
                weights[subsequence] += self.weight(gaps)
            for next_gaps in self.further_gaps(gaps):
                pos = last_pos + 1 + next_gaps[-1]
                if pos < len(string) and not (
                    next_gaps[-1] and " " in (string[last_pos], string[pos])
                ):
                    stack.append((subsequence + string[pos], pos, next_gaps))
        return weights


def _hash_symbols(symbols: np.ndarray) -> np.ndarray:
    hashes = (symbols + 1) * _HASH_MULTIPLIER
    return hashes ^ hashes >> 15


class Landmarks:
    """Landmark strings for the kernel approximation, with an inverted index from subsequences to landmarks."""

    def __init__(self, kernel: SubsequenceKernel, strings: Sequence[str]) -> None:
        self.kernel, self.strings = kernel, list(strings)
        postings = [
            (*item, idx)
            for idx, string in enumerate(strings)
            for item in kernel.features(string).items()
        ]
        subsequences, weights, landmark_ids = zip(*postings)
        symbols, offsets = kernel.symbols(subsequences)
        hashes = np.zeros(len(postings), np.uint32)
        for codes in (symbols[offsets[:-1] + step] for step in range(kernel.longest)):
            hashes = np.where(
                codes == END, hashes, (hashes ^ _hash_symbols(codes)) * _HASH_MULTIPLIER
            )
        order = np.argsort(hashes, kind="stable")
        self._holders = np.array(landmark_ids)[order]
        self._values = np.array(weights)[order]
        unique_hashes, self._counts = np.unique(hashes, return_counts=True)
        self._subsequences = pd.Index(unique_hashes)
        self._sieve = np.zeros(1 << _FILTER_BITS, bool)
        self._sieve[unique_hashes >> 32 - _FILTER_BITS] = True

    def _matches(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield the start positions, ids and weight of the landmark subsequences matched by each gap pattern.

        Candidates not found in any landmark are pruned, so most of the search stops at the minimum length.
        """
        kernel = self.kernel
        symbol_hashes = _hash_symbols(symbols)
        non_space = symbols != SPACE
        hashes_by_gap = [
            symbol_hashes,
            *(
                symbol_hashes * (non_space & np.roll(non_space, gap + 2))
                for gap in range(kernel.max_skipped)
            ),
        ]
        stack = [((), None, symbol_hashes[: -kernel.reach] * _HASH_MULTIPLIER)]
        while stack:
            prev_gaps, prev_starts, prev_hashes = stack.pop()
            for gaps in kernel.further_gaps(prev_gaps):
                next_hashes = hashes_by_gap[gaps[-1]][len(gaps) + sum(gaps) :]
                starts = prev_starts
                hashes = prev_hashes ^ (
                    next_hashes[: len(prev_hashes)]
                    if starts is None
                    else next_hashes.take(starts)
                )
                hashes *= _HASH_MULTIPLIER
                if len(gaps) + 1 >= kernel.shortest:
                    candidates = np.flatnonzero(
                        self._sieve.take(hashes >> 32 - _FILTER_BITS)
                    )
                    subsequence_ids = self._subsequences.get_indexer(
                        hashes.take(candidates)
                    )
                    hits = np.flatnonzero(subsequence_ids >= 0)
                    matched = candidates.take(hits)
                    starts = matched if starts is None else starts.take(matched)
                    hashes = hashes.take(matched)
                    yield starts, subsequence_ids.take(hits), kernel.weight(gaps)
                stack.append((gaps, starts, hashes))

    def gram(
        self, strings: Sequence[str], prefix_lengths: Sequence[int] | None = None
    ) -> np.ndarray:
        """Compute the Gram matrix between the strings and the landmarks.

        If ``prefix_lengths`` is given, only subsequences that start within each string's prefix are counted.
        """
        limits = np.array(
            [len(string) for string in strings]
            if prefix_lengths is None
            else prefix_lengths
        )
        gram = np.zeros((len(strings), len(self.strings)), np.float32)
        indptr = lengths_to_offsets(self._counts)
        for block_start in range(0, len(strings), _ROWS_PER_BLOCK):
            symbols, offsets = self.kernel.symbols(
                strings[block_start : block_start + _ROWS_PER_BLOCK]
            )
            string_ids = block_start + lengths_to_run_ids(np.diff(offsets))
            in_prefix = ranges(0, np.diff(offsets)) < limits[string_ids]
            for starts, subsequence_ids, weight in self._matches(symbols):
                n_postings = self._counts[subsequence_ids] * in_prefix[starts]
                posting_idx = ranges(indptr[subsequence_ids], n_postings)
                flat_idx = (
                    np.repeat(string_ids[starts], n_postings) * gram.shape[1]
                    + self._holders[posting_idx]
                )
                np.add.at(
                    gram.reshape(-1),
                    flat_idx,
                    (weight * self._values[posting_idx]).astype(np.float32),
                )
        return gram

    def gains(self, symbols: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return the contributions to ``sum(coefficient * kernel(text, landmark))`` by subsequence start position.

        Landmarks are pre-aggregated into one weight per subsequence, so the cost barely grows with their number.
        """
        weights = np.bincount(
            lengths_to_run_ids(self._counts), self._values * coefficients[self._holders]
        )
        gains = np.zeros(len(symbols))
        for starts, subsequence_ids, gap_weight in self._matches(symbols):
            np.add.at(gains, starts, (gap_weight * weights).take(subsequence_ids))
        return gains


class NystromSolver:
    """Fits support vector machines in the span of the landmarks, warm-starting each fit from the previous one.

    A string's Nystrom features are its kernel values with each landmark, whitened by the landmarks' Gram matrix.
    """

    def __init__(self, landmarks: Landmarks) -> None:
        eigvals, eigvecs = np.linalg.eigh(
            landmarks.gram(landmarks.strings).astype(np.float64)
        )
        self.landmarks = landmarks
        self._whitening = (
            eigvecs * (eigvals > 1e-4) / np.sqrt(np.maximum(eigvals, 1e-4))
        ).astype(np.float32)
        self._weights = np.zeros(len(eigvals), np.float32)

    def fit(
        self,
        strings: Sequence[str],
        lengths: Sequence[int],
        labels: np.ndarray,
        targets: np.ndarray,
        costs: np.ndarray,
    ) -> np.ndarray:
        """Return landmark coefficients fitted to score label 1 at or above its target and label -1 below it."""
        features = self.landmarks.gram(strings, lengths)
        for block in np.array_split(features, 1 + len(features) // _ROWS_PER_BLOCK):
            block[:] = block @ self._whitening
        self._weights = _fit_squared_hinge(
            features, labels, targets, costs, self._weights
        )
        return (self._whitening @ self._weights).astype(np.float64)


def _fit_squared_hinge(
    features: np.ndarray,
    labels: np.ndarray,
    targets: np.ndarray,
    costs: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Minimise ``|w|^2 + sum(cost * max(0, label * (target - w @ x))^2)`` by Newton's method with backtracking."""

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, labels * (targets - features @ weights))

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ compute_slack(weights) ** 2

    for _ in range(_NEWTON_STEPS):
        active_set = np.flatnonzero(compute_slack(weights))
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for block in np.array_split(active_set, 1 + len(active_set) // _ROWS_PER_BLOCK):
            sqrt_costs = np.sqrt(costs[block], dtype=np.float32)
            weighted_features = features[block] * sqrt_costs[:, None]
            hessian += weighted_features.T @ weighted_features
            rhs += (sqrt_costs * targets[block]).astype(np.float32) @ weighted_features
        direction = np.linalg.solve(hessian, rhs).astype(np.float32) - weights
        loss_threshold = loss(weights) * (1 - 1e-3)
        step_size = next(
            (
                0.5**i
                for i in range(10)
                if loss(weights + 0.5**i * direction) < loss_threshold
            ),
            0,
        )
        if not step_size:
            break
        weights = weights + step_size * direction
    return weights
