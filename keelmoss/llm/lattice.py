"""Subword segmentation lattices and the forward-backward algorithm, vectorised over batches of words."""

import base64
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd

from keelmoss.llm.arrays import lengths_to_offsets, changes, lengths_to_run_ids, ranges
from keelmoss.llm.words import Words

_SPACE, _NO_BYTE = 32, 256
_MAX_VALUES_PER_BATCH = 1 << 22


class Vocabulary:
    """Byte-level subword pieces in a reversed trie. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in reversed(piece):
                node = children.setdefault(node << 9 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._children = pd.Index(np.fromiter(children, np.int64))
        self.piece_at = np.full(len(children) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(self.pieces))

    @classmethod
    def read(cls, path: Path) -> "Vocabulary":
        """Load a vocabulary from a ``.tiktoken`` rank file."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in path.read_bytes().splitlines()
            ]
        )

    def descend(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each trie node's child for the corresponding symbol, or 0 if there is none."""
        return self._children.get_indexer(nodes << 9 | symbols) + 1


def _find_piece_occurrences(
    preceding_bytes: np.ndarray, vocabulary: Vocabulary
) -> Iterator[np.ndarray]:
    """Yield the matches for each piece length as three rows: start nodes, end nodes and piece ids."""
    ends = np.arange(len(preceding_bytes))
    nodes = np.zeros(len(preceding_bytes), np.int64)
    for length in count(1):
        nodes = vocabulary.descend(nodes, preceding_bytes[ends - (length - 1)])
        active = np.flatnonzero(nodes)
        ends, nodes = ends[active], nodes[active]
        matches = np.flatnonzero(vocabulary.piece_at[nodes] >= 0)
        yield np.array(
            [
                ends[matches] - length,
                ends[matches],
                vocabulary.piece_at[nodes[matches]],
            ],
            np.int32,
        )
        if not len(active):
            return


class Lattice:
    """A segmentation lattice with a node at every byte boundary of each word and an edge for every matching piece.

    Words get a leading space, as byte-level vocabularies expect. Every segmentation passes through any node that no
    piece spans, so the likelihood factorises there. The *segments* between such nodes are processed in parallel, so a
    paragraph without spaces takes barely more steps than a single word.
    """

    def __init__(self, words: Words, vocabulary: Vocabulary) -> None:
        bounds = lengths_to_offsets(words.lengths + 2)
        preceding_bytes = np.full(bounds[-1], _SPACE, np.int16)
        preceding_bytes[bounds[:-1]] = _NO_BYTE
        preceding_bytes[ranges(bounds[:-1] + 2, words.lengths)] = words.spelled()
        starts, ends, pieces = np.hstack(
            list(_find_piece_occurrences(preceding_bytes, vocabulary))
        )

        is_segment_start = (
            np.cumsum(
                np.bincount(starts + 1, minlength=bounds[-1])
                - np.bincount(ends, minlength=bounds[-1])
            )
            == 0
        )
        is_segment_start[bounds[1:] - 1] = False
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ids = (np.cumsum(is_segment_start, dtype=np.int32) - 1)[starts]
        self._word_bounds = np.searchsorted(segment_starts, bounds)
        segment_ends = np.append(segment_starts, bounds[-1])[1:]
        segment_ends[self._word_bounds[1:] - 1] -= 1
        # Shift each segment one node further than the previous one so that adjacent segments share no nodes.
        self._firsts = segment_starts + np.arange(len(segment_starts))
        self._lasts = segment_ends + np.arange(len(segment_starts))
        self._size = bounds[-1] + len(segment_starts)

        offsets = (ends - segment_starts[segment_ids]).astype(
            np.min_scalar_type((segment_ends - segment_starts).max(initial=0))
        )
        order = np.argsort(offsets, kind="stable")
        self._starts = (starts + segment_ids)[order]
        self._ends = (ends + segment_ids)[order]
        self._pieces = pieces[order]
        # Each step covers the edges with the same length and end offset, so it has at most one edge per segment.
        self._opens_offset = changes(offsets[order])
        self._steps = np.append(
            np.flatnonzero(self._opens_offset | changes(self._ends - self._starts)),
            len(order),
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._size, *log_probs.shape[1:]), log_probs.dtype)
        for low, high in pairwise(self._steps):
            incoming = forward.take(self._starts[low:high], axis=0) + log_probs.take(
                self._pieces[low:high], axis=0
            )
            ends = self._ends[low:high]
            forward[ends] = (
                incoming
                if self._opens_offset[low]
                else _log_add_exp(incoming, forward.take(ends, axis=0))
            )
        return forward

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all segmentations with the forward algorithm.

        ``log_probs`` has a row per piece and optionally a column per model. Models are batched to bound memory use.
        """
        models = log_probs.reshape(len(log_probs), -1)
        batch_size = 1 + _MAX_VALUES_PER_BATCH // (1 + self._size)
        word_scores = np.zeros((len(self._word_bounds) - 1, models.shape[1]))
        for start in range(0, models.shape[1] if self._size else 0, batch_size):
            segment_scores = self._forward(
                np.ascontiguousarray(models[:, start : start + batch_size])
            )[self._lasts]
            word_scores[:, start : start + batch_size] = np.add.reduceat(
                segment_scores, self._word_bounds[:-1], dtype=np.float64
            )
        return word_scores.reshape(len(word_scores), *log_probs.shape[1:])

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece under one model, where word ``i`` occurs ``weights[i]`` times."""
        forward = self._forward(log_probs)
        backward = np.full(self._size, -np.inf)
        backward[self._lasts] = (
            np.log(weights)[lengths_to_run_ids(np.diff(self._word_bounds))]
            - forward[self._lasts]
        )
        counts = np.zeros(len(log_probs))
        for high, low in pairwise(self._steps[::-1]):
            starts = self._starts[low:high]
            ends = self._ends[low:high]
            pieces = self._pieces[low:high]
            outgoing = backward[ends] + log_probs[pieces]
            np.add.at(counts, pieces, np.exp(forward[starts] + outgoing))
            backward[starts] = _log_add_exp(outgoing, backward[starts])
        return counts


def _log_add_exp(finite: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using only operations that NumPy vectorises."""
    return np.maximum(finite, other) + np.log(
        1 + np.exp(-np.minimum(np.abs(finite - other), 50))
    )
