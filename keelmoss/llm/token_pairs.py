"""Per-partition helpers for counting pairs of linked token ids and looking up their counts.

A corpus has nearly as many pairs as tokens, far too many to explode into one row each. Tasks read them directly
from the documents' lists as a flat array, and emit rows only for distinct or rare pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from keelmoss.llm.arrays import (
    lengths_to_offsets,
    changes,
    flatten_text_bytes,
    lengths_to_run_ids,
)
from keelmoss.llm.frames import Batches

_FIELDS = ("a_id", "b_id", "n_links")
_PAIRS_PER_CHUNK = 1 << 19


def _keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _split_pair_keys(keys: np.ndarray) -> dict[str, np.ndarray]:
    return {"a_id": (keys >> 32).astype(np.int32), "b_id": keys.astype(np.int32)}


def _unpack_pairs(pairs: pa.Array) -> tuple[np.ndarray, ...]:
    """Unpack lists of structs or packed bytes into row offsets and one flat array per field."""
    if pa.types.is_list(pairs.type):
        flat = pairs.flatten()
        lengths = pairs.value_lengths().fill_null(0)
        return lengths_to_offsets(lengths.to_numpy()), *(
            flat.field(name).to_numpy() for name in _FIELDS
        )
    data, byte_offsets = flatten_text_bytes(pairs)
    return (
        byte_offsets // (4 * len(_FIELDS)),
        *data.view("<i4").reshape(-1, len(_FIELDS)).T,
    )


@dataclass(frozen=True)
class _PairChunk:
    """Flattened token pairs for a chunk of complete rows."""

    rows: pa.RecordBatch
    bounds: np.ndarray
    keys: np.ndarray
    n_links: np.ndarray

    def per_row(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights * n_links`` over the pairs in each row."""
        return np.diff(lengths_to_offsets(weights * self.n_links)[self.bounds])


def _iter_pair_chunks(batches: Batches) -> Iterator[_PairChunk]:
    for batch in batches:
        offsets, a_ids, b_ids, n_links = _unpack_pairs(batch["pairs"])
        for start, end in pairwise(
            [*np.flatnonzero(changes(offsets[:-1] // _PAIRS_PER_CHUNK)), len(batch)]
        ):
            pair_slice = slice(offsets[start], offsets[end])
            keys = _keys(a_ids[pair_slice], b_ids[pair_slice])
            yield _PairChunk(
                batch[start:end],
                offsets[start : end + 1] - pair_slice.start,
                keys,
                n_links[pair_slice],
            )


def count_pairs(batches: Batches) -> Batches:
    """Yield the distinct ``pairs`` in each chunk with their per-chunk document frequency, ``n_documents``."""
    for chunk in _iter_pair_chunks(batches):
        keys, counts = np.unique(chunk.keys, return_counts=True)
        yield pa.record_batch({**_split_pair_keys(keys), "n_documents": counts})


class PairCountLookup:
    """Lookup table of pair counts. Missing pairs map to index -1, which holds zero values."""

    def __init__(self, counts: pa.Table) -> None:
        self.places = pd.Index(
            _keys(counts["a_id"].to_numpy(), counts["b_id"].to_numpy())
        ).get_indexer
        self.n_documents = np.append(counts["n_documents"].to_numpy(), 0)
        self.is_best = np.append(counts["is_best"].to_numpy(), False)


def known_support(batches: Batches, known: Callable[[], PairCountLookup]) -> Batches:
    """Yield ``n_best`` and ``count_sum`` for each ``row``, aggregated over the pairs found in the lookup."""
    for chunk in _iter_pair_chunks(batches):
        indices = known().places(chunk.keys)
        n_best, count_sum = (
            chunk.per_row(values[indices])
            for values in (known().is_best, known().n_documents)
        )
        yield pa.record_batch(
            {"row": chunk.rows["row"], "n_best": n_best, "count_sum": count_sum}
        )


def unknown_pairs(batches: Batches, known: Callable[[], PairCountLookup]) -> Batches:
    """Yield the pairs missing from the lookup, each with its ``row`` and ``n_links``."""
    for chunk in _iter_pair_chunks(batches):
        misses = np.flatnonzero(known().places(chunk.keys) < 0)
        rows = chunk.rows["row"].take(lengths_to_run_ids(np.diff(chunk.bounds))[misses])
        yield pa.record_batch(
            {
                "row": rows,
                **_split_pair_keys(chunk.keys[misses]),
                "n_links": chunk.n_links[misses],
            }
        )
