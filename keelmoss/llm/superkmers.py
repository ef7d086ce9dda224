"""Word-level super-k-mers: text windows packed so that identical windows always land in the same bucket.

A *window* is a fixed number of consecutive words, and its *minimiser* is the short n-gram within it that has the
smallest hash. This depends only on the window, so identical windows have the same minimiser. Adjacent windows usually
share a minimiser and are packed into one *super-k-mer*, which stores their words once, joined by single spaces.

Each ``SUPERKMER_SCHEMA`` row holds a super-k-mer's ``bucket``, its document key, its ``start`` and ``end`` word
positions in that document, and the packed ``text``.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from keelmoss.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    changes,
    lengths_to_run_ids,
    ranges,
    mix64,
    sliding_minimum,
)
from keelmoss.llm.words import Words

DOCUMENT_KEY_COLUMNS = ("anonymous", "doc_id", "content")
SUPERKMER_SCHEMA = "bucket long, anonymous boolean, doc_id long, content long, start int, end int, text binary"

_SPACE = 32
_SUPERKMERS_PER_BATCH = 1 << 14


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _build_superkmer_batch(
    bucket: np.ndarray,
    doc_keys: pa.RecordBatch,
    start: np.ndarray,
    end: np.ndarray,
    text: pa.Array,
) -> pa.RecordBatch:
    span_cols = {"start": start.astype(np.int32), "end": end.astype(np.int32)}
    key_cols = {name: doc_keys[name] for name in DOCUMENT_KEY_COLUMNS}
    return pa.record_batch(
        {"bucket": bucket.view(np.int64), **key_cols, **span_cols, "text": text}
    )


def find_minimiser_runs(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimiser hash and word range [start, end) of each run of windows that share a minimiser.

    Ties go to the leftmost n-gram, so all windows in a run are distinct. The n-gram size is a quarter of the window:
    smaller n-grams would skew the buckets, and larger ones would shorten the runs.
    """
    ngram_size = max(1, window // 4)
    word_hashes = words.hashes()
    rolling_hashes = word_hashes[: max(len(word_hashes) - ngram_size + 1, 0)].copy()
    for step in range(1, ngram_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += word_hashes[step : step + len(rolling_hashes)]
    ngram_hashes = mix64(rolling_hashes)
    sort_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    starts = ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    minimiser_idx = sliding_minimum(sort_keys, window - ngram_size + 1)[starts].astype(
        np.uint32
    )
    offsets = np.append(np.flatnonzero(changes(minimiser_idx)), len(minimiser_idx))
    return (
        ngram_hashes[minimiser_idx[offsets[:-1]]],
        starts[offsets[:-1]],
        starts[offsets[1:] - 1] + window,
    )


def build_superkmers(
    docs: pa.RecordBatch, window: int, wave: int = 0, waves: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the documents' super-k-mers for which ``minimiser % waves == wave``."""
    words = Words.of(docs["text"])
    offsets = lengths_to_offsets(words.lengths + 1)
    joined = np.append(words.data, np.uint8(_SPACE))[
        ranges(words.starts, words.lengths + 1)
    ]
    joined[offsets[1:] - 1] = _SPACE
    runs = find_minimiser_runs(words, window)
    data = joined.tobytes()
    selected_runs = np.flatnonzero(runs[0] % waves == wave)
    for i in range(0, len(selected_runs), _SUPERKMERS_PER_BATCH):
        minimisers, starts, ends = (
            column[selected_runs[i : i + _SUPERKMERS_PER_BATCH]] for column in runs
        )
        row_idx = np.searchsorted(words.bounds, starts, side="right") - 1
        text = _slice_bytes(data, offsets[starts], offsets[ends] - 1)
        doc_starts = words.bounds[row_idx]
        yield _build_superkmer_batch(
            minimisers,
            docs.select(DOCUMENT_KEY_COLUMNS).take(row_idx),
            starts - doc_starts,
            ends - doc_starts,
            text,
        )


def _explode_windows(
    superkmers: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Explode super-k-mers into one row per window. Also return each window's source row index."""
    words = Words.of(superkmers["text"])
    counts = words.counts - window + 1
    row_idx = lengths_to_run_ids(counts)
    word_idx = ranges(words.bounds[:-1], counts)
    start = ranges(superkmers["start"].to_numpy(), counts)
    text = _slice_bytes(
        words.data.tobytes(),
        words.starts[word_idx],
        (words.starts + words.lengths)[word_idx + window - 1],
    )
    doc_keys = superkmers.select(DOCUMENT_KEY_COLUMNS).take(row_idx)
    return (
        _build_superkmer_batch(
            superkmers["bucket"].to_numpy()[row_idx],
            doc_keys,
            start,
            start + window,
            text,
        ),
        row_idx,
    )


def _merge_window_runs(
    windows: pa.RecordBatch, row_idx: np.ndarray, mask: np.ndarray
) -> pa.RecordBatch:
    """Merge consecutive windows selected by ``mask`` into spans with null text, bucketed only to balance load."""
    offsets = np.append(np.flatnonzero(changes(mask) | changes(row_idx)), len(row_idx))
    runs = np.flatnonzero(mask[offsets[:-1]])
    doc_keys = windows.select(DOCUMENT_KEY_COLUMNS).take(offsets[runs])
    start = windows["start"].to_numpy()[offsets[runs]]
    end = windows["end"].to_numpy()[offsets[runs + 1] - 1]
    bucket = doc_keys["doc_id"].fill_null(0).to_numpy().view(
        np.uint64
    ) * GOLDEN_RATIO_64 + start.astype(np.uint64)
    return _build_superkmer_batch(
        mix64(bucket), doc_keys, start, end, pa.nulls(len(runs), pa.binary())
    )


def deduplicate_windows(
    superkmers: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Find duplicate windows by sorting each bucket by window bytes and corpus position.

    Returns the super-k-mers that contain a first occurrence, and the runs of duplicate windows as spans with null text.
    Other super-k-mers can be dropped, since any duplicate of their windows also matches a retained one. Deduplicating
    subsets and then their combined output therefore finds the same duplicates as a single pass over all rows.
    """
    shares_bucket = pd.Index(superkmers["bucket"].to_numpy()).duplicated(keep=False)
    candidates = superkmers.filter(shares_bucket)
    windows, row_idx = _explode_windows(candidates, window)
    position_cols = (*DOCUMENT_KEY_COLUMNS, "start")
    order = pc.sort_indices(
        windows, [(name, "ascending") for name in ("bucket", "text", *position_cols)]
    ).to_numpy()
    texts = windows["text"].take(order)
    is_first = np.ones(len(order), bool)
    is_first[1:] = pc.not_equal(texts[1:], texts[:-1])
    first_idx = np.empty(len(order), np.int64)
    first_idx[order] = order[is_first][np.cumsum(is_first) - 1]

    is_duplicate = np.zeros(len(order), bool)
    for name in position_cols:
        values = windows[name].cast(pa.int64()).fill_null(0).to_numpy()
        is_duplicate |= values != values[first_idx]
    deduped = pa.concat_batches(
        [
            superkmers.filter(~shares_bucket),
            candidates.take(np.unique(row_idx[order[is_first]])),
        ]
    )
    return deduped, _merge_window_runs(windows, row_idx, is_duplicate)


def rebucket_by_window_hash(superkmers: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return each window's first occurrence in deduplicated super-k-mers as its own row, bucketed by window hash."""
    windows, _ = _explode_windows(superkmers, window)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, windows["text"].to_pylist()), np.uint64
    )
    return deduplicate_windows(
        windows.set_column(0, "bucket", pa.array(hashes.view(np.int64))), window
    )[0]
