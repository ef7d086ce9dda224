"""NumPy helpers for ragged arrays: many short runs of values stored contiguously in one flat array."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of values (or rows, for a matrix) into one binary value."""
    stride = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(offsets * stride).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about one megabyte of ``text``.

    Peak working memory then depends on the longest single text rather than on Spark's batch size.
    """
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        chunk_starts = np.flatnonzero(
            changes(lengths_to_offsets(row_sizes)[:-1] // _CHUNK_BYTES)
        )
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
