"""Document fingerprints based on locally consistent parsing.

A fingerprint is the hash of the text's root phrase, a colon, and a bottom-k sketch: the smallest hashes among the
phrases at any level that meet a minimum length. Hashes are hex-encoded. Identical texts have identical fingerprints,
and texts with shared passages have hashes in common regardless of where those passages occur.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.llm.arrays import changes, iter_text_chunks
from keelmoss.llm.frames import map_text_chunks
from keelmoss.llm.parsing import parse

MAX_SAMPLED_HASHES = 64

# Unrelated texts in the same language share many phrases shorter than this.
MIN_PHRASE_BYTES = 8


def _compute_fingerprints(texts: pa.Array, names: int, min_bytes: int) -> pa.Array:
    root_hashes = np.zeros(len(texts), np.uint64)
    phrase_keys = []
    for level in parse(texts):
        is_first_phrase = level.starts == 0
        root_hashes[level.texts[is_first_phrase]] = level.names[is_first_phrase]
        eligible = np.flatnonzero(level.lengths >= min_bytes)
        phrase_keys.append(
            level.texts[eligible].view(np.uint64) << 32 | level.names[eligible] >> 32
        )
    text_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << 32
    sorted_keys = np.sort(
        np.concatenate([*phrase_keys, text_prefixes[:-1] | root_hashes >> 32])
    )
    sorted_keys = sorted_keys[changes(sorted_keys)]
    short_hashes = sorted_keys.astype(">u4")
    spans = pairwise(np.searchsorted(sorted_keys, text_prefixes).tolist())
    sketches = (
        short_hashes[start:end][:names].tobytes().hex("-", 4) for start, end in spans
    )
    return pa.array(
        [
            f"{root:016x}:{sketch}"
            for root, sketch in zip(root_hashes.tolist(), sketches)
        ],
        pa.string(),
    )


def fingerprint(
    text: Column, names: int = MAX_SAMPLED_HASHES, min_bytes: int = MIN_PHRASE_BYTES
) -> Column:
    """Compute the fingerprint of a full text, with at most ``names`` sampled hashes. The result is never null.

    Hashes are sampled from the root and from phrases of at least ``min_bytes``. Shorter phrases contribute only
    through the longer phrases that contain them; lower ``min_bytes`` to compare texts of only a few words.

    Null texts are treated as empty. The result depends only on the text and requires no shuffle.
    """
    return map_text_chunks(
        text, partial(_compute_fingerprints, names=names, min_bytes=min_bytes), "string"
    )


def estimate_jaccard_similarity(
    left: Column, right: Column, names: int = MAX_SAMPLED_HASHES
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    The estimate is the fraction of the union's smallest hashes that appear in both: 1 for identical texts, near 0 for
    unrelated ones, and null if either fingerprint is null. ``names`` must not exceed the value used to build them.
    """
    left_set, right_set = (
        F.split(F.substring_index(column, ":", -1), "-") for column in (left, right)
    )
    bottom_k = F.slice(F.sort_array(F.array_union(left_set, right_set)), 1, names)
    return F.array_size(
        F.array_intersect(bottom_k, F.array_intersect(left_set, right_set))
    ) / F.array_size(bottom_k)


def extract_phrases(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return one row per phrase of at least ``min_bytes``.

    Each row has ``doc_id``, ``level``, ``name`` (the phrase hash), and ``start`` and ``length`` in UTF-8 bytes.
    Group by ``name`` to find passages shared between documents. Null and empty texts have no phrases. Rows with a
    duplicate or null id are processed independently, empty input gives empty output, and other columns are not read.
    """

    def iter_phrase_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for level in parse(chunk["text"]):
                idx = np.flatnonzero(level.lengths >= min_bytes)
                fields = {
                    "level": np.full(len(idx), level.height, np.int32),
                    "name": level.names[idx].view(np.int64),
                }
                span = {"start": level.starts[idx], "length": level.lengths[idx]}
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"].take(level.texts[idx]), **fields, **span}
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        iter_phrase_batches,
        "doc_id long, level int, name long, start long, length long",
    )
