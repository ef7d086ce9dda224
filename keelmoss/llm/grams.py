"""Exact counts of the words and frequent n-grams in a corpus.

A token is a word (ASCII-lowercased) or an end-of-text marker. Each n-gram is identified by a 64-bit ``key``
derived from the keys of its ``prefix`` (all but the last token) and its ``suffix`` (all but the first). Counts are
shuffled as packed arrays, one per key range, rather than as one row per n-gram.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.llm.arrays import (
    GOLDEN_RATIO_64,
    pack_binary_runs,
    changes,
    flatten_text_bytes,
    lengths_to_run_ids,
    mix64,
    iter_text_chunks,
)
from keelmoss.llm.bloom import BloomFilter
from keelmoss.llm.frames import get_shuffle_partitions, stored
from keelmoss.llm.words import Words

_END_TOKEN = 1
_TEXT_BYTES_PER_RANGE = 4 << 20
_GRAMS_PER_BLOCK = 1 << 20


def _key(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(prefixes * GOLDEN_RATIO_64 + suffixes)


class Tokens:
    """The flattened tokens of a chunk of texts. A null text has only the end-of-text token."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(pc.ascii_lower(texts))
        self.counts = words.counts + 1
        self.text_of = lengths_to_run_ids(self.counts)
        self.hashes = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1, 2, ..., yield the n-gram key at each position and a mask of the n-grams within a single text."""
        keys, length = mix64(self.hashes), 1
        while True:
            yield keys, self.text_of[: len(keys)] == self.text_of[length - 1 :]
            keys = _key(keys[:-1], keys[1:])
            length = length + 1

    def candidates(
        self, length: int, frequent_filter: BloomFilter | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix and suffix keys of candidate n-grams. An n-gram can be frequent only if both parts are."""
        if frequent_filter is None:
            return np.zeros_like(self.hashes), self.hashes
        keys, _ = next(islice(self.grams(), length - 2, None))
        maybe_frequent = frequent_filter.may_hold(keys)
        starts = np.flatnonzero(maybe_frequent[:-1] & maybe_frequent[1:])
        starts = starts[self.text_of[starts] == self.text_of[starts + length - 1]]
        return keys[starts], keys[starts + 1]


def _sum_ngram_counts(
    prefixes: np.ndarray, suffixes: np.ndarray, counts: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Sum counts by n-gram, defaulting to 1 per occurrence. The result is sorted by key."""
    keys = _key(prefixes, suffixes)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(changes(keys[order]))
    totals = (
        np.diff(group_starts, append=len(keys))
        if counts is None
        else np.add.reduceat(counts[order], group_starts)
    )
    first_indices = order[group_starts]
    return {
        "key": keys[first_indices],
        "prefix": prefixes[first_indices],
        "suffix": suffixes[first_indices],
        "count": totals,
    }


def _pack_block(
    block: list[tuple[np.ndarray, np.ndarray]], num_key_ranges: int
) -> pa.RecordBatch:
    ngram_counts = _sum_ngram_counts(*map(np.concatenate, zip(*block)))
    key_range = ((ngram_counts.pop("key") >> 32) * num_key_ranges >> 32).view(np.int64)
    range_starts = np.flatnonzero(changes(key_range))
    packed_columns = {
        name: pack_binary_runs(values, np.append(range_starts, len(key_range)))
        for name, values in ngram_counts.items()
    }
    return pa.record_batch({"key_range": key_range[range_starts], **packed_columns})


def _count(
    texts_df: DataFrame,
    length: int,
    frequent_filter: BloomFilter | None,
    min_count: int,
    num_key_ranges: int,
) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for chunk in iter_text_chunks(batches):
            block.append(Tokens(chunk["text"]).candidates(length, frequent_filter))
            if sum(len(prefixes) for prefixes, _ in block) >= _GRAMS_PER_BLOCK:
                yield _pack_block(block, num_key_ranges)
                block = []
        if block:
            yield _pack_block(block, num_key_ranges)

    def merge_partial_counts(partial_counts: pa.Table) -> pa.Table:
        columns = (
            flatten_text_bytes(partial_counts[name].combine_chunks())[0].view(np.uint64)
            for name in ("prefix", "suffix", "count")
        )
        ngram_counts = _sum_ngram_counts(*columns)
        is_frequent = ngram_counts["count"] >= min_count
        return pa.table(
            {
                name: values[is_frequent].view(np.int64)
                for name, values in ngram_counts.items()
            }
        )

    return (
        texts_df.mapInArrow(
            compute_partial_counts,
            "key_range long, prefix binary, suffix binary, count binary",
        )
        .groupBy("key_range")
        .applyInArrow(
            merge_partial_counts, "key long, prefix long, suffix long, count long"
        )
        .withColumn("length", F.lit(length))
    )


def count_ngrams(docs: DataFrame, max_length: int, min_count: int) -> list[DataFrame]:
    """Return one DataFrame per n-gram ``length``, from 1 to at most ``max_length``, with the ``key``, ``prefix``,
    ``suffix`` and ``count`` of every unigram and of every longer n-gram that occurs at least ``min_count`` times.

    Each length takes one scan. Counts are pre-aggregated before the shuffle, and the number of key ranges scales
    with the corpus size, so memory per task stays bounded.
    """
    texts_df = docs.select("text")
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_key_ranges = max(
        4 * get_shuffle_partitions(docs), text_bytes // _TEXT_BYTES_PER_RANGE
    )
    ngram_dfs = [stored(_count(texts_df, 1, None, 1, num_key_ranges))]
    for length in range(2, max_length + 1):
        frequent_df = ngram_dfs[-1].filter(F.col("count") >= min_count)
        if not (num_frequent := frequent_df.count()):
            break
        frequent_filter = BloomFilter.of(frequent_df, F.col("key"), num_frequent)
        ngram_dfs.append(
            stored(_count(texts_df, length, frequent_filter, min_count, num_key_ranges))
        )
    return ngram_dfs
