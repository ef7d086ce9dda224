"""Tests for shared utilities: tokenisation, the word cache, the Bloom filter and skew-resistant operators."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelmoss.llm import words as words_module
from keelmoss.llm.arrays import iter_text_chunks
from keelmoss.llm.bloom import BloomFilter
from keelmoss.llm.frames import (
    BROADCAST_BYTES,
    look_up,
    with_row_number_by_key,
    sample_per_class,
    uniform,
)
from keelmoss.llm.words import WordCache, Words
from tests.builders import configured, values

TEXTS = st.lists(
    st.none() | st.text(alphabet="ab\x00\x08\t\n\r\x0e \x1f é", max_size=60), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenisation_matches_regex(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()) for text in texts
    ]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.to_arrow().to_pylist() == [
        word for tokens in expected for word in tokens
    ]


def test_hashes_distinguish_words_differing_in_any_byte():
    variants = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(45)
        for char in "b\x00"
        for suffix_len in (0, 9)
    ]
    hashes = Words.of(pa.array([" ".join(variants), *variants])).hashes()
    assert len(set(hashes)) == len(variants)
    assert (hashes[: len(variants)] == hashes[len(variants) :]).all()


@pytest.mark.parametrize("cache_bytes", [64, 1 << 26], ids=["crowded", "roomy"])
def test_cached_values_match_direct_computation(monkeypatch, cache_bytes):
    monkeypatch.setattr(words_module, "_CACHE_BYTES", cache_bytes)
    computed = []

    def compute_lengths(words):
        computed.extend(words.lengths)
        return words.lengths[:, None]

    cache = WordCache(compute_lengths, 1, np.int64)
    words = Words.of(pa.array(["x" * (n % 40 + 1) for n in range(200)]))
    for _ in range(2):
        assert (cache.rows(words)[:, 0] == words.lengths).all()
    assert len(computed) == (76 if cache_bytes == 64 else 40)


def test_chunks_cover_each_row_once_and_target_one_megabyte():
    texts = [None, "x" * 3_000_000, *["y" * 100_000] * 30]
    chunks = list(
        iter_text_chunks(
            [
                pa.record_batch({"text": texts}),
                pa.record_batch({"text": pa.array([], pa.string())}),
            ]
        )
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 11


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    matches = BloomFilter.of(keys.where("id < 5000"), F.col("key"), 5000).may_hold(
        keys.toArrow()["key"].to_numpy()
    )
    assert matches[:5000].all() and matches[5000:].mean() < 0.01


LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def lopsided(spark):
    return spark.range(8000).withColumn(
        "key", F.when(F.col("id") < 7000, 0).otherwise(F.col("id") % 5)
    )


def test_ranking_spreads_hot_key_across_tasks(spark, lopsided):
    with configured(spark, LARGE_DATA_CONF):
        ranked = (
            with_row_number_by_key(lopsided, "key", F.col("id"), "rank")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert all(
        sorted(ranks) == list(range(len(ranks)))
        for _, ranks in ranked.groupby("key")["rank"]
    )
    assert ranked["task"].value_counts().max() < 8000 / 2


@pytest.mark.parametrize(
    "table_bytes", [0, BROADCAST_BYTES + 1], ids=["broadcast", "salted"]
)
def test_lookup_join_spreads_hot_key_across_tasks(spark, lopsided, table_bytes):
    lookup_df = spark.range(3).selectExpr("id AS key", "id + 10 AS found")
    with configured(spark, LARGE_DATA_CONF):
        joined = look_up(
            lopsided, lookup_df, "key", table_bytes, F.col("id")
        ).withColumn("task", F.spark_partition_id())
        rows = values(joined, "key", "found", "task")
    assert {row[:2] for row in rows} == {
        (0, 10),
        (1, 11),
        (2, 12),
        (3, None),
        (4, None),
    }
    assert (
        len(rows) == 8000 and max(Counter(row[2] for row in rows).values()) < 8000 / 2
    )


def test_stratified_sample_caps_large_classes_and_keeps_small_classes(lopsided):
    sample = sample_per_class(lopsided, "key", {0: 7200, 1: 200}, 500, uniform("id"))
    assert Counter(values(sample, "key")) == {(0,): 500, (1,): 200}
