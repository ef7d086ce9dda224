import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelmoss.llm import queries
from keelmoss.llm.sharding import assign_shards, plan_shard_allocation, write_shards
from tests.builders import collect_row_counts, values
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)


def reference_shard_loads(sizes, num_shards):
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@given(
    st.dictionaries(st.integers(1, 500), st.integers(1, 400), max_size=8),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_histogram_allocation_matches_per_group_allocation(histogram, num_shards):
    loads = [0] * num_shards
    for size, allocation in plan_shard_allocation(histogram.items(), num_shards):
        assert allocation.total() == histogram[size]
        for shard, count in allocation.items():
            loads[shard] += size * count
    assert loads == reference_shard_loads(Counter(histogram).elements(), num_shards)


def test_allocation_scales_to_trillions_of_groups():
    assert dict(plan_shard_allocation([(7, 3 * 10**12), (70, 1)], 2))[7] == {
        0: 15 * 10**11 - 5,
        1: 15 * 10**11 + 5,
    }


def test_duplicate_texts_are_colocated_and_loads_match_reference(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(40)) for _ in range(300)] + [
        "a third of all rows"
    ] * 150
    docs_df = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    sharded_df = assign_shards(with_clashing_columns(docs_df), 5).cache()
    assert collect_row_counts(
        sharded_df.select(*docs_df.columns)
    ) == collect_row_counts(docs_df)
    assert_keeps_clashing_columns(sharded_df)

    group_sizes = Counter()
    loads = [0] * 5
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for shard, slot, text in values(sharded_df, "shard", "slot", "text"):
        size = len((text or "").encode()) + 1
        group_sizes[text] += size
        loads[shard] += size
        shards_by_text[text].add(shard)
        slots_by_shard[shard].append(slot)
    assert loads == reference_shard_loads(group_sizes.values(), 5)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    resharded_df = assign_shards(docs_df.repartition(3), 5)
    assert values(resharded_df, "doc_id", "shard", "slot") == values(
        sharded_df, "doc_id", "shard", "slot"
    )


def test_groups_by_custom_column_and_limits_rows_per_file(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (n, "text", None, source)
            for n, source in enumerate([*"aaaaabbb", None, None])
        ],
    )
    write_shards(
        assign_shards(docs_df, 2, together="source", size=F.lit(None)),
        str(tmp_path / "shards"),
        rows_per_file=3,
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(values(written_df, "shard", "source")) == {
        (0, "a"): 5,
        (1, "b"): 3,
        (1, None): 2,
    }
    assert len(written_df.inputFiles()) == 4


def test_empty_input_returns_no_rows_and_zero_shard_count_is_rejected(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(documents(spark, []), 0)


def test_sample_shards_are_balanced(spark, sample_dir):
    loads = (
        queries.balanced_shards(spark, sample_dir)
        .toPandas()
        .groupby("shard")["size"]
        .sum()
    )
    assert list(loads.index) == list(range(8)) and loads.max() < 1.001 * loads.min()
