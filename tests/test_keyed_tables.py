"""Tests for upserting by key into bucketed tables."""

import random
import re
from collections import Counter

import pytest

from keelmoss.schemas import INT, TEXT, struct_of
from keelmoss.sources import keyed
from keelmoss.sources.changes import compute_changes
from keelmoss.sources.keyed import OUTCOMES, KeyedTable
from keelmoss.sources.tables import Table
from tests.builders import (
    collect_row_counts,
    configured,
    make_df,
    get_physical_plan,
    values,
)

SCHEMA = struct_of(key=TEXT, value=INT)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(Table(spark, str(tmp_path / "it's keyed"), SCHEMA), "key")


@pytest.fixture
def written_plans(monkeypatch):
    plans, original_observing = [], keyed.observing
    monkeypatch.setattr(
        keyed,
        "observing",
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_observing(df, *args),
    )
    return plans


def make_keyed_df(spark, keys, value=0):
    return make_df(spark, SCHEMA, [(str(key), value) for key in keys])


def get_plan_ancestors(plan, leaf):
    """Return the plan lines on the path from the root to the node containing ``leaf``."""
    lines = plan[: plan.index(leaf)].splitlines()
    depths = [re.search(r"\w", line).start() for line in lines]
    return [
        line
        for index, line in enumerate(lines)
        if all(depths[index] < depth for depth in depths[index + 1 :])
    ]


def test_upsert_writes_one_file_per_bucket_without_shuffling_or_sorting_stored_rows(
    spark, table, written_plans
):
    table.load(make_keyed_df(spark, range(400)))
    for batch_id in (1, 2):
        table.upsert(make_keyed_df(spark, range(390, 410), batch_id))
        assert written_plans[-1].count("Exchange") == 1
        assert not re.search(
            "Exchange|Sort",
            "".join(get_plan_ancestors(written_plans[-1], "Bucketed: true")),
        )
        assert len(table.table.read().inputFiles()) == 8
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if catalog_table.name.startswith("keelmoss")
    ]


def test_delete_and_subsequent_upsert_do_not_shuffle_stored_rows(
    spark, table, written_plans
):
    table.load(make_keyed_df(spark, range(400)))
    table.retain(
        lambda df: df.join(make_keyed_df(spark, range(100)), "key", "left_anti")
    )
    assert "Exchange hashpartitioning" not in written_plans[-1]
    assert (table.table.count(), len(table.table.read().inputFiles())) == (300, 8)
    table.upsert(make_keyed_df(spark, range(90, 120), 1))
    assert written_plans[-1].count("Exchange") == 1
    assert table.last_outcomes() == {"inserted": 10, "replaced": 20, "kept": 280}


def test_delete_without_broadcast_applies_to_unbucketed_rows_and_preserves_bucketing(
    spark, table
):
    table.table.replace(
        make_df(spark, SCHEMA, [(None, 0), ("hot", 0)] * 3).union(
            make_keyed_df(spark, range(200))
        )
    )
    table.upsert(make_keyed_df(spark, []))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.retain(
            lambda df: df.join(
                make_keyed_df(spark, ["hot", *range(50)]), "key", "left_anti"
            )
        )
    assert collect_row_counts(table.table.read()) == {(None, 0): 3} | {
        (str(key), 0): 1 for key in range(50, 200)
    }
    assert len(table.table.read_paths(table.table.paths()[:1]).inputFiles()) == 8
    assert values(table.look_up("7", "77", "hot")) == [("77", 0)]

    table.retain(lambda df: df.filter("value < 0"))
    assert values(table.upsert(make_keyed_df(spark, [77], 1))) == [
        ("77", 1, "inserted")
    ]


def test_successive_upserts_match_reference_model_despite_external_writes(spark, table):
    rng = random.Random(3)
    reference_rows = [
        (rng.choice([None, "hot", str(rng.randrange(150))]), 0) for _ in range(300)
    ]
    table.table.replace(make_df(spark, SCHEMA, reference_rows))
    for batch_id in range(1, 5):
        if batch_id == 3:
            reference_rows += (appended_rows := [("1", -1), ("late", -1)])
            table.table.append(
                make_df(spark, table.table.stored_schema(), appended_rows)
            )
        batch_keys = {str(key) for key in rng.sample(range(200), 40)} | (
            {"hot", "late"} if batch_id == 4 else set()
        )
        stored_keys = {key for key, _ in reference_rows}
        expected = [
            (*row, "kept") for row in reference_rows if row[0] not in batch_keys
        ]
        expected += [
            (key, batch_id, "replaced" if key in stored_keys else "inserted")
            for key in batch_keys
        ]
        assert collect_row_counts(
            table.upsert(make_keyed_df(spark, batch_keys, batch_id))
        ) == Counter(expected)
        assert table.last_outcomes() == {
            outcome: [row[2] for row in expected].count(outcome) for outcome in OUTCOMES
        }
        assert table.table.count() == len(
            reference_rows := [row[:2] for row in expected]
        )


def test_null_and_duplicate_keys_do_not_skew_buckets(spark, table):
    table.table.replace(
        make_df(spark, SCHEMA, [(None, 0), ("hot", 0)] * 1000).union(
            make_keyed_df(spark, range(80))
        )
    )
    table.upsert(make_keyed_df(spark, []))
    bucketed_df, unbucketed_df = (
        table.table.read_paths([path]) for path in table.table.paths()
    )
    assert (bucketed_df.count(), unbucketed_df.count()) == (80, 2000)


def test_bucket_count_increases_as_table_grows(spark, table, monkeypatch):
    table.load(make_keyed_df(spark, range(400)))
    for target_partitions, expected_buckets in ((15, 8), (16, 16)):
        monkeypatch.setattr(
            keyed,
            "partitions_for",
            lambda df, target_partitions=target_partitions: target_partitions,
        )
        assert (
            len(table.upsert(make_keyed_df(spark, [1], target_partitions)).inputFiles())
            == expected_buckets
        )
        assert values(table.look_up("1")) == [("1", target_partitions)]


def test_key_lookup_reads_only_matching_bucket(spark, table):
    assert table.look_up("7").isEmpty()
    table.upsert(make_keyed_df(spark, range(100)))
    assert (
        table.look_up("7").rdd.getNumPartitions(),
        table.table.read().rdd.getNumPartitions(),
    ) == (1, 8)
    assert values(table.look_up("7", "8", "absent")) == [("7", 0), ("8", 0)]


def test_batch_changes_match_upsert_diff_with_and_without_bucketing(spark, table):
    table.table.replace(
        make_df(spark, SCHEMA, [(None, 0), ("hot", 0)] * 3).union(
            make_keyed_df(spark, range(50))
        )
    )
    batch_df = make_df(spark, SCHEMA, [("hot", 0), ("1", 0), ("2", None), ("new", 7)])
    expected = [("2", None, 1), ("2", 0, -1), ("hot", 0, -2), ("new", 7, 1)]
    assert values(table.changes_by(batch_df)) == expected

    before_df = table.upsert(make_keyed_df(spark, [])).drop("outcome")
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20",
        },
    ):
        scan_ancestors = get_plan_ancestors(
            get_physical_plan(table.changes_by(batch_df)), "Bucketed: true"
        )
        assert "Exchange" not in "".join(scan_ancestors).rpartition("LeftSemi")[2]
        assert values(table.changes_by(batch_df)) == expected
    assert (
        values(compute_changes(before_df, table.upsert(batch_df).drop("outcome")))
        == expected
    )
