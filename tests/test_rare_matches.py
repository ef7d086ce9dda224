"""Sparse joins, where the lookup table is too large to broadcast and few rows match it."""

from datetime import date

import pytest

from keelmoss.operators import joins
from keelmoss.operators.events import with_duration
from keelmoss.plans import upkeep
from keelmoss.sources import tables
from keelmoss.sources.scratch import materialise_columnar
from tests.builders import collect_row_counts, configured, make_df, get_physical_plan


@pytest.fixture
def rows(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.range(2000).selectExpr("string(nullif(id % 500, 0)) AS key", "id")


@pytest.fixture
def listed(spark):
    reasons = [
        ("1", "old"),
        ("1", "false"),
        ("2", "old"),
        ("absent", "old"),
        (None, "old"),
    ]
    return materialise_columnar(make_df(spark, "key string, reason string", reasons))


def test_small_lookup_table_is_joined_without_shuffle(rows, listed):
    joined_df = joins.sparse_left_join(rows, "key", listed)
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        rows.join(listed, "key", "left")
    )


def test_split_by_possible_match_does_not_shuffle(rows, listed):
    split_dfs = joins.split_by_possible_match(rows, "key", listed)
    assert [df.count() for df in split_dfs] == [12, 1988]
    assert not any("hashpartitioning" in get_physical_plan(df) for df in split_dfs)


@pytest.mark.parametrize("bits", [2, 20], ids=["colliding hashes", "distinct hashes"])
def test_sparse_join_with_large_lookup_table_matches_left_join(
    rows, listed, monkeypatch, bits
):
    monkeypatch.setattr(joins, "SMALL_LIST_BYTES", -1)
    monkeypatch.setattr(joins, "_MARK_BITS", bits)
    assert collect_row_counts(
        joins.sparse_left_join(rows, "key", listed)
    ) == collect_row_counts(rows.join(listed, "key", "left"))


def test_advancing_window_archives_vessels_without_shuffling_events(
    spark, awkward_fleet, warehouse, monkeypatch
):
    warehouse.reload("vessels", awkward_fleet.vessels)
    warehouse.reload("events", with_duration(awkward_fleet.events))
    plans, original_writer = [], tables.parquet_writer
    monkeypatch.setattr(
        tables,
        "parquet_writer",
        lambda df: plans.append(get_physical_plan(df)) or original_writer(df),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report = upkeep.advance_analysis_window(
            warehouse, awkward_fleet.all_cells, date(2025, 8, 1)
        )
    assert (
        report["before"]["events"] - report["after"]["events"]
        == warehouse.archive("events").count()
        > 0
    )
    assert ["hashpartitioning" in plan for plan in plans if "major_fao" in plan] == [
        False,
        False,
    ]
