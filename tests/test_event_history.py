"""Tests for the shuffle count and compression of the initial event history write."""

import pyarrow.parquet as pq

from keelmoss.plans.updates import start_event_history
from keelmoss.sources import keyed
from tests.builders import (
    make_event,
    make_events_df,
    july_timestamp,
    get_physical_plan,
    values,
)


def test_events_are_shuffled_once_into_compressed_buckets(
    spark, warehouse, tmp_path, monkeypatch
):
    plans, original_observing = [], keyed.observing
    monkeypatch.setattr(
        keyed,
        "observing",
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_observing(df, *args),
    )
    events = [
        make_event("gap", july_timestamp(1), july_timestamp(day), event_id=key)
        for key in ("a", "b", None)
        for day in (2, 3)
    ]
    start_event_history(warehouse, make_events_df(spark, events))
    assert values(
        warehouse.keyed("events").look_up("a", "b"), "event_id", "duration_hrs"
    ) == [("a", 48), ("b", 48)]
    assert [plan.count("Exchange") for plan in plans] == [1]
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
