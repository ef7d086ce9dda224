"""Tests for the shuffle and materialisation cost of upserting a download into the event history."""

from pyspark.sql import functions as F

from keelmoss.operators.events import with_duration
from keelmoss.plans.updates import upsert_events, start_event_history
from keelmoss.sources import keyed
from tests.builders import (
    make_event,
    make_events_df,
    july_timestamp,
    get_physical_plan,
    values,
)


def test_event_upsert_shuffles_batch_once_without_materialising_it(
    spark, warehouse, monkeypatch
):
    start_event_history(
        warehouse,
        make_events_df(
            spark,
            [
                make_event("gap", july_timestamp(1), july_timestamp(2), event_id=key)
                for key in "ab"
            ],
        ),
    )
    plans = []
    materialised_dfs = []
    original_observing = keyed.observing
    monkeypatch.setattr(
        keyed,
        "observing",
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_observing(df, *args),
    )
    monkeypatch.setattr(
        keyed, "materialise_columnar", lambda df: materialised_dfs.append(df) or df
    )
    downloaded_events = [
        make_event("gap", july_timestamp(1), july_timestamp(day), event_id=key)
        for key in ("b", "c", None)
        for day in (3, 4)
    ]
    ordering_columns = {
        "page_id": 9 - F.dayofmonth("end_time"),
        "entry_index": F.lit(0),
    }
    merged_df = upsert_events(
        warehouse,
        with_duration(make_events_df(spark, downloaded_events)).withColumns(
            ordering_columns
        ),
    )
    expected = [("a", 24, "kept"), ("b", 48, "replaced"), ("c", 48, "inserted")]
    assert values(merged_df, "event_id", "duration_hrs", "outcome") == expected
    assert [plan.count("Exchange") for plan in plans] == [1] and not materialised_dfs
