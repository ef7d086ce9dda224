"""Deduplication of event deliveries when only a subset of columns is read."""

from keelmoss.operators.events import get_latest_deliveries
from keelmoss.operators.scoring import SCORED_COLUMNS
from tests.builders import (
    NAN,
    collect_row_counts,
    make_event,
    make_events_df,
    july_timestamp,
)


def test_deduplication_on_scored_columns_selects_same_delivery(spark):
    versions = [(2, 9.0), (3, 1.0), (3, 2.0), (3, NAN)]
    events_df = make_events_df(
        spark,
        [
            make_event(
                "gap", july_timestamp(1), july_timestamp(day), event_id="a", lat=lat
            )
            for day, lat in versions
        ],
    )
    projected_df = get_latest_deliveries(events_df.select(*SCORED_COLUMNS, "loaded_at"))
    assert (
        collect_row_counts(projected_df)
        == collect_row_counts(
            get_latest_deliveries(events_df).select(*projected_df.columns)
        )
        and projected_df.first()["lat"] == 2
    )
