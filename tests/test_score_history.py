"""Tests for score history replayed from the dated voyage change log."""

import math

import pytest
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.analytics.score_history import (
    find_band_changes,
    compute_daily_scores,
    build_signal_history,
)
from keelmoss.operators.grids import to_long_format
from keelmoss.operators.ocean import OceanGrid
from keelmoss.operators.vessels import get_usable_vessel_ids
from keelmoss.operators.voyages import voyage_history
from keelmoss.schemas import DATE, struct_of
from tests.builders import make_event, make_events_df, make_df, july_timestamp, values

SCORE_COLUMNS = ("vessel_id", "fouling_exposure_score", "risk_category")


def test_historical_scores_match_full_recompute_as_of_cutoff(awkward_fleet):
    fleet, cutoff = awkward_fleet, july_timestamp(62)
    signals = build_signal_history(
        get_usable_vessel_ids(fleet.vessels),
        fleet.events,
        voyage_history(fleet.events),
        fleet.ocean,
    )
    history = values(
        compute_daily_scores(signals).filter(F.col("change_date") < cutoff.date()),
        "change_date",
        *SCORE_COLUMNS
    )
    replayed = {row[1:] for row in history if row[0] == history[-1][0]}
    recomputed = set(
        values(
            fleet.with_events(fleet.events.filter(F.col("loaded_at") < cutoff)).scores,
            *SCORE_COLUMNS
        )
    )
    assert replayed and replayed <= recomputed
    assert all(score == 0 for _, score, _ in recomputed - replayed)


def test_retracting_voyage_removes_its_infinite_sample_from_average(spark):
    cells = [
        (july_timestamp(day), 0, 0, 1.0, 1.0, math.inf if day == 10 else 293.15)
        for day in range(1, 32)
    ]
    ocean = OceanGrid(
        to_long_format(
            make_df(spark, schemas.INPUT_SCHEMAS["sst_cells"], cells), schemas.SST
        ),
        2.0,
    )
    visits = [
        make_event(
            "port_visit",
            july_timestamp(day),
            july_timestamp(day + 2),
            lat=1.0,
            lon=1.0,
            loaded_at=july_timestamp(load_day),
        )
        for day, load_day in [(1, 30), (20, 30), (9, 31)]
    ]
    events = make_events_df(spark, visits)
    signals = build_signal_history(
        make_df(spark, "vessel_id string", [("V1",)]),
        events,
        voyage_history(events),
        ocean,
    )
    assert values(signals, "n_voyages", "avg_sst_celsius") == [(1, math.inf), (2, 20.0)]


def test_band_changes_with_new_fleet_maximum_and_days_without_loads_are_skipped(spark):
    updates = [("A", 1, 10.0), ("B", 2, 1.0), ("B", 9000, 25.0)]
    zero_event_hours = {"total_loitering_hrs": 0.0, "total_gap_hrs": 0.0}
    rows = [
        {
            "vessel_id": vessel_id,
            "change_date": july_timestamp(day).date(),
            "total_days_at_sea": days_at_sea,
            **zero_event_hours,
        }
        for vessel_id, day, days_at_sea in updates
    ]
    scores = compute_daily_scores(
        make_df(spark, struct_of(schemas.SIGNALS_SCHEMA, change_date=DATE), rows)
    )
    assert scores.count() == 5
    assert values(find_band_changes(scores)) == [
        ("A", july_timestamp(1).date(), True, 0.0, "Low", 100.0, "Critical"),
        ("A", july_timestamp(9000).date(), False, 100.0, "Critical", 40.0, "Medium"),
        ("B", july_timestamp(9000).date(), True, 10.0, "Low", 100.0, "Critical"),
    ]
