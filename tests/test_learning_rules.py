"""Tests that each model learns a known relationship from a small synthetic dataset despite outliers and invalid rows."""

from datetime import date

import pytest

from keelmoss import schemas
from keelmoss.learning import chlorophyll, forecast, fouling, vessel_type, voyage_days
from tests.builders import (
    NAN,
    make_event,
    make_events_df,
    make_df,
    july_timestamp,
    values,
)


def test_predicts_hull_fouling_from_days_at_sea(spark, store):
    signals = [(f"V{days}", days, 1, days, 0, 0) for days in range(100)] + [
        ("shared", 1e6, 1, 1, -1e6, 1e6)
    ]
    vessels = [
        {"vessel_id": vessel_id, "length_m": [None, NAN, 0.0][len(vessel_id) % 3]}
        for vessel_id, *_ in signals
    ]
    features_df = fouling.build_hull_features(
        make_df(spark, schemas.SIGNALS_SCHEMA, signals),
        make_df(spark, schemas.VESSELS_SCHEMA, vessels),
    )
    inspections = [
        (days, f"V{days}", july_timestamp(40 if days % 10 == 5 else 1), days / 2)
        for days in range(100)
    ]
    inspections += [
        (100, "V1", july_timestamp(1), NAN),
        (101, "stranger", july_timestamp(40), 9),
        (102, "shared", july_timestamp(40), None),
    ]
    inspections_df = make_df(
        spark, schemas.INPUT_SCHEMAS["hull_inspections"], inspections
    )

    predictions_df = fouling.predict_hull_fouling(
        inspections_df, features_df, date(2025, 8, 1), store
    )
    *typical_rows, (_, shared_id_pct) = values(
        predictions_df, "inspection_id", "predicted_pct"
    )
    assert typical_rows == [
        (days, pytest.approx(days / 2, abs=0.5)) for days in range(5, 100, 10)
    ]
    assert 0 <= shared_id_pct <= 100


def test_predicts_voyage_duration_from_distance_and_vessel_pace(
    spark, warehouse, store
):
    voyage_specs = [
        (vessel_id, pace, degrees)
        for vessel_id, pace in (("fast", 0.2), ("slow", 0.6))
        for degrees in range(5, 45)
    ]
    voyage_rows = [
        (
            voyage_id,
            vessel_id,
            july_timestamp(start_day),
            july_timestamp(start_day + pace * degrees),
            pace * degrees,
            0,
            10,
            0,
            10 + degrees,
        )
        for voyage_id, (vessel_id, pace, degrees) in enumerate(voyage_specs)
        for start_day in [150 if degrees % 10 == 0 else 1]
    ]
    voyage_rows += [
        (98, "fast", july_timestamp(1), july_timestamp(2), 1.0, 91, 181, 0, 10),
        (99, "fast", july_timestamp(150), None, None, 0, 10, 0, 20),
    ]
    voyages_df = make_df(spark, schemas.VOYAGES_SCHEMA, voyage_rows)
    vessels_df = make_df(spark, schemas.VESSELS_SCHEMA, [("fast",)])

    predictions_df = voyage_days.predict_voyage_days(
        voyages_df, vessels_df, date(2025, 11, 1), store, warehouse.table("paces")
    )
    actual_days, predicted_days = zip(
        *values(predictions_df, "days_at_sea", "predicted_days")
    )
    assert len(actual_days) == 8 and predicted_days == pytest.approx(
        actual_days, rel=0.1
    )


def test_forecasts_constant_exposure_despite_shared_id_outlier(spark, store):
    months = [date(2025, month, 1) for month in range(7, 13)]
    rows = [(f"V{days:02}", month, days) for days in range(1, 30) for month in months]
    rows += [("new in December", months[5], 3), ("shared", months[3], 1e6)]
    monthly_df = make_df(
        spark, "vessel_id string, exposure_month date, exposure_days double", rows
    )

    *constant_rows, shared_id_row = values(
        forecast.forecast_exposure(monthly_df, months[0], months[5], store)
    )
    assert constant_rows == [
        (f"V{days:02}", days, pytest.approx(days, abs=1)) for days in range(1, 30)
    ]
    assert shared_id_row[:2] == ("shared", 0) and shared_id_row[2] >= 0


def test_classifies_carrier_and_cargo_vessels_by_port_visit_duration(spark, store):
    fleet = [
        (f"V{index}", *[("CARGO", 20), ("CARRIER", 90)][index % 2])
        for index in range(60)
    ]
    vessels = [
        {
            "vessel_id": vessel_id,
            "vessel_type_query": label,
            "vessel_type_gfw": [label, label, label, "", None][index % 5],
        }
        for index, (vessel_id, label, _) in enumerate(
            [*fleet, ("no events", "CARGO", 0)]
        )
    ]
    events = [
        make_event(
            "port_visit",
            july_timestamp(1),
            july_timestamp(1, hours),
            vessel_id=vessel_id,
        )
        for vessel_id, _, hours in fleet
    ]
    events += [
        make_event(
            "port_visit",
            july_timestamp(9),
            july_timestamp(2),
            vessel_id="V3",
            dist_from_port_start_km=NAN,
        ),
        {"loaded_at": july_timestamp(1)},
    ]

    predictions_df = vessel_type.classify_vessel_type(
        make_df(spark, schemas.VESSELS_SCHEMA, vessels),
        make_events_df(spark, events),
        store,
    )
    assert (
        values(predictions_df, "vessel_type_query", "predicted_type")
        == [("CARGO",) * 2] * 12 + [("CARRIER",) * 2] * 12
    )


def test_estimates_higher_chlorophyll_for_cold_northern_water(spark, store):
    region_profiles = [(60.0, 5.0, 8.0, 1.0), (10.0, 100.0, 28.0, 0.1)]
    samples = [
        (
            voyage_id,
            voyage_id,
            "V1",
            lat,
            lon,
            date(2025, 7, 1),
            None,
            celsius,
            None if voyage_id % 7 == 0 else chl,
        )
        for voyage_id in range(1, 60)
        for lat, lon, celsius, chl in [region_profiles[voyage_id % 2]]
    ]
    samples.append({"voyage_id": 61, "chl_mg_m3": 50.0})

    estimates_df = chlorophyll.estimate_missing_chl(
        make_df(spark, schemas.ENVIRONMENTAL_SCHEMA, samples), store
    )
    unseen_ids = [
        voyage_id
        for voyage_id in range(1, 60)
        if voyage_id % 5 == 0 or voyage_id % 7 == 0
    ]
    expected = [
        (voyage_id, pytest.approx(region_profiles[voyage_id % 2][3]))
        for voyage_id in unseen_ids
    ]
    assert values(estimates_df, "voyage_id", "estimated_chl") == expected
