import math
from collections import Counter

import pytest

from keelmoss import schemas
from keelmoss.analytics import outliers, reports, score_studies
from keelmoss.operators.scoring import score_fleet, compute_vessel_signals
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from tests.builders import (
    collect_row_counts,
    make_event,
    make_events_df,
    make_df,
    july_timestamp,
    collect_records,
    values,
)

SCORE_COLUMNS = ("vessel_id", "fouling_exposure_score", "risk_category")


def compute_scores(spark, vessels, settings=DEFAULT_SETTINGS):
    """Compute scores from (vessel ID, days at sea, SST in Celsius, chlorophyll, loitering hours, gap hours) tuples."""
    rows = [
        (vessel_id, days, 1, days, loitering_hrs, gap_hrs, celsius, chl)
        for vessel_id, days, celsius, chl, loitering_hrs, gap_hrs in vessels
    ]
    return score_fleet(make_df(spark, schemas.SIGNALS_SCHEMA, rows), settings)


def make_vessel_signals(*days_at_sea):
    return [
        (f"V{index:03}", days, None, None, 0, 0)
        for index, days in enumerate(days_at_sea)
    ]


def test_scores_are_normalised_by_maximum_exposure(spark):
    vessels = [
        ("A", 15, 30, 10, 96, 240),
        ("B", 0, None, None, 1152, 0),
        ("C", 32, 0, None, 0, 0),
        ("D", 8, 15, 1, 0, 0),
        ("E", 2, None, None, 0, 0),
        ("F", 0, None, None, 0, 0),
        ("G", 0, None, None, -48, 0),
    ]
    assert values(compute_scores(spark, vessels), *SCORE_COLUMNS) == [
        ("A", 100, "Critical"),
        ("B", 75, "High"),
        ("C", 50, "Medium"),
        ("D", 25, "Low"),
        ("E", 6.2, "Low"),
        ("F", 0, "Low"),
        ("G", -3.1, None),
    ]


def test_fleet_without_positive_exposure_scores_zero(spark):
    scores = compute_scores(
        spark, [("A", 0, None, None, 0, 0), ("B", 0, None, None, -5, 0)]
    )
    assert values(scores, *SCORE_COLUMNS) == [("A", 0, "Low"), ("B", 0, "Low")]


def test_risk_band_uses_rounded_score(spark):
    assert values(
        compute_scores(spark, make_vessel_signals(25.04, 100)), *SCORE_COLUMNS
    )[0] == ("V000", 25, "Low")


def test_weights_are_read_from_settings(spark):
    vessels = [("A", 10, None, None, 0, 0), ("B", 0, None, None, 48, 120)]
    scores = compute_scores(
        spark, vessels, Settings(loitering_weight=1, gap_weight=0.2)
    )
    assert values(scores, *SCORE_COLUMNS)[1] == ("B", 30, "Medium")


def test_signals_count_duplicates_keep_idle_vessels_and_ignore_unknown_vessels(spark):
    vessel_ids = make_df(spark, "vessel_id string", [("V1",), ("idle",)])
    events = [make_event("loitering", july_timestamp(1), july_timestamp(1, 10))] * 2
    events += [
        make_event("gap", july_timestamp(2), july_timestamp(1)),
        make_event("gap", july_timestamp(2), None),
    ]
    voyages = make_df(
        spark,
        "vessel_id string, days_at_sea double",
        [("V1", 1.1), ("V1", 2.2), ("V1", None), ("stranger", 99)],
    )
    samples = make_df(
        spark,
        "vessel_id string, sst_celsius double, chl_mg_m3 double",
        [("V1", 10, None), ("V1", 20, 0.5)],
    )
    assert values(
        compute_vessel_signals(
            vessel_ids, make_events_df(spark, events), voyages, samples
        )
    ) == [
        ("V1", 3.3, 2, 1.65, 20, -24, 15, 0.5),
        ("idle", 0, 0, 0, 0, 0, None, None),
    ]


def test_top_risk_vessels_breaks_ties_by_smallest_vessel_id(spark):
    scores = compute_scores(spark, make_vessel_signals(5, 9, 5, 9))
    vessels = make_df(spark, schemas.VESSELS_SCHEMA, values(scores, "vessel_id"))
    top_vessels = reports.top_risk_vessels(scores, vessels, count=3)
    assert values(top_vessels, "score_rank", "vessel_id") == [
        (1, "V001"),
        (2, "V003"),
        (3, "V000"),
    ]


def test_inspection_sample_is_deterministic_ten_percent_of_each_band(any_fleet):
    band_sizes = Counter(
        band for (band,) in values(any_fleet.scores, "risk_category") if band
    )
    sample = score_studies.draw_inspection_sample(any_fleet.scores)
    sampled_rows = collect_records(sample)
    assert Counter(row["risk_category"] for row in sampled_rows) == {
        band: math.ceil(size / 10) for band, size in band_sizes.items()
    }
    assert sum(row["sample_weight"] for row in sampled_rows) == pytest.approx(
        band_sizes.total()
    )
    assert collect_row_counts(
        score_studies.draw_inspection_sample(any_fleet.scores.repartition(3))
    ) == collect_row_counts(sample)
    assert collect_row_counts(
        score_studies.draw_inspection_sample(any_fleet.scores, seed=1)
    ) != collect_row_counts(sample)


def test_outliers_are_detected_within_vessel_type(spark):
    hours_by_type = {
        "CARGO": [8, 9, 10, 11, 12] * 3 + [200],
        "CARRIER": [180, 190, 200, 210, 220] * 3,
        "RARE": [1, 1, 900],
    }
    fleet = [
        (vessel_type, hours)
        for vessel_type, durations in hours_by_type.items()
        for hours in durations
    ]
    scores = compute_scores(spark, make_vessel_signals(*[1] * len(fleet)))
    vessel_ids = [vessel_id for (vessel_id,) in values(scores, "vessel_id")]
    vessels = [
        {"vessel_id": vessel_id, "vessel_type_query": vessel_type}
        for vessel_id, (vessel_type, _) in zip(vessel_ids, fleet)
    ]
    events = [
        make_event(
            "loitering",
            july_timestamp(1),
            july_timestamp(1, hours),
            vessel_id=vessel_id,
        )
        for vessel_id, (_, hours) in zip(vessel_ids, fleet)
    ]
    flagged = outliers.find_outlier_vessels(
        scores,
        make_df(spark, schemas.VESSELS_SCHEMA, vessels),
        make_events_df(spark, events),
    )
    assert values(flagged, "vessel_id", "trait", "value", "usual_value") == [
        ("V015", "loitering_total_hrs", 200, pytest.approx(10, abs=0.1)),
        ("V033", "loitering_total_hrs", 900, pytest.approx(1, abs=0.1)),
    ]


def test_outliers_include_zero_port_visits_but_not_trait_shared_by_a_third_of_peers(
    spark,
):
    scores = compute_scores(spark, make_vessel_signals(*[1] * 21))
    vessel_ids = [vessel_id for (vessel_id,) in values(scores, "vessel_id")]
    vessels = make_df(
        spark,
        schemas.VESSELS_SCHEMA,
        [
            {"vessel_id": vessel_id, "vessel_type_query": "CARGO"}
            for vessel_id in vessel_ids
        ],
    )
    events = [
        make_event(
            "port_visit",
            july_timestamp(day),
            july_timestamp(day, 10),
            vessel_id=vessel_id,
        )
        for vessel_id in vessel_ids[1:]
        for day in (1, 5, 9)
    ]
    events += [
        make_event("gap", july_timestamp(2), july_timestamp(4), vessel_id=vessel_id)
        for vessel_id in vessel_ids[:7]
    ]
    flagged = outliers.find_outlier_vessels(
        scores, vessels, make_events_df(spark, events)
    )
    assert values(flagged, "vessel_id", "trait", "value") == [
        ("V000", "port_visit_total_hrs", 0)
    ]
