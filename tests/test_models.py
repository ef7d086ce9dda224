"""ML models: holdout accuracy, no data leakage, and reproducible predictions from saved models."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.analytics.activity import compute_monthly_exposure
from keelmoss.functions.times import midnight, utc_date
from keelmoss.learning import (
    chlorophyll,
    curves,
    forecast,
    fouling,
    segments,
    vessel_type,
    voyage_days,
)
from keelmoss.operators.regression import fit_least_squares
from tests.builders import make_event, make_events_df, make_df, july_timestamp, values

JULY = date(2025, 7, 1)
NOVEMBER = date(2025, 11, 1)
DECEMBER = date(2025, 12, 1)
LATE_JANUARY = date(2026, 1, 21)


def get_baseline_error_ratio(store):
    evaluation = store.evaluation()
    assert evaluation["n_rows"] >= 100
    return evaluation["model"] / evaluation["baseline"]


def assert_same_predictions(actual_df, expected_df, key_col, prediction_col):
    """Assert that every row of ``expected_df`` has the same prediction in ``actual_df``."""
    expected = dict(values(expected_df, key_col, prediction_col))
    actual = dict(values(actual_df, key_col, prediction_col))
    assert {key: actual[key] for key in expected} == pytest.approx(expected)


def test_least_squares_matches_numpy_and_returns_null_when_rank_deficient(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 3)) + [1000, 0, -5]
    y = rng.normal(size=40)
    inputs = {
        "sound": x,
        "collinear": np.c_[x[:, :2], x[:, 0] - x[:, 1]],
        "constant": x * [1, 1, 0] + 0.1,
        "few": x[:3],
    }
    rows = [
        (name, *map(float, (*row, target)))
        for name, matrix in inputs.items()
        for row, target in zip(matrix, y)
    ]
    fits_df = fit_least_squares(
        make_df(spark, "name string, a double, b double, c double, y double", rows),
        ["name"],
        "y",
        "abc",
    )
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.c_[np.ones(40), x], y
    )
    assert {name: fit_values for name, _, *fit_values in values(fits_df)} == {
        "sound": pytest.approx([*coefficients, np.sqrt(residual_sum_squares / 40)]),
        **dict.fromkeys(["collinear", "constant", "few"], [None] * 5),
    }


def test_seasonal_curve_rmse_matches_grid_residuals(sample_fleet):
    fitted_df = sample_fleet.sst_cells.join(
        curves.fit_seasonal_curves(sample_fleet.sst_cells, JULY), ["lat_idx", "lon_idx"]
    )
    residual = F.col("cell_value") - curves.predict_seasonal_kelvin(
        utc_date(F.col("obs_time")), JULY
    )
    errors_df = fitted_df.groupBy("lat_idx", "lon_idx", "rmse_kelvin").agg(
        F.sqrt(F.avg(residual**2)).alias("measured")
    )
    reported_rmse, measured_rmse = zip(*values(errors_df, "rmse_kelvin", "measured"))
    assert reported_rmse == pytest.approx(measured_rmse)


def test_hull_fouling_model_trains_only_on_inspections_before_cutoff(
    sample_fleet, store
):
    inspections_df = sample_fleet.inputs.read("hull_inspections")
    features_df = fouling.build_hull_features(
        sample_fleet.signals, sample_fleet.vessels
    )
    predictions_df = fouling.predict_hull_fouling(
        inspections_df, features_df, LATE_JANUARY, store
    )
    assert get_baseline_error_ratio(store) <= 0.6
    assert predictions_df.where(~F.col("predicted_pct").between(0, 100)).isEmpty()

    label_before_cutoff = F.when(
        F.col("inspected_at") < midnight(LATE_JANUARY), F.col("fouled_pct")
    )
    fouling.predict_hull_fouling(
        inspections_df.withColumn("fouled_pct", label_before_cutoff),
        features_df,
        LATE_JANUARY,
        store,
    )
    assert_same_predictions(
        fouling.LEARNER.predict(store.load(), features_df),
        predictions_df,
        "vessel_id",
        "predicted_pct",
    )


def test_empty_training_set_predicts_null_and_saves_no_model(sample_fleet, store):
    features_df = fouling.build_hull_features(
        sample_fleet.signals, sample_fleet.vessels
    )
    predictions_df = fouling.predict_hull_fouling(
        sample_fleet.inputs.read("hull_inspections"), features_df, JULY, store
    )
    assert set(values(predictions_df, "predicted_pct")) == {(None,)}
    with pytest.raises(FileNotFoundError):
        store.load()


def test_constant_label_is_predicted_for_all_vessels(sample_fleet, store):
    inspections_df = sample_fleet.inputs.read("hull_inspections").withColumn(
        "fouled_pct", F.lit(40.0)
    )
    features_df = fouling.build_hull_features(
        sample_fleet.signals, sample_fleet.vessels
    )
    predictions_df = fouling.predict_hull_fouling(
        inspections_df, features_df, LATE_JANUARY, store
    )
    assert set(
        values(predictions_df.select(F.round("predicted_pct", 6).alias("pct")))
    ) == {(40,)}


def test_predicts_duration_of_planned_voyages(sample_fleet, warehouse, store):
    paces_table = warehouse.table("paces")
    vessels_df = sample_fleet.vessels
    predictions_df = voyage_days.predict_voyage_days(
        sample_fleet.voyages, vessels_df, NOVEMBER, store, paces_table
    )
    assert get_baseline_error_ratio(store) <= 0.8

    planned_df = sample_fleet.voyages.drop(
        "port_departure_time", "port_arrival_time", "days_at_sea"
    )
    rescored_df = voyage_days.LEARNER.predict(
        store.load(),
        voyage_days.build_voyage_features(planned_df, paces_table.read(), vessels_df),
    )
    assert_same_predictions(rescored_df, predictions_df, "voyage_id", "predicted_days")


def test_forecast_has_no_leakage_from_target_month(sample_fleet, store):
    monthly_df = compute_monthly_exposure(sample_fleet.voyages, sample_fleet.events)
    predictions_df = forecast.forecast_exposure(monthly_df, JULY, DECEMBER, store)
    assert get_baseline_error_ratio(store) <= 0.8

    history_df = monthly_df.where(F.col("exposure_month") < DECEMBER)
    forecast.forecast_exposure(history_df, JULY, DECEMBER, store)
    rescored_df = forecast.LEARNER.predict(
        store.load(), forecast.build_history_features(history_df, JULY, DECEMBER)
    )
    assert_same_predictions(
        rescored_df, predictions_df, "vessel_id", "predicted_exposure_days"
    )


def test_classifies_vessel_type_from_events_only(sample_fleet, store):
    predictions_df = vessel_type.classify_vessel_type(
        sample_fleet.vessels, sample_fleet.events, store
    )
    assert store.evaluation()["model"] >= store.evaluation()["baseline"] + 0.15
    rescored_df = vessel_type.LEARNER.predict(
        store.load(), vessel_type.build_behaviour_features(sample_fleet.events)
    )
    assert_same_predictions(rescored_df, predictions_df, "vessel_id", "predicted_type")


def test_classifier_trained_on_one_vessel_predicts_its_type(spark, store):
    vessels_df = make_df(
        spark,
        schemas.VESSELS_SCHEMA,
        [{"vessel_id": "V1", "vessel_type_gfw": "TUG"}, {"vessel_id": "V2"}],
    )
    events_df = make_events_df(
        spark,
        [
            make_event(None, None, None, vessel_id=vessel_id)
            for vessel_id in ("V1", "V2")
        ],
    )
    assert values(vessel_type.classify_vessel_type(vessels_df, events_df, store)) == [
        ("V2", None, "TUG")
    ]


def test_regression_models_fit_single_training_row(spark, warehouse, store):
    samples = [
        {"voyage_id": 1, "sst_celsius": 5.0, "chl_mg_m3": 0.0},
        {"voyage_id": 2, "sst_celsius": 9.0},
    ]
    estimates_df = chlorophyll.estimate_missing_chl(
        make_df(spark, schemas.ENVIRONMENTAL_SCHEMA, samples), store
    )
    assert values(estimates_df) == [(2, None, pytest.approx(0.01))]

    voyage_rows = [
        (1, "V1", july_timestamp(1), july_timestamp(3), 2.0, 1, 1, 2, 2),
        (2, "new", july_timestamp(150), july_timestamp(159), 9.0, 0, 0, 9, 9),
    ]
    voyages_df = make_df(spark, schemas.VOYAGES_SCHEMA, voyage_rows)
    vessels_df = make_df(spark, schemas.VESSELS_SCHEMA, [])
    predictions_df = voyage_days.predict_voyage_days(
        voyages_df, vessels_df, NOVEMBER, store, warehouse.table("paces")
    )
    assert values(predictions_df) == [(2, "new", 9, pytest.approx(2))]


def test_forecast_repeats_last_value_with_one_month_of_history(spark, store):
    monthly_df = make_df(
        spark,
        "vessel_id string, exposure_month date, exposure_days double",
        [("V1", NOVEMBER, 7.0)],
    )
    assert values(forecast.forecast_exposure(monthly_df, JULY, DECEMBER, store)) == [
        ("V1", 0, 7)
    ]


def test_estimates_chlorophyll_for_missing_and_holdout_rows(sample_fleet, store):
    estimates_df = chlorophyll.estimate_missing_chl(sample_fleet.samples, store)
    assert get_baseline_error_ratio(store) <= 0.6
    assert all(
        estimate > 0 and (chl is None or voyage_id % 5 == 0)
        for voyage_id, chl, estimate in values(estimates_df)
    )
    rescored_df = chlorophyll.LEARNER.predict(
        store.load(),
        chlorophyll.build_water_features(sample_fleet.samples.drop("chl_mg_m3")),
    )
    assert_same_predictions(rescored_df, estimates_df, "voyage_id", "estimated_chl")


def test_segments_are_compact_and_reproduced_by_saved_model(sample_fleet, store):
    segments_df = segments.assign_exposure_segments(sample_fleet.scores, store)
    fleet_pdf = segments_df.join(sample_fleet.scores, "vessel_id").toPandas()
    profiles = fleet_pdf[list(segments.PROFILE_COLUMNS)].to_numpy()
    labels = fleet_pdf["segment"].to_numpy()
    points = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)
    distances = np.linalg.norm(
        points[:, None] - [points[labels == label].mean(axis=0) for label in range(4)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert assigned_distances == pytest.approx(fleet_pdf["centre_distance"].to_numpy())
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.55 * (points**2).sum()
    assert_same_predictions(
        store.load().transform(sample_fleet.scores), segments_df, "vessel_id", "segment"
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_few_distinct_profiles_each_get_a_segment(spark, store, distinct):
    day_counts = [*range(distinct), *[0] * (50 * distinct)]
    schema = ", ".join(
        ["vessel_id string", *(f"{name} double" for name in segments.PROFILE_COLUMNS)]
    )
    segments_df = segments.assign_exposure_segments(
        make_df(
            spark,
            schema,
            [(str(i), days, 0, 0, 1, 1) for i, days in enumerate(day_counts)],
        ),
        store,
    )
    assert len(set(values(segments_df, "segment"))) == distinct
    assert all(
        distance < 1e-9 for (distance,) in values(segments_df, "centre_distance")
    )
