from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelmoss.functions import exposure, geo, numeric, times
from keelmoss.functions.values import first_element, coalesce_non_empty
from tests.builders import NAN, make_df, july_timestamp, collect_records


def apply(spark, function, inputs, data_type="double"):
    """Apply a column function to each input and return the results as a list."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [
        record["y"]
        for record in collect_records(df.select(function(F.col("x")).alias("y")))
    ]


@pytest.mark.parametrize("digits, divisor", [(2, 3600), (3, 2000), (4, 20000)])
def test_rounding_matches_python_and_numpy_on_near_ties(spark, digits, divisor):
    inputs = [number / divisor for number in range(-5000, 15000)]
    assert apply(spark, lambda x: numeric.round_exact(x, digits), inputs) == [
        round(x, digits) for x in inputs
    ]
    assert apply(spark, lambda x: numeric.round_scaled(x, digits), inputs) == list(
        np.round(inputs, digits)
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e9, 1e9), min_size=30, max_size=60))
def test_round_exact_matches_python_on_arbitrary_floats(spark, inputs):
    assert apply(spark, lambda x: numeric.round_exact(x, 2), inputs) == [
        round(x, 2) for x in inputs
    ]


def test_round_exact_and_round_scaled_differ_on_inexact_decimals(spark):
    assert apply(spark, lambda x: numeric.round_exact(x, 2), [2.675, 0.125, None]) == [
        2.67,
        0.12,
        None,
    ]
    assert apply(spark, lambda x: numeric.round_scaled(x, 2), [2.675, 0.125, None]) == [
        2.68,
        0.12,
        None,
    ]


def test_clamp_returns_null_for_null_and_nan(spark):
    assert apply(
        spark, lambda x: numeric.clamp(x, 0.0, 1.0), [-1, 0.5, 2, None, NAN]
    ) == [0, 0.5, 1, None, None]


def test_floor_to_rounds_down_positive_and_negative_values(spark):
    assert apply(spark, lambda x: numeric.floor_to(x, 5), [-0.2, 0, 9.99, 10]) == [
        -5,
        0,
        5,
        10,
    ]


def test_exact_sum_has_no_rounding_drift(spark):
    assert spark.range(1000).agg(numeric.exact_sum(F.lit(0.1), 2)).first()[0] == 100.0


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([], None),
        ([(1, 2)], None),
        ([(1, 0.1)] * 2 + [(3, 0.1)], None),
        ([(1, 4), (2, 2)], -1),
    ],
)
def test_correlation_is_null_unless_both_columns_vary(spark, pairs, expected):
    df = make_df(spark, "x double, y double", pairs)
    assert df.agg(numeric.correlation(df.x, df.y)).first()[0] == expected


def test_coalesce_non_empty_and_first_element_handle_empty_and_null_inputs(spark):
    assert apply(
        spark,
        lambda x: coalesce_non_empty(x, F.lit("")),
        ["a", " ", "", None],
        "string",
    ) == ["a", " ", "", ""]
    assert apply(spark, first_element, [["a", "b"], [], None], "array<string>") == [
        "a",
        None,
        None,
    ]


def test_iso_timestamps_parse_to_utc(spark):
    expected = {
        "2025-07-01T06:30:00Z": july_timestamp(1, 6.5),
        "2025-07-01T06:30:00.250Z": datetime(2025, 7, 1, 6, 30, 0, 250_000, UTC),
        "2025-07-01T01:30:00+02:00": july_timestamp(1, -0.5),
        "2025-07-01T01:30-0330": july_timestamp(1, 5),
        "2025-07-01T06:30:00": july_timestamp(1, 6.5),
        "2025-07-01 06:30": july_timestamp(1, 6.5),
        "20250701T063000Z": july_timestamp(1, 6.5),
        "2025-07-01T06+01": july_timestamp(1, 5),
        "2025-07-01T06:30:00,5": datetime(2025, 7, 1, 6, 30, 0, 500_000, UTC),
        "2025-07-01": july_timestamp(1),
    }
    assert apply(spark, times.parse_utc, expected, "string") == list(expected.values())


def test_malformed_timestamps_parse_to_null(spark):
    # Synthetic test inputs, intentionally malformed.
    malformed = [
        None,
        "",
        "now",
        "2025",
        "10:30",
        "2025-7-1",
        "2025-11-31T00:00:00Z",
        "2025-07-01T25:00:00Z",
        "2025-07-01\n",
    ]
    assert apply(spark, times.parse_utc, malformed, "string") == [None] * len(malformed)


def test_date_functions_use_utc(spark):
    timestamps = [
        july_timestamp(31, 23.9),
        july_timestamp(32),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    days = [date(2025, 7, 31), date(2025, 8, 1), date(1969, 12, 31)]
    assert apply(spark, times.utc_date, timestamps, "timestamp") == days
    assert apply(spark, times.utc_month, timestamps, "timestamp") == [
        day.replace(day=1) for day in days
    ]
    assert apply(spark, times.midnight, [date(2025, 7, 1)], "date") == [
        july_timestamp(1)
    ]


def test_distances_and_longitudes_wrap_across_antimeridian(spark):
    lat, start_lon = F.lit(0.0), F.lit(179.5)
    distances = apply(
        spark, lambda x: geo.great_circle_km(lat, start_lon, lat, x), [-179.5, None]
    )
    assert distances == [pytest.approx(111.195, abs=1e-3), None]
    assert apply(
        spark, lambda x: geo.longitude_delta(start_lon, x), [-179.5, 170.5, -0.5]
    ) == [1, -9, 180]
    assert apply(spark, geo.wrap_longitude, [180, 181, -180, -181]) == [
        -180,
        -179,
        -180,
        179,
    ]


def test_temperature_weight(spark):
    assert apply(spark, exposure.sst_weight, [None, NAN, -100, 0, 15, 30, 1000]) == [
        1,
        1,
        0.5,
        0.5,
        1,
        1.5,
        1.5,
    ]


def test_chlorophyll_weight(spark):
    weights = apply(
        spark, exposure.chl_weight, [None, NAN, -1, 0, 1e-10, 0.1, 1, 5, 10, 100, 1e10]
    )
    assert weights == pytest.approx(
        [1, 1, 0.6, 0.6, 0.6, 0.8, 1, 1.139794, 1.2, 1.4, 1.5]
    )


@pytest.mark.parametrize("weight", [exposure.sst_weight, exposure.chl_weight])
@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=20, max_size=40))
def test_weights_are_bounded_and_non_decreasing(spark, weight, inputs):
    weights = apply(spark, weight, sorted(inputs))
    assert weights == sorted(weights)
    assert 0.5 <= weights[0] and weights[-1] <= 1.5


def test_risk_band_upper_bound_is_inclusive(spark):
    scores = [-0.1, 0, 25, 25.1, 50, 63, 75, 75.1, 100, 100.1, None]
    bands = [
        None,
        "Low",
        "Low",
        "Medium",
        "Medium",
        "High",
        "High",
        "Critical",
        "Critical",
        None,
        None,
    ]
    assert apply(spark, exposure.risk_band, scores) == bands
