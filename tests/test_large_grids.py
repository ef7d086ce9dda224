"""Tests for per-region sampling, which is used when a grid is too large to broadcast."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelmoss.analytics.tracks import sample_along_tracks
from keelmoss.functions.box_sums import compute_box_sums
from keelmoss.functions.times import DAY_MICROS
from keelmoss.operators import joins, ocean
from keelmoss.operators.ocean import OceanGrid
from keelmoss.operators.sampling import with_ocean_samples
from keelmoss.queries import catalogue
from keelmoss.queries.sql import build_statement
from keelmoss.schemas import CHL, LONG, SST, struct_of
from tests.builders import (
    configured,
    make_df,
    july_timestamp,
    get_physical_plan,
    values,
)
from tests.comparison import assert_matches_sql
from tests.test_sampling import sst_cells, make_voyages_df

CELLS_SCHEMA = "variable_name string, latitude double, longitude double, obs_time timestamp, cell_value double"


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(ocean, "SMALL_GRID_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_sampling_does_not_reshuffle_voyages_and_ignores_values_outside_window(spark):
    # Inject a fill value and an infinity to simulate a corrupt grid.
    position = (32.0, 0.0)
    outliers_by_day = {1: 9.96921e36, 20: math.inf, 32: 0.0}
    grid = OceanGrid(
        sst_cells(
            spark,
            [
                (july_timestamp(day), 30.0, -2.0, outliers_by_day.get(day, 293.15))
                for day in range(1, 33)
            ],
        ),
        2,
    )
    voyage_rows = [
        (july_timestamp(start_day), july_timestamp(start_day + 4), position, position)
        for start_day in (5, 18, 21, 30)
    ]
    sampled_df = with_ocean_samples(
        make_voyages_df(
            spark, [*voyage_rows, (july_timestamp(2), None, position, position)]
        ),
        grid,
    )
    assert values(sampled_df, "voyage_id", "sst_celsius") == list(
        enumerate([20, math.inf, 20, 20, None])
    )
    assert "SortMergeJoin" not in get_physical_plan(
        sampled_df
    ) and "hashpartitioning(voyage_id" not in get_physical_plan(sampled_df)


def test_totals_match_brute_force_across_regions_months_and_split_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_GROUP", 10)
    rng = random.Random(5)

    def random_position():
        return rng.randrange(-24, 24) / 4, rng.randrange(-24, 24) / 4

    points = sorted({(rng.choice([SST, CHL]), *random_position()) for _ in range(60)})
    readings = [
        (*point, july_timestamp(25 + half_days / 2), rng.uniform(-5, 30))
        for point in points
        for half_days in range(0, 90, 3)
    ]
    windows = [
        (
            n,
            *random_position(),
            july_timestamp(rng.randrange(20, 70)),
            july_timestamp(rng.randrange(40, 160) / 2),
        )
        for n in range(150)
    ]
    windows_df = make_df(
        spark,
        "spot int, lat double, lon double, since timestamp, until timestamp",
        [*windows, (150,)],
    )
    totals_df = OceanGrid(make_df(spark, CELLS_SCHEMA, readings), 2.5).totals(
        windows_df, ["spot"], *map(F.col, windows_df.columns[1:])
    )

    def reference_totals(window_id, lat, lon, since, until):
        matched_readings = [
            r
            for r in readings
            if abs(r[1] - lat) <= 2.5
            and abs(r[2] - lon) <= 2.5
            and since <= r[3] <= until
        ]
        sst, chl = (
            [r[4] for r in matched_readings if r[0] == variable]
            for variable in (SST, CHL)
        )
        return pytest.approx(
            (window_id, len(sst), sum(sst), len(chl), sum(chl)), rel=1e-12
        )

    assert values(totals_df) == [
        *(reference_totals(*window) for window in windows),
        (150, 0, 0, 0, 0),
    ]


def test_track_sampling_averages_daily_samples_with_one_shuffle_by_voyage(spark):
    readings = [
        (july_timestamp(31), 0, -179.5, 293.15),
        (july_timestamp(32), 0, 179.5, 303.15),
        (july_timestamp(31), 0, 0, 273.15),
    ]
    voyages_df = make_voyages_df(
        spark, [(july_timestamp(31), july_timestamp(32), (0.0, 179.0), (0.0, -179.0))]
    )
    sampled_df = sample_along_tracks(voyages_df, sst_cells(spark, readings))
    assert get_physical_plan(sampled_df).count("hashpartitioning(voyage_id") == 1
    assert values(sampled_df, "n_days", "sst_celsius") == [(2, pytest.approx(25))]


@pytest.mark.parametrize(
    "name", ["build_environmental", "track_sampling", "warm_water_loitering"]
)
def test_queries_match_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(
        catalogue()[name](spark, awkward_dir), build_statement(name), awkward_dir
    )


def test_skewed_group_is_split_and_lookup_rows_are_replicated_to_each_split(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_GROUP", 100)
    skewed_df, lookup_df = (
        spark.range(size).selectExpr("-1L AS _group", "id AS _lot", "id")
        for size in (1000, 7)
    )

    def count_split_rows(split_table, lookup_table):
        return pa.table(
            {
                "group": split_table["_group"][:1],
                "n_own": [len(split_table)],
                "n_known": [len(lookup_table)],
            }
        )

    counts_df = joins.by_split_group(
        skewed_df,
        lookup_df,
        count_split_rows,
        struct_of(group=LONG, n_own=LONG, n_known=LONG),
    )
    groups, split_sizes, lookup_sizes = zip(*values(counts_df))
    assert (set(groups), sum(split_sizes), set(lookup_sizes)) == (
        {-1},
        1000,
        {7},
    ) and max(split_sizes) < 150


def test_box_sums_match_brute_force_for_scattered_points():
    rng = np.random.default_rng(1)
    point_coords = [*rng.uniform(0, 10, (2, 300)), rng.integers(0, DAY_MICROS, 300)]
    observed_mask = rng.random((300, 31)) < 0.8
    readings = rng.uniform(270, 305, (300, 31))
    lower_bounds = [*rng.uniform(-2, 10, (2, 50)), rng.integers(0, 31 * DAY_MICROS, 50)]
    upper_bounds = [
        lower_bounds[0] + 4,
        lower_bounds[1] + 4,
        lower_bounds[2] + 5 * DAY_MICROS,
    ]
    cell_coords = (
        point_coords[0][:, None],
        point_coords[1][:, None],
        point_coords[2][:, None] + np.arange(31) * DAY_MICROS,
    )
    for box_idx, (count, total) in enumerate(
        zip(
            *compute_box_sums(
                point_coords, observed_mask, readings, lower_bounds, upper_bounds
            )
        )
    ):
        lat_mask, lon_mask, time_mask = (
            (lower[box_idx] <= coords) & (coords <= upper[box_idx])
            for coords, lower, upper in zip(cell_coords, lower_bounds, upper_bounds)
        )
        matched_readings = readings[observed_mask & lat_mask & lon_mask & time_mask]
        assert (count, total) == (
            len(matched_readings),
            pytest.approx(math.fsum(matched_readings), rel=1e-14),
        )
