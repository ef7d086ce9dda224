import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.analytics.activity import warm_water_loitering
from keelmoss.analytics.tracks import sample_along_tracks
from keelmoss.operators import grids
from keelmoss.operators.ocean import OceanGrid
from keelmoss.operators.sampling import build_environmental_table, with_ocean_samples
from keelmoss.schemas import CHL, SST
from tests.builders import (
    NAN,
    configured,
    make_event,
    make_events_df,
    make_df,
    july_timestamp,
    values,
)


def sst_cells(spark, readings):
    """Build long-format SST cells from (time, latitude, longitude, kelvin) tuples."""
    rows = [(time, 0, 0, lat, lon, kelvin) for time, lat, lon, kelvin in readings]
    return grids.to_long_format(
        make_df(spark, schemas.INPUT_SCHEMAS["sst_cells"], rows), SST
    )


def make_voyages_df(spark, voyages):
    """Build a voyages DataFrame from (departure, arrival, origin, destination) tuples, with IDs starting at 0."""
    rows = [
        (voyage_id, "V1", start, end, 1.0, *origin, *dest)
        for voyage_id, (start, end, origin, dest) in enumerate(voyages)
    ]
    return make_df(spark, schemas.VOYAGES_SCHEMA, rows)


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def ocean_of(request, spark):
    """Yield an OceanGrid factory with auto-broadcast on and off, since the join strategy depends on grid size."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield lambda cells, degrees=2.0: OceanGrid(cells, degrees)


def test_values_outside_time_window_do_not_affect_mean(spark, ocean_of):
    # Simulate a corrupt grid with a fill value and an infinity.
    position = (52.0, 4.0)
    corrupt_values = {1: 9.96921e36, 20: math.inf}
    ocean = ocean_of(
        sst_cells(
            spark,
            [
                (july_timestamp(day), *position, corrupt_values.get(day, 293.15))
                for day in range(1, 32)
            ],
        )
    )
    voyages = make_voyages_df(
        spark,
        [
            (july_timestamp(day), july_timestamp(day + 4), position, position)
            for day in (5, 18, 21)
        ],
    )
    assert values(with_ocean_samples(voyages, ocean), "voyage_id", "sst_celsius") == [
        (0, 20),
        (1, math.inf),
        (2, 20),
    ]


def test_exactly_twenty_degrees_counts_as_warm_on_every_day(spark, ocean_of):
    ocean = ocean_of(
        sst_cells(
            spark, [(july_timestamp(day), 52.0, 4.0, 293.15) for day in range(1, 32)]
        )
    )
    events = [
        make_event(
            "loitering",
            july_timestamp(day, 1),
            july_timestamp(day, 2),
            lat=52.0,
            lon=4.0,
        )
        for day in range(1, 32)
    ]
    assert values(
        warm_water_loitering(make_events_df(spark, events), ocean), "warm_hrs"
    ) == [(31,)]


def test_sampling_bounds_are_inclusive_and_clipped_to_departure_month(spark, ocean_of):
    kelvin = {30: 283.15, 31: 285.15, 32: 303.15}
    points = [(lat, lon) for lat in range(50, 55) for lon in range(2, 7)]
    cells = sst_cells(
        spark,
        [
            (july_timestamp(day), *point, NAN if point == (52, 4) else kelvin[day])
            for day in kelvin
            for point in points
        ],
    )
    cases = [
        (july_timestamp(30), july_timestamp(32, 12), (52, 4), 11.0),
        (july_timestamp(30, 6), july_timestamp(30, 18), (52, 4), None),
        (july_timestamp(30, 6), july_timestamp(31), (52, 4), 12.0),
        (july_timestamp(30, 6), july_timestamp(30, 6), (52, 4), 12.0),
        (july_timestamp(30), july_timestamp(31), (56, 4), 11.0),
        (july_timestamp(30), july_timestamp(31), (56.01, 4), None),
        (july_timestamp(32), july_timestamp(40), (52, 0), 30.0),
    ]
    voyages = make_voyages_df(
        spark, [(start, end, point, point) for start, end, point, _ in cases]
    )
    samples = build_environmental_table(voyages, ocean_of(cells))
    expected = [
        (voyage_id, celsius, None) for voyage_id, (*_, celsius) in enumerate(cases)
    ]
    assert values(samples, "voyage_id", "sst_celsius", "chl_mg_m3") == expected


def test_totals_match_brute_force_on_irregular_grid(spark, ocean_of):
    rng = random.Random(3)

    def random_position():
        return rng.randrange(-24, 24) / 4, rng.randrange(-24, 24) / 4

    points = sorted({(rng.choice([SST, CHL]), *random_position()) for _ in range(60)})
    readings = [
        (*point, july_timestamp(25 + half_day / 2), rng.uniform(0, 30))
        for point in points
        for half_day in range(0, 90, 3)
    ]
    queries = [
        (
            query_id,
            *random_position(),
            july_timestamp(rng.randrange(20, 70)),
            july_timestamp(rng.randrange(40, 160) / 2),
        )
        for query_id in range(150)
    ]
    cells = make_df(
        spark,
        "variable_name string, latitude double, longitude double, obs_time timestamp, cell_value double",
        readings,
    )
    queries_df = make_df(
        spark,
        "spot int, lat double, lon double, since timestamp, until timestamp",
        [*queries, (150,)],
    )
    totals = ocean_of(cells, 2.5).totals(
        queries_df, ["spot"], *map(F.col, ("lat", "lon", "since", "until"))
    )

    def reference_totals(query_id, lat, lon, since, until):
        matches = [
            r
            for r in readings
            if abs(r[1] - lat) <= 2.5
            and abs(r[2] - lon) <= 2.5
            and since <= r[3] <= until
        ]
        sst, chl = (
            [r[4] for r in matches if r[0] == variable] for variable in (SST, CHL)
        )
        return pytest.approx((query_id, len(sst), sum(sst), len(chl), sum(chl)))

    assert values(totals) == [
        *(reference_totals(*query) for query in queries),
        (150, 0, 0, 0, 0),
    ]


def test_environmental_table_includes_only_complete_voyages_in_sampled_months(spark):
    position = (52.0, 4.0)
    voyages = make_voyages_df(
        spark,
        [
            (july_timestamp(40), july_timestamp(70), (90.0, 179.0), (90.0, -179.0)),
            (july_timestamp(0), july_timestamp(5), position, position),
            (july_timestamp(2), july_timestamp(5), (None, 4.0), position),
            (july_timestamp(2), None, position, position),
            (july_timestamp(2), july_timestamp(5), position, position),
        ],
    )
    ocean = OceanGrid(
        sst_cells(
            spark, [(july_timestamp(day), *position, 283.15) for day in range(6)]
        ),
        2.0,
    )
    assert values(
        build_environmental_table(voyages, ocean),
        "id",
        "voyage_id",
        "mid_lat",
        "mid_lon",
        "end_date",
    ) == [
        (1, 4, 52, 4, date(2025, 7, 5)),
        (2, 0, 89, 0, date(2025, 9, 8)),
    ]
    assert values(
        with_ocean_samples(voyages, ocean), "voyage_id", "sst_celsius"
    ) == list(enumerate([None] * 4 + [10]))


def test_sample_ids_are_ordered_by_month_across_voyage_id_blocks(spark):
    position, days = (52.0, 4.0), [40, 2, 2, 40, 2, 2]
    voyages = make_voyages_df(
        spark,
        [
            (july_timestamp(day), july_timestamp(day + 1), position, position)
            for day in days
        ],
    )
    sparse_id_voyages = voyages.withColumn("voyage_id", F.col("voyage_id") * 20_000)
    samples = build_environmental_table(
        sparse_id_voyages, OceanGrid(sst_cells(spark, []), 2.0)
    )
    assert values(samples, "id", "voyage_id") == list(
        enumerate([20_000, 40_000, 80_000, 100_000, 0, 60_000], start=1)
    )


def test_empty_grid_yields_null_samples(spark):
    voyages = make_voyages_df(
        spark, [(july_timestamp(2), july_timestamp(5), (52.0, 4.0), (52.0, 4.0))]
    )
    assert values(
        with_ocean_samples(voyages, OceanGrid(sst_cells(spark, []), 2.0)), "sst_celsius"
    ) == [(None,)]


def test_downsampling_uses_source_indices_and_per_variable_stride(spark):
    points = [
        (july_timestamp(day), index, 100, 0.0, 0.0, 1.0)
        for index in (20, 25, 30)
        for day in (0, 184, 185)
    ]
    sst = grids.to_long_format(
        make_df(spark, schemas.INPUT_SCHEMAS["sst_cells"], points), SST
    )
    chl = grids.to_long_format(
        make_df(spark, schemas.INPUT_SCHEMAS["chl_cells"], points), CHL
    )
    downsampled = grids.downsample_cells(sst.union(chl))
    assert values(downsampled, "variable_name", "lat_idx", "obs_time") == [
        (CHL, 25, july_timestamp(184)),
        (SST, 20, july_timestamp(184)),
    ]


def test_track_sampling_crosses_antimeridian_and_month_boundary(spark):
    readings = [
        (july_timestamp(31), 0, -179.5, 293.15),
        (july_timestamp(32), 0, 179.5, 303.15),
        (july_timestamp(32), 0, -179, 303.15),
        (july_timestamp(31), 0, 0, 273.15),
    ]
    voyages = make_voyages_df(
        spark, [(july_timestamp(31), july_timestamp(32), (0.0, 179.0), (0.0, -179.0))]
    )
    sampled = sample_along_tracks(voyages, sst_cells(spark, readings))
    assert values(sampled, "n_days", "sst_celsius") == [(2, pytest.approx(25))]


def test_voyages_without_ids_are_not_merged_when_retained_columns_match(spark):
    position = (52.0, 4.0)
    voyages = make_voyages_df(
        spark,
        [
            (july_timestamp(day), july_timestamp(day, 1), position, position)
            for day in (2, 3)
        ],
    ).drop("voyage_id")
    ocean = OceanGrid(
        sst_cells(
            spark, [(july_timestamp(day), *position, 273.15 + day) for day in (2, 3)]
        ),
        2.0,
    )
    assert values(with_ocean_samples(voyages, ocean), "sst_celsius") == [(2,), (3,)]
