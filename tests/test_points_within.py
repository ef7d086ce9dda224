"""Point-in-interval range joins, and the shuffle behaviour of the route queries that use them."""

import random

from keelmoss import schemas
from keelmoss.analytics.sea_routes import build_route_steps
from keelmoss.operators.intervals import range_join_points
from tests.builders import (
    configured,
    make_events_df,
    make_df,
    july_timestamp,
    get_physical_plan,
    values,
)
from tests.test_sampling import sst_cells, make_voyages_df


def test_range_join_matches_filtered_points_to_overlapping_spans_across_slices(spark):
    rng = random.Random(2)
    spans = [
        (
            n,
            rng.choice("aab"),
            july_timestamp(rng.randrange(30)),
            july_timestamp(rng.randrange(30)),
        )
        for n in range(60)
    ]
    points = [
        (n, rng.choice("aac"), july_timestamp(rng.randrange(30))) for n in range(90)
    ]
    joined_df = range_join_points(
        make_df(
            spark,
            "span int, vessel_id string, since timestamp, until timestamp",
            [*spans, (60, "a")],
        ),
        "since",
        "until",
        make_df(
            spark,
            "point int, vessel_id string, at timestamp",
            [*points, (91, None, july_timestamp(5))],
        ),
        "at",
        lambda pairs: pairs["point"].to_numpy() % 3 > 0,
    )
    expected = [
        (s[0], p[0])
        for s in spans
        for p in points
        if s[1] == p[1] and s[2] < p[2] < s[3] and p[0] % 3
    ]
    assert values(joined_df, "span", "point") == expected


def test_long_leg_gets_daily_sst_without_shuffling_by_grid_cell(spark):
    voyages_df = make_voyages_df(
        spark,
        [(july_timestamp(1, 12), july_timestamp(41, 12), (0.5, 0.5), (0.5, 40.5))],
    )
    cells_df = sst_cells(
        spark,
        [
            (july_timestamp(day), 0.5, lon + 0.5, 273.15 + day)
            for day in range(10, 30)
            for lon in range(41)
        ],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        steps_df = build_route_steps(
            voyages_df,
            make_events_df(spark, []),
            make_df(spark, schemas.INPUT_SCHEMAS["land_mask"], []),
            cells_df,
        )
        assert "hashpartitioning(lat_cell" not in get_physical_plan(steps_df)
        actual = values(
            steps_df.selectExpr("step", "lon_cell", "round(sst_celsius) AS celsius")
        )
    assert actual == [
        (step, step, step + 1 if 9 <= step < 29 else None) for step in range(41)
    ]
