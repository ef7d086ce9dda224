"""Tests for pathfinding around land and voyage route reconstruction."""

import heapq
import math
import random
from collections import defaultdict
from itertools import groupby, pairwise, product
from operator import itemgetter

import pytest

from keelmoss import schemas
from keelmoss.analytics import sea_routes
from keelmoss.analytics.audits import find_implausible_voyages
from keelmoss.functions.sea_paths import NavigationGrid
from keelmoss.operators.grids import to_long_format
from keelmoss.queries.ocean import sea_route_reconstruction
from tests.builders import (
    NAN,
    make_event,
    make_events_df,
    make_df,
    july_timestamp,
    collect_records,
    values,
)

BARRIER_CELLS = frozenset((row, 3) for row in range(-3, 3))


def make_sst_cells_df(spark, rows):
    return to_long_format(
        make_df(spark, schemas.INPUT_SCHEMAS["sst_cells"], rows), schemas.SST
    )


def haversine_km(point_a, point_b, offset=0.0):
    lat_a, lon_a, lat_b, lon_b = (
        math.radians(degrees + offset) for degrees in (*point_a, *point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def are_adjacent(cell_a, cell_b):
    return abs(cell_a[0] - cell_b[0]) <= 1 and abs(cell_a[1] - cell_b[1]) in (0, 1, 359)


def test_path_avoids_barrier_and_crosses_antimeridian():
    grid = NavigationGrid(BARRIER_CELLS)
    path = grid.path((0, 1), (2, 5))
    assert (path[0], path[-1]) == ((0, 1), (2, 5)) and not BARRIER_CELLS & set(path)
    assert all(are_adjacent(*step) for step in pairwise(path))
    assert grid.path((0, 178), (0, -179)) == [(0, 178), (0, 179), (0, -180), (0, -179)]
    assert grid.path((5, 5), (5, 5)) == [(5, 5)]


def test_path_to_inland_port_minimises_land_cells():
    land = frozenset(product(range(-2, 9), range(3, 12)))
    assert len(land & set(NavigationGrid(land).path((4, 0), (-1, 8)))) == 2


def test_path_costs_match_reference_dijkstra():
    rng = random.Random(7)
    island = list(product(range(-10, 10), range(-2, 18)))
    land = frozenset(cell for cell in island if rng.random() < 0.75)
    grid = NavigationGrid(land)
    for start in [(0, -5), *rng.sample(island, 2)]:
        min_costs, frontier = {}, [(0, 0, start)]
        while frontier:
            land_count, distance_km, cell = heapq.heappop(frontier)
            if cell not in min_costs:
                min_costs[cell] = land_count, distance_km
                for neighbour in product(
                    range(cell[0] - 1, cell[0] + 2), range(cell[1] - 1, cell[1] + 2)
                ):
                    if max(map(abs, neighbour)) < 25:
                        next_cost = land_count + (
                            neighbour in land
                        ), distance_km + haversine_km(cell, neighbour, 0.5)
                        heapq.heappush(frontier, (*next_cost, neighbour))
        for goal in rng.sample(island, 40):
            steps = list(pairwise(grid.path(start, goal)))
            cost = sum(next_cell in land for _, next_cell in steps), sum(
                haversine_km(*step, 0.5) for step in steps
            )
            assert cost == pytest.approx(min_costs[goal])


def test_land_mask_marks_cells_without_valid_readings_as_land(spark):
    readings = [
        (0.5, 0.5, None),
        (0.7, 0.5, 280.0),
        (-0.5, 1.5, None),
        (-0.5, 1.5, NAN),
    ]
    mask = sea_routes.build_land_mask(
        make_sst_cells_df(
            spark, [(july_timestamp(1), 0, 0, *reading) for reading in readings]
        )
    )
    assert values(mask) == [(-1, 1, True), (0, 0, False)]


@pytest.fixture(scope="module")
def steps(spark):
    """Build route steps for three voyages.

    The first detours around the barrier and ends outside the land mask's coverage, the second is
    impossibly fast, and the third has a missing coordinate.
    """
    voyages = [
        (1, "V1", july_timestamp(1), july_timestamp(9), 8.0, 0.5, 0.5, 0.5, 10.5),
        (2, "V1", july_timestamp(10), july_timestamp(10, 2), 0.08, 0.5, 10.5, 0.5, 0.5),
        (3, "V1", july_timestamp(11), july_timestamp(12), 1.0, 0.5, 0.5, None, 1.0),
    ]
    events = [
        *[
            make_event(
                "loitering", july_timestamp(5), july_timestamp(6), lat=-1.5, lon=6.5
            )
        ]
        * 2,
        make_event("gap", july_timestamp(1), july_timestamp(4), lat=0.5, lon=0.5),
        make_event("gap", july_timestamp(2), july_timestamp(4), lat=60.0, lon=90.0),
        make_event("gap", july_timestamp(20), july_timestamp(21), lat=40.0, lon=40.0),
        make_event(
            "gap",
            july_timestamp(3),
            july_timestamp(4),
            lat=20.0,
            lon=4.0,
            vessel_id="other",
        ),
    ]
    mask = [
        (*cell, cell in BARRIER_CELLS) for cell in product(range(-9, 9), range(-5, 9))
    ]
    points = (-2.0, 292.15), (-1.1, 294.15)
    cells = make_sst_cells_df(
        spark,
        [
            (july_timestamp(day), 0, 0, lat, 6.5, kelvin + day)
            for day in range(10)
            for lat, kelvin in points
        ],
    )
    input_dfs = make_df(spark, schemas.VOYAGES_SCHEMA, voyages), make_events_df(
        spark, events
    )
    return sea_routes.build_route_steps(
        *input_dfs, make_df(spark, schemas.INPUT_SCHEMAS["land_mask"], mask), cells
    ).checkpoint()


def test_route_visits_valid_events_once_avoids_land_and_covers_full_duration(steps):
    step_numbers, *cell_coords = zip(
        *values(steps.filter("voyage_id = 1"), "step", "lat_cell", "lon_cell")
    )
    path = list(zip(*cell_coords))
    assert step_numbers == tuple(range(len(path))) and (path[0], path[-1]) == (
        (0, 0),
        (0, 10),
    )
    assert (
        path.count((-2, 6)) == 1 and not BARRIER_CELLS & set(path) and max(path)[0] < 5
    )
    assert all(
        are_adjacent(cell, next_cell) and cell != next_cell
        for cell, next_cell in pairwise(path)
    )
    (summary,) = collect_records(
        sea_routes.summarise_routes(steps).filter("voyage_id = 1")
    )
    assert (
        summary["n_squares"],
        summary["voyage_hrs"],
        summary["sst_celsius"],
    ) == pytest.approx((len(path), 192, 25))
    assert 0 < summary["detour_km"] < summary["route_km"] - 1100
    assert summary["land_share"] == summary["too_fast_share"] == 0
    distances_km = [haversine_km(*step, 0.5) for step in pairwise(path)]
    assert summary["unknown_share"] == pytest.approx(
        sum(distances_km[-2:]) / sum(distances_km)
    )


def test_cells_outside_land_mask_and_unroutable_voyages_are_flagged(steps):
    assert values(steps.filter("NOT is_charted"), "lon_cell", "is_land") == [
        (9, False),
        (10, False),
    ]
    unrouted = steps.filter("voyage_id > 1")
    status_only_rows = [(status, 0, *[None] * 6) for status in ("impossible", "no_fix")]
    assert values(unrouted, *sea_routes.ROUTE_COLUMNS[2:]) == status_only_rows
    assert (
        values(sea_routes.summarise_routes(unrouted), "n_squares", "route_km")
        == [(0, None)] * 2
    )


def is_valid(position):
    return None not in position and abs(position[1]) <= 90 and abs(position[2]) <= 180


def get_voyage_positions(voyage, event_positions):
    departure = voyage["port_departure_time"], voyage["from_lat"], voyage["from_lon"]
    arrival = voyage["port_arrival_time"], voyage["to_lat"], voyage["to_lon"]
    if not (is_valid(departure) and is_valid(arrival)):
        return []

    def is_reachable(start, end):
        return (
            start[0] < end[0]
            and haversine_km(start[1:], end[1:])
            <= (end[0] - start[0]).total_seconds() / 36
        )

    waypoints = (
        position
        for position in event_positions
        if is_reachable(departure, position) and is_reachable(position, arrival)
    )
    return [departure, *sorted(waypoints), arrival]


def test_routes_connect_known_positions_in_order_at_constant_speed_per_leg(
    spark, awkward_fleet, awkward_dir
):
    positions_by_vessel = defaultdict(set)
    for row in collect_records(
        awkward_fleet.events.filter("event_type IN ('loitering', 'encounter', 'gap')")
    ):
        if is_valid(position := (row["start_time"], row["lat"], row["lon"])):
            positions_by_vessel[row["vessel_id"]].add(position)
    voyages = {row["voyage_id"]: row for row in collect_records(awkward_fleet.voyages)}
    implausible_ids = {
        voyage_id
        for (voyage_id,) in values(
            find_implausible_voyages(awkward_fleet.voyages), "voyage_id"
        )
    }
    route_rows = sorted(
        collect_records(sea_route_reconstruction(spark, awkward_dir)),
        key=itemgetter("voyage_id", "step"),
    )
    routes = {
        voyage_id: list(rows)
        for voyage_id, rows in groupby(route_rows, itemgetter("voyage_id"))
    }
    assert routes.keys() == voyages.keys()

    get_cell = itemgetter("lat_cell", "lon_cell")
    for voyage_id, route in routes.items():
        positions = get_voyage_positions(
            voyages[voyage_id], positions_by_vessel[voyages[voyage_id]["vessel_id"]]
        )
        status = (
            "no_fix"
            if not positions
            else "impossible" if voyage_id in implausible_ids else "routed"
        )
        assert [(row["status"], row["step"]) for row in route] == [
            (status, step) for step in range(len(route))
        ]
        if status != "routed":
            assert len(route) == 1
            continue
        for previous, current in pairwise(route):
            assert are_adjacent(get_cell(previous), get_cell(current))
            step_km = haversine_km(get_cell(previous), get_cell(current), 0.5)
            assert current["distance_km"] - previous["distance_km"] == pytest.approx(
                step_km, abs=1e-6
            )
        remaining = iter(route)
        expected_waypoints = [
            (timestamp, (min(math.floor(lat), 89), (math.floor(lon) + 180) % 360 - 180))
            for timestamp, lat, lon in positions
        ]
        waypoint_rows = [
            next(
                row
                for row in remaining
                if (row["passed_at"], get_cell(row)) == waypoint
            )
            for waypoint in expected_waypoints
        ]
        assert (waypoint_rows[0], waypoint_rows[-1]) == (route[0], route[-1])
        for start, end in pairwise(waypoint_rows):
            for row in route[start["step"] + 1 : end["step"]]:
                fraction = (row["distance_km"] - start["distance_km"]) / (
                    end["distance_km"] - start["distance_km"]
                )
                expected_time = start["passed_at"] + fraction * (
                    end["passed_at"] - start["passed_at"]
                )
                assert (
                    0 < fraction < 1
                    and abs((row["passed_at"] - expected_time).total_seconds()) < 0.01
                )
