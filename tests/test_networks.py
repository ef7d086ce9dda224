"""Graph jobs compared with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pytest

from keelmoss import schemas
from keelmoss.analytics import contacts, port_network
from keelmoss.operators.graphs import connected_components
from tests.builders import (
    NAN,
    make_event,
    make_events_df,
    make_df,
    july_timestamp,
    values,
)


def compute_hop_distances(sources, edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    hops = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def make_encounters_df(spark, encounters):
    """Build an events DataFrame from one list of vessel IDs per encounter."""
    rows = [
        make_event(
            "encounter",
            july_timestamp(day),
            july_timestamp(day, 2),
            vessel_id=vessel,
            lat=1.0,
            lon=2.0,
        )
        for day, vessels in enumerate(encounters, start=1)
        for vessel in vessels
    ]
    return make_events_df(spark, rows)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    nodes = list(range(500))
    random.Random(1).shuffle(nodes)
    edges = [
        *pairwise(nodes[:200]),
        *((nodes[200], leaf) for leaf in nodes[200:450]),
        *[(nodes[460], nodes[461])] * 2,
    ]
    components_df = connected_components(
        make_df(spark, "node int", [(node,) for node in nodes]),
        make_df(spark, "a int, b int", edges),
    )
    components = [compute_hop_distances([node], edges) for node in range(500)]
    assert values(components_df) == [
        (node, min(component), len(component))
        for node, component in enumerate(components)
    ]


def test_identities_link_transitively_on_either_identifier_ignoring_placeholders(spark):
    identities = [
        ("a", "1", "7"),
        ("b", "2", "7"),
        ("c", "2", None),
        ("d", "7", ""),
        ("e", "000", ""),
        ("f", "000", None),
    ]
    assert values(
        contacts.cluster_vessel_identities(
            make_df(spark, schemas.VESSELS_SCHEMA, identities)
        )
    ) == [
        *((vessel, "a", 3) for vessel in "abc"),
        *((vessel, vessel, 1) for vessel in "def"),
    ]


def test_encounter_split_into_blocks_counts_each_pair_once(spark):
    vessels = [f"v{i:02}" for i in range(20)]
    pairs_df = contacts.count_encounter_pairs(
        make_encounters_df(spark, [vessels * 2, vessels[:2], ["alone"], [None, "v05"]]),
        block=3,
    )
    expected = [
        (
            (*pair, 2, july_timestamp(1), july_timestamp(2))
            if pair == ("v00", "v01")
            else (*pair, 1, july_timestamp(1), july_timestamp(1))
        )
        for pair in combinations(vessels, 2)
    ]
    assert values(pairs_df) == expected


def test_encounter_groups_and_hops_match_reference(spark):
    encounters = ["ab", "bcd", "de", "ef", "fgg", "xy", "z", "ab"]
    scores_df = make_df(
        spark,
        "vessel_id string, risk_category string",
        [*((vessel, "Critical") for vessel in "agz"), ("x", "High")],
    )
    edges = [pair for vessels in encounters for pair in combinations(set(vessels), 2)]
    hops = compute_hop_distances("ag", edges)
    groups = {vessel: compute_hop_distances([vessel], edges) for vessel in "abcdefgxy"}
    expected = [
        (vessel, min(group), len(group), hops.get(vessel))
        for vessel, group in groups.items()
    ]
    assert (
        values(
            contacts.find_encounter_groups(
                make_encounters_df(spark, encounters), scores_df
            )
        )
        == expected
    )


def test_hotspot_connects_diagonal_cells_across_date_line(spark):
    vessels_by_position = {
        (-0.1, 179.9): "abc",
        (0.1, 180.0): "bcdd",
        (0.3, -179.7): "abe",
        (0.6, -179.7): "ab",
        (20.0, NAN): "abc",
    }
    rows = [
        make_event("loitering", None, None, vessel_id=vessel, lat=lat, lon=lon)
        for (lat, lon), vessels in vessels_by_position.items()
        for vessel in vessels
    ]
    assert values(contacts.find_loitering_hotspots(make_events_df(spark, rows))) == [
        (-1, 719, 3, 10, 5)
    ]


@pytest.fixture(scope="module")
def trips():
    """Return random (departure, arrival, origin, destination) trips among 12 areas. The last area has no departures."""
    rng = random.Random(2)
    areas = [
        (-90, -180),
        (-1, 180),
        (0, -180),
        *((row, -row * 7) for row in range(-4, 5)),
    ]
    departure_days = [rng.randrange(-5, 60) for _ in range(90)]
    candidates = [
        (
            july_timestamp(day),
            july_timestamp(day + rng.randrange(1, 9)),
            rng.choice(areas[:-1]),
            rng.choice(areas[1:]),
        )
        for day in departure_days
    ]
    return [trip for trip in candidates if trip[2] != trip[3]]


@pytest.fixture(scope="module")
def voyages(spark, trips):
    """Build voyages from the trips, plus rows to be excluded: same area, invalid coordinates or null departure time."""
    invalid_trips = [
        (july_timestamp(1), july_timestamp(2), (0.1, 0.1), (0.9, 0.9)),
        (july_timestamp(1), july_timestamp(2), (91, 181), (0, 0)),
        (None, july_timestamp(2), (5, 5), (0, 0)),
    ]
    return make_df(
        spark,
        schemas.VOYAGES_SCHEMA,
        [
            (0, "V1", start, end, 1.0, *origin, *destination)
            for start, end, origin, destination in trips + invalid_trips
        ],
    )


def test_pagerank_matches_linear_system_solution(trips, voyages):
    areas = sorted({area for trip in trips for area in trip[2:]})
    counts = np.zeros((len(areas), len(areas)))
    for *_, origin, destination in trips:
        counts[areas.index(origin), areas.index(destination)] += 1
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(len(areas), 1 / len(areas))
            for row in counts
        ]
    )
    expected_ranks = np.linalg.solve(
        np.eye(len(areas)) - 0.85 * transition_matrix.T,
        np.full(len(areas), 0.15 / len(areas)),
    )
    ranks = values(port_network.compute_area_pagerank(voyages))
    assert [row[:4] for row in ranks] == [
        (*area, counts[i].sum(), counts[:, i].sum()) for i, area in enumerate(areas)
    ]
    assert [row[4] for row in ranks] == pytest.approx(expected_ranks, rel=0.001)
    assert math.fsum(row[4] for row in ranks) == pytest.approx(1)


def test_spread_follows_trips_in_time_order(trips, voyages):
    departure_counts = Counter(origin for *_, origin, _ in trips)
    earliest_arrivals = {
        min(
            departure_counts, key=lambda area: (-departure_counts[area], area)
        ): july_timestamp(1)
    }
    for departure, arrival, origin, destination in sorted(trips):
        if origin in earliest_arrivals and departure >= earliest_arrivals[origin]:
            earliest_arrivals[destination] = min(
                arrival, earliest_arrivals.get(destination, arrival)
            )
    expected = sorted(
        (*area, reached_at) for area, reached_at in earliest_arrivals.items()
    )
    assert (
        values(port_network.compute_earliest_spread_times(voyages, date(2025, 7, 1)))
        == expected
    )


def test_pagerank_and_spread_are_empty_without_trips(voyages):
    assert port_network.compute_area_pagerank(voyages.limit(0)).isEmpty()
    assert port_network.compute_earliest_spread_times(
        voyages.limit(0), date(2025, 7, 1)
    ).isEmpty()
