"""Tests comparing sketch estimates with exact brute-force results."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from keelmoss.analytics import sketches
from tests.builders import values


def truncate_to_month(timestamp):
    return timestamp.date().replace(day=1)


def test_vessel_sketches_merge_into_totals_without_double_counting(any_fleet):
    vessel_ids_by_group = defaultdict(list)
    for vessel_id, zone, start in values(
        any_fleet.events, "vessel_id", "eez", "start_time"
    ):
        if None not in (vessel_id, zone, start):
            for group in product([zone, None], [truncate_to_month(start), None]):
                vessel_ids_by_group[group].append(vessel_id)
    estimates = values(
        sketches.estimate_vessels_by_zone(
            sketches.zone_month_sketches(any_fleet.events)
        )
    )
    assert {(zone, month): counts for zone, month, *counts in estimates} == {
        group: [len(vessel_ids), pytest.approx(len(set(vessel_ids)), rel=0.05, abs=2)]
        for group, vessel_ids in vessel_ids_by_group.items()
    }


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    events = spark.range(300_000).selectExpr(
        "string(id % 200000) AS vessel_id", "'Z1' AS eez", "now() AS start_time"
    )
    sketches_df = sketches.zone_month_sketches(events)
    header_bytes = 40
    register_bytes = 2**sketches.SKETCH_BITS
    assert len(sketches_df.first()["vessel_sketch"]) == header_bytes + register_bytes
    assert sketches.estimate_vessels_by_zone(sketches_df).first()[
        "approx_vessels"
    ] == pytest.approx(200_000, rel=0.05)


def test_approximate_quantiles_are_within_rank_error_bound(any_fleet):
    vessel_types = dict(values(any_fleet.vessels, "vessel_id", "vessel_type_query"))
    durations_by_group = defaultdict(list)
    for vessel_id, departure, days in values(
        any_fleet.voyages, "vessel_id", "port_departure_time", "days_at_sea"
    ):
        if vessel_id in vessel_types and days is not None:
            durations_by_group[
                vessel_types[vessel_id], truncate_to_month(departure)
            ].append(days)
    quantile_rows = values(
        sketches.compute_voyage_quantiles(any_fleet.voyages, any_fleet.vessels)
    )
    assert [row[:3] for row in quantile_rows] == sorted(
        (*group, len(days)) for group, days in durations_by_group.items()
    )
    for vessel_type, month, count, *estimates in quantile_rows:
        days = np.array(durations_by_group[vessel_type, month])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (days < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (days <= estimate).sum() >= (quantile - 0.005) * count - 1
