"""Graph analytics on voyages between port areas: hub ranks, frequent routes and earliest spread times.

A port area is a one-degree grid cell. There are at most 181 x 361 = 65,341 of them, so tables with one
row per area are broadcast, while trips and routes stay distributed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.times import midnight
from keelmoss.operators.voyages import has_both_times, has_valid_endpoints
from keelmoss.sources.scratch import materialise

DAMPING = 0.85

_AREAS_PER_ROW = 361

# Number of PageRank iterations between convergence checks. Lineage is truncated at each check.
_CONVERGENCE_CHECK_INTERVAL = 4

_PRUNING_INTERVAL = 3


def _area_id(lat: str, lon: str) -> Column:
    """Return a row-major area id, ordered south to north and then west to east."""
    return (F.floor(lat) * _AREAS_PER_ROW + F.floor(lon) + 180).cast("int")


def _decode_area_id(area: str, prefix: str = "") -> list[Column]:
    return [
        F.floor(F.col(area) / _AREAS_PER_ROW).cast("int").alias(f"{prefix}lat_cell"),
        (F.pmod(area, F.lit(_AREAS_PER_ROW)) - 180).alias(f"{prefix}lon_cell"),
    ]


def _get_inter_area_trips(voyages: DataFrame) -> DataFrame:
    """Return voyages between different areas that have known departure and arrival times."""
    trips = voyages.filter(has_both_times() & has_valid_endpoints()).select(
        _area_id("from_lat", "from_lon").alias("origin"),
        _area_id("to_lat", "to_lon").alias("destination"),
        "port_departure_time",
        "port_arrival_time",
    )
    return trips.filter(F.col("origin") != F.col("destination"))


def _count_trips_by_route(voyages: DataFrame) -> DataFrame:
    return materialise(
        _get_inter_area_trips(voyages)
        .groupBy("origin", "destination")
        .agg(F.count("*").alias("n_trips"))
    )


def find_frequent_routes(voyages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find routes that account for at least ``min_share`` of all trips.

    Map-side aggregation makes counting as cheap as a sketch here, so ``n_trips`` is exact.
    """
    routes = _count_trips_by_route(voyages)
    frequent_routes = routes.filter(
        F.col("n_trips") / routes.agg(F.sum("n_trips")).scalar() >= min_share
    )
    return frequent_routes.select(
        *_decode_area_id("origin", "from_"),
        *_decode_area_id("destination", "to_"),
        "n_trips",
    )


def _propagate_weights(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Run one PageRank iteration, returning each area's new ``weight`` and its previous value as ``last_weight``."""
    origin_weights = weights.select(F.col("area").alias("origin"), "weight")
    return (
        edges.join(F.broadcast(origin_weights), "origin")
        .groupBy(F.col("destination").alias("area"))
        .agg(
            F.expr("1 + sum(share * weight)").alias("weight"),
            F.expr("max(weight) FILTER (WHERE origin = destination)").alias(
                "last_weight"
            ),
        )
    )


def _iterate_until_converged(
    edges: DataFrame, weights: DataFrame, max_change: float
) -> DataFrame:
    """Propagate weights until none changes by more than ``max_change``.

    Edges are partitioned by destination and cached, so iterations do not shuffle. Lost partitions are recomputed
    from the checkpoint.
    """
    partitioned_edges = edges.repartition(
        max(1, edges.rdd.getNumPartitions()), "destination"
    ).cache()
    try:
        while True:
            for _ in range(_CONVERGENCE_CHECK_INTERVAL):
                weights = _propagate_weights(partitioned_edges, weights)
            weights = materialise(weights)
            if weights.filter(
                F.abs(F.col("weight") - F.col("last_weight")) > max_change
            ).isEmpty():
                return weights
    finally:
        partitioned_edges.unpersist()


def compute_area_pagerank(
    voyages: DataFrame, damping: float = DAMPING, tolerance: float = 0.001
) -> DataFrame:
    """Compute each area's departures, arrivals and trip-weighted PageRank, converged to the relative ``tolerance``.

    Dangling nodes (areas without departures) distribute their rank uniformly, as teleportation does, so ranks are
    proportional to the solution of ``weight = 1 + damping * incoming weight`` and no iteration needs a global sum.
    Once no weight changes by more than e in an iteration, each weight and their sum have a relative error of at most e.
    """
    routes = _count_trips_by_route(voyages)
    n_trips = F.col("n_trips")
    zero = F.lit(0).cast("long")
    endpoints = F.stack(
        F.lit(2), "origin", n_trips, zero, "destination", zero, n_trips
    ).alias("area", "out", "in")
    areas = materialise(
        routes.select(endpoints)
        .groupBy("area")
        .agg(F.sum("out").alias("n_departures"), F.sum("in").alias("n_arrivals"))
    )
    edges = routes.join(F.broadcast(areas), F.col("origin") == F.col("area")).select(
        "origin",
        "destination",
        (damping * n_trips / F.col("n_departures")).alias("share"),
    )
    # Add zero-weight self-loops so that every area and its previous weight appear in each iteration's output.
    edges = materialise(edges.union(areas.select("area", "area", F.lit(0.0))))

    initial_weights = areas.select("area", F.lit(1 / (1 - damping)).alias("weight"))
    weights = _iterate_until_converged(
        edges, initial_weights, max_change=tolerance / (2 + tolerance)
    )
    hub_rank = (F.col("weight") / weights.agg(F.sum("weight")).scalar()).alias(
        "hub_rank"
    )
    return areas.join(F.broadcast(weights), "area").select(
        *_decode_area_id("area"), "n_departures", "n_arrivals", hub_rank
    )


def _relax_arrival_times(
    reached: DataFrame, frontier: DataFrame, trips: DataFrame
) -> DataFrame:
    """Update each area's earliest arrival using trips from ``frontier``, keeping the previous time as ``known``."""
    join_condition = (F.col("origin") == F.col("area")) & (
        F.col("port_departure_time") >= F.col("reached_at")
    )
    arrivals = trips.join(F.broadcast(frontier), join_condition).select(
        "destination", "port_arrival_time", F.lit(None)
    )
    return (
        reached.select("area", "reached_at", F.col("reached_at").alias("known"))
        .union(arrivals)
        .groupBy("area")
        .agg(F.min("reached_at").alias("reached_at"), F.min("known").alias("known"))
    )


def compute_earliest_spread_times(voyages: DataFrame, start: date) -> DataFrame:
    """Compute the earliest time that biofouling present in the busiest area on ``start`` could reach each other area.

    Fouling spreads on any trip that departs an area once it has been reached. Each iteration relaxes the trips from
    areas whose arrival time just improved, until none improves. Trips that arrive too late to improve their
    destination, which is soon nearly all of them, are pruned periodically.
    """
    trips = materialise(_get_inter_area_trips(voyages))
    source_area = (
        trips.groupBy("origin").count().orderBy(F.desc("count"), "origin").limit(1)
    )
    reached = frontier = materialise(
        source_area.select(
            F.col("origin").alias("area"), midnight(start).alias("reached_at")
        )
    )
    prune_condition = (F.col("destination") == F.col("area")) & (
        F.col("port_arrival_time") >= F.col("reached_at")
    )
    iteration = 0
    while not frontier.isEmpty():
        reached = materialise(_relax_arrival_times(reached, frontier, trips))
        frontier = reached.filter(~F.col("reached_at").eqNullSafe(F.col("known")))
        iteration += 1
        if iteration % _PRUNING_INTERVAL == 0:
            trips = materialise(
                trips.join(F.broadcast(reached), prune_condition, "left_anti")
            )
    return reached.select(*_decode_area_id("area"), "reached_at")
