"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.times import utc_month

# HyperLogLog sketches with 2^14 registers are capped at about 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def zone_month_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of vessel ids for each EEZ and month."""
    return (
        events.dropna(subset=["vessel_id", "eez", "start_time"])
        .groupBy("eez", utc_month(F.col("start_time")).alias("event_month"))
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("vessel_id", SKETCH_BITS).alias("vessel_sketch"),
        )
    )


def estimate_vessels_by_zone(sketches: DataFrame) -> DataFrame:
    """Merge sketches into event counts and distinct vessel estimates by zone and month, by zone, by month and overall.

    The grand total row is always present, with zeros if the input is empty.
    """
    zone, month = F.col("eez"), F.col("event_month")
    aggregates = (
        F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events"),
        F.hll_sketch_estimate(F.hll_union_agg("vessel_sketch", True)).alias(
            "approx_vessels"
        ),
    )
    subtotals = sketches.groupingSets(
        [[zone, month], [zone], [month]], zone, month
    ).agg(*aggregates)
    return subtotals.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def compute_voyage_quantiles(voyages: DataFrame, vessels: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 voyage durations for each vessel type and departure month."""
    estimates = F.percentile_approx(
        "days_at_sea", list(_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        voyages.filter(F.isnotnull("days_at_sea"))
        .join(vessels.select("vessel_id", "vessel_type_query"), "vessel_id")
        .groupBy(
            "vessel_type_query",
            utc_month(F.col("port_departure_time")).alias("departure_month"),
        )
        .agg(
            F.count("*").alias("n_voyages"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
