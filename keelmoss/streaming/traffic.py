"""Traffic reports maintained incrementally from the live voyage change log. They stay exact after retractions.

Medians and distinct vessel counts do not support retraction, but their underlying frequency counts do. Two tables
count voyages per route, by duration and by vessel. Updates read only new change log batches, and the reports read
only the counts. Map-side partial aggregation reduces skewed routes and vessels before the shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.analytics.reports import summarise_voyage_durations
from keelmoss.functions.numeric import exact_sum
from keelmoss.functions.times import DURATION_DIGITS
from keelmoss.operators.quantiles import build_histogram, quantile
from keelmoss.schemas import DOUBLE, TEXT, struct_of
from keelmoss.session import run_concurrently
from keelmoss.sources.changes import N_CHANGE_COLUMN, ChangeLog, count_table_spec, net
from keelmoss.sources.tables import TableSpec
from keelmoss.sources.warehouse import Warehouse
from keelmoss.streaming.voyages import LIVE_VOYAGES

_ROUTE_SCHEMA = struct_of(from_eez=TEXT, to_eez=TEXT)

ROUTE_LENGTHS = count_table_spec(
    "route_lengths", struct_of(_ROUTE_SCHEMA, days_at_sea=DOUBLE)
)
ROUTE_VESSELS = count_table_spec(
    "route_vessels", struct_of(_ROUTE_SCHEMA, vessel_id=TEXT)
)


def update_route_counts(warehouse: Warehouse) -> None:
    """Apply voyage inserts and retractions since the last call to the route counts. Safe while the stream runs."""
    change_log = ChangeLog(warehouse.open(LIVE_VOYAGES))
    tables = map(warehouse.open, (ROUTE_LENGTHS, ROUTE_VESSELS))
    run_concurrently(
        warehouse.spark, *(partial(change_log.count_into, table) for table in tables)
    )


def _counts(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    return net(warehouse.open(spec).read()).withColumn(
        "route", F.struct(*_ROUTE_SCHEMA.names)
    )


def voyage_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row with the voyage count, distinct vessel count and exact distribution of voyage durations."""
    counts = _counts(warehouse, ROUTE_VESSELS).agg(
        F.coalesce(F.sum(N_CHANGE_COLUMN), F.lit(0)).alias("n_rows"),
        F.count_distinct("vessel_id").alias("n_vessels"),
    )
    return summarise_voyage_durations(
        counts,
        build_histogram(
            _counts(warehouse, ROUTE_LENGTHS), [], "days_at_sea", N_CHANGE_COLUMN
        ),
    )


def route_traffic(warehouse: Warehouse) -> DataFrame:
    """Return voyage and vessel counts, and the total and median of non-null durations, per origin-destination pair.

    A null EEZ (the high seas) is treated as its own zone. Routes whose voyages were all retracted are omitted.
    """
    route_counts = (
        _counts(warehouse, ROUTE_VESSELS)
        .groupBy("route")
        .agg(F.sum(N_CHANGE_COLUMN).alias("n_voyages"), F.count("*").alias("n_vessels"))
    )
    duration_stats = (
        build_histogram(
            _counts(warehouse, ROUTE_LENGTHS), ["route"], "days_at_sea", N_CHANGE_COLUMN
        )
        .groupBy("route")
        .agg(
            exact_sum(F.col("days_at_sea") * F.col("n_equal"), DURATION_DIGITS).alias(
                "total_days"
            ),
            quantile("days_at_sea", 0.5).alias("median_days"),
        )
    )
    return (
        route_counts.join(duration_stats, "route", "left")
        .select("route.*", "*")
        .drop("route")
    )


def publish_traffic(warehouse: Warehouse) -> None:
    """Update the route counts and write the reports to ``traffic/voyage_summary`` and ``traffic/route_traffic``."""
    update_route_counts(warehouse)
    for report in (voyage_summary, route_traffic):
        warehouse.table(f"traffic/{report.__name__}").replace(report(warehouse))
