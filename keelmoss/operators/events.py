"""Stage 2: transform event feed entries into the events table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.functions.numeric import nan_to_null
from keelmoss.functions.times import duration_hours, midnight, parse_utc
from keelmoss.functions.values import first_element
from keelmoss.settings import DEFAULT_SETTINGS, Settings

# Validation outcomes for an entry.
KEPT = "kept"
BAD_TIME = "bad_time"
OUTSIDE_FLEET = "outside_fleet"
OUTSIDE_WINDOW = "outside_window"

# Columns taken from an entry unchanged, with their JSON paths.
_PASSTHROUGH_FIELDS = {
    "event_id": "id",
    "vessel_id": "vessel.id",
    "event_type": "type",
    "lat": "position.lat",
    "lon": "position.lon",
    "dist_from_shore_start_km": "distances.startDistanceFromShoreKm",
    "dist_from_shore_end_km": "distances.endDistanceFromShoreKm",
    "dist_from_port_start_km": "distances.startDistanceFromPortKm",
    "dist_from_port_end_km": "distances.endDistanceFromPortKm",
}


def with_duration(events: DataFrame) -> DataFrame:
    """Add ``duration_hrs``, which is negative where the end precedes the start."""
    return events.withColumn(
        "duration_hrs", duration_hours(F.col("start_time"), F.col("end_time"))
    )


def flatten_events(entries: DataFrame) -> DataFrame:
    """Flatten each feed ``entry`` into typed columns.

    Malformed and missing timestamps both parse to null; ``bad_time`` flags only the malformed ones.
    """
    start = F.col("entry.start")
    end = F.col("entry.end")
    flattened = entries.withColumns(
        {
            **{
                name: F.col(f"entry.{path}")
                for name, path in _PASSTHROUGH_FIELDS.items()
            },
            "start_time": parse_utc(start),
            "end_time": parse_utc(end),
            "eez": first_element(F.col("entry.regions.eez")),
            "major_fao": first_element(F.col("entry.regions.majorFao")),
        }
    )
    has_bad_time = (start.isNotNull() & F.isnull("start_time")) | (
        end.isNotNull() & F.isnull("end_time")
    )
    page_columns = [name for name in entries.columns if name != "entry"]
    return with_duration(flattened).select(
        *page_columns, *schemas.EVENTS_SCHEMA.names, has_bad_time.alias("bad_time")
    )


def outside_window(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """True for events that end before the analysis window or start after it. Null comparisons count as false."""
    too_early = F.col("end_time") < midnight(settings.date_from)
    too_late = F.col("start_time") >= midnight(settings.day_after)
    return F.coalesce(too_early | too_late, F.lit(False))


def classify_events(
    events: DataFrame, fleet_ids: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add an ``outcome`` to each flattened entry: ``kept``, or the first rejection reason that applies."""
    joined = events.join(
        fleet_ids.withColumn("in_fleet", F.lit(True)), "vessel_id", "left"
    )
    outcome = (
        F.when(F.col("bad_time"), BAD_TIME)
        .when(F.isnull("in_fleet"), OUTSIDE_FLEET)
        .when(outside_window(settings), OUTSIDE_WINDOW)
        .otherwise(KEPT)
    )
    return joined.select(*events.columns, outcome.alias("outcome"))


def filter_events_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events with a non-null ``vessel_id`` whose type exactly matches one of ``event_types``."""
    return events.filter(
        F.col("event_type").isin(*event_types) & F.col("vessel_id").isNotNull()
    )


def get_latest_deliveries(
    deliveries: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Deduplicate by event id, keeping the whole latest delivery and adding ``n_deliveries``. Null ids are dropped.

    Ties are broken by latest end time and then by the greatest remaining values, so row order never matters.
    Existing ``n_deliveries`` counts are summed, so results can be merged incrementally.
    ``extra_aggregates`` adds named aggregates over each event's deliveries. Columns unused downstream may be absent.
    """
    columns = [
        name for name in schemas.RAW_EVENT_SCHEMA.names if name in deliveries.columns
    ]
    order_columns = ["loaded_at", "end_time"]
    order_columns += [
        name for name in columns if name not in ("event_id", *order_columns)
    ]
    double_columns = [
        name
        for name in columns
        if schemas.RAW_EVENT_SCHEMA[name].dataType == schemas.DOUBLE
    ]
    delivery_count = (
        F.col("n_deliveries") if "n_deliveries" in deliveries.columns else F.lit(1)
    )
    aggregates = {"n_deliveries": F.sum(delivery_count), **extra_aggregates}
    return (
        deliveries.filter(F.col("event_id").isNotNull())
        .withColumns({name: nan_to_null(F.col(name)) for name in double_columns})
        .groupBy("event_id")
        .agg(
            F.max(F.struct(*order_columns)).alias("latest"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("event_id", "latest.*", *aggregates)
        .select(*columns, "loaded_at", *aggregates)
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate a download by event id, keeping the entry that was saved last."""
    payload = F.struct(
        *(name for name in schemas.EVENTS_SCHEMA.names if name != "event_id")
    )
    latest = F.max_by(payload, F.struct("page_id", "entry_index")).alias("last")
    deduplicated = (
        entries.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(latest)
    )
    return deduplicated.select("event_id", "last.*").select(
        *schemas.EVENTS_SCHEMA.names
    )
