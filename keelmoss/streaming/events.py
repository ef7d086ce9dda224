"""Streaming event jobs: page ingestion, event upserts and feed monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelmoss import schemas
from keelmoss.functions.times import HOUR_SECONDS, elapsed_seconds, utc_date
from keelmoss.operators.events import KEPT, get_latest_deliveries
from keelmoss.operators.vessels import get_usable_vessel_ids
from keelmoss.plans.stages import get_rejected_pages, classify_event_pages
from keelmoss.schemas import DATE, DOUBLE, INT, LONG, TEXT, struct_of
from keelmoss.settings import Settings
from keelmoss.sources.scratch import materialise, materialise_columnar
from keelmoss.sources.tables import TableSpec
from keelmoss.sources.warehouse import Warehouse, stamped, with_load_time
from keelmoss.streaming.batches import Batch, start_job

# A delivery is late if it arrives more than this many hours after its event ended.
LATE_THRESHOLD_HOURS = 72

_ENTRY_SCHEMA = with_load_time(
    struct_of(
        struct_of(page_id=LONG, entry_index=INT), schemas.EVENTS_SCHEMA, outcome=TEXT
    )
)
_QUARANTINED_PAGE_SCHEMA = with_load_time(
    struct_of(schemas.INPUT_SCHEMAS["event_pages"], problem=TEXT)
)

INGESTED_EVENTS = TableSpec("ingested_events", _ENTRY_SCHEMA)
QUARANTINED_ENTRIES = TableSpec("quarantined_entries", _ENTRY_SCHEMA)
QUARANTINED_PAGES = TableSpec("quarantined_pages", _QUARANTINED_PAGE_SCHEMA)
EVENT_VERSIONS = TableSpec(
    "event_versions",
    struct_of(with_load_time(schemas.RAW_EVENT_SCHEMA), n_deliveries=LONG),
)
DAILY_ACTIVITY = TableSpec(
    "daily_activity",
    struct_of(
        event_date=DATE, event_type=TEXT, n_events=LONG, total_hrs=DOUBLE, n_late=LONG
    ),
)


def ingest_event_pages(
    pages: DataFrame,
    vessels: DataFrame,
    warehouse: Warehouse,
    settings: Settings | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest valid entries from a stream of event pages, and quarantine rejected entries and pages."""
    settings, vessel_ids = warehouse.window.follow(settings), materialise(
        get_usable_vessel_ids(vessels)
    )

    def process_batch(batch: Batch) -> None:
        classified_df = classify_event_pages(batch.rows, vessel_ids, settings)
        batch.append_to(
            warehouse.open(QUARANTINED_PAGES),
            get_rejected_pages(classified_df, "event_pages"),
        )
        batch.append_to(
            warehouse.open(QUARANTINED_ENTRIES),
            stamped(classified_df.filter(F.col("outcome") != KEPT)),
        )
        batch.append_to(
            warehouse.open(INGESTED_EVENTS),
            stamped(classified_df.filter(F.col("outcome") == KEPT)),
        )

    return start_job(
        "ingest_event_pages", pages, warehouse, process_batch, trigger_interval
    )


def upsert_events(
    deliveries: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest delivery of each event, regardless of arrival order; see :func:`read_latest_events`.

    Spark's state store holds the latest delivery per event ID, so a batch reads no table and writes only updated rows.
    """
    table = warehouse.open(EVENT_VERSIONS)

    def process_batch(batch: Batch) -> None:
        # Spark commits a batch's state only if its rows are computed, so materialise replayed batches too.
        versions = (
            batch.rows if batch.is_new_to(table) else materialise_columnar(batch.rows)
        )
        batch.append_to(table, versions, newest_versions)

    return start_job(
        "upsert_events",
        get_latest_deliveries(deliveries),
        warehouse,
        process_batch,
        trigger_interval,
        output_mode="update",
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each event, which is the one with the highest ``n_deliveries``."""
    return (
        versions.groupBy("event_id")
        .agg(F.max_by(F.struct("*"), "n_deliveries").alias("newest"))
        .select("newest.*")
    )


def read_latest_events(warehouse: Warehouse) -> DataFrame:
    """Read the latest delivery of each streamed event, with its delivery count."""
    return newest_versions(warehouse.open(EVENT_VERSIONS).read())


def daily_activity(deliveries: DataFrame) -> DataFrame:
    """Aggregate event counts, hours and late deliveries by start date and type, for batch or streaming input."""
    start = F.col("start_time")
    end = F.col("end_time")
    return (
        deliveries.dropna(subset=["start_time", "event_type"])
        .groupBy(utc_date(start).alias("event_date"), "event_type")
        .agg(
            F.count("*").alias("n_events"),
            F.coalesce(
                F.sum(elapsed_seconds(start, end)) / HOUR_SECONDS, F.lit(0.0)
            ).alias("total_hrs"),
            F.count_if(
                elapsed_seconds(end, F.col("loaded_at"))
                > LATE_THRESHOLD_HOURS * HOUR_SECONDS
            ).alias("n_late"),
        )
    )


def monitor_activity(
    deliveries: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the :func:`daily_activity` table. State is one row per day and type, so no watermark is needed."""
    table = warehouse.open(DAILY_ACTIVITY)

    def process_batch(batch: Batch) -> None:
        table.replace(batch.rows, batch.tags)

    return start_job(
        "monitor_activity",
        daily_activity(deliveries),
        warehouse,
        process_batch,
        trigger_interval,
        output_mode="complete",
    )
