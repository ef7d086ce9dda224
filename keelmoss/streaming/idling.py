"""Streaming jobs that derive idle spells and berth waits from loitering events. Both write change logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelmoss.analytics.activity import (
    MAX_BERTH_DELAY_MICROS,
    MAX_SESSION_GAP_MICROS,
    idle_spells,
    filter_positive_duration_events,
    with_next_port_visit,
)
from keelmoss.functions.times import add_micros
from keelmoss.operators.events import filter_events_by_type
from keelmoss.schemas import (
    BOOLEAN,
    DOUBLE,
    LOITERING,
    LONG,
    PORT_VISIT,
    TEXT,
    TIME,
    struct_of,
)
from keelmoss.sources.changes import (
    ChangeLog,
    change_log_spec,
    compute_changes,
    replay_changes,
)
from keelmoss.sources.scratch import materialise_columnar
from keelmoss.sources.warehouse import Warehouse
from keelmoss.streaming.batches import Batch, Horizon, by_month, start_job, with_month

# An idle spell of this many hours gives larvae time to settle on the hull.
ALERT_THRESHOLD_HOURS = 48.0

_WAIT_SCHEMA = struct_of(vessel_id=TEXT, start_time=TIME, end_time=TIME)
_IDLE_SPELL_SCHEMA = struct_of(
    vessel_id=TEXT, spell_start=TIME, spell_end=TIME, spell_hrs=DOUBLE, n_events=LONG
)

IDLE_SPELLS = change_log_spec(
    "idle_spells", struct_of(_IDLE_SPELL_SCHEMA, is_alert=BOOLEAN)
)
ARRIVAL_LOG = by_month(
    "arrival_log", struct_of(vessel_id=TEXT, start_time=TIME, eez=TEXT)
)
WAITS = change_log_spec(
    "waits", struct_of(_WAIT_SCHEMA, port_arrival_time=TIME, port_eez=TEXT)
)


def watch_idle_spells(
    events: DataFrame,
    warehouse: Warehouse,
    alert_hours: float = ALERT_THRESHOLD_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionise loitering events into idle spells and flag long ones as alerts.

    Short spells are stored too, because late-arriving events may extend or merge them.
    """
    change_log = ChangeLog(warehouse.open(IDLE_SPELLS))
    session_bounds = add_micros(
        F.col("start_time"), -MAX_SESSION_GAP_MICROS
    ), add_micros(F.col("end_time"), MAX_SESSION_GAP_MICROS)

    def compute_spell_changes(batch_df: DataFrame) -> DataFrame:
        horizon = Horizon(batch_df, *session_bounds)
        overlapping_changes = horizon.within(
            change_log.changes(horizon.reaches),
            F.col("spell_start"),
            F.col("spell_end"),
        )
        existing_spells = materialise_columnar(replay_changes(overlapping_changes))
        updated_spells = idle_spells(batch_df, existing_spells).withColumn(
            "is_alert", F.col("spell_hrs") >= alert_hours
        )
        return compute_changes(existing_spells, with_month(updated_spells, "spell_end"))

    def process_batch(batch: Batch) -> None:
        batch.record_in(change_log, lambda: compute_spell_changes(batch.rows))

    loitering = filter_positive_duration_events(events, LOITERING).select(
        "event_type", *_WAIT_SCHEMA.names
    )
    return start_job("watch_idle_spells", loitering, warehouse, process_batch, every)


def idle_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the stored idle spells that are flagged as alerts."""
    return (
        ChangeLog(warehouse.open(IDLE_SPELLS))
        .rows()
        .filter("is_alert")
        .select(*_IDLE_SPELL_SCHEMA.names)
    )


def match_waits(
    loitering: DataFrame,
    visits: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Match each loitering event to the port visit that starts shortly after it, regardless of delivery order.

    A stream-stream join would keep both streams entirely in executor state and compare all row pairs per vessel.
    """
    arrivals_table = warehouse.open(ARRIVAL_LOG)
    change_log = ChangeLog(warehouse.open(WAITS))
    is_visit = F.col("event_type") == PORT_VISIT
    start = F.col("start_time")
    end = F.col("end_time")
    # A visit can only match waits that end within this range.
    wait_end_bounds = add_micros(start, -MAX_BERTH_DELAY_MICROS), start

    def compute_wait_changes(batch_df: DataFrame) -> DataFrame:
        horizon = Horizon(
            batch_df,
            *(F.when(is_visit, bound).otherwise(end) for bound in wait_end_bounds)
        )
        existing_waits = materialise_columnar(
            replay_changes(
                horizon.within(change_log.changes(horizon.reaches), end, end)
            )
        )
        waits = (
            existing_waits.select(*_WAIT_SCHEMA.names)
            .union(batch_df.filter(~is_visit).select(*_WAIT_SCHEMA.names))
            .distinct()
        )
        updated_waits = with_next_port_visit(
            waits,
            horizon.within(arrivals_table.read(only=horizon.reaches), *wait_end_bounds),
        )
        return compute_changes(existing_waits, with_month(updated_waits, "end_time"))

    def process_batch(batch: Batch) -> None:
        batch.append_to(
            arrivals_table, with_month(batch.rows.filter(is_visit), "start_time")
        )
        batch.record_in(change_log, lambda: compute_wait_changes(batch.rows))

    columns = ["event_type", *_WAIT_SCHEMA.names, "eez"]
    valid_visits = filter_events_by_type(visits, PORT_VISIT).filter(
        F.isnotnull("start_time")
    )
    combined_events = (
        filter_positive_duration_events(loitering, LOITERING)
        .select(*columns)
        .union(valid_visits.select(*columns))
    )
    return start_job("match_waits", combined_events, warehouse, process_batch, every)


def read_anchorage_waits(warehouse: Warehouse) -> DataFrame:
    """Read the berth waits: stored loitering events that were matched to a port visit."""
    return (
        ChangeLog(warehouse.open(WAITS)).rows().filter(F.isnotnull("port_arrival_time"))
    )
