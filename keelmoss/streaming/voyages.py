"""Streaming jobs that incrementally update voyages and scores, with corrections for late-arriving port visits.

Voyages are stored as change logs partitioned by arrival month. A late visit appends one voyage retraction and two
insertions, and applies the delta to the vessel's partial aggregates.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelmoss import schemas
from keelmoss.functions.numeric import is_finite
from keelmoss.operators.ocean import OceanSeries
from keelmoss.operators.sampling import with_ocean_samples
from keelmoss.operators.scoring import (
    PARTIAL_AGGREGATES_SCHEMA,
    merge_partial_aggregates,
    to_partial_aggregates,
    compute_idle_hours,
    score_fleet,
    select_scoring_events,
    signals_from_partial_aggregates,
)
from keelmoss.operators.vessels import get_usable_vessel_ids
from keelmoss.operators.voyages import (
    get_visits_with_load_date,
    get_load_date_range,
    port_visits,
)
from keelmoss.schemas import DATE, DOUBLE, TEXT, VOYAGES_WITHOUT_ID_SCHEMA, struct_of
from keelmoss.session import run_concurrently
from keelmoss.settings import Settings
from keelmoss.sources.changes import (
    BATCH,
    CHANGE_DATE,
    MONTH_COLUMN,
    N_CHANGE_COLUMN,
    ChangeLog,
    change_log_spec,
    net,
    invert_changes,
)
from keelmoss.sources.scratch import materialise, materialise_columnar
from keelmoss.sources.tables import Table, TableSpec
from keelmoss.sources.warehouse import Warehouse, stamped, with_load_time
from keelmoss.sources.window import WindowConflictError
from keelmoss.streaming.batches import Batch, start_job, with_month
from keelmoss.streaming.visits import VisitHistory

_OCEAN_SAMPLE_SCHEMA = struct_of(sst_celsius=DOUBLE, chl_mg_m3=DOUBLE)
_VESSEL_TALLIES_SCHEMA = struct_of(struct_of(vessel_id=TEXT), PARTIAL_AGGREGATES_SCHEMA)
_LOGGED_THROUGH = "logged_through"
_WINDOW = "window"

LIVE_VOYAGES = change_log_spec("live_voyages", VOYAGES_WITHOUT_ID_SCHEMA)
VOYAGE_HISTORY = change_log_spec(
    "voyage_history",
    struct_of(struct_of(**{CHANGE_DATE: DATE}), VOYAGES_WITHOUT_ID_SCHEMA),
)
SAMPLED_VOYAGES = change_log_spec(
    "sampled_voyages", struct_of(VOYAGES_WITHOUT_ID_SCHEMA, _OCEAN_SAMPLE_SCHEMA)
)
VOYAGE_TALLIES = TableSpec("voyage_tallies", _VESSEL_TALLIES_SCHEMA)
IDLE_TALLIES = TableSpec("idle_tallies", _VESSEL_TALLIES_SCHEMA)
LIVE_SCORES = TableSpec("live_scores", with_load_time(schemas.SCORES_SCHEMA))


def _with_arrival_month(changes: DataFrame) -> DataFrame:
    return with_month(changes, "port_arrival_time")


def maintain_voyages(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the voyages table. IDs are omitted because a late visit would renumber all later voyages."""
    visit_history = VisitHistory(warehouse, "visit_log")
    change_log = ChangeLog(warehouse.open(LIVE_VOYAGES))

    def process_batch(batch: Batch) -> None:
        batch.record_in(
            change_log, lambda: _with_arrival_month(visit_history.changes(batch.rows))
        )
        visit_history.take_in(batch, batch.rows)

    return start_job(
        "maintain_voyages", port_visits(events), warehouse, process_batch, every
    )


def live_voyages(warehouse: Warehouse) -> DataFrame:
    """Return the current voyages derived from the streamed port visits."""
    return ChangeLog(warehouse.open(LIVE_VOYAGES)).rows()


def log_voyage_changes(
    raw_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Log voyage insertions and retractions by the UTC load date of their port visits.

    The result is independent of batch boundaries and event arrival order.
    """
    visit_history = VisitHistory(warehouse, "dated_visit_log", dated=True)
    change_log = ChangeLog(warehouse.open(VOYAGE_HISTORY))

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(change_log.table) and not batch.rows.isEmpty():
            first_day, last_day = get_load_date_range(batch.rows)
            logged_through = date.fromisoformat(
                change_log.table.tags().get(_LOGGED_THROUGH, first_day.isoformat())
            )
            changes = _with_arrival_month(
                visit_history.daily_changes(
                    batch.rows, first_day, last_day, logged_through
                )
            )
            batch.record_in(
                change_log,
                lambda: changes,
                {_LOGGED_THROUGH: max(last_day, logged_through).isoformat()},
            )
        visit_history.take_in(batch, batch.rows)

    return start_job(
        "log_voyage_changes",
        get_visits_with_load_date(raw_events),
        warehouse,
        process_batch,
        every,
    )


def read_voyage_changes(warehouse: Warehouse) -> DataFrame:
    """Return the voyages that changed on each ``change_date``, with the net change in their row count."""
    return net(
        ChangeLog(warehouse.open(VOYAGE_HISTORY)).changes().drop(BATCH, MONTH_COLUMN)
    )


def read_voyages_as_of(warehouse: Warehouse, as_of_date: date) -> DataFrame:
    """Return a snapshot of the voyages as of the end of the given UTC date."""
    return ChangeLog(warehouse.open(VOYAGE_HISTORY)).rows(as_of=as_of_date)


def _with_samples(
    changes: DataFrame, change_log: ChangeLog, ocean: OceanSeries, settings: Settings
) -> DataFrame:
    """Add ocean samples to inserted voyages. Retractions reuse the stored sample, even if the grid has changed."""
    changes, voyage_key = materialise_columnar(_with_arrival_month(changes)), F.struct(
        *VOYAGES_WITHOUT_ID_SCHEMA.names
    )
    is_retraction = F.col(N_CHANGE_COLUMN) < 0
    retractions = changes.filter(is_retraction)
    affected_months = {
        month
        for (month,) in retractions.select(F.col(MONTH_COLUMN).cast("string"))
        .distinct()
        .collect()
    }
    stored_changes = change_log.changes(affected_months.__contains__).drop(BATCH)
    rows_to_retract = materialise_columnar(
        net(
            stored_changes.join(
                retractions.select(voyage_key.alias("voyage")),
                voyage_key == F.col("voyage"),
                "left_semi",
            )
        )
    )
    # A retraction removes every stored duplicate of the voyage, so reinsert those that should remain.
    remaining = net(
        retractions.unionByName(rows_to_retract.drop(*_OCEAN_SAMPLE_SCHEMA.names))
    )
    inserted, reinserted = (
        with_ocean_samples(df, ocean, settings, also=changes.columns)
        for df in (changes.filter(~is_retraction), remaining)
    )
    # Each voyage has at most one change, so insertions cannot cancel out and can skip the shuffle in net().
    return inserted.unionByName(
        net(reinserted.unionByName(invert_changes(rows_to_retract)))
    )


def add_up_tallies(tallies: DataFrame) -> DataFrame:
    """Merge the per-batch aggregate deltas into one row per vessel."""
    return merge_partial_aggregates(tallies, "vessel_id")


def _update_voyage_tallies(batch: Batch, change_log: ChangeLog, tallies: Table) -> None:
    """Append the batch's deltas. An infinite sample cannot be subtracted, so retracting one forces a full recompute."""
    changes = change_log.changes_after(batch.number - 1)
    has_infinite_sample = ~is_finite(F.col("sst_celsius")) | ~is_finite(
        F.col("chl_mg_m3")
    )
    if changes.filter((F.col(N_CHANGE_COLUMN) < 0) & has_infinite_sample).isEmpty():
        batch.append_to(
            tallies,
            add_up_tallies(
                to_partial_aggregates(changes, "vessel_id", copies=N_CHANGE_COLUMN)
            ),
            add_up_tallies,
        )
    else:
        tallies.replace(
            add_up_tallies(to_partial_aggregates(change_log.rows(), "vessel_id")),
            batch.tags,
        )


def maintain_scores(
    events: DataFrame,
    vessels: DataFrame,
    ocean: OceanSeries,
    warehouse: Warehouse,
    settings: Settings | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the whole fleet's scores to ``live_scores`` after every batch. Only new voyages are sampled.

    The first batch also ingests the events already in the warehouse, so the stream should contain only new events.
    The five pipeline stage tables are not modified, and the warehouse's window determines which months are sampled.
    """
    settings = warehouse.window.follow(settings)
    vessel_ids = materialise(get_usable_vessel_ids(vessels))
    visit_history = VisitHistory(warehouse, "scored_visit_log")
    sampled_log = ChangeLog(warehouse.open(SAMPLED_VOYAGES))
    voyage_agg_table, idle_agg_table, scores_table = map(
        warehouse.open, (VOYAGE_TALLIES, IDLE_TALLIES, LIVE_SCORES)
    )
    window = warehouse.window.describe()
    if scores_table.tags().get(_WINDOW, window) != window:
        raise WindowConflictError(
            "the window moved since these scores began; stream them into a new warehouse"
        )

    def process_batch(batch: Batch) -> None:
        batch_events = (
            batch.rows
            if batch.number
            else batch.rows.union(select_scoring_events(warehouse.read("events")))
        )
        batch.record_in(
            sampled_log,
            lambda: _with_samples(
                visit_history.changes(port_visits(batch_events)),
                sampled_log,
                ocean,
                settings,
            ),
        )
        idle_aggregates = add_up_tallies(
            to_partial_aggregates(compute_idle_hours(batch_events), "vessel_id")
        )
        run_concurrently(
            warehouse.spark,
            lambda: _update_voyage_tallies(batch, sampled_log, voyage_agg_table),
            lambda: batch.append_to(idle_agg_table, idle_aggregates, add_up_tallies),
            lambda: visit_history.take_in(batch, port_visits(batch_events)),
        )
        signals = materialise_columnar(
            signals_from_partial_aggregates(
                vessel_ids, voyage_agg_table.read(), idle_agg_table.read()
            )
        )
        scores_table.replace(
            stamped(score_fleet(signals, settings)), {**batch.tags, _WINDOW: window}
        )

    return start_job(
        "maintain_scores",
        select_scoring_events(events),
        warehouse,
        process_batch,
        every,
    )


def live_scores(warehouse: Warehouse) -> DataFrame:
    """Return the scores published by the latest batch."""
    return warehouse.open(LIVE_SCORES).read().drop("loaded_at")
