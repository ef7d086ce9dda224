"""Entry points that modify the stored vessels and events while keeping all five tables consistent.

Each table write is atomic and each step is idempotent, so a failed job can be completed by rerunning it. Voyage and
sample ids are contiguous across the whole fleet, so one changed port visit renumbers them, and the derived tables are
rebuilt rather than updated incrementally. Excluding whole vessels does not affect other voyages, so in that case the
stored voyages are only renumbered, provided they are known to be current.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.times import midnight
from keelmoss.operators.events import KEPT
from keelmoss.operators.joins import sparse_left_join
from keelmoss.operators.vessels import is_active, get_usable_vessel_ids
from keelmoss.operators.voyages import drop_vessel_voyages
from keelmoss.plans import runs, stages, updates
from keelmoss.plans.stages import Grids, Summary
from keelmoss.settings import Settings
from keelmoss.sources.inputs import InputTables
from keelmoss.sources.scratch import materialise, materialise_columnar, scratch_scope
from keelmoss.sources.warehouse import Warehouse

# Reasons for archiving a row.
INACTIVE = "inactive"
EXCLUDED = "excluded"
VESSEL_RETIRED = "vessel_retired"
EXPIRED = "ended_before_window"


def _rebuild_derived(
    warehouse: Warehouse,
    cells: Grids,
    settings: Settings,
    voyages: DataFrame | None = None,
) -> None:
    runs.rebuild_derived(
        warehouse.read("vessels"),
        warehouse.read("events"),
        cells,
        warehouse,
        settings,
        voyages,
    )


def drop_excluded_vessels(warehouse: Warehouse, vessels: DataFrame) -> DataFrame:
    """Filter out downloaded vessels that were excluded by :func:`exclude_vessels`."""
    excluded = warehouse.archive("vessels").read().filter(F.col("reason") == EXCLUDED)
    return vessels.join(excluded, "vessel_id", "left_anti")


@scratch_scope()
def refresh_from_download(
    warehouse: Warehouse,
    download: InputTables,
    cells: Grids,
    settings: Settings | None = None,
) -> Summary:
    """Upsert a download's saved pages into the stored vessels and events by id, and rebuild the derived tables.

    Uses the warehouse's analysis window, so expired rows are not reloaded, and rejects ``settings`` with a different
    window. A retired vessel that is active again is restored with only its downloaded events, unless it was excluded.

    Invalid pages, and entries with a malformed timestamp or a missing id, are quarantined with the reason. Returns
    the counts of inserted, replaced and kept vessels and events, the window, and each table's row count.
    """
    settings = warehouse.window.follow(settings)
    extracted = stages.extract_vessels(
        warehouse, download.read("vessel_pages"), download.search_scope(), settings
    )
    vessels = materialise(drop_excluded_vessels(warehouse, extracted))
    classified = stages.classify_event_pages(
        download.read("event_pages"), get_usable_vessel_ids(vessels), settings
    )
    stages.quarantine_rejected_events(warehouse, classified)
    updates.upsert_vessels(warehouse, vessels)
    warehouse.readmit_vessels()
    updates.upsert_events(warehouse, classified.filter(F.col("outcome") == KEPT))
    _rebuild_derived(warehouse, cells, settings)
    outcomes = {
        name: warehouse.keyed(name).last_outcomes() for name in ("vessels", "events")
    }
    return runs.report_state(warehouse, "refreshed", **outcomes)


def _move_to_archive(
    warehouse: Warehouse, name: str, with_reason: Callable[[DataFrame], DataFrame]
) -> None:
    """Archive the rows that ``with_reason`` gives a non-null ``reason``, and only then delete them from the table.

    If a previous attempt failed between the two steps, the rows it archived are not archived again.
    """
    archive = warehouse.archive(name)
    to_archive = with_reason(warehouse.table(name).read()).filter(F.isnotnull("reason"))
    if archive.tags().get("rows_still_stored"):
        to_archive = to_archive.select(*archive.read().columns).exceptAll(
            archive.read()
        )
    archive.append(to_archive, {"rows_still_stored": True})
    warehouse.keyed(name).retain(lambda df: with_reason(df).filter(F.isnull("reason")))
    archive.tag({"rows_still_stored": False})


def _archive_vessels(
    warehouse: Warehouse, vessel_reasons: DataFrame, fallback_event_reason: Column
) -> None:
    """Archive the stored vessels in ``vessel_reasons``, their events, and other events with a non-null reason."""
    retired = materialise_columnar(vessel_reasons.select("vessel_id", "reason"))
    event_reason = F.when(F.isnotnull("reason"), VESSEL_RETIRED).otherwise(
        fallback_event_reason
    )

    def join_reason(df: DataFrame) -> DataFrame:
        return sparse_left_join(df, "vessel_id", retired)

    # Archive events first: a retry relies on the stored vessels to determine which events to archive.
    _move_to_archive(
        warehouse,
        "events",
        lambda events: join_reason(events).withColumn("reason", event_reason),
    )
    _move_to_archive(warehouse, "vessels", join_reason)


@scratch_scope()
def advance_analysis_window(
    warehouse: Warehouse,
    cells: Grids,
    new_start: date,
    settings: Settings | None = None,
) -> Summary:
    """Retire vessels that last transmitted before ``new_start``, and rebuild the derived tables from that date.

    Their events are also removed, as are all events that ended before that date. Removed rows move to
    ``archived_vessels`` and ``archived_events`` with a ``reason``; all other rows are unchanged. The warehouse persists
    the new window for later jobs. Returns the window and each table's row count ``before`` and ``after``.
    """
    new_settings = warehouse.window.begin_move(new_start, settings)
    counts_before = warehouse.state()["rows"]
    inactive = (
        warehouse.read("vessels")
        .filter(~is_active(new_settings))
        .withColumn("reason", F.lit(INACTIVE))
    )
    _archive_vessels(
        warehouse, inactive, F.when(F.col("end_time") < midnight(new_start), EXPIRED)
    )
    _rebuild_derived(warehouse, cells, new_settings)
    warehouse.window.record(new_settings)
    state = runs.report_state(warehouse, "moved the window", before=counts_before)
    return {"window": state["window"], "before": counts_before, "after": state["rows"]}


@scratch_scope()
def exclude_vessels(
    warehouse: Warehouse,
    vessel_ids: DataFrame,
    cells: Grids,
    settings: Settings | None = None,
) -> Summary:
    """Archive the given vessels and their events, exclude them from later refreshes, and rebuild the derived tables.

    Scores are normalised by the fleet's maximum exposure, so a single false identity can distort them all. Duplicate
    ids are allowed; null and unknown ids are ignored. Only a full run restores the excluded vessels.
    Returns the window and each table's row count ``before`` and ``after``.
    """
    settings = warehouse.window.follow(settings)
    counts_before = warehouse.state()["rows"]
    excluded = warehouse.read("vessels").join(
        vessel_ids.select("vessel_id").distinct(), "vessel_id", "left_semi"
    )
    excluded = materialise_columnar(excluded.select("vessel_id"))
    voyages = (
        drop_vessel_voyages(warehouse.read("voyages"), excluded)
        if stages.voyages_are_current(warehouse)
        else None
    )
    _archive_vessels(
        warehouse, excluded.withColumn("reason", F.lit(EXCLUDED)), F.lit(None)
    )
    _rebuild_derived(warehouse, cells, settings, voyages)
    state = runs.report_state(warehouse, "excluded vessels", before=counts_before)
    return {"window": state["window"], "before": counts_before, "after": state["rows"]}
