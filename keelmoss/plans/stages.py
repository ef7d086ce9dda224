"""Jobs for the five pipeline stages. Each overwrites one table and returns a summary of its output.

Counts are collected as observed metrics during the write. A stage rereads its output only for metrics that cannot be
observed: distinct vessels, quantiles, free-text types and the highest scores.
"""

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.analytics import reports
from keelmoss.functions.exposure import BANDS
from keelmoss.operators import grids
from keelmoss.operators.events import BAD_TIME, KEPT, flatten_events, classify_events
from keelmoss.operators.ocean import OceanSeries, OceanGrid
from keelmoss.operators.sampling import build_environmental_table
from keelmoss.operators.scoring import score_fleet, compute_vessel_signals
from keelmoss.operators.vessels import (
    flatten_vessels,
    select_fleet,
    get_usable_vessel_ids,
)
from keelmoss.operators.voyages import derive_voyages
from keelmoss.session import run_concurrently
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.pages import explode_page_entries
from keelmoss.sources.scratch import materialise, materialise_columnar, scratch_scope
from keelmoss.sources.tables import Tags
from keelmoss.sources.warehouse import Warehouse, stamped

logger = logging.getLogger(__name__)

Summary = dict[str, Any]

# Either raw grid cells or grids that are already downsampled and packed.
Grids = DataFrame | OceanSeries

# Lineage tag on the voyages table: the load paths of the source events and of the voyages derived from them.
_CONSISTENT_LOADS_KEY = "agreeing_loads"


def _log_summary(table: str, **summary: Any) -> Summary:
    logger.info("stored %s: %s", table, summary)
    return summary


def get_rejected_pages(parsed: DataFrame, input_name: str) -> DataFrame:
    """Return the failed and unparseable pages, with their original columns and their ``problem``."""
    return stamped(
        parsed.filter(F.isnotnull("problem")).select(
            *schemas.INPUT_SCHEMAS[input_name].names, "problem"
        )
    )


def _classify_entries(
    pages: DataFrame, fleet_ids: DataFrame, settings: Settings
) -> DataFrame:
    flattened = flatten_events(
        explode_page_entries(pages, schemas.EVENT_ENTRY_SCHEMA, with_bad_pages=True)
    )
    return classify_events(flattened, fleet_ids, settings).withColumn(
        "outcome", F.when(F.isnull("problem"), F.col("outcome"))
    )


def classify_event_pages(
    pages: DataFrame, fleet_ids: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse event pages and materialise them for reuse. Entries get an ``outcome`` and bad pages a ``problem``."""
    return materialise_columnar(_classify_entries(pages, fleet_ids, settings))


def quarantine_rejected_events(warehouse: Warehouse, classified: DataFrame) -> None:
    """Quarantine bad event pages with their ``problem``, and entries with malformed timestamps with a ``reason``."""
    malformed = classified.filter(F.col("outcome") == BAD_TIME)
    entries = malformed.select(
        "page_id",
        "entry_index",
        *schemas.EVENTS_SCHEMA.names,
        F.col("outcome").alias("reason"),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("rejected_event_pages").replace(
            get_rejected_pages(classified, "event_pages")
        ),
        lambda: warehouse.table("malformed_events").replace(stamped(entries)),
    )


def extract_vessels(
    warehouse: Warehouse, pages: DataFrame, scope: DataFrame, settings: Settings
) -> DataFrame:
    """Extract the fleet from saved search pages, quarantining bad pages with their ``problem``."""
    parsed = materialise_columnar(
        flatten_vessels(
            explode_page_entries(
                pages, schemas.VESSEL_ENTRY_SCHEMA, with_bad_pages=True
            )
        )
    )
    warehouse.table("rejected_vessel_pages").replace(
        get_rejected_pages(parsed, "vessel_pages")
    )
    return select_fleet(parsed.filter(F.isnull("problem")), scope, settings)


def extract_valid_entries(
    pages: DataFrame, vessels: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the event entries that stage 2 would store, with their page id and entry index."""
    return classify_event_pages(pages, get_usable_vessel_ids(vessels), settings).filter(
        F.col("outcome") == KEPT
    )


@scratch_scope()
def load_vessels(
    warehouse: Warehouse,
    pages: DataFrame,
    scope: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    tags: Tags | None = None,
) -> Summary:
    """Stage 1: load the fleet from the saved search pages. This truncates the other four tables."""
    vessels = extract_vessels(warehouse, pages, scope, settings)
    return _log_summary(
        "vessels",
        **warehouse.reload(
            "vessels", vessels, tags, {"n_usable": F.count_if("usable")}
        ),
    )


@scratch_scope()
def load_events(
    warehouse: Warehouse,
    pages: DataFrame,
    vessels: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    tags: Tags | None = None,
) -> Summary:
    """Stage 2: load usable vessels' events that overlap the analysis window, from the pages of all feeds.

    Event types are free text and may have high cardinality, so their counts go to the ``event_type_counts`` table.
    """
    routed = _classify_entries(
        pages, get_usable_vessel_ids(vessels), settings
    ).withColumn("route", F.coalesce("outcome", "problem"))
    rows_to_write = routed.filter(
        F.isnotnull("problem") | F.col("outcome").isin(KEPT, BAD_TIME)
    )
    warehouse.table("events").replace_routed(
        stamped(rows_to_write),
        KEPT,
        lambda rejected: quarantine_rejected_events(warehouse, rejected),
        tags,
    )
    warehouse.table("event_type_counts").replace(
        reports.count_events_by_type(warehouse.read("events"))
    )
    return _log_summary("events", n_rows=warehouse.table("events").count())


def voyages_are_current(warehouse: Warehouse) -> bool:
    """Return whether the stored voyages were derived from the stored events and neither has changed since stage 3."""
    events_table = warehouse.table("events")
    voyages_table = warehouse.table("voyages")
    return voyages_table.tags().get(_CONSISTENT_LOADS_KEY) == [
        events_table.paths(),
        voyages_table.paths(),
    ]


@scratch_scope()
def load_voyages(
    warehouse: Warehouse,
    events: DataFrame,
    tags: Tags | None = None,
    known: DataFrame | None = None,
) -> Summary:
    """Stage 3: load the voyages and summarise their durations. This truncates the samples, which reference voyage ids.

    Pass precomputed voyages for these events as ``known`` to avoid deriving them again.
    """
    event_paths = warehouse.table("events").paths()
    table = warehouse.table("voyages")
    from_stored_events = bool(event_paths) and events.sameSemantics(
        warehouse.read("events")
    )
    warehouse.reload(
        "voyages", derive_voyages(events) if known is None else known, tags
    )
    if from_stored_events:
        table.tag({_CONSISTENT_LOADS_KEY: [event_paths, table.paths()]})
    return _log_summary(
        "voyages",
        **reports.days_at_sea_summary(warehouse.read("voyages")).first().asDict(),
    )


def build_scratch_ocean(
    cells: Grids, settings: Settings = DEFAULT_SETTINGS
) -> OceanSeries:
    """Return the downsampled grids, for use within the current scratch scope."""
    if isinstance(cells, OceanSeries):
        return cells
    return OceanGrid(
        grids.downsample_cells(cells, settings), settings.box_degrees, passing=True
    )


def store_samples(
    warehouse: Warehouse,
    voyages: DataFrame,
    ocean: OceanSeries,
    settings: Settings = DEFAULT_SETTINGS,
    tags: Tags | None = None,
) -> Summary:
    """Sample the ocean grids for each voyage and write the results to ``environmental``."""
    samples = build_environmental_table(voyages, ocean, settings)
    coverage_metrics = {
        "n_with_sst": F.count("sst_celsius"),
        "n_with_chl": F.count("chl_mg_m3"),
    }
    return _log_summary(
        "environmental",
        **warehouse.reload("environmental", samples, tags, coverage_metrics),
    )


@scratch_scope()
def load_environmental(
    warehouse: Warehouse,
    voyages: DataFrame,
    cells: Grids,
    settings: Settings = DEFAULT_SETTINGS,
    tags: Tags | None = None,
) -> Summary:
    """Stage 4: load the ocean conditions for each voyage. Months without grid cells yield nulls."""
    return store_samples(
        warehouse, voyages, build_scratch_ocean(cells, settings), settings, tags
    )


def store_scores(
    warehouse: Warehouse,
    vessels: DataFrame,
    signals: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    tags: Tags | None = None,
) -> Summary:
    """Compute scores from materialised signals and write them to ``vessel_scores``."""
    band_metrics = {band: F.count_if(F.col("risk_category") == band) for band in BANDS}
    counts = warehouse.reload(
        "vessel_scores", score_fleet(signals, settings), tags, band_metrics
    )
    by_band = {band: counts[band] for band in BANDS if counts[band]}
    if n_without_band := counts["n_rows"] - sum(by_band.values()):
        by_band[None] = n_without_band
    top_vessels = [
        row.asDict()
        for row in reports.top_risk_vessels(
            warehouse.read("vessel_scores"), vessels
        ).collect()
    ]
    return _log_summary(
        "vessel_scores", n_rows=counts["n_rows"], by_band=by_band, highest=top_vessels
    )


def load_scores(
    warehouse: Warehouse,
    vessels: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    tags: Tags | None = None,
) -> Summary:
    """Stage 5: score the usable vessels from their events and the stored voyages and samples."""
    signals = compute_vessel_signals(
        get_usable_vessel_ids(vessels),
        events,
        warehouse.read("voyages"),
        warehouse.read("environmental"),
    )
    return store_scores(warehouse, vessels, materialise(signals), settings, tags)
