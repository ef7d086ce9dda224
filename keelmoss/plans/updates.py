"""Jobs that update stored tables incrementally, without a full rebuild."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.analytics import audits, reports
from keelmoss.operators.events import (
    get_latest_entries,
    get_latest_deliveries,
    with_duration,
)
from keelmoss.operators.ocean import OceanSeries
from keelmoss.operators.sampling import (
    sample_windows,
    build_sampling_windows,
    with_ocean_samples,
)
from keelmoss.operators.scoring import (
    score_fleet,
    select_scoring_events,
    compute_vessel_signals,
)
from keelmoss.operators.vessels import get_usable_vessel_ids
from keelmoss.operators.voyages import derive_voyages
from keelmoss.plans.stages import Grids, build_scratch_ocean
from keelmoss.session import run_concurrently
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.scratch import materialise, materialise_columnar, scratch_scope
from keelmoss.sources.warehouse import Warehouse, stamped, with_departure_month


def upsert_vessels(warehouse: Warehouse, incoming_vessels: DataFrame) -> DataFrame:
    """Upsert new search results into the vessels table. Nothing is deleted, so the other tables stay valid.

    Returns the fleet, with each vessel's ``outcome``: inserted, replaced or kept.
    """
    return warehouse.keyed("vessels").upsert(stamped(incoming_vessels))


def _quarantine_unkeyed(
    warehouse: Warehouse, events: DataFrame, source_name: str
) -> None:
    rows_without_id = events.filter(F.isnull("event_id")).select(
        *schemas.RAW_EVENT_SCHEMA.names, "loaded_at"
    )
    warehouse.table(f"{source_name}_without_id").replace(
        rows_without_id.withColumn("reason", F.lit("missing_id"))
    )


def deduplicate_events(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Store and return the latest delivery of each event. Rows without an id go to ``deliveries_without_id``."""
    _quarantine_unkeyed(warehouse, deliveries, "deliveries")
    table = warehouse.table("unique_events")
    table.replace(get_latest_deliveries(deliveries))
    return table.read()


def start_event_history(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Initialise the events table with the latest delivery of each event, so that downloads can be upserted by id."""
    _quarantine_unkeyed(warehouse, deliveries, "deliveries")
    rows_with_id = deliveries.filter(F.isnotnull("event_id"))
    warehouse.keyed("events").load(
        rows_with_id, lambda df: with_duration(get_latest_deliveries(df))
    )


def upsert_events(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Upsert a download's valid entries into the events table. Entries without an id go to ``entries_without_id``.

    Returns the events, each with its ``outcome``: inserted, replaced or kept.
    """
    _quarantine_unkeyed(warehouse, stamped(entries), "entries")
    rows_with_id = entries.filter(F.isnotnull("event_id"))
    return warehouse.keyed("events").upsert(
        rows_with_id, lambda df: stamped(get_latest_entries(df))
    )


def recompute_scores(
    scores: DataFrame,
    vessels: DataFrame,
    events: DataFrame,
    ocean: OceanSeries,
    settings: Settings,
) -> DataFrame:
    """Recompute the signals of ``vessels`` from their full history in ``events``, then rescore the fleet.

    ``scores`` holds every vessel's signals, so other vessels need no voyages or samples. Their
    scores can still change, because each is normalised by the fleet's maximum exposure. Unusable
    vessels in ``vessels`` are dropped from the result.
    """
    vessels = materialise(vessels.select("vessel_id", "usable"))
    vessel_ids = get_usable_vessel_ids(vessels)
    history = materialise_columnar(
        select_scoring_events(events).join(vessel_ids, "vessel_id", "left_semi")
    )
    voyages, _ = run_concurrently(
        scores.sparkSession, lambda: derive_voyages(history), lambda: ocean.series
    )
    new_signals = compute_vessel_signals(
        vessel_ids, history, with_ocean_samples(voyages, ocean, settings)
    )
    unchanged = scores.join(vessels, "vessel_id", "left_anti")
    return score_fleet(
        materialise(
            unchanged.select(*schemas.SIGNALS_SCHEMA.names).unionByName(new_signals)
        ),
        settings,
    )


@scratch_scope()
def rescore_vessels(
    warehouse: Warehouse,
    vessels: DataFrame,
    events: DataFrame,
    ocean: OceanSeries,
    settings: Settings | None = None,
) -> None:
    """Overwrite the stored scores with the result of :func:`recompute_scores`."""
    settings = warehouse.window.follow(settings)
    warehouse.reload(
        "vessel_scores",
        recompute_scores(
            warehouse.read("vessel_scores"), vessels, events, ocean, settings
        ),
    )


def rescore_changed_vessels(
    warehouse: Warehouse,
    events: DataFrame,
    new_events: DataFrame,
    ocean: OceanSeries,
    settings: Settings | None = None,
) -> DataFrame:
    """Update the stored scores for ``new_events``, the rows of ``events`` that they do not yet reflect.

    Returns each scored vessel's previous and current score and risk band, and ``has_new_events``.
    """
    previous_scores = warehouse.read("vessel_scores").select(
        "vessel_id",
        F.col("fouling_exposure_score").alias("previous_score"),
        F.col("risk_category").alias("previous_category"),
    )
    affected_vessels = (
        new_events.select("vessel_id").distinct().withColumn("touched", F.lit(True))
    )
    flagged_scores = materialise(
        previous_scores.join(affected_vessels, "vessel_id", "left")
    )
    rescore_vessels(
        warehouse,
        flagged_scores.filter("touched").withColumn("usable", F.lit(True)),
        events,
        ocean,
        settings,
    )
    return flagged_scores.join(warehouse.read("vessel_scores"), "vessel_id").select(
        "vessel_id",
        F.isnotnull("touched").alias("has_new_events"),
        "previous_score",
        "previous_category",
        "fouling_exposure_score",
        "risk_category",
    )


@scratch_scope()
def backfill_month(
    warehouse: Warehouse,
    voyages: DataFrame,
    cells: Grids,
    month: date,
    settings: Settings | None = None,
) -> DataFrame:
    """Recompute the samples for one departure month, preserving their ids. Other partitions are not rewritten.

    Returns, for every stored month, its coverage before and after the backfill and its updated mean ocean conditions.
    """
    first_day = month.replace(day=1)
    month_settings = replace(
        warehouse.window.follow(settings), date_from=first_day, date_to=first_day
    )
    table = warehouse.table("environmental")
    previous_samples = table.read()
    ids = previous_samples.filter(F.col("departure_month") == first_day).select(
        "voyage_id", "id"
    )
    windows = build_sampling_windows(voyages, month_settings).join(ids, "voyage_id")
    samples = sample_windows(windows, build_scratch_ocean(cells, month_settings))
    table.replace_partitions(stamped(with_departure_month(samples)))

    def compute_coverage(df: DataFrame, suffix: str, *extra_aggs: Column) -> DataFrame:
        counts = (
            F.count("sst_celsius").alias(f"n_sst_{suffix}"),
            F.count("chl_mg_m3").alias(f"n_chl_{suffix}"),
        )
        return df.groupBy("departure_month").agg(*counts, *extra_aggs)

    coverage_after = compute_coverage(
        table.read(),
        "after",
        F.count("*").alias("n_voyages"),
        *reports.mean_water_conditions(),
    )
    return compute_coverage(previous_samples, "before").join(
        coverage_after, "departure_month"
    )


def validate_events(
    warehouse: Warehouse, events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each event that fails validation to ``invalid_events`` once, and return the failure count per rule."""
    table = warehouse.table("invalid_events")
    table.replace(audits.invalid_events(events, settings))
    return audits.count_failures_per_rule(table.read(), events)
