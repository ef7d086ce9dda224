"""Updates to stored tables: upserts, incremental scoring, reloads and publishing."""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.analytics.audits import find_shared_identities
from keelmoss.functions.times import midnight
from keelmoss.operators.events import with_duration
from keelmoss.plans import grid_store, stages, updates, upkeep
from keelmoss.plans.fleet import Fleet
from keelmoss.plans.preview import MergePreview
from keelmoss.sources.scratch import materialise
from keelmoss.sources.warehouse import Warehouse

_ROW_COUNTS = {
    "n_event_rows": "events",
    "n_voyage_rows": "voyages",
    "n_environmental_rows": "environmental",
}


def upsert_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest search results into the stored fleet, and return each vessel with its merge outcome."""
    fleet = Fleet.at(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.keyed("vessels").load(fleet.vessels)
    return updates.upsert_vessels(warehouse, fleet.fresh_vessels).drop("loaded_at")


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored events, returning the latest delivery of each with its delivery count."""
    return updates.deduplicate_events(
        Warehouse.temporary(spark), Fleet.at(spark, data_dir).events
    )


def merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest download into the event history by id, and return each event with its merge outcome."""
    fleet = Fleet.at(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    updates.start_event_history(warehouse, fleet.events)
    entries = stages.extract_valid_entries(
        fleet.inputs.read("event_pages"), fleet.fresh_vessels
    )
    return updates.upsert_events(warehouse, entries).select(
        *schemas.RAW_EVENT_SCHEMA.names, "outcome"
    )


def merge_feed_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feeds sequentially, and count the events inserted, replaced and kept for each."""
    fleet = Fleet.at(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    updates.start_event_history(warehouse, fleet.events)
    entries = stages.extract_valid_entries(
        fleet.inputs.read("event_pages"), fleet.fresh_vessels
    )
    outcomes = []
    for feed in schemas.FEEDS:
        updates.upsert_events(warehouse, entries.filter(F.col("feed") == feed))
        outcomes.append((feed, *warehouse.keyed("events").last_outcomes().values()))
    return spark.createDataFrame(
        outcomes, "feed string, n_inserted long, n_replaced long, n_kept long"
    )


def _with_row_counts_and_scores(vessels: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each vessel's row counts in the stored tables, and its score if it has one."""
    count_exprs = (
        F.count_if(F.col("table_name") == table).alias(name)
        for name, table in _ROW_COUNTS.items()
    )
    counts = warehouse.vessel_references().groupBy("vessel_id").agg(*count_exprs)
    vessels_with_counts = vessels.join(counts, "vessel_id", "left").fillna(
        0, list(_ROW_COUNTS)
    )
    return vessels_with_counts.join(
        warehouse.read("vessel_scores"), "vessel_id", "left"
    )


def _summarise_stored_and_retired(warehouse: Warehouse) -> DataFrame:
    """Return every stored or ``retired`` vessel with its archived event count, stored row counts and score."""
    stored = warehouse.read("vessels").selectExpr("vessel_id", "false AS retired")
    vessels = stored.union(
        warehouse.archive("vessels").read().selectExpr("vessel_id", "true")
    )
    archived_counts = (
        warehouse.archive("events")
        .read()
        .groupBy("vessel_id")
        .agg(F.count("*").alias("n_events_removed"))
    )
    return _with_row_counts_and_scores(
        vessels.join(archived_counts, "vessel_id", "left").fillna(0), warehouse
    ).select(
        "vessel_id",
        "retired",
        "n_events_removed",
        *_ROW_COUNTS,
        "fouling_exposure_score",
        "risk_category"
    )


def _get_row_counts_and_first_dates(warehouse: Warehouse) -> DataFrame:
    event_ends = (
        warehouse.read("events")
        .groupBy("vessel_id")
        .agg(F.min("end_time").alias("first_event_end"))
    )
    sample_dates = (
        warehouse.read("environmental")
        .groupBy("vessel_id")
        .agg(F.min("start_date").alias("first_sample_date"))
    )
    vessels = (
        warehouse.read("vessels")
        .join(event_ends, "vessel_id", "left")
        .join(sample_dates, "vessel_id", "left")
    )
    return _with_row_counts_and_scores(vessels, warehouse).select(
        "vessel_id",
        *_ROW_COUNTS,
        "first_event_end",
        "first_sample_date",
        "fouling_exposure_score",
        "risk_category"
    )


def rescore_changed_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's score as of the end of the analysis window, and after applying late-arriving events."""
    fleet = Fleet.at(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    is_on_time = F.col("loaded_at") < midnight(fleet.settings.day_after)
    grid_store.load_ocean_cells(warehouse, fleet.all_cells)
    ocean = grid_store.read_stored_ocean(warehouse)
    updates.rescore_vessels(
        warehouse, fleet.vessels, fleet.events.filter(is_on_time), ocean
    )
    return updates.rescore_changed_vessels(
        warehouse, fleet.events, fleet.events.filter(~is_on_time), ocean
    )


_OVERVIEW_SQL = """
SELECT vessel_type_query, count(*) AS n_vessels, count(risk_category) AS n_banded,
       count_if(risk_category = 'Critical') AS n_critical, coalesce(sum(n_sampled), 0) AS n_sampled_voyages
FROM {database}.vessels
LEFT JOIN {database}.vessel_scores USING (vessel_id)
LEFT JOIN (SELECT vessel_id, count(*) AS n_sampled FROM {database}.environmental GROUP BY ALL) USING (vessel_id)
GROUP BY ALL
"""
