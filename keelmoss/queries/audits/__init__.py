"""Data quality checks for the downloads, stored tables and grids."""

from pyspark.sql import DataFrame, SparkSession

from keelmoss import schemas
from keelmoss.analytics import audits, reports
from keelmoss.plans import updates
from keelmoss.plans.fleet import Fleet
from keelmoss.sources.inputs import InputTables
from keelmoss.sources.pages import explode_page_entries
from keelmoss.sources.warehouse import Warehouse


def first_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview two stored vessels and their port visit counts as a spot check."""
    fleet = Fleet.at(spark, data_dir)
    return reports.preview_vessels(fleet.vessels, fleet.events)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and missing ids in the stored and incoming vessels and events."""
    fleet = Fleet.at(spark, data_dir)
    return audits.duplicate_keys(
        {
            "vessels": fleet.vessels.select("vessel_id"),
            "vessel_events": fleet.events.select("event_id"),
            "vessel_pages": fleet.found_vessels.select("vessel_id"),
            "event_pages": fleet.found_events.select("event_id"),
        }
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no parent row across the five tables."""
    fleet = Fleet.at(spark, data_dir)
    return audits.find_foreign_key_violations(
        {
            "vessels": fleet.vessels,
            "events": fleet.events,
            "voyages": fleet.voyages,
            "environmental": fleet.samples,
            "vessel_scores": fleet.scores,
        }
    )


def search_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which configured vessel searches failed, could not be parsed or returned no results."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_search_coverage(
        inputs.read("vessel_pages"), inputs.search_scope()
    )


def event_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which event requests have fewer saved entries than the total given by the API."""
    return audits.audit_event_pagination(
        InputTables(spark, data_dir).read("event_pages")
    )


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events that violate each validation rule required for scoring, and quarantine them."""
    return updates.validate_events(
        Warehouse.temporary(spark), Fleet.at(spark, data_dir).events
    )


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between a vessel's self-reported identity and its registry record."""
    return audits.find_identity_conflicts(
        explode_page_entries(
            InputTables(spark, data_dir).read("vessel_pages"),
            schemas.VESSEL_ENTRY_SCHEMA,
        )
    )


def vessel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored vessels whose name, flag, identifiers or type changed in the latest search."""
    fleet = Fleet.at(spark, data_dir)
    return audits.vessel_changes(fleet.vessels, fleet.fresh_vessels)


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered, masked and missing cells per day for both grids."""
    fleet = Fleet.at(spark, data_dir)
    return audits.audit_grid_completeness(
        {schemas.SST: fleet.sst_cells, schemas.CHL: fleet.chl_cells}
    )


def implausible_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voyages that no vessel could have completed in the recorded time."""
    return audits.find_implausible_voyages(Fleet.at(spark, data_dir).voyages)
