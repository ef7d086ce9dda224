"""Metrics for the fleet dashboard."""

from pyspark.sql import DataFrame, SparkSession

from keelmoss.analytics import reports, sketches
from keelmoss.plans.fleet import Fleet
from keelmoss.sources.warehouse import Warehouse


def fleet_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored fleet by vessel type."""
    return reports.fleet_by_type(Fleet.at(spark, data_dir).vessels)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events by type."""
    return reports.event_type_counts(Fleet.at(spark, data_dir).events)


def activity_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and vessels per ten-degree grid cell."""
    return reports.activity_by_area(Fleet.at(spark, data_dir).events)


def approx_vessels_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessel counts per economic zone and month, with totals, from stored sketches."""
    table = Warehouse.temporary(spark).table("zone_month_sketches")
    table.replace(sketches.zone_month_sketches(Fleet.at(spark, data_dir).events))
    return sketches.estimate_vessels_by_zone(table.read())


def days_at_sea_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voyage and vessel counts, and the exact distribution of voyage durations."""
    return reports.days_at_sea_summary(Fleet.at(spark, data_dir).voyages)


def approx_voyage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of voyage duration per vessel type and departure month."""
    fleet = Fleet.at(spark, data_dir)
    return sketches.compute_voyage_quantiles(fleet.voyages, fleet.vessels)


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and ocean conditions for each pair of departure and arrival zones."""
    return reports.build_route_matrix(
        Fleet.at(spark, data_dir).voyages_with_water("from_eez", "to_eez")
    )


def environment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sampled voyages with a temperature value and those with a chlorophyll value."""
    return reports.environment_coverage(Fleet.at(spark, data_dir).samples)


def coverage_by_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing ocean data by latitude band and departure month."""
    return reports.coverage_by_latitude(Fleet.at(spark, data_dir).samples)


def monthly_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean voyage temperature and chlorophyll by departure month."""
    return reports.monthly_environment(Fleet.at(spark, data_dir).samples)


def sst_chl_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between temperature and chlorophyll across voyages."""
    return reports.sst_chl_correlation(Fleet.at(spark, data_dir).samples)


def voyages_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of voyages by water temperature, in five-degree bins."""
    return reports.voyages_by_temperature(Fleet.at(spark, data_dir).samples)


def scores_with_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's detail table: each score, its inputs, and the vessel's identifiers, name, flag and type."""
    fleet = Fleet.at(spark, data_dir)
    return reports.scores_with_identity(fleet.scores, fleet.vessels)


def top_risk_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vessels with the highest exposure, with their names, flags and types."""
    fleet = Fleet.at(spark, data_dir)
    return reports.top_risk_vessels(fleet.scores, fleet.vessels)


def critical_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vessels in the Critical band: the target list for inspection or recoating."""
    fleet = Fleet.at(spark, data_dir)
    return reports.critical_vessels(fleet.scores, fleet.vessels)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored vessels in each risk band."""
    return reports.risk_distribution(Fleet.at(spark, data_dir).scores)


def fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metrics: total sailing and idle time, the mean score and its band."""
    return reports.fleet_totals(Fleet.at(spark, data_dir).scores)


def days_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between days at sea and the exposure score."""
    return reports.days_score_correlation(Fleet.at(spark, data_dir).scores)


def exposure_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sailing days, idle hours and water temperature per risk band."""
    return reports.exposure_by_band(Fleet.at(spark, data_dir).scores)


def risk_by_type_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk by vessel type and flag state, with subtotals and a fleet total."""
    fleet = Fleet.at(spark, data_dir)
    return reports.risk_by_type_and_flag(fleet.scores, fleet.vessels)
