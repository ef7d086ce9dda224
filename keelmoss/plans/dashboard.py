"""Build the dashboard tables from a fully loaded warehouse and store them alongside its tables."""

from pyspark.sql import DataFrame

from keelmoss.analytics import audits, reports
from keelmoss.sources.warehouse import PRIMARY_KEYS, STAGE_TABLE_SCHEMAS, Warehouse


def build_dashboard_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return every report by name, along with the primary key and foreign key integrity checks."""
    stage_tables = {name: warehouse.read(name) for name in STAGE_TABLE_SCHEMAS}
    vessels, events, voyages, samples, scores = stage_tables.values()
    return {
        "fleet_by_type": reports.fleet_by_type(vessels),
        "event_type_counts": reports.event_type_counts(events),
        "activity_by_area": reports.activity_by_area(events),
        "days_at_sea_summary": reports.days_at_sea_summary(voyages),
        "environment_coverage": reports.environment_coverage(samples),
        "coverage_by_latitude": reports.coverage_by_latitude(samples),
        "monthly_environment": reports.monthly_environment(samples),
        "sst_chl_correlation": reports.sst_chl_correlation(samples),
        "voyages_by_temperature": reports.voyages_by_temperature(samples),
        "scores_with_identity": reports.scores_with_identity(scores, vessels),
        "top_risk_vessels": reports.top_risk_vessels(scores, vessels),
        "critical_vessels": reports.critical_vessels(scores, vessels),
        "risk_distribution": reports.risk_distribution(scores),
        "fleet_totals": reports.fleet_totals(scores),
        "days_score_correlation": reports.days_score_correlation(scores),
        "exposure_by_band": reports.exposure_by_band(scores),
        "risk_by_type_and_flag": reports.risk_by_type_and_flag(scores, vessels),
        "duplicate_keys": audits.duplicate_keys(
            {name: stage_tables[name].select(key) for name, key in PRIMARY_KEYS.items()}
        ),
        "orphan_keys": audits.find_foreign_key_violations(stage_tables),
    }


def refresh_dashboard(warehouse: Warehouse) -> list[str]:
    """Overwrite each ``dashboard/<name>`` table and return the table names."""
    tables = {
        f"dashboard/{name}": df
        for name, df in build_dashboard_tables(warehouse).items()
    }
    for name, df in tables.items():
        warehouse.table(name).replace(df)
    return list(tables)
