"""Statistical and machine learning models. Each query saves its model and returns its results on held-out data.

``warehouse_path`` is the warehouse to save the model in. If omitted, the model lasts only until the application exits.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelmoss.analytics.activity import compute_monthly_exposure
from keelmoss.learning import (
    chlorophyll,
    curves,
    forecast,
    fouling,
    segments,
    vessel_type,
    voyage_days,
)
from keelmoss.plans.fleet import Fleet
from keelmoss.sources.models import ModelStore
from keelmoss.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, warehouse_path: str | None) -> Warehouse:
    return (
        Warehouse(spark, warehouse_path)
        if warehouse_path
        else Warehouse.temporary(spark)
    )


def _store(spark: SparkSession, warehouse_path: str | None, name: str) -> ModelStore:
    return ModelStore(_warehouse(spark, warehouse_path), name)


def fit_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of sailing, loitering and transmission gap days to hull inspection results."""
    fleet = Fleet.at(spark, data_dir)
    return curves.fit_score_weights(fleet.inputs.read("hull_inspections"), fleet.scores)


def seasonal_sst_model(
    spark: SparkSession, data_dir: str, warehouse_path: str | None = None
) -> DataFrame:
    """Fit and store a seasonal temperature curve for each grid point, for use on days without grid data."""
    fleet = Fleet.at(spark, data_dir)
    table = _warehouse(spark, warehouse_path).table("seasonal_curves")
    table.replace(curves.fit_seasonal_curves(fleet.sst_cells, fleet.settings.date_from))
    return table.read()


def predict_hull_fouling(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 1, 21),
    warehouse_path: str | None = None,
) -> DataFrame:
    """Predict hull fouling for inspections on or after ``cutoff``, training on earlier inspections."""
    fleet = Fleet.at(spark, data_dir)
    inspections = fleet.inputs.read("hull_inspections")
    features = fouling.build_hull_features(fleet.signals, fleet.vessels)
    return fouling.predict_hull_fouling(
        inspections, features, cutoff, _store(spark, warehouse_path, "fouling")
    )


def predict_voyage_days(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 11, 1),
    warehouse_path: str | None = None,
) -> DataFrame:
    """Predict the duration of voyages departing on or after ``cutoff``, training on those completed by then."""
    fleet = Fleet.at(spark, data_dir)
    warehouse = _warehouse(spark, warehouse_path)
    store = ModelStore(warehouse, "voyage_days")
    pace_table = warehouse.table("vessel_paces")
    return voyage_days.predict_voyage_days(
        fleet.voyages, fleet.vessels, cutoff, store, pace_table
    )


def forecast_monthly_exposure(
    spark: SparkSession, data_dir: str, warehouse_path: str | None = None
) -> DataFrame:
    """Forecast each vessel's exposure in the last month of the analysis window from the preceding months."""
    fleet = Fleet.at(spark, data_dir)
    monthly_exposure = compute_monthly_exposure(fleet.voyages, fleet.events)
    settings = fleet.settings
    store = _store(spark, warehouse_path, "forecast")
    return forecast.forecast_exposure(
        monthly_exposure, settings.first_month, settings.last_month, store
    )


def classify_vessel_type(
    spark: SparkSession, data_dir: str, warehouse_path: str | None = None
) -> DataFrame:
    """Predict vessel type from behaviour for vessels with no type in the registry."""
    fleet = Fleet.at(spark, data_dir)
    return vessel_type.classify_vessel_type(
        fleet.vessels, fleet.events, _store(spark, warehouse_path, "vessel_type")
    )


def exposure_segments(
    spark: SparkSession, data_dir: str, warehouse_path: str | None = None
) -> DataFrame:
    """Cluster the fleet into four segments by operating profile."""
    return segments.assign_exposure_segments(
        Fleet.at(spark, data_dir).scores, _store(spark, warehouse_path, "segments")
    )


def estimate_missing_chl(
    spark: SparkSession, data_dir: str, warehouse_path: str | None = None
) -> DataFrame:
    """Estimate chlorophyll for voyages where it is missing, and for a 20% holdout set to measure the error."""
    return chlorophyll.estimate_missing_chl(
        Fleet.at(spark, data_dir).samples, _store(spark, warehouse_path, "chlorophyll")
    )
