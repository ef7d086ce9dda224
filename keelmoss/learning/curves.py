"""Exact least-squares fits of score weights to inspections and of seasonal curves to sea surface temperature."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.numeric import is_finite
from keelmoss.functions.times import utc_date
from keelmoss.operators.regression import fit_least_squares
from keelmoss.operators.scoring import weighted_sea_days

YEAR_DAYS = 365

# Fitting an annual sinusoid reliably requires at least one season of readings.
MIN_DAYS_FOR_CURVE = 90


def fit_score_weights(inspections: DataFrame, scores: DataFrame) -> DataFrame:
    """Regress observed fouling on weighted sailing days, loitering days and gap days, with an intercept.

    The ratios between the coefficients are empirical estimates of the score's fixed weights.
    """
    features = {
        "sea_days": weighted_sea_days(),
        "loitering_days": F.col("total_loitering_hrs") / 24,
        "gap_days": F.col("total_gap_hrs") / 24,
    }
    train_df = (
        inspections.filter(is_finite(F.col("fouled_pct")))
        .join(scores, "vessel_id")
        .withColumns(features)
    )
    fit_df = fit_least_squares(train_df, [], "fouled_pct", list(features))
    coefficients_df = fit_df.unpivot(
        "n_rows", ["intercept", *features], "term", "coefficient"
    )
    return coefficients_df.select(
        "term", "coefficient", F.col("n_rows").alias("n_examples")
    )


def _seasonal_angle(day: Column, origin: date) -> Column:
    return F.datediff(day, F.lit(origin)) * (2 * math.pi / YEAR_DAYS)


def fit_seasonal_curves(
    sst_cells: DataFrame, origin: date, min_days: int = MIN_DAYS_FOR_CURVE
) -> DataFrame:
    """Fit an annual temperature sinusoid per grid point with at least ``min_days`` readings, phased from ``origin``."""
    angle = _seasonal_angle(utc_date(F.col("obs_time")), origin)
    harmonics = {"cos_term": F.cos(angle), "sin_term": F.sin(angle)}
    readings_df = sst_cells.filter(F.isnotnull("cell_value")).withColumns(harmonics)
    curves_df = fit_least_squares(
        readings_df, ["lat_idx", "lon_idx"], "cell_value", list(harmonics)
    )
    return curves_df.filter(F.col("n_rows") >= min_days).withColumnsRenamed(
        {"n_rows": "n_days", "intercept": "base_kelvin", "rmse": "rmse_kelvin"}
    )


def predict_seasonal_kelvin(day: Column, origin: date) -> Column:
    """Predict the temperature in kelvin on ``day`` from a row's fitted curve coefficients."""
    angle = _seasonal_angle(day, origin)
    return (
        F.col("base_kelvin")
        + F.col("cos_term") * F.cos(angle)
        + F.col("sin_term") * F.sin(angle)
    )
