"""Forecast each vessel's exposure for the next month from its monthly history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.learning.supervised import Learner, build_ridge_regression, with_features
from keelmoss.settings import previous_month_start
from keelmoss.sources.models import ModelStore
from keelmoss.sources.scratch import materialise

# Approximate maximum monthly exposure for one vessel. An ID shared by several vessels can exceed it.
_FULL_MONTH_DAYS = 45.0

LEARNER = Learner(
    lambda: [build_ridge_regression(weightCol="weight")],
    "predicted_exposure_days",
    lambda _: F.greatest("prediction", F.lit(0.0)),
)


def build_history_features(
    monthly_df: DataFrame, first_month: date, month: date
) -> DataFrame:
    """Build features for each vessel active before ``month``, with its exposure in ``month`` as the ``label``."""
    months_ago = F.months_between(F.lit(month), "exposure_month")

    def sum_exposure_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("exposure_days")).otherwise(0.0))

    history_df = monthly_df.groupBy("vessel_id").agg(
        sum_exposure_if(months_ago == 0).alias("label"),
        sum_exposure_if(months_ago == 1).alias("last_month"),
        sum_exposure_if(months_ago == 2).alias("month_before"),
        sum_exposure_if(months_ago > 0).alias("so_far"),
        F.count_if(months_ago > 0).alias("active_months"),
    )
    return with_features(
        history_df.filter(F.col("active_months") > 0),
        last_month=F.col("last_month"),
        month_before=F.col("month_before"),
        monthly_mean=F.try_divide(
            "so_far", F.months_between(F.lit(month), F.lit(first_month))
        ),
        mean_when_active=F.try_divide("so_far", "active_months"),
        laid_up=F.col("last_month") == 0,
    )


def forecast_exposure(
    monthly_df: DataFrame, first_month: date, month: date, store: ModelStore
) -> DataFrame:
    """Forecast exposure for ``month`` with a model trained to predict the previous month from earlier history.

    Falls back to each vessel's previous-month exposure when there is no training data.
    """
    monthly_df = materialise(
        monthly_df.select("vessel_id", "exposure_month", "exposure_days")
    )
    # Downweight IDs shared by several vessels, whose squared errors would otherwise dominate the fit.
    implied_vessel_count = F.greatest(
        F.lit(1.0), F.greatest("label", "last_month") / _FULL_MONTH_DAYS
    )
    history_df = build_history_features(
        monthly_df, first_month, previous_month_start(month)
    )
    train_df = materialise(history_df.withColumn("weight", implied_vessel_count**-2))
    inference_df = materialise(build_history_features(monthly_df, first_month, month))
    fleet_mean = inference_df.agg(F.avg("last_month")).scalar()
    predictions_df = LEARNER.fit_and_predict(
        train_df, inference_df, F.col("label"), fleet_mean, store
    )
    forecast = F.coalesce(LEARNER.output, "last_month").alias(LEARNER.output)
    return predictions_df.select(
        "vessel_id", F.col("label").alias("actual_exposure_days"), forecast
    )
