"""Predict the hull fouling found at dive inspections from each vessel's activity and environmental exposure."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.numeric import clamp, is_finite
from keelmoss.functions.times import midnight
from keelmoss.learning.supervised import Learner, build_ridge_regression, with_features
from keelmoss.operators.scoring import with_environmental_weights
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.models import ModelStore
from keelmoss.sources.scratch import materialise

LEARNER = Learner(
    lambda: [build_ridge_regression()],
    "predicted_pct",
    lambda _: clamp(F.col("prediction"), 0.0, 100.0),
)


def build_hull_features(
    signals: DataFrame, vessels: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the model features for each vessel. The square-root terms capture saturating growth.

    Durations are capped at the window length, which is only exceeded when several ships share one identity.
    """
    window_days = float((settings.day_after - settings.date_from).days)
    sea_days, loitering_days, gap_days = (
        clamp(days, 0.0, window_days)
        for days in (
            F.col("total_days_at_sea"),
            F.col("total_loitering_hrs") / 24,
            F.col("total_gap_hrs") / 24,
        )
    )
    env_weight = F.col("sst_weight") * F.col("chl_weight")
    return with_features(
        with_environmental_weights(signals).join(
            vessels.select("vessel_id", "length_m"), "vessel_id"
        ),
        water=env_weight,
        sailed=sea_days,
        sailed_in_water=sea_days * env_weight,
        root_sailed_in_water=F.sqrt(sea_days * env_weight),
        loitered=loitering_days,
        loitered_in_water=loitering_days * env_weight,
        root_loitered=F.sqrt(loitering_days),
        silent=gap_days,
        has_length=is_finite(F.log("length_m")),
        log_length=F.log("length_m"),
    )


def predict_hull_fouling(
    inspections: DataFrame, features: DataFrame, cutoff: date, store: ModelStore
) -> DataFrame:
    """Train on inspections before ``cutoff`` and predict fouling for every inspection on or after it."""
    examples = materialise(
        inspections.join(features, "vessel_id").withColumn("label", F.col("fouled_pct"))
    )
    before_cutoff = F.col("inspected_at") < midnight(cutoff)
    training = examples.filter(before_cutoff & is_finite(F.col("label")))
    predictions = LEARNER.fit_and_predict(
        training,
        examples.filter(~before_cutoff),
        F.col("fouled_pct"),
        training.agg(F.avg("label")).scalar(),
        store,
    )
    return predictions.select(
        "inspection_id", "vessel_id", "fouled_pct", LEARNER.output
    )
