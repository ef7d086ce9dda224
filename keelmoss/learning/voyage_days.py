"""Predict the duration of a planned or in-progress voyage from its distance and the vessel's historical pace."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.geo import is_placeholder
from keelmoss.functions.times import midnight
from keelmoss.learning.supervised import Learner, build_ridge_regression, with_features
from keelmoss.operators.voyages import direct_km, has_valid_endpoints
from keelmoss.sources.models import ModelStore
from keelmoss.sources.scratch import materialise
from keelmoss.sources.tables import Table

# Leaving and entering port take about as long as sailing this distance.
_MANOEUVRING_KM = 200.0

# Durations are modelled as log(days + offset), so predictions target the median duration.
_LOG_OFFSET_DAYS = 0.05

# Number of voyages at which a vessel's own pace gets a weight of 0.5.
_SHRINKAGE_PRIOR_VOYAGES = 3

# Overflow guard only: keeps the exponential, and sums of it, finite.
_MAX_EXPONENT = 300.0


def _days(log_days: Column) -> Column:
    return F.greatest(
        F.exp(F.least(log_days, F.lit(_MAX_EXPONENT))) - _LOG_OFFSET_DAYS, F.lit(0.0)
    )


LEARNER = Learner(
    lambda: [build_ridge_regression()],
    "predicted_days",
    lambda _: _days(F.col("prediction")),
)


def _log_days() -> Column:
    return F.log(F.col("days_at_sea") + _LOG_OFFSET_DAYS)


def _log_km() -> Column:
    """Return the log distance, or null if either endpoint is the placeholder a transponder sends without a fix."""
    no_fix = is_placeholder(F.col("from_lat"), F.col("from_lon")) | is_placeholder(
        F.col("to_lat"), F.col("to_lon")
    )
    return F.when(~no_fix, F.log(direct_km() + _MANOEUVRING_KM))


def vessel_paces(voyages: DataFrame) -> DataFrame:
    """Return each vessel's mean log pace (time per distance) and the number of voyages it is based on."""
    log_pace = _log_days() - _log_km()
    return voyages.groupBy("vessel_id").agg(
        F.avg(log_pace).alias("log_pace"), F.count(log_pace).alias("n_paced")
    )


def build_voyage_features(
    voyages: DataFrame, paces: DataFrame, vessels: DataFrame
) -> DataFrame:
    """Build the model features for each voyage from its endpoints and vessel. No timestamps are required."""
    vessel_stats = paces.join(
        vessels.select("vessel_id", F.log("length_m").alias("log_length")),
        "vessel_id",
        "full",
    )
    pace_weight = F.coalesce(
        F.col("n_paced") / (F.col("n_paced") + _SHRINKAGE_PRIOR_VOYAGES), F.lit(0.0)
    )
    log_km = F.col("log_km")
    return with_features(
        voyages.join(vessel_stats, "vessel_id", "left").withColumn("log_km", _log_km()),
        has_distance=log_km.isNotNull(),
        log_km=log_km,
        log_km_squared=log_km * log_km,
        trust=pace_weight,
        trust_by_distance=pace_weight * log_km,
        pace=pace_weight * F.col("log_pace"),
        pace_by_distance=pace_weight * F.col("log_pace") * log_km,
        length_if_new=(1 - pace_weight) * F.col("log_length"),
    )


def predict_voyage_days(
    voyages: DataFrame,
    vessels: DataFrame,
    cutoff: date,
    store: ModelStore,
    pace_table: Table,
) -> DataFrame:
    """Train on voyages that arrived before ``cutoff`` and predict durations for those departing on or after it.

    Vessel paces are part of the model but grow with the fleet size, so they are stored in a separate table.
    """
    valid = materialise(
        voyages.filter(F.isnotnull("days_at_sea") & has_valid_endpoints()).drop(
            "from_eez", "to_eez"
        )
    )
    is_past = F.col("port_arrival_time") < midnight(cutoff)
    is_future = F.col("port_departure_time") >= midnight(cutoff)
    pace_table.replace(vessel_paces(valid.filter(is_past)))
    examples = materialise(
        build_voyage_features(valid, pace_table.read(), vessels).withColumn(
            "label", _log_days()
        )
    )
    training = examples.filter(is_past)
    median_days = training.agg(F.percentile_approx("days_at_sea", 0.5)).scalar()
    predictions = LEARNER.fit_and_predict(
        training, examples.filter(is_future), F.col("days_at_sea"), median_days, store
    )
    return predictions.select("voyage_id", "vessel_id", "days_at_sea", LEARNER.output)
