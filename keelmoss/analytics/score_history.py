"""Reconstruct daily point-in-time scores by replaying the voyage change log.

Rescoring the fleet once per day would derive and sample every voyage hundreds of times. Instead, each change is
sampled once and applied as a delta to its vessel's aggregates. Deltas are summed by vessel and day before any window
function runs, so each vessel has at most one row per calendar day regardless of its event count.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelmoss.functions.exposure import relative_score, risk_band
from keelmoss.functions.numeric import is_finite
from keelmoss.operators import scoring
from keelmoss.operators.ocean import OceanSeries
from keelmoss.operators.sampling import with_ocean_samples
from keelmoss.operators.voyages import load_date
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.changes import CHANGE_DATE, N_CHANGE_COLUMN
from keelmoss.sources.scratch import materialise_columnar

_VESSEL_DAY_KEY = ("vessel_id", CHANGE_DATE)
_WATER_COLUMNS = ("sst_celsius", "chl_mg_m3")
_INFINITIES = {"above": math.inf, "below": -math.inf}
_SCORE = "fouling_exposure_score"
_BAND = "risk_category"


def _compute_voyage_aggregates(sampled_changes: DataFrame) -> DataFrame:
    """Build partial sums, counting +inf and -inf separately as they cannot be subtracted later. NaN counts as both."""
    non_finite_counts = {
        f"{direction}_sum_{name}": F.when(
            F.isnan(name) | (F.col(name) == infinity), F.col(N_CHANGE_COLUMN)
        )
        for name in _WATER_COLUMNS
        for direction, infinity in _INFINITIES.items()
    }
    finite_values = {
        name: F.when(~is_finite(F.col(name)), 0.0).otherwise(F.col(name))
        for name in _WATER_COLUMNS
    }
    return scoring.to_partial_aggregates(
        sampled_changes.withColumns(non_finite_counts | finite_values),
        *_VESSEL_DAY_KEY,
        *non_finite_counts,
        copies=N_CHANGE_COLUMN,
    )


def build_signal_history(
    vessel_ids: DataFrame,
    deliveries: DataFrame,
    voyage_changes: DataFrame,
    ocean: OceanSeries,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each vessel's cumulative signals at the end of every ``change_date`` with voyage changes or idle hours.

    ``voyage_changes`` must be the change log of the same ``deliveries``, with one row per day and voyage.
    """
    voyage_aggregates = _compute_voyage_aggregates(
        with_ocean_samples(
            voyage_changes, ocean, settings, also=[CHANGE_DATE, N_CHANGE_COLUMN]
        )
    )
    idle_aggregates = scoring.to_partial_aggregates(
        scoring.compute_idle_hours(deliveries, load_date()), *_VESSEL_DAY_KEY
    )
    sums = (
        F.sum(name).alias(name)
        for name in voyage_aggregates.columns
        if name not in _VESSEL_DAY_KEY
    )
    daily_deltas = (
        voyage_aggregates.unionByName(idle_aggregates, allowMissingColumns=True)
        .groupBy(*_VESSEL_DAY_KEY)
        .agg(*sums)
    )
    cumulative_window = Window.partitionBy("vessel_id").orderBy(CHANGE_DATE)

    def running_total(name: str) -> Column:
        total = F.sum(name).over(cumulative_window)
        for direction, infinity in _INFINITIES.items():
            if f"{direction}_{name}" in voyage_aggregates.columns:
                total += F.when(
                    F.sum(f"{direction}_{name}").over(cumulative_window) > 0, infinity
                ).otherwise(0.0)
        return total

    return daily_deltas.join(vessel_ids, "vessel_id", "left_semi").select(
        *_VESSEL_DAY_KEY, *scoring.signal_columns(running_total)
    )


def compute_daily_scores(
    signals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each vessel's score and risk band for every date in :func:`build_signal_history` since it first appears.

    Results match a full run on the data delivered up to that date. ``has_new_events`` is false on dates with no new
    data for the vessel; its score can still change then, because it is relative to the fleet's maximum exposure.
    """
    exposure = scoring.vessel_exposure(scoring.weighted_sea_days(), settings)
    # Compute this while rows are still partitioned by vessel, to avoid a shuffle after materialising.
    next_change = (
        F.lead(CHANGE_DATE)
        .over(Window.partitionBy("vessel_id").orderBy(CHANGE_DATE))
        .alias("next_change")
    )
    weighted_signals = scoring.with_environmental_weights(signals)
    exposures = materialise_columnar(
        weighted_signals.select(
            *_VESSEL_DAY_KEY, exposure.alias("exposure"), next_change
        )
    )
    # These unpartitioned windows see at most one row per calendar day. The index skips days without a load.
    day_index = F.row_number().over(Window.orderBy(CHANGE_DATE))
    last_day_index = F.count("*").over(Window.partitionBy())
    days = materialise_columnar(
        exposures.select(CHANGE_DATE)
        .distinct()
        .withColumns({"day": day_index, "last_day": last_day_index})
    )
    next_days = days.select(CHANGE_DATE, "day").toDF("next_change", "next_day")
    forward_filled = (
        exposures.join(F.broadcast(days), CHANGE_DATE)
        .join(F.broadcast(next_days), "next_change", "left")
        .withColumn("until", F.coalesce(F.col("next_day") - 1, "last_day"))
        .select(
            "vessel_id",
            "exposure",
            F.posexplode(F.sequence("day", "until")).alias("age", "day"),
        )
    )
    max_exposure_by_day = (
        forward_filled.groupBy("day")
        .agg(F.max("exposure").alias("largest"))
        .join(days, "day")
    )
    score = relative_score(F.col("exposure"), F.col("largest"))
    return (
        forward_filled.join(F.broadcast(max_exposure_by_day), "day")
        .select(
            *_VESSEL_DAY_KEY,
            (F.col("age") == 0).alias("has_new_events"),
            "exposure",
            score.alias(_SCORE),
        )
        .withColumn(_BAND, risk_band(F.col(_SCORE)))
    )


def find_band_changes(scores: DataFrame) -> DataFrame:
    """Return risk band changes in :func:`compute_daily_scores`, with the previous band and score (initially 0)."""
    previous_score = F.lag(_SCORE, default=0.0).over(
        Window.partitionBy("vessel_id").orderBy(CHANGE_DATE)
    )
    return (
        scores.withColumn("previous_score", previous_score)
        .withColumn("previous_category", risk_band(F.col("previous_score")))
        .filter(~F.col(_BAND).eqNullSafe(F.col("previous_category")))
        .select(
            *_VESSEL_DAY_KEY,
            "has_new_events",
            "previous_score",
            "previous_category",
            _SCORE,
            _BAND,
        )
    )
