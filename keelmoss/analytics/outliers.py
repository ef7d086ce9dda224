"""Detect vessels that behave unusually for their type, so that their scores can be reviewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.analytics.reports import SCORE_COLUMN, scores_with_identity
from keelmoss.functions.numeric import round_scaled
from keelmoss.functions.times import elapsed_hours
from keelmoss.operators.events import filter_events_by_type
from keelmoss.operators.quantiles import build_histogram, quantile
from keelmoss.schemas import GAP, LOITERING, PORT_VISIT
from keelmoss.sources.scratch import materialise

# Standard outlier threshold for robust z-scores (Iglewicz and Hoaglin).
MAX_DEVIATIONS = 3.5

# The 10th and 90th percentiles of a normal distribution are this many standard deviations from its median.
_DECILE_Z_SCORE = 1.2816

# Floor on the spread, so differences of about 20% are never flagged, however uniform the peer group is.
_MIN_LOG_SPREAD = 0.2

# Log values are rounded to about 1% precision, which keeps their histograms small.
_LEVEL_DIGITS = 2


def _compute_behaviour_metrics(fleet: DataFrame, events: DataFrame) -> DataFrame:
    """Return one ``value`` per vessel and ``trait``: the counts and durations of port visits, loitering and AIS gaps.

    A vessel with no events of a type gets a count and total of 0, and no row for the mean.
    """
    event_types, hours, metrics = (
        (PORT_VISIT, LOITERING, GAP),
        elapsed_hours(F.col("start_time"), F.col("end_time")),
        {},
    )
    for event_type in event_types:
        duration = F.when(F.col("event_type") == event_type, hours)
        metrics |= {
            f"{event_type}_count": F.count(duration),
            f"{event_type}_mean_hrs": F.avg(duration),
            f"{event_type}_total_hrs": F.sum(duration),
        }
    per_vessel = (
        filter_events_by_type(events, *event_types)
        .filter(hours >= 0)
        .groupBy("vessel_id")
    )
    vessel_metrics = per_vessel.agg(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    return (
        fleet.join(vessel_metrics, "vessel_id", "left")
        .fillna(0, [name for name in metrics if not name.endswith("_mean_hrs")])
        .unpivot(fleet.columns, list(metrics), "trait", "value")
        .filter(F.isnotnull("value"))
    )


def _compute_peer_baselines(metrics: DataFrame, peer_keys: list[str]) -> DataFrame:
    """Compute each peer group's median level and its spread ``below`` and ``above``, using the first and last deciles.

    Decile ranks are rounded towards the median, so extremes do not set the baseline even in a group of three.
    """
    level = F.col("level")
    median = quantile("level", 0.5)
    n_trimmed = F.least(
        F.ceil((F.col("n_total") - 1) / 10), F.floor((F.col("n_total") - 1) / 2)
    )
    p10, p90 = (
        F.max(F.when(F.col("n_below") <= rank, level))
        for rank in (n_trimmed, F.col("n_total") - 1 - n_trimmed)
    )
    deltas = {"below": median - p10, "above": p90 - median}
    spreads = (
        F.greatest(delta / _DECILE_Z_SCORE, F.lit(_MIN_LOG_SPREAD)).alias(name)
        for name, delta in deltas.items()
    )
    return (
        build_histogram(metrics, peer_keys, "level")
        .groupBy(*peer_keys)
        .agg(median.alias("usual_level"), *spreads)
    )


def find_outlier_vessels(
    scores: DataFrame,
    vessels: DataFrame,
    events: DataFrame,
    max_deviations: float = MAX_DEVIATIONS,
) -> DataFrame:
    """Find scored vessels that are outliers for their type and report each one's most extreme metric.

    Metrics are compared on a log scale against the median and deciles of the vessel type, so outliers do not shift
    the baseline, and behaviour shared by over 10% of a type is never flagged. There is no minimum group size.
    ``deviations`` is a robust z-score, which is negative for values below the median.
    """
    peer_keys = ["vessel_type_query", "trait"]
    fleet = scores_with_identity(scores, vessels).select(
        "vessel_id", "vessel_type_query", SCORE_COLUMN, "risk_category"
    )
    metrics = materialise(
        _compute_behaviour_metrics(fleet, events).withColumn(
            "level", round_scaled(F.log1p("value"), _LEVEL_DIGITS)
        )
    )
    difference = F.col("level") - F.col("usual_level")
    z_score = difference / F.when(difference < 0, F.col("below")).otherwise(
        F.col("above")
    )
    outlier = F.struct(
        "trait",
        "value",
        F.expm1("usual_level").alias("usual_value"),
        z_score.alias("deviations"),
    )
    top_outlier = F.max_by(outlier, F.struct(F.abs(z_score), "trait"))
    return (
        metrics.join(_compute_peer_baselines(metrics, peer_keys), peer_keys)
        .filter(F.abs(z_score) > max_deviations)
        .groupBy(*fleet.columns)
        .agg(F.count("*").alias("n_unusual_traits"), top_outlier.alias("farthest"))
        .select(*fleet.columns, "n_unusual_traits", "farthest.*")
    )
