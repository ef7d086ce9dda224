"""Peer ranking, sensitivity analysis, sampling and data coverage for exposure scores."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.analytics.reports import (
    SCORE_COLUMN,
    count_critical,
    mean_score,
    scores_with_identity,
)
from keelmoss.functions.exposure import (
    chl_weight,
    raw_exposure,
    relative_score,
    risk_band,
    sst_weight,
)
from keelmoss.functions.values import explode_constants
from keelmoss.operators.ordered import with_row_number
from keelmoss.operators.quantiles import build_histogram, quantile
from keelmoss.operators.scoring import vessel_exposure, weighted_sea_days, with_scores
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.scratch import materialise


def _descending_rank() -> Column:
    return F.col("n_total") - F.col("n_below") - F.col("n_equal") + 1


def rank_among_peers(scores: DataFrame, vessels: DataFrame) -> DataFrame:
    """Return each vessel's fleet rank, its rank and percentile within its type, and that type's median score.

    Ranks are computed per distinct score and joined back to avoid sorting the whole fleet.
    """
    type_col = "vessel_type_query"
    fleet = materialise(
        scores_with_identity(scores, vessels).select(
            "vessel_id", type_col, SCORE_COLUMN
        )
    )
    fleet_ranks = build_histogram(fleet, [], SCORE_COLUMN).select(
        SCORE_COLUMN, _descending_rank().alias("fleet_rank")
    )
    type_histogram = build_histogram(fleet, [type_col], SCORE_COLUMN)
    medians = type_histogram.groupBy(type_col).agg(
        quantile(SCORE_COLUMN, 0.5).alias("type_median_score")
    )
    return fleet.join(
        type_histogram.join(fleet_ranks, SCORE_COLUMN).join(medians, type_col),
        [type_col, SCORE_COLUMN],
    ).select(
        *fleet.columns,
        "fleet_rank",
        _descending_rank().alias("type_rank"),
        ((F.col("n_below") + F.col("n_equal")) / F.col("n_total")).alias(
            "type_percentile"
        ),
        "type_median_score",
    )


def compute_weight_sensitivity(
    scores: DataFrame,
    loitering_weights: Sequence[float] = (0.25, 0.5, 0.75),
    gap_weights: Sequence[float] = (0.1, 0.3, 0.5),
) -> DataFrame:
    """Rescore the fleet for each weight pair and return the mean score, Critical count and number of band changes."""
    weight_cols = ["loitering_weight", "gap_weight"]
    weight_pairs = explode_constants(
        list(product(map(float, loitering_weights), map(float, gap_weights))),
        *weight_cols,
    )
    exposure = raw_exposure(
        weighted_sea_days(),
        F.col("total_loitering_hrs"),
        F.col("total_gap_hrs"),
        *map(F.col, weight_cols),
    )
    scenarios = scores.select("*", weight_pairs).withColumns(
        {"raw": exposure, "usual": F.col("risk_category")}
    )
    max_exposures = scenarios.groupBy(*weight_cols).agg(F.max("raw").alias("largest"))
    scenario_metrics = (
        scenarios.join(F.broadcast(max_exposures), weight_cols)
        .withColumn(SCORE_COLUMN, relative_score(F.col("raw"), F.col("largest")))
        .withColumn("risk_category", risk_band(F.col(SCORE_COLUMN)))
        .groupBy(*weight_cols)
        .agg(
            mean_score(),
            count_critical(),
            F.count_if(~F.col("risk_category").eqNullSafe(F.col("usual"))).alias(
                "n_band_changes"
            ),
        )
    )
    weight_grid = scores.sparkSession.range(1).select(weight_pairs)
    return weight_grid.join(scenario_metrics, weight_cols, "left").fillna(
        0, ["n_critical", "n_band_changes"]
    )


def compute_voyage_weighted_scores(
    scores: DataFrame,
    enriched_voyages: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rescore vessels, weighting each voyage by its own ocean conditions instead of the vessel's mean conditions."""
    weighted_days = (
        F.col("days_at_sea")
        * sst_weight(F.col("sst_celsius"))
        * chl_weight(F.col("chl_mg_m3"))
    )
    days_by_vessel = enriched_voyages.groupBy("vessel_id").agg(
        F.sum(weighted_days).alias("weighted_days")
    )
    fleet = materialise(
        scores.join(days_by_vessel, "vessel_id", "left").fillna(0, ["weighted_days"])
    )
    output_cols = ("voyage_weighted_score", "voyage_weighted_category")
    rescored = with_scores(
        fleet, vessel_exposure(F.col("weighted_days"), settings), *output_cols
    )
    return rescored.select("vessel_id", "weighted_days", *output_cols, SCORE_COLUMN)


def compare_scores(scores: DataFrame, other_scores: DataFrame, label: str) -> DataFrame:
    """Join ``other_scores`` by vessel as ``<label>_score`` and ``<label>_category``, and flag risk band changes."""
    other_band_col = f"{label}_category"
    renamed = other_scores.select(
        "vessel_id",
        F.col(SCORE_COLUMN).alias(f"{label}_score"),
        F.col("risk_category").alias(other_band_col),
    )
    joined = scores.select("vessel_id", SCORE_COLUMN, "risk_category").join(
        renamed, "vessel_id"
    )
    return joined.withColumn(
        "band_changed", ~F.col("risk_category").eqNullSafe(F.col(other_band_col))
    )


def draw_inspection_sample(
    scores: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of exactly ``ceil(size / sampling_interval)`` vessels per band, with sample weights.

    Vessels are ordered by a hash of their id and the seed, so the sample is deterministic regardless of row order.
    """
    hashed = scores.filter(F.isnotnull("risk_category")).select(
        "vessel_id",
        "risk_category",
        SCORE_COLUMN,
        F.xxhash64(F.lit(seed), "vessel_id").alias("lot"),
    )
    ranked = with_row_number(hashed, ["risk_category", "lot", "vessel_id"], "place")
    band_stats = ranked.groupBy("risk_category").agg(
        F.min("place").alias("first_place"),
        F.count("*").alias("size"),
        F.ceil(F.count("*") / sampling_interval).alias("drawn"),
    )
    return (
        ranked.join(F.broadcast(band_stats), "risk_category")
        .filter(F.col("place") < F.col("first_place") + F.col("drawn"))
        .select(
            "vessel_id",
            "risk_category",
            SCORE_COLUMN,
            (F.col("size") / F.col("drawn")).alias("sample_weight"),
        )
    )


def compute_score_coverage(scores: DataFrame, enriched_voyages: DataFrame) -> DataFrame:
    """Return the shares of each scored vessel's days at sea that have SST and chlorophyll samples.

    Missing conditions get a weight of 1, and a few samples are extrapolated to all of a vessel's days, so a low
    share means a less reliable score. The shares are null for a vessel without days at sea.
    """
    days = F.col("days_at_sea")

    def coverage_share(sample_col: str) -> Column:
        return F.try_divide(
            F.sum(F.when(F.isnotnull(sample_col), days).otherwise(0)), F.sum(days)
        )

    coverage = enriched_voyages.groupBy("vessel_id").agg(
        coverage_share("sst_celsius").alias("sst_day_share"),
        coverage_share("chl_mg_m3").alias("chl_day_share"),
        F.count_if(days.isNull()).alias("n_untimed_voyages"),
    )
    vessel_scores = scores.select("vessel_id", SCORE_COLUMN, "risk_category")
    return vessel_scores.join(coverage, "vessel_id", "left").fillna(
        0, ["n_untimed_voyages"]
    )
