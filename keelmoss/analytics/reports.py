"""Report tables for the fleet dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.exposure import CRITICAL, SCORE_DIGITS, risk_band
from keelmoss.functions.geo import is_valid_position
from keelmoss.functions.numeric import (
    correlation,
    exact_mean,
    exact_sum,
    floor_to,
    round_scaled,
)
from keelmoss.functions.times import DURATION_DIGITS
from keelmoss.operators.events import filter_events_by_type
from keelmoss.operators.quantiles import build_histogram, quantile
from keelmoss.operators.sampling import CHL_DIGITS, SST_DIGITS
from keelmoss.schemas import PORT_VISIT
from keelmoss.sources.scratch import materialise

SCORE_COLUMN = "fouling_exposure_score"

_IDENTITY_COLUMNS = (
    "vessel_id",
    "imo",
    "mmsi",
    "ship_name",
    "flag",
    "vessel_type_query",
)


def _with_share(counts: DataFrame, count: str, share_col: str) -> DataFrame:
    counts = materialise(counts)
    return counts.withColumn(
        share_col, F.col(count) / counts.agg(F.sum(count)).scalar()
    )


def _departure_month() -> Column:
    return F.trunc("start_date", "month").alias("departure_month")


def mean_score() -> Column:
    """Return the unweighted mean of the rounded scores."""
    return exact_mean(F.col(SCORE_COLUMN), SCORE_DIGITS).alias("avg_score")


def count_critical() -> Column:
    """Count the vessels in the Critical risk band."""
    return F.count_if(F.col("risk_category") == CRITICAL).alias("n_critical")


def mean_water_conditions() -> list[Column]:
    """Return the unweighted SST and chlorophyll means across voyages, ignoring nulls per column."""
    return [
        exact_mean(F.col("sst_celsius"), SST_DIGITS).alias("avg_sst_celsius"),
        exact_mean(F.col("chl_mg_m3"), CHL_DIGITS).alias("avg_chl_mg_m3"),
    ]


# Fleet and events.


def fleet_by_type(vessels: DataFrame) -> DataFrame:
    """Return the vessel count, usable vessel count and fleet share for each vessel type."""
    counts = vessels.groupBy("vessel_type_query").agg(
        F.count("*").alias("n_vessels"), F.count_if("usable").alias("n_usable")
    )
    return _with_share(counts, "n_vessels", "fleet_share")


def preview_vessels(vessels: DataFrame, events: DataFrame, count: int = 2) -> DataFrame:
    """Return the first ``count`` vessels by id with their port visit counts, to spot-check a load."""
    preview = vessels.select("vessel_id", "ship_name").orderBy("vessel_id").limit(count)
    visits = filter_events_by_type(events, PORT_VISIT).join(
        preview, "vessel_id", "left_semi"
    )
    counts = visits.groupBy("vessel_id").agg(F.count("*").alias("n_port_visits"))
    return preview.join(counts, "vessel_id", "left").fillna(0, ["n_port_visits"])


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Count events by non-null ``event_type``, without normalising its values."""
    return (
        events.filter(F.isnotnull("event_type"))
        .groupBy("event_type")
        .agg(F.count("*").alias("n_events"))
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Return :func:`count_events_by_type` sorted by descending count."""
    return count_events_by_type(events).orderBy(F.desc("n_events"), "event_type")


def activity_by_area(events: DataFrame, degrees: int = 10) -> DataFrame:
    """Count events and distinct vessels in each grid cell."""
    lat, lon = F.col("lat"), F.col("lon")
    return (
        events.filter(is_valid_position(lat, lon))
        .groupBy(
            floor_to(lat, degrees).alias("lat_cell"),
            floor_to(lon, degrees).alias("lon_cell"),
        )
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("vessel_id").alias("n_vessels"),
        )
    )


# Voyages.


def count_voyages_and_vessels(voyages: DataFrame) -> DataFrame:
    """Return one row with the number of voyages and of distinct vessels that made them."""
    return voyages.agg(
        F.count("*").alias("n_rows"), F.count_distinct("vessel_id").alias("n_vessels")
    )


def days_at_sea_summary(voyages: DataFrame) -> DataFrame:
    """Return one row of voyage counts and exact statistics of the non-null durations, rounded to two decimals."""
    return summarise_voyage_durations(
        count_voyages_and_vessels(voyages), build_histogram(voyages, [], "days_at_sea")
    )


def summarise_voyage_durations(counts: DataFrame, histogram: DataFrame) -> DataFrame:
    """Build :func:`days_at_sea_summary` from a single row of counts and a histogram of ``days_at_sea``."""
    days = F.col("days_at_sea")
    frequency = F.col("n_equal")
    count = F.sum(frequency)
    total = F.sum(days * frequency)
    squared_deviations = F.greatest(
        F.sum(days * days * frequency) - total * total / count, F.lit(0.0)
    )
    statistics = {
        "mean_days": total / count,
        "std_days": F.sqrt(F.try_divide(squared_deviations, count - 1)),
        "min_days": F.min(days),
        "p25_days": quantile("days_at_sea", 0.25),
        "median_days": quantile("days_at_sea", 0.5),
        "p75_days": quantile("days_at_sea", 0.75),
        "max_days": F.max(days),
    }
    distribution = histogram.agg(
        F.coalesce(count, F.lit(0)).alias("n_days_values"),
        *(
            round_scaled(value, DURATION_DIGITS).alias(name)
            for name, value in statistics.items()
        ),
    )
    with_counts = distribution.withColumn(
        "counts", counts.select(F.struct("*")).scalar()
    )
    return with_counts.select("counts.*", *distribution.columns)


def build_route_matrix(enriched_voyages: DataFrame) -> DataFrame:
    """Aggregate traffic and ocean conditions by origin and destination EEZ, including the high seas (null EEZ)."""
    voyages = materialise(
        enriched_voyages.withColumn("route", F.struct("from_eez", "to_eez"))
    )
    traffic = voyages.groupBy("route").agg(
        F.count("*").alias("n_voyages"),
        F.count_distinct("vessel_id").alias("n_vessels"),
        exact_sum(F.col("days_at_sea"), DURATION_DIGITS).alias("total_days"),
        *mean_water_conditions(),
    )
    histogram = build_histogram(voyages, ["route"], "days_at_sea")
    medians = histogram.groupBy("route").agg(
        quantile("days_at_sea", 0.5).alias("median_days")
    )
    return traffic.join(medians, "route", "left").select(
        "route.*",
        "n_voyages",
        "n_vessels",
        "total_days",
        "median_days",
        "avg_sst_celsius",
        "avg_chl_mg_m3",
    )


# Ocean samples.


def _coverage_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_voyages"),
        F.count("sst_celsius").alias("n_with_sst"),
        F.count("chl_mg_m3").alias("n_with_chl"),
    ]


def environment_coverage(samples: DataFrame) -> DataFrame:
    """Return one row with the number of sampled voyages and their non-null SST and chlorophyll counts."""
    return samples.agg(*_coverage_aggregates())


def coverage_by_latitude(samples: DataFrame, degrees: int = 10) -> DataFrame:
    """Return sample coverage by latitude band and month, which shows gaps from polar night and seasonal cloud."""
    return samples.groupBy(
        floor_to(F.col("mid_lat"), degrees).alias("lat_band"), _departure_month()
    ).agg(*_coverage_aggregates())


def monthly_environment(samples: DataFrame) -> DataFrame:
    """Return the voyage count and mean ocean conditions for each departure month."""
    return samples.groupBy(_departure_month()).agg(
        F.count("*").alias("n_voyages"), *mean_water_conditions()
    )


def sst_chl_correlation(samples: DataFrame) -> DataFrame:
    """Return one row with the correlation between SST and chlorophyll across voyages that have both."""
    return samples.dropna(subset=["sst_celsius", "chl_mg_m3"]).agg(
        F.count("*").alias("n_voyages"),
        correlation(F.col("sst_celsius"), F.col("chl_mg_m3")).alias("correlation"),
    )


def voyages_by_temperature(samples: DataFrame, bin_width: int = 5) -> DataFrame:
    """Return the number and share of voyages in each temperature bin."""
    celsius = F.col("sst_celsius")
    bins = samples.filter(celsius.isNotNull()).groupBy(
        floor_to(celsius, bin_width).alias("bin_celsius")
    )
    return _with_share(
        bins.agg(F.count("*").alias("n_voyages")), "n_voyages", "voyage_share"
    )


# Scores.


def scores_with_identity(scores: DataFrame, vessels: DataFrame) -> DataFrame:
    """Add each scored vessel's IMO number, MMSI, name, flag and type."""
    return scores.join(vessels.select(*_IDENTITY_COLUMNS), "vessel_id")


def top_risk_vessels(
    scores: DataFrame, vessels: DataFrame, count: int = 10
) -> DataFrame:
    """Rank the top ``count`` vessels by score from 1, breaking ties by lowest id. The limit precedes the join."""
    top_scores = scores.orderBy(F.desc(SCORE_COLUMN), "vessel_id").limit(count)
    columns = ["vessel_id", "ship_name", "flag", "vessel_type_query"]
    columns += [
        "total_days_at_sea",
        "avg_sst_celsius",
        "avg_chl_mg_m3",
        SCORE_COLUMN,
        "risk_category",
    ]
    ranking = F.sort_array(
        F.collect_list(F.struct((-F.col(SCORE_COLUMN)).alias("lowest_first"), *columns))
    )
    return (
        scores_with_identity(top_scores, vessels)
        .agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("place", "vessel"))
        .select(
            (F.col("place") + 1).alias("score_rank"),
            *(f"vessel.{name}" for name in columns),
        )
    )


def critical_vessels(scores: DataFrame, vessels: DataFrame) -> DataFrame:
    """Return all vessels in the Critical risk band as candidates for inspection or recoating."""
    critical = scores_with_identity(
        scores.filter(F.col("risk_category") == CRITICAL), vessels
    )
    return critical.select(
        *_IDENTITY_COLUMNS, "total_days_at_sea", "total_loitering_hrs", SCORE_COLUMN
    )


def risk_distribution(scores: DataFrame) -> DataFrame:
    """Count the vessels in each non-empty risk band."""
    return scores.groupBy("risk_category").agg(F.count("*").alias("n_vessels"))


def fleet_totals(scores: DataFrame) -> DataFrame:
    """Return one row with the fleet's size, total sea, loitering and gap time, and its mean score and risk band."""
    totals = (
        F.coalesce(exact_sum(F.col(name), DURATION_DIGITS), F.lit(0.0)).alias(name)
        for name in ("total_days_at_sea", "total_loitering_hrs", "total_gap_hrs")
    )
    summary = scores.agg(F.count("*").alias("n_vessels"), *totals, mean_score())
    return summary.withColumn("avg_risk_category", risk_band(F.col("avg_score")))


def days_score_correlation(scores: DataFrame) -> DataFrame:
    """Return one row with the correlation between days at sea and score."""
    return scores.agg(
        F.count("*").alias("n_vessels"),
        correlation(F.col("total_days_at_sea"), F.col(SCORE_COLUMN)).alias(
            "correlation"
        ),
    )


def exposure_by_band(scores: DataFrame) -> DataFrame:
    """Return the vessel count and mean days at sea, loitering hours, gap hours and SST for each risk band."""
    return scores.groupBy("risk_category").agg(
        F.count("*").alias("n_vessels"),
        exact_mean(F.col("total_days_at_sea"), DURATION_DIGITS).alias(
            "avg_days_at_sea"
        ),
        exact_mean(F.col("total_loitering_hrs"), DURATION_DIGITS).alias(
            "avg_loitering_hrs"
        ),
        exact_mean(F.col("total_gap_hrs"), DURATION_DIGITS).alias("avg_gap_hrs"),
        F.avg("avg_sst_celsius").alias("avg_sst_celsius"),
    )


def risk_by_type_and_flag(scores: DataFrame, vessels: DataFrame) -> DataFrame:
    """Aggregate risk over a cube of vessel type and flag. ``group_level`` distinguishes subtotals from null flags."""
    levels = F.lit(["type_flag", "type", "flag", "fleet"])
    cube = (
        scores_with_identity(scores, vessels)
        .cube("vessel_type_query", "flag")
        .agg(
            levels[F.grouping_id().cast("int")].alias("group_level"),
            F.count("*").alias("n_vessels"),
            count_critical(),
            mean_score(),
            F.max(SCORE_COLUMN).alias("max_score"),
        )
    )
    return cube.select("group_level", *cube.drop("group_level").columns)
