"""Stage 5: compute each vessel's signals, exposure score and risk band."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.functions.exposure import (
    chl_weight,
    raw_exposure,
    relative_score,
    risk_band,
    sst_weight,
)
from keelmoss.functions.times import DURATION_DIGITS
from keelmoss.operators.events import filter_events_by_type, with_duration
from keelmoss.operators.sampling import CHL_DIGITS, SST_DIGITS
from keelmoss.operators.voyages import VISIT_ORDER
from keelmoss.schemas import GAP, LOITERING, PORT_VISIT
from keelmoss.settings import DEFAULT_SETTINGS, Settings

# Measures used to compute vessel signals, mapped to their stored number of decimal places.
_MEASURE_DIGITS = {
    "days_at_sea": DURATION_DIGITS,
    "loitering_hrs": DURATION_DIGITS,
    "gap_hrs": DURATION_DIGITS,
    "sst_celsius": SST_DIGITS,
    "chl_mg_m3": CHL_DIGITS,
}

# Event columns required to derive voyages and idle hours.
SCORED_COLUMNS = ("event_type", *VISIT_ORDER)

PARTIAL_AGGREGATES_SCHEMA = schemas.struct_of(
    **{f"sum_{name}": schemas.DOUBLE for name in _MEASURE_DIGITS},
    **{f"n_{name}": schemas.LONG for name in _MEASURE_DIGITS},
)


def select_scoring_events(events: DataFrame) -> DataFrame:
    """Select the event rows and columns required for scoring."""
    return filter_events_by_type(events, PORT_VISIT, LOITERING, GAP).select(
        *SCORED_COLUMNS
    )


def compute_idle_hours(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``vessel_id`` and either ``loitering_hrs`` or ``gap_hrs`` for each loitering or gap event."""
    loitering_hrs, gap_hrs = (
        F.when(F.col("event_type") == event_type, F.col("duration_hrs"))
        for event_type in (LOITERING, GAP)
    )
    idle_events = with_duration(filter_events_by_type(events, LOITERING, GAP))
    return idle_events.select(
        "vessel_id",
        loitering_hrs.alias("loitering_hrs"),
        gap_hrs.alias("gap_hrs"),
        *extra_cols,
    )


def to_partial_aggregates(
    facts: DataFrame, *keys: str, copies: str | None = None
) -> DataFrame:
    """Map each row to its ``keys`` and the additive ``PARTIAL_AGGREGATES_SCHEMA`` columns. Missing measures are null.

    Sums are scaled to integers at each measure's stored precision, so addition is exact and independent of row order.
    ``copies`` names a column of frequency weights; a negative weight retracts the row.
    """
    measure_exprs = {
        name: name if name in facts.columns else "double(NULL)"
        for name in _MEASURE_DIGITS
    }
    weight_sql = f" * {copies}" if copies else ""
    sums = (
        f"rint({measure_exprs[name]} * 1E{digits}){weight_sql} AS sum_{name}"
        for name, digits in _MEASURE_DIGITS.items()
    )
    counts = (
        f"bigint({measure_exprs[name]} IS NOT NULL){weight_sql} AS n_{name}"
        for name in _MEASURE_DIGITS
    )
    return facts.selectExpr(*keys, *sums, *counts)


def merge_partial_aggregates(partials: DataFrame, *keys: str) -> DataFrame:
    """Sum the partial aggregates into one row per key."""
    return partials.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in PARTIAL_AGGREGATES_SCHEMA.names)
    )


def signal_columns(sum_fn: Callable[[str], Column]) -> list[Column]:
    """Build the vessel signal columns, using ``sum_fn`` to sum each ``PARTIAL_AGGREGATES_SCHEMA`` column by name."""

    def total(name: str) -> Column:
        return F.coalesce(
            sum_fn(f"sum_{name}") / 10.0 ** _MEASURE_DIGITS[name], F.lit(0.0)
        )

    def mean(name: str) -> Column:
        return (
            F.try_divide(sum_fn(f"sum_{name}"), sum_fn(f"n_{name}"))
            / 10.0 ** _MEASURE_DIGITS[name]
        )

    return [
        total("days_at_sea").alias("total_days_at_sea"),
        sum_fn("n_days_at_sea").alias("n_voyages"),
        F.coalesce(mean("days_at_sea"), F.lit(0.0)).alias("avg_days_per_voyage"),
        total("loitering_hrs").alias("total_loitering_hrs"),
        total("gap_hrs").alias("total_gap_hrs"),
        mean("sst_celsius").alias("avg_sst_celsius"),
        mean("chl_mg_m3").alias("avg_chl_mg_m3"),
    ]


def signals_from_partial_aggregates(
    vessel_ids: DataFrame, *partials: DataFrame
) -> DataFrame:
    """Compute the signals for each of ``vessel_ids``. Without data, totals are 0 and ocean averages are null.

    The inputs are unioned and aggregated together. This needs one shuffle of partial sums and no
    join, so a vessel with a very large history does not cause skew.
    """
    vessel_rows = to_partial_aggregates(
        vessel_ids.select("vessel_id"), "vessel_id", "true AS is_scored"
    )
    aligned_partials = (
        df.selectExpr("vessel_id", "false", *PARTIAL_AGGREGATES_SCHEMA.names)
        for df in partials
    )
    combined = reduce(DataFrame.union, aligned_partials, vessel_rows)
    signals = combined.groupBy("vessel_id").agg(
        *signal_columns(F.sum), F.bool_or("is_scored").alias("is_scored")
    )
    return signals.filter("is_scored").drop("is_scored")


def compute_vessel_signals(
    vessel_ids: DataFrame, events: DataFrame, *voyage_facts: DataFrame
) -> DataFrame:
    """Compute the signals for each of ``vessel_ids``, including vessels with no activity.

    Together, ``voyage_facts`` must supply each voyage's ``days_at_sea``, ``sst_celsius`` and ``chl_mg_m3``
    once: either as the stored voyages and their samples, or as one DataFrame with all three. Duplicate events
    and negative durations are included.
    """
    facts = (compute_idle_hours(events), *voyage_facts)
    return signals_from_partial_aggregates(
        vessel_ids, *(to_partial_aggregates(df, "vessel_id") for df in facts)
    )


def with_environmental_weights(signals: DataFrame) -> DataFrame:
    """Add ``sst_weight`` and ``chl_weight`` based on each vessel's mean sea surface temperature and chlorophyll."""
    return signals.withColumns(
        {
            "sst_weight": sst_weight(F.col("avg_sst_celsius")),
            "chl_weight": chl_weight(F.col("avg_chl_mg_m3")),
        }
    )


def weighted_sea_days() -> Column:
    """Return a vessel's days at sea, weighted by how much ocean conditions favour fouling growth."""
    return F.col("total_days_at_sea") * F.col("sst_weight") * F.col("chl_weight")


def vessel_exposure(sea_days: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Compute a vessel's raw exposure from its weighted days at sea and its idle hours."""
    return raw_exposure(
        sea_days,
        F.col("total_loitering_hrs"),
        F.col("total_gap_hrs"),
        settings.loitering_weight,
        settings.gap_weight,
    )


def with_scores(
    fleet: DataFrame,
    exposure: Column,
    score_col: str = "fouling_exposure_score",
    band_col: str = "risk_category",
) -> DataFrame:
    """Add each vessel's exposure score, normalised by the fleet maximum, and its risk band.

    The maximum comes from a scalar subquery, so ``fleet`` is read twice and should be materialised.
    """
    with_exposure = fleet.withColumn(score_col, exposure)
    max_exposure = with_exposure.agg(F.max(score_col)).scalar()
    return with_exposure.withColumn(
        score_col, relative_score(F.col(score_col), max_exposure)
    ).withColumn(band_col, risk_band(F.col(score_col)))


def score_fleet(signals: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute the weights, score and risk band for each row of stored or materialised signals."""
    weighted = with_environmental_weights(signals.select(*schemas.SIGNALS_SCHEMA.names))
    return with_scores(weighted, vessel_exposure(weighted_sea_days(), settings))
