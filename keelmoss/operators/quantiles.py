"""Exact ranks and quantiles of rounded values, computed from a histogram.

Spark's exact ``percentile`` collects an entire group in one task. Scores and voyage durations are rounded, so
they have low cardinality regardless of row count: counting by value first greatly reduces the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group and non-null value, with the row counts ``n_equal``, ``n_below`` and ``n_total``.

    ``weight_col`` names an optional column of positive frequency weights.
    """
    n_equal = F.sum(weight_col) if weight_col else F.count("*")
    counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(n_equal.alias("n_equal"))
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "n_below": F.sum("n_equal").over(cumulative_window) - F.col("n_equal"),
            "n_total": F.sum("n_equal").over(group_window),
        }
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate :func:`build_histogram` output to the linearly interpolated value at position ``(n - 1) * probability``."""
    position = (F.col("n_total") - 1) * probability
    lower, upper = (
        F.max(F.when(F.col("n_below") <= round_fn(position), F.col(value_col)))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
