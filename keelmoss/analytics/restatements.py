"""Measure how much late-arriving data restates monthly totals, to help choose a reporting lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.times import DURATION_DIGITS, utc_month
from keelmoss.sources.changes import CHANGE_DATE, N_CHANGE_COLUMN, net

LAG_DAYS = (0, 3, 7, 14, 30)


def compute_monthly_restatements(
    voyage_changes: DataFrame, lag_days: Sequence[int] = LAG_DAYS
) -> DataFrame:
    """Summarise the voyages known at the cutoff (month end plus lag) and later changes, per arrival month and lag.

    ``voyage_changes`` is the dated voyage change log. A voyage both inserted and retracted after the cutoff has no
    net effect. Voyages with a null arrival time are excluded.
    """
    month = utc_month(F.col("port_arrival_time"))
    delta = F.col(N_CHANGE_COLUMN)
    changes_by_lag = voyage_changes.filter(F.isnotnull("port_arrival_time")).withColumn(
        "days_waited", F.explode(F.lit([*lag_days]))
    )
    is_within_cutoff = F.col(CHANGE_DATE) <= F.date_add(
        F.last_day(month), "days_waited"
    )
    net_changes = net(
        changes_by_lag.withColumn("is_known", is_within_cutoff).drop(CHANGE_DATE)
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    is_known = F.col("is_known")
    scale = 10**DURATION_DIGITS
    scaled_days_delta = F.rint(F.col("days_at_sea") * scale) * delta
    return net_changes.groupBy(month.alias("arrival_month"), "days_waited").agg(
        sum_if(is_known, delta).alias("n_known"),
        sum_if(~is_known & (delta > 0), delta).alias("n_added_later"),
        sum_if(~is_known & (delta < 0), -delta).alias("n_withdrawn_later"),
        (sum_if(is_known, scaled_days_delta) / scale).alias("known_days"),
        (sum_if(~is_known, scaled_days_delta) / scale).alias("restated_days"),
    )
