"""Per-vessel time interval operations: merging, coverage, as-of joins and range joins.

All use a sweep along the time axis, avoiding a cross join of each vessel's rows.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions import passages
from keelmoss.functions.passages import iter_range_join_pairs
from keelmoss.functions.times import add_micros
from keelmoss.operators.joins import GROUP, ROWS_PER_GROUP, apply_cogrouped
from keelmoss.operators.ordered import (
    SLICE,
    assign_common_slices,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from keelmoss.schemas import struct_of

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(passages)


def merge_intervals(intervals: DataFrame, tolerance_micros: int = 0) -> DataFrame:
    """Merge each vessel's intervals that overlap, touch or lie within the tolerance, directly or transitively.

    Takes and returns ``vessel_id``, ``start_time``, ``end_time`` and ``n_events``, the number of events
    that a row represents, so a result can be merged again with new intervals.
    """
    start = F.col("start_time")
    prev_max_end = F.col("reach")
    starts_new_group = prev_max_end.isNull() | (
        start > add_micros(prev_max_end, tolerance_micros)
    )
    grouped = with_running_aggregates(
        intervals.select("vessel_id", "start_time", "end_time", "n_events"),
        "vessel_id",
        [start],
        {"reach": running_max(F.col("end_time"), include_current=False)},
        {"group_start": running_max(F.when(starts_new_group, start))},
    )
    return grouped.groupBy("vessel_id", F.col("group_start").alias("start_time")).agg(
        F.max("end_time").alias("end_time"), F.sum("n_events").alias("n_events")
    )


def _explode_endpoints(intervals: DataFrame, *columns: Column) -> DataFrame:
    """Emit two rows per interval: ``step`` 1 at its start and -1 at its end, with ``at`` in epoch microseconds."""
    endpoints = F.stack(
        F.lit(2),
        F.unix_micros("start_time"),
        F.lit(1),
        F.unix_micros("end_time"),
        F.lit(-1),
    )
    return intervals.select("*", endpoints.alias("at", "step")).select(
        "vessel_id", "at", "step", *columns
    )


def compute_covered_micros(
    spans: DataFrame,
    id_col: str,
    intervals: DataFrame,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute the microseconds of each span covered by at least one of its vessel's intervals, per interval kind.

    Both DataFrames have ``vessel_id`` and a ``start_time`` before their ``end_time``. ``conditions`` maps each
    result column to the condition that selects its intervals. ``span_micros`` is the span's own length.

    A sweep accumulates time for each kind only while an interval is open, and a span's coverage is
    the difference between the cumulative totals at its two endpoints.
    """
    timestamp, step = F.col("at"), F.col("step")
    steps = {
        f"{kind}_step": F.when(condition, step).otherwise(0)
        for kind, condition in conditions.items()
    }
    interval_endpoints = _explode_endpoints(
        intervals, *(expr.alias(name) for name, expr in steps.items())
    )
    span_endpoints = _explode_endpoints(
        spans, F.col(id_col), *(F.lit(0).alias(name) for name in steps)
    )
    endpoints = interval_endpoints.unionByName(span_endpoints, allowMissingColumns=True)
    open_counts = {
        f"{kind}_open": running_sum(F.col(f"{kind}_step")) for kind in conditions
    }

    def timestamp_if_open(open_count: Column) -> Column:
        return F.when(open_count > 0, timestamp).otherwise(0)

    # Subtract the timestamp when coverage starts and add it when it ends. Open coverage counts up to the current row.
    running_totals = {}
    cumulative_micros = {"span_micros": timestamp}
    for kind in conditions:
        open_after = F.col(f"{kind}_open")
        open_before = open_after - F.col(f"{kind}_step")
        running_totals[f"{kind}_clock"] = running_sum(
            timestamp_if_open(open_before) - timestamp_if_open(open_after)
        )
        cumulative_micros[kind] = F.col(f"{kind}_clock") + timestamp_if_open(open_after)
    return (
        with_running_aggregates(
            endpoints, "vessel_id", [timestamp], open_counts, running_totals
        )
        .filter(F.col(id_col).isNotNull())
        .groupBy(id_col, "vessel_id")
        .agg(
            *(
                F.sum(-step * micros).alias(name)
                for name, micros in cumulative_micros.items()
            )
        )
    )


def asof_join_forward(
    left: DataFrame, left_on: str, right: DataFrame, right_on: str, payload: Column
) -> DataFrame:
    """Forward as-of join: add ``next``, the ``payload`` of the vessel's first ``right`` row at or after ``left_on``.

    Timestamp ties are broken by the smallest payload. ``next`` is null if there is no match.
    """
    tagged_right = right.select(
        "vessel_id",
        F.col(right_on).alias(left_on),
        F.struct(right_on, payload.alias("payload")).alias("_marker"),
        F.lit(False).alias("_asks"),
    )
    combined = left.withColumn("_asks", F.lit(True)).unionByName(
        tagged_right, allowMissingColumns=True
    )
    filled = with_running_aggregates(
        combined,
        "vessel_id",
        [F.desc(left_on), "_asks"],
        {"_earliest": running_min(F.col("_marker"))},
    )
    return filled.filter("_asks").select(
        *left.columns, F.col("_earliest.payload").alias("next")
    )


def range_join_points(
    spans: DataFrame,
    start_col: str,
    end_col: str,
    points: DataFrame,
    time_col: str,
    predicate: Callable[[pa.Table], np.ndarray] | None = None,
) -> DataFrame:
    """Join each span with its vessel's points that lie strictly between its endpoints. Spans may overlap.

    Both sides are shuffled once, into slices by vessel and time. Within a slice each span maps to a range of point
    indices, so cost scales with the number of pairs. ``predicate`` filters each batch of pairs to limit memory use.
    """

    def build_sort_key(column: str) -> Column:
        return F.struct("vessel_id", F.unix_micros(column).alias("micros"))

    def join_slice(span_table: pa.Table, point_table: pa.Table) -> pa.Table:
        vessel_ids = pa.concat_arrays(
            [table["vessel_id"].combine_chunks() for table in (point_table, span_table)]
        )
        times = (
            col.cast(pa.int64()).to_numpy()
            for col in (
                point_table[time_col],
                span_table[start_col],
                span_table[end_col],
            )
        )
        point_table, batches = point_table.drop_columns(["vessel_id", GROUP]), []
        for span_indices, point_indices in iter_range_join_pairs(
            vessel_ids.dictionary_encode().indices.to_numpy(), *times
        ):
            columns = (
                span_table.take(span_indices).columns
                + point_table.take(point_indices).columns
            )
            pairs = pa.table(
                columns, span_table.column_names + point_table.column_names
            )
            batches.append(pairs.filter(predicate(pairs)) if predicate else pairs)
        return pa.concat_tables(batches)

    spans = spans.dropna(subset=["vessel_id", start_col, end_col])
    points = points.dropna(subset=["vessel_id", time_col])
    sliced = assign_common_slices(
        spans,
        build_sort_key(start_col),
        build_sort_key(end_col),
        points,
        build_sort_key(time_col),
        ROWS_PER_GROUP,
    )
    schema = struct_of(spans.schema, points.drop("vessel_id").schema)
    return apply_cogrouped(
        *(df.withColumn(GROUP, F.col(SLICE).cast("long")).drop(SLICE) for df in sliced),
        join_slice,
        schema,
    )
