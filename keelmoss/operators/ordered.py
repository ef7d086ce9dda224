"""Order-dependent operations that stay parallel under heavy key skew.

A window partitioned by vessel sends each vessel to a single task, and a default identifier shared by
thousands of harbour craft can account for a third of a table. This module instead range-partitions rows
by their full sort key into equally sized *slices*, regardless of the key distribution. Window functions
run within each slice. State that crosses a slice boundary goes in a table with one or two rows per slice,
so its size is always bounded by the number of shuffle partitions and it is safe to broadcast.

Slice boundaries are sampled, so sliced rows are always materialised before they are read twice.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keelmoss.session import partitions_for
from keelmoss.sources.scratch import materialise_columnar

SLICE, SERIAL = "_slice", "_serial"

_SAMPLES_PER_SLICE = 50


def _range_partition(
    rows: DataFrame, order: Sequence[Column | str], n_slices: int
) -> DataFrame:
    """Range-partition the rows, using the source partition id as a tiebreaker so that duplicate keys can be split."""
    partitioned = rows.withColumn(SLICE, F.spark_partition_id()).repartitionByRange(
        n_slices, *order, SLICE
    )
    return partitioned.withColumn(SLICE, F.spark_partition_id())


def _sample_slice_boundaries(
    keys: DataFrame, n_slices: int, rows_per_slice: int | None = None
) -> list[dict]:
    """Return up to ``n_slices - 1`` values of the struct ``key``, as JSON objects, that split a sample evenly.

    If ``rows_per_slice`` is set, more boundaries are returned when slices would otherwise exceed that size.
    """
    n_keys = max(keys.count(), 1)
    if rows_per_slice:
        n_slices = max(n_slices, n_keys // rows_per_slice + 1)
    fraction = min(1.0, _SAMPLES_PER_SLICE * n_slices / n_keys)
    sample = keys.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )
    boundaries_sql = f"filter(keys, (key, place) -> place > 0 AND place * {n_slices}L % size(keys) < {n_slices})"
    return json.loads(sample.select(F.to_json(F.expr(boundaries_sql))).first()[0])


def _assign_slice_by_boundaries(
    rows: DataFrame, key: Column, boundaries: list[dict]
) -> DataFrame:
    """Add the id of the slice that contains the struct ``key``.

    The binary search over the boundaries is unrolled into one comparison per bit of the slice id, which Spark compiles.
    The search preserves sort order for any boundaries; they only affect how balanced the slices are.
    """
    keyed = rows.withColumns({"_key": key, SLICE: F.lit(0)})
    boundaries_type = ArrayType(keyed.schema["_key"].dataType)
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = F.from_json(
            F.lit(json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)])), boundaries_type
        )
        in_upper_half = F.when(
            F.get(midpoints, F.col(SLICE)) <= F.col("_key"), 1
        ).otherwise(0)
        keyed = keyed.withColumn(SLICE, 2 * F.col(SLICE) + in_upper_half)
    return keyed.drop("_key")


def _with_slice(rows: DataFrame, order: Sequence[str], n_slices: int) -> DataFrame:
    """Add slice ids without shuffling the rows. The source partition id breaks ties, as in :func:`_range_partition`."""
    nulls_last = (part for name in order for part in (F.isnull(name), F.col(name)))
    key = F.struct(*nulls_last, F.spark_partition_id())
    return _assign_slice_by_boundaries(
        rows, key, _sample_slice_boundaries(rows.select(key.alias("key")), n_slices)
    )


def assign_common_slices(
    intervals: DataFrame,
    start: Column,
    end: Column,
    points: DataFrame,
    place: Column,
    rows_per_slice: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the intervals exploded by overlapping slice, and the points with their slice ids. Neither is shuffled.

    ``start``, ``end`` and ``place`` must be structs of the same type, with no nulls.
    """
    keys = intervals.select(start.alias("key")).union(points.select(place))
    boundaries = _sample_slice_boundaries(keys, partitions_for(points), rows_per_slice)
    slice_ranges = _assign_slice_by_boundaries(
        _assign_slice_by_boundaries(intervals, start, boundaries).withColumnRenamed(
            SLICE, "_first"
        ),
        end,
        boundaries,
    )
    exploded = slice_ranges.withColumn(
        SLICE, F.explode(F.sequence("_first", SLICE))
    ).drop("_first")
    return exploded, _assign_slice_by_boundaries(points, place, boundaries)


def _repartition_by_slice(sliced: DataFrame, n_slices: int) -> DataFrame:
    """Put each slice in its own partition; hash partitioning would cause collisions."""
    return sliced.repartitionById(n_slices, SLICE)


def _with_serial(sliced: DataFrame) -> DataFrame:
    """Add serial numbers that are consecutive within each slice, starting at an arbitrary offset."""
    return sliced.withColumn(SERIAL, F.monotonically_increasing_id())


def _with_ordered_serial(
    rows: DataFrame, order: Sequence[Column | str], n_slices: int
) -> DataFrame:
    """Range-partition the rows and add serial numbers that increase in sort order across all slices."""
    return materialise_columnar(
        _with_serial(
            _range_partition(rows, order, n_slices).sortWithinPartitions(*order)
        )
    )


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive, 1-based row number in the given order as column ``name``."""
    sliced = _with_ordered_serial(rows, order, partitions_for(rows))
    slice_stats = sliced.groupBy(SLICE).agg(
        F.count("*").alias("size"), F.max(SERIAL).alias("last_serial")
    )
    last_row_number = F.sum("size").over(Window.orderBy(SLICE))
    offsets = slice_stats.select(
        SLICE, (last_row_number - F.col("last_serial")).alias("_shift")
    )
    return sliced.join(F.broadcast(offsets), SLICE).select(
        *rows.columns, (F.col(SERIAL) + F.col("_shift")).alias(name)
    )


def drop_ranges_and_renumber(
    rows: DataFrame, name: str, ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Drop rows whose number in column ``name`` is in ``ranges`` and renumber to close the gaps, without a shuffle.

    ``ranges`` is a short list of inclusive ``(first, last)`` pairs, which must not overlap.
    """
    ranges = sorted(ranges)
    boundaries = [
        {name: boundary} for first, last in ranges for boundary in (first, last + 1)
    ]
    offsets_json = json.dumps(
        list(accumulate((last - first + 1 for first, last in ranges), initial=0))
    )
    offset = F.get(
        F.from_json(F.lit(offsets_json), "array<long>"), F.shiftright(SLICE, 1)
    )
    sliced = _assign_slice_by_boundaries(rows, F.struct(name), boundaries)
    # Drop rows with explode. Filter pushdown would inline the binary search, doubling the expression at every step.
    row_number = F.explode(F.when(F.col(SLICE) % 2 == 0, F.array(F.col(name) - offset)))
    return sliced.withColumn(name, row_number).drop(SLICE)


def _link_slice_boundaries(
    paired: DataFrame, next_names: Mapping[str, str], keep: Column
) -> DataFrame:
    """Return, per slice, the row after its last (``_beyond``) and the offset from serial to pair number (``_shift``).

    Only the first and last row of each slice are used. All rows between them already satisfy ``keep``.
    """
    is_first = F.col("_opens")
    is_last = F.col("_closes")
    global_window = Window.orderBy(SLICE, SERIAL)
    rows_between = F.when(is_first, 0).otherwise(
        F.col(SERIAL) - F.lag(SERIAL).over(global_window) - 1
    )
    keep_flag = F.when(keep, 1).otherwise(0)
    pair_number = (
        F.sum(F.col("_between") + keep_flag).over(global_window) - keep_flag + 1
    )
    successors = {
        next_name: F.when(
            is_last, F.lead(f"_head.{name}").over(global_window)
        ).otherwise(F.col(next_name))
        for name, next_name in next_names.items()
    }
    return (
        paired.filter(is_first | is_last)
        .withColumns({**successors, "_between": rows_between})
        .withColumn("_shift", pair_number - F.col(SERIAL))
        .filter(is_last)
        .select(SLICE, "_shift", F.struct(*next_names.values()).alias("_beyond"))
    )


def pair_consecutive_rows(
    rows: DataFrame,
    order: Sequence[str],
    own: Sequence[str],
    following: Sequence[str],
    keep: Column,
) -> DataFrame:
    """Pair each row with the next by ``order`` (ascending, nulls last), then filter and number the pairs.

    Each pair has the ``own`` columns of its first row and the ``following`` columns of the next, aliased as
    ``next_<name>``. ``keep`` is a predicate on these columns and must not be true when all next-row columns are null.
    ``pair_number`` is consecutive and starts at 1. The input is counted, sampled, and then shuffled once.
    """
    next_names = {name: f"next_{name}" for name in following}
    is_first = F.col("_opens")
    is_last = F.col("_closes")
    n_slices = partitions_for(rows)
    slice_window = Window.partitionBy(SLICE).orderBy(*map(F.asc_nulls_last, order))
    neighbour_cols = {
        **{
            next_name: F.lead(name).over(slice_window)
            for name, next_name in next_names.items()
        },
        "_opens": F.lag(SLICE).over(slice_window).isNull(),
        "_closes": F.lead(SLICE).over(slice_window).isNull(),
    }
    local_pairs = (
        _repartition_by_slice(_with_slice(rows, order, n_slices), n_slices)
        .withColumns(neighbour_cols)
        .filter(keep | is_first | is_last)
        .select(
            SLICE,
            is_first,
            is_last,
            F.when(is_first, F.struct(*following)).alias("_head"),
            *own,
            *next_names.values(),
        )
    )
    paired = materialise_columnar(_with_serial(local_pairs))

    next_cols = [
        F.when(is_last, F.col("_beyond")[name]).otherwise(F.col(name)).alias(name)
        for name in next_names.values()
    ]
    return (
        paired.join(
            F.broadcast(_link_slice_boundaries(paired, next_names, keep)), SLICE
        )
        .select(
            (F.col(SERIAL) + F.col("_shift")).alias("pair_number"), *own, *next_cols
        )
        .filter(keep)
    )


def find_adjacent_rows(
    rows: DataFrame, targets: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the nearest of ``rows`` before and after each of ``targets``, plus at most two extra rows per slice.

    Both inputs must have the same columns. Adjacency is defined by ``order``, ascending with nulls last.
    """
    combined = rows.withColumn("_other", F.lit(False)).unionByName(
        targets.withColumn("_other", F.lit(True))
    )
    n_slices = partitions_for(combined)
    slice_window = Window.partitionBy(SLICE).orderBy(*map(F.asc_nulls_last, order))
    is_adjacent = F.lag("_other", default=True).over(slice_window) | F.lead(
        "_other", default=True
    ).over(slice_window)
    sliced = _repartition_by_slice(
        _with_slice(combined, order, n_slices), n_slices
    ).withColumn("_near", is_adjacent)
    return materialise_columnar(
        sliced.filter("_near AND NOT _other").select(*rows.columns)
    )


def _find_cross_slice_neighbours(sliced: DataFrame, n_slices: int) -> DataFrame:
    """For each slice and epoch, find that epoch's nearest ``row`` before and after the slice."""
    endpoints = sliced.groupBy("epoch", SLICE).agg(
        F.min("row").alias("head"), F.max("row").alias("tail")
    )
    epoch_window = Window.partitionBy("epoch").orderBy(SLICE)
    source_slice = F.col("lender")
    target_slices = F.sequence(
        F.lag(SLICE, default=0).over(epoch_window),
        F.lead(SLICE, default=n_slices - 1).over(epoch_window),
    )
    replicated = endpoints.withColumns(
        {"reach": target_slices, "lender": F.col(SLICE)}
    ).withColumn(SLICE, F.explode("reach"))
    nearest_endpoint = F.when(F.col(SLICE) < source_slice, F.col("head")).otherwise(
        F.col("tail")
    )
    return replicated.filter(F.col(SLICE) != source_slice).select(
        SLICE, "epoch", nearest_endpoint.alias("row")
    )


def _with_older_neighbours(rows: DataFrame, last_epoch: int) -> DataFrame:
    """Add ``before`` and ``after``: the nearest preceding and following ``row`` in the slice from an earlier epoch.

    An earlier epoch shares a binary prefix with the row's epoch, followed by a 0 where the row's epoch has a 1. One
    window per bit therefore covers any number of earlier epochs.
    """
    typed_null = F.when(F.lit(False), F.col("row"))
    rows = rows.withColumns({"before": typed_null, "after": typed_null})
    for bit in range(last_epoch.bit_length()):
        window_sql = f"IGNORE NULLS OVER (PARTITION BY {SLICE}, shiftright(epoch, {bit + 1}) ORDER BY row.{SERIAL})"
        before, after = (
            F.when(F.isnull("older"), F.expr(f"{func}(older) {window_sql}"))
            for func in ("lag", "lead")
        )
        marked = rows.withColumn(
            "older", F.when(F.getbit("epoch", F.lit(bit)) == 0, F.col("row"))
        )
        rows = marked.withColumns(
            {"before": F.greatest("before", before), "after": F.least("after", after)}
        )
    return rows


def compute_pair_changes(
    rows: DataFrame,
    order: Sequence[str],
    own: Sequence[str],
    following: Sequence[str],
    last_epoch: int,
) -> DataFrame:
    """Compute the changelog of consecutive-row pairs as rows arrive in each ``epoch``, from 0 to ``last_epoch``.

    Inserting rows between two neighbours retracts their pair and replaces it with a chain of new pairs. The result has
    one row per change, with the columns of :func:`pair_consecutive_rows`, the ``epoch``, and an ``n_change`` of 1 or -1.
    Epoch 0 is the initial snapshot and emits no changes. The cost is logarithmic in the number of epochs.
    """
    n_slices = partitions_for(rows)
    row = F.struct(SERIAL, *dict.fromkeys([*own, *following])).alias("row")
    sliced = _with_ordered_serial(
        rows, [*map(F.asc_nulls_last, order)], n_slices
    ).select(SLICE, "epoch", row)
    with_neighbours = sliced.withColumn("is_own", F.lit(True)).unionByName(
        _find_cross_slice_neighbours(sliced, n_slices), allowMissingColumns=True
    )
    epoch_window = Window.partitionBy(SLICE, "epoch").orderBy(f"row.{SERIAL}")
    previous = F.greatest("before", F.lag("row").over(epoch_window))
    is_chain_end = F.coalesce(
        F.lead(f"row.{SERIAL}").over(epoch_window) > F.col(f"after.{SERIAL}"),
        F.lit(True),
    )
    changes = F.stack(
        F.lit(3),
        "previous",
        "row",
        F.lit(1),
        "row",
        "beyond",
        F.lit(1),
        "before",
        "beyond",
        F.lit(-1),
    )
    return (
        _with_older_neighbours(
            _repartition_by_slice(with_neighbours, n_slices), last_epoch
        )
        .withColumns(
            {"previous": previous, "beyond": F.when(is_chain_end, F.col("after"))}
        )
        .filter("is_own AND epoch > 0")
        .select("epoch", changes.alias("first", "next", "n_change"))
        .dropna(subset=["first", "next"])
        .select(
            "epoch",
            F.col("n_change").cast("long"),
            *(f"first.{name}" for name in own),
            *(F.col(f"next.{name}").alias(f"next_{name}") for name in following),
        )
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over ``value``, with a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool = True


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum, which is 0 until the first non-null value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def running_max(value: Column, include_current: bool = True) -> RunningAggregate:
    """Define a cumulative maximum, which is null until the first non-null value."""
    return RunningAggregate(value, F.max, F.greatest, include_current)


def running_min(value: Column) -> RunningAggregate:
    """Define a cumulative minimum, which is null until the first non-null value."""
    return RunningAggregate(value, F.min, F.least)


def _compute_slice_carry_in(
    sliced: DataFrame, key: str, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Aggregate each key over preceding slices. Returns at most one row per slice, as only its first key carries over."""
    slice_totals = sliced.groupBy(key, SLICE).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = F.struct(
        *(
            agg.aggregate(F.col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
    )
    carry_in = slice_totals.select(
        key,
        SLICE,
        state.alias("_carried"),
        F.count("*").over(preceding_window).alias("_earlier"),
    )
    return carry_in.filter(F.col("_earlier") > 0).drop("_earlier")


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    *passes: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per non-null key in the given order.

    Each pass maps output column names to aggregates and may reference columns added by earlier passes. Ties in the
    sort order are broken consistently across all passes.
    """
    n_slices = partitions_for(rows)
    sliced = materialise_columnar(
        _with_serial(_range_partition(rows, [key, *order], n_slices))
    )
    slice_window = Window.partitionBy(key, SLICE).orderBy(*order, SERIAL)

    def aggregate_within_slice(agg: RunningAggregate) -> Column:
        frame_end = Window.currentRow if agg.include_current else -1
        return agg.aggregate(agg.value).over(
            slice_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    result = _repartition_by_slice(sliced, n_slices)
    for aggregates in passes:
        merged_cols = {
            name: agg.combine(F.col("_carried")[name], F.col(name))
            for name, agg in aggregates.items()
        }
        carry_in = _compute_slice_carry_in(sliced, key, aggregates)
        if aggregates is not passes[-1]:
            # Truncate the lineage: later passes read this twice and would replan everything upstream each time.
            carry_in = materialise_columnar(carry_in)
        sliced = result = (
            result.withColumns(
                {name: aggregate_within_slice(agg) for name, agg in aggregates.items()}
            )
            .join(F.broadcast(carry_in), [key, SLICE], "left")
            .withColumns(merged_cols)
            .drop("_carried")
        )
    return result.drop(SLICE, SERIAL)
