"""Sharding by longest-processing-time scheduling.

Documents that must be co-located form a group. Groups are processed in descending order of size, and a min-heap
assigns each to the least-loaded shard. The maximum shard load is then at most 4/3 of the optimum, and loads usually
differ by less than one small document.

Groups of equal size are interchangeable, so the heap runs on a size histogram instead of individual groups. There
are at most ``sqrt(2 * total size)`` distinct sizes. Each group is then assigned by its rank among groups of its size.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelmoss.llm.frames import (
    document_join_key,
    partition_salt,
    look_up,
    with_row_number_by_key,
    unique_column_names,
    stored,
)

_MAX_HEAP_STEPS_PER_SHARD = 16
_PLAN_SCHEMA = pa.schema(
    {"load": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)
# Spark's row format and hash table use several times as much memory as the equivalent Arrow table.
_ROW_FORMAT_FACTOR = 4


def stored_bytes() -> Column:
    """Return a document's size: the UTF-8 byte length of its text (0 if null), plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _bulk_assign_groups(heap: list[tuple[int, int]], size: int, count: int) -> Counter:
    """Apply the heap's greedy assignments in bulk, up to the highest load level that ``count`` groups can fill."""

    def count_groups_needed(level: int) -> Counter:
        return Counter(
            {shard: -((load - level) // size) for load, shard in heap if load < level}
        )

    levels = range(heap[0][0], heap[0][0] + size * count + 1)
    assigned = count_groups_needed(
        levels[
            bisect_right(
                levels, count, key=lambda level: count_groups_needed(level).total()
            )
            - 1
        ]
    )
    heap[:] = sorted((load + size * assigned[shard], shard) for load, shard in heap)
    return assigned


def plan_shard_allocation(
    histogram: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, Counter]]:
    """For each ``(size, count)``, largest first, yield the size and the number of groups assigned to each shard.

    Ties in load are broken by the lowest shard number.
    """
    heap = [(0, shard) for shard in range(n_shards)]
    for size, count in sorted(histogram, reverse=True):
        assigned = (
            _bulk_assign_groups(heap, size, count)
            if count > _MAX_HEAP_STEPS_PER_SHARD * n_shards
            else Counter()
        )
        for _ in range(count - assigned.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            assigned[shard] += 1
        yield size, assigned


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    histogram = groups.groupBy("load").count().toArrow().to_pydict()
    plan_rows = [
        {
            "load": load,
            "shards": list(assigned),
            "ends": list(accumulate(assigned.values())),
        }
        for load, assigned in plan_shard_allocation(
            zip(histogram["load"], histogram["count"]), n_shards
        )
    ]
    plan = pa.Table.from_pylist(plan_rows, _PLAN_SCHEMA)
    ranked = with_row_number_by_key(groups, "load", F.col("group"), "rank")
    plan_bytes = plan.nbytes * _ROW_FORMAT_FACTOR
    with_plan = look_up(
        ranked,
        groups.sparkSession.createDataFrame(plan),
        "load",
        plan_bytes,
        F.col("group"),
    )
    shard_idx = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    return with_plan.select("group", F.get("shards", shard_idx).alias("shard"))


def assign_shards(
    docs: DataFrame, n_shards: int, together: str = "text", size: Column | None = None
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot``, the row's position within its shard (0-based, without gaps).

    Shard assignment is deterministic. Duplicate rows and rows with a null id each get their own slot, and empty
    input gives an empty result. A very large group goes to one shard, but salting spreads its work across tasks.

    Args:
        together: Rows with the same value in this column share a shard. Nulls form one group.
        size: The row's weight. Defaults to :func:`stored_bytes`. Nulls and values below 1 count as 1.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    weight = F.greatest(
        (stored_bytes() if size is None else size).cast("long"), F.lit(1)
    )
    group_key = F.unhex(
        F.coalesce(F.sha2(F.col(together).cast("string"), 256), F.lit(""))
    )
    key_col, assignment_col = unique_column_names(docs, "part", "place")
    salted = docs.withColumn(
        key_col,
        F.struct(
            group_key.alias("group"),
            partition_salt(docs, document_join_key()).alias("lane"),
        ),
    )

    totals = salted.groupBy(key_col).agg(
        F.count("*").alias("rows"), F.sum(weight).alias("load")
    )
    subgroups = stored(totals.select(f"{key_col}.*", "rows", "load"))
    groups = stored(subgroups.groupBy("group").agg(F.sum("load").alias("load")))
    sharded_subgroups = stored(
        subgroups.drop("load").join(_assign_groups_to_shards(groups, n_shards), "group")
    )
    salted_key = F.struct("group", "lane")
    assignments = with_row_number_by_key(
        sharded_subgroups, "shard", salted_key, "first_slot", F.col("rows")
    ).select(
        salted_key.alias(key_col), F.struct("shard", "first_slot").alias(assignment_col)
    )
    slot = (
        F.col(assignment_col)["first_slot"]
        + F.row_number().over(Window.partitionBy(key_col).orderBy(document_join_key()))
        - 1
    )
    return (
        salted.join(assignments.hint("shuffle_hash"), key_col)
        .withColumns({"shard": F.col(assignment_col)["shard"], "slot": slot})
        .drop(key_col, assignment_col)
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned as ``shard=<n>/part=<m>``, in slot order.

    Each part is one Parquet file, so no task has to write a whole shard. An existing ``part`` column is replaced.
    """
    with_part = sharded.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    sorted_df = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
