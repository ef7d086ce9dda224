"""Joins for skewed data, where one key may hold most of the rows.

Adaptive query execution splits a skewed join key only if both sides come directly from a shuffle. A freshly computed
aggregate is already partitioned by its key and is not shuffled again, so here it is materialised before the join.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelmoss.session import estimate_size_bytes
from keelmoss.sources.scratch import materialise, materialise_columnar

# The cogroup key column, a non-null long.
GROUP = "_group"

# Approximate number of rows per group held in memory at once.
ROWS_PER_GROUP = 250_000

_PART_BITS = 20

# Materialised tables up to this size are broadcast whole. Larger ones broadcast only key hashes of this many bits.
SMALL_LIST_BYTES, _MARK_BITS = 2**20, 20

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table]


def with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add aggregates of each row's group, like a window over the group but without sending it to one task."""
    return rows.join(materialise(rows.groupBy(key).agg(*aggregates)), key)


def semi_join(rows: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Return the rows whose key occurs in ``lookup``, which may also be skewed."""
    return rows.join(materialise(lookup.select(key).distinct()), key, "left_semi")


def split_by_possible_match(
    rows: DataFrame, key: str, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose key may occur in ``lookup`` and definite non-matches.

    The broadcast size is bounded regardless of the size of ``lookup``. More keys only cause more false positives.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(2**_MARK_BITS))
    hashes = F.broadcast(
        materialise_columnar(lookup.select(key_hash.alias("_mark")).distinct())
    )
    return rows.join(hashes, key_hash == F.col("_mark"), "left_semi"), rows.join(
        hashes, key_hash == F.col("_mark"), "left_anti"
    )


def sparse_left_join(rows: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Left join to a materialised ``lookup`` that few rows match. Only rows that may match are ever shuffled."""
    if estimate_size_bytes(lookup) <= SMALL_LIST_BYTES:
        return rows.join(F.broadcast(lookup), key, "left")
    candidates, unmatched = split_by_possible_match(rows, key, lookup)
    return candidates.join(lookup, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def apply_cogrouped(
    rows: DataFrame, lookup: DataFrame, answer: CogroupFunction, schema: StructType
) -> DataFrame:
    """Cogroup both inputs by ``GROUP`` and apply ``answer`` to each group present in ``rows``. Both are shuffled once."""
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            answer(left, right).select(arrow_schema.names).cast(arrow_schema)
            if left.num_rows
            else arrow_schema.empty_table()
        )

    return (
        rows.groupBy(GROUP)
        .cogroup(lookup.groupBy(GROUP))
        .applyInArrow(apply_to_group, schema)
    )


def by_split_group(
    rows: DataFrame,
    lookup: DataFrame,
    answer: CogroupFunction,
    schema: StructType,
    weight: Column | int = 1,
) -> DataFrame:
    """Like :func:`apply_cogrouped`, but salt oversized groups and replicate their lookup rows to every salt bucket.

    Rows are bucketed by a hash of ``_lot``, so equal values stay together. Each row counts as ``weight`` rows.
    """
    required_buckets = F.least(
        F.ceil(F.sum(F.lit(weight)) / ROWS_PER_GROUP), F.lit(2**_PART_BITS)
    )
    # Only oversized groups are broadcast, so there is at most one row per ROWS_PER_GROUP weighted input rows.
    skewed_groups = F.broadcast(
        rows.groupBy(GROUP).agg(required_buckets.alias("_parts")).where("_parts > 1")
    )
    n_buckets = F.coalesce("_parts", F.lit(1))

    def salt_group_key(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(skewed_groups, GROUP, "left").withColumn("_part", salt)
        return salted.withColumn(
            GROUP, F.shiftleft(GROUP, _PART_BITS) + F.col("_part")
        ).drop("_lot", "_part", "_parts")

    def apply_to_bucket(left: pa.Table, right: pa.Table) -> pa.Table:
        unsalted_key = pa.array(left[GROUP].to_numpy() >> _PART_BITS)
        return answer(
            left.drop_columns(GROUP).append_column(GROUP, unsalted_key), right
        )

    row_salt = F.pmod(F.xxhash64("_lot"), n_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    return apply_cogrouped(
        salt_group_key(rows, row_salt),
        salt_group_key(lookup, all_salts),
        apply_to_bucket,
        schema,
    )
