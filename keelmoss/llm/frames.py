"""Shared DataFrame helpers for the corpus operators. All of them avoid sending a hot key to a single task."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelmoss.llm.arrays import changes, iter_text_chunks
from keelmoss.sources.scratch import create_scratch_folder, scratch_scope

BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = Lock()
_saved_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)

State = TypeVar("State")
Batches = Iterator[pa.RecordBatch]


def document_join_key() -> Column:
    """Return a document join key that is non-null even when the id is null. It sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("content"),
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def unique_column_names(rows: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any existing column."""
    prefix = "_" * (
        1 + max((len(name) - len(name.lstrip("_")) for name in rows.columns), default=0)
    )
    return [prefix + base_name for base_name in base_names]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def partition_salt(rows: DataFrame, salt_by: Column | str) -> Column:
    """Return a salt that spreads the rows of one key across all shuffle partitions."""
    return F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(rows)))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a job ends instead of waiting for garbage collection.

    Thread-safe: the last thread to exit restores the original setting.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_cleanup_settings[spark].pop())


def _round_trip_parquet(rows: DataFrame, folder: str) -> DataFrame:
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(f"{folder}/data", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")


def stored(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder, so it is computed once and survives executor loss."""
    return _round_trip_parquet(rows, create_scratch_folder(rows.sparkSession, "corpus"))


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialise its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "corpus")
        with scratch_scope():
            return _round_trip_parquet(step(rows, *args, **kwargs), folder)

    return wrapper


def cache_per_worker(
    spark: SparkSession, build: Callable[[], State]
) -> Callable[[], State]:
    """Return a getter for use in tasks. Each Python worker builds the state once and caches it for the job."""
    cache = spark.sparkContext.broadcast([])

    def get_state() -> State:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_state


def map_text_chunks(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks of about 1 MB. It must return one result per text."""

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in iter_text_chunks([pa.record_batch({"text": texts})])
            ]
        )

    return F.arrow_udf(apply_to_chunks, result_type)(F.make_valid_utf8(text))


def with_struct_fields(rows: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of a struct as columns."""
    (struct_col,) = unique_column_names(rows, "struct")
    return (
        rows.withColumn(struct_col, struct)
        .withColumns({name: F.col(struct_col)[name] for name in names})
        .drop(struct_col)
    )


def with_row_number_by_key(
    rows: DataFrame, key: str, order: Column, name: str, weight: Column | None = None
) -> DataFrame:
    """Add column ``name`` with consecutive zero-based row numbers per key, in a sequence determined by ``order``.

    With ``weight``, each row reserves that many numbers and is assigned the first. Rows are salted by a hash of
    ``order``, numbered within each salt, and offset by the totals of the preceding salts. The input is scanned twice.
    """
    salt_col, total_col, offset_col = unique_column_names(
        rows, "lane", "total", "shift"
    )
    weight = F.lit(1) if weight is None else weight
    salted_df = rows.withColumn(salt_col, partition_salt(rows, order))
    totals_df = salted_df.groupBy(key, salt_col).agg(F.sum(weight).alias(total_col))
    preceding_total = F.sum(total_col).over(
        Window.partitionBy(key).orderBy(salt_col)
    ) - F.col(total_col)
    running_window = (
        Window.partitionBy(key, salt_col)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_df.join(
            totals_df.select(key, salt_col, preceding_total.alias(offset_col)).hint(
                "shuffle_hash"
            ),
            [key, salt_col],
        )
        .withColumn(
            name, F.col(offset_col) + F.sum(weight).over(running_window) - weight
        )
        .drop(salt_col, offset_col)
    )


def look_up(
    rows: DataFrame, table: DataFrame, key: str, table_bytes: int, salt_by: Column
) -> DataFrame:
    """Left-join a lookup table with one row per key. Broadcast it if small enough; otherwise use a salted join."""
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, "left")
    (salt_col,) = unique_column_names(rows, "lane")
    salted_df = rows.withColumn(salt_col, partition_salt(rows, salt_by))
    salted_lookup_df = salted_df.select(key, salt_col).distinct().join(table, key)
    return salted_df.join(
        salted_lookup_df.hint("shuffle_hash"), [key, salt_col], "left"
    ).drop(salt_col)


def _iter_batch_runs(batches: Batches) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    for batch in batches:
        salted_keys = batch["lane"].to_numpy()
        is_build_side = np.asarray(batch["is_held"].is_valid())
        for start, end in pairwise(
            [*np.flatnonzero(changes(salted_keys) | changes(is_build_side)), len(batch)]
        ):
            yield salted_keys[start], is_build_side[start], batch[start:end]


class SaltedCogroup:
    """Cogroup on ``key`` that buffers the build side in memory and streams the probe side.

    Keys with more than ``capacity`` build rows are salted, and probe rows are replicated to every salt of their key.
    """

    def __init__(self, rows: DataFrame, capacity: int, salt_by: str) -> None:
        self._lanes = stored(
            rows.groupBy("key").agg(F.ceil(F.count("*") / capacity).alias("lanes"))
        )
        salted_key = F.xxhash64("key", F.pmod(F.xxhash64(salt_by), "lanes"))
        self._rows = rows.join(self._lanes, "key").withColumns(
            {"lane": salted_key, "is_held": F.lit(True)}
        )

    def meet(
        self,
        probe_df: DataFrame,
        func: Callable[[pa.RecordBatch, Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the build rows and probe batches of each salted key present on both sides."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        replicated_df = probe_df.join(self._lanes, "key").withColumn("lane", all_salts)
        combined_df = self._rows.unionByName(
            replicated_df.withColumn("lane", F.xxhash64("key", "lane")),
            allowMissingColumns=True,
        )

        def apply_to_groups(batches: Batches) -> Batches:
            for _, group in groupby(_iter_batch_runs(batches), itemgetter(0)):
                build_batches = []
                for is_build_side, runs in groupby(group, itemgetter(1)):
                    if is_build_side:
                        build_batches = [batch for *_, batch in runs]
                    elif build_batches:
                        yield from func(
                            pa.concat_batches(build_batches),
                            (batch for *_, batch in runs),
                        )

        partitioned_df = combined_df.drop("lanes").repartition(
            get_shuffle_partitions(probe_df), "lane"
        )
        return partitioned_df.sortWithinPartitions(
            "lane", F.desc("is_held")
        ).mapInArrow(apply_to_groups, schema)


def sample_per_class(
    rows: DataFrame,
    label_col: str,
    class_counts: Mapping[Any, int],
    limit: int,
    sample_key: Column,
) -> DataFrame:
    """Sample up to ``limit`` rows per class in ``class_counts``, by lowest ``sample_key`` (a :func:`uniform` value).

    Rows far above the expected cutoff are filtered out first to bound the shuffle size.
    """
    (rank_col,) = unique_column_names(rows, "place")
    fractions = [
        F.when(F.col(label_col) == label, (1.2 * limit + 100) / count)
        for label, count in class_counts.items()
    ]
    prefiltered_df = rows.filter(sample_key < F.coalesce(*fractions, F.lit(0.0)))
    ranked_df = prefiltered_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(label_col).orderBy(sample_key))
    )
    return ranked_df.filter(F.col(rank_col) <= limit).drop(rank_col)
