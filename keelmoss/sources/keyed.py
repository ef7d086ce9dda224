"""Tables that support upserts by key, bucketed so that only the incoming batch is shuffled.

Each task reads one bucket, joins it with the matching batch rows, and writes the new bucket. Rows with null or
duplicate keys would skew individual buckets, so they are stored unbucketed (``loose``) in a separate directory.

The bucket layout is recorded in a table tag and preserved by upserts and deletes. Any other write invalidates it, and
the next upsert rebuckets the table at the cost of one shuffle. A table that outgrows its buckets is also rebucketed.
"""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.schemas import TEXT, struct_of
from keelmoss.session import partitions_for
from keelmoss.sources.catalogue import quote_literal, passing_entry, quote_identifiers
from keelmoss.sources.changes import compute_changes
from keelmoss.sources.files import parquet_writer
from keelmoss.sources.scratch import materialise_columnar, scratch_scope
from keelmoss.sources.tables import Table, conform_to_schema, observing

INSERTED, REPLACED, KEPT = OUTCOMES = ("inserted", "replaced", "kept")

_LAYOUT, _OUTCOMES = "layout", "outcomes"


@dataclass(frozen=True)
class _BucketLayout:
    """Bucketing metadata. ``paths`` holds the bucketed data path, optionally followed by the unbucketed data path."""

    key: str
    buckets: int
    paths: list[str]


@dataclass(frozen=True)
class _TableParts:
    """A table split into bucketed rows (unique keys, one partition per bucket) and optional unbucketed rows."""

    buckets: int
    bucketed: DataFrame
    loose: DataFrame | None


def _has_shuffle(rows: DataFrame) -> bool:
    return bool(
        re.search(r"\bExchange\b", rows._jdf.queryExecution().executedPlan().toString())
    )


class KeyedTable:
    """A table with a declared schema and a merge key for upserts."""

    def __init__(self, table: Table, key: str) -> None:
        self.table = table
        self.key = key

    def load(
        self,
        rows: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Overwrite the table with ``rows``, bucketed for later upserts. Keys must be unique and non-null.

        ``deduplicate`` can enforce this by grouping on the key. It runs within each bucket, with no extra shuffle.
        """
        num_buckets = partitions_for(rows)
        self._store(
            _TableParts(
                num_buckets,
                conform_to_schema(
                    deduplicate(rows.repartition(num_buckets, self.key)),
                    self.table.schema,
                ),
                None,
            )
        )

    @scratch_scope()
    def upsert(
        self,
        batch: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert a batch with unique, non-null keys and return the table with each row's ``outcome``.

        Each batch row replaces all existing rows with the same key; other rows are unchanged. ``deduplicate`` can
        enforce unique keys, as in :meth:`load`. In that case the batch is not materialised first, so it should be
        cheap to read twice.
        """
        if deduplicate is None:
            batch = materialise_columnar(conform_to_schema(batch, self.table.schema))
        existing = self._parts(
            partitions_for(self._rows().unionByName(batch, allowMissingColumns=True))
        )
        partitioned_df = batch.repartition(existing.buckets, self.key)
        deduplicated_df = (
            conform_to_schema(deduplicate(partitioned_df), self.table.schema)
            if deduplicate
            else partitioned_df
        )
        self._store(self._merged(existing, deduplicated_df, batch.select(self.key)))
        return self.table.read()

    def changes_by(self, batch: DataFrame) -> DataFrame:
        """Return the rows :meth:`upsert` would insert and retract, with ``n_change``, without modifying the table.

        Only the batch's columns are compared, and unchanged rows are omitted. Existing rows are joined within
        their buckets, so only those that match a batch key are shuffled.
        """
        return compute_changes(
            self.joined(batch.select(self.key), "left_semi").select(*batch.columns),
            batch,
        )

    def joined(self, other_df: DataFrame, how: str) -> DataFrame:
        """Join the table to ``other_df`` by key, using an inner or any left join. Bucketed rows are not shuffled."""
        layout = self._layout()
        unbucketed_join_df = self._rows(layout.paths[1:] if layout else None).join(
            other_df, self.key, how
        )
        return (
            unbucketed_join_df.union(
                self._buckets(layout).join(other_df, self.key, how)
            )
            if layout
            else unbucketed_join_df
        )

    def retain(self, filter_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Delete rows. ``filter_rows`` receives each part of the table and must return the rows to keep, unmodified.

        Each bucket is filtered within its own task. No shuffle occurs unless ``filter_rows`` introduces one.
        """
        layout = self._layout()
        if not layout:
            self.table.replace(filter_rows(self._rows()))
            return
        existing = self._parts(layout.buckets)
        bucketed_df = filter_rows(existing.bucketed)
        if _has_shuffle(bucketed_df):
            # Avoid one file per task per bucket. Conditional because Spark never drops a redundant repartition here.
            bucketed_df = bucketed_df.repartition(existing.buckets, self.key)
        self._store(
            _TableParts(
                existing.buckets,
                bucketed_df,
                None if existing.loose is None else filter_rows(existing.loose),
            )
        )

    def last_outcomes(self) -> dict[str, int] | None:
        """Return the inserted, replaced and kept row counts observed while writing the last upsert."""
        return self.table.tags().get(_OUTCOMES)

    def look_up(self, *keys: object) -> DataFrame:
        """Return the rows matching a small set of keys, using bucket pruning."""
        layout, rows = self._layout(), self._rows()
        if layout:
            rows = self._buckets(layout).union(self._rows(layout.paths[1:]))
        return rows.filter(F.col(self.key).isin(*keys))

    def _rows(self, paths: list[str] | None = None) -> DataFrame:
        return self.table.read_paths(
            self.table.paths() if paths is None else paths
        ).select(*self.table.schema.names)

    def _layout(self) -> _BucketLayout | None:
        tag = self.table.tags().get(_LAYOUT)
        return (
            _BucketLayout(**tag)
            if tag and (tag["key"], tag["paths"]) == (self.key, self.table.paths())
            else None
        )

    def _buckets(self, layout: _BucketLayout) -> DataFrame:
        """Read the bucketed rows through a temporary external table.

        Spark only reads bucketing metadata from the catalogue. The table can be dropped once the DataFrame is resolved.
        """
        spark = self.table.spark
        location = quote_literal(f"{self.table.uri}/{layout.paths[0]}")
        with passing_entry(spark) as temp_table:
            spark.sql(
                f"CREATE TABLE {temp_table} ({self.table.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({quote_identifiers(self.key)}) INTO {layout.buckets} BUCKETS LOCATION {location}"
            )
            return spark.table(temp_table).select("*")

    def _parts(self, target_buckets: int) -> _TableParts:
        layout = self._layout()
        if layout and target_buckets < 2 * layout.buckets:
            unbucketed = layout.paths[1:]
            return _TableParts(
                layout.buckets,
                self._buckets(layout),
                self._rows(unbucketed) if unbucketed else None,
            )
        key, rows = self.key, self._rows()
        non_null_df = rows.filter(F.isnotnull(key))
        duplicate_keys = materialise_columnar(
            non_null_df.groupBy(key).count().filter("count > 1").select(key)
        )
        unbucketed = rows.filter(F.isnull(key)).unionByName(
            non_null_df.join(duplicate_keys, key, "left_semi")
        )
        return _TableParts(
            target_buckets,
            non_null_df.join(duplicate_keys, key, "left_anti").repartition(
                target_buckets, key
            ),
            unbucketed,
        )

    def _merged(
        self, existing: _TableParts, batch: DataFrame, batch_keys: DataFrame
    ) -> _TableParts:
        """Merge a batch into the existing rows. The batch must already have one partition per bucket."""
        key = self.key
        row_struct = F.struct(*self.table.schema.names)
        unbucketed_df = existing.loose
        updates_df = batch.select(key, row_struct.alias("new"))
        key_exists = F.isnotnull("old")
        if unbucketed_df is not None:
            unbucketed_keys = unbucketed_df.select(
                key, F.lit(True).alias("was_loose")
            ).distinct()
            updates_df = updates_df.join(
                unbucketed_keys.repartition(existing.buckets, key), key, "left"
            ).repartition(existing.buckets, key)
            key_exists |= F.isnotnull("was_loose")
            unbucketed_df = unbucketed_df.join(batch_keys, key, "left_anti").withColumn(
                "outcome", F.lit(KEPT)
            )
        outcome = (
            F.when(F.isnull("new"), KEPT).when(key_exists, REPLACED).otherwise(INSERTED)
        )
        # The bucket count accounts for the batch size, so each batch partition fits in a task's hash table.
        merged_df = (
            existing.bucketed.select(key, row_struct.alias("old"))
            .join(updates_df.hint("shuffle_hash"), key, "full")
            .select(F.coalesce("new", "old").alias("row"), outcome.alias("outcome"))
        )
        return _TableParts(
            existing.buckets, merged_df.select("row.*", "outcome"), unbucketed_df
        )

    def _store(self, parts: _TableParts) -> None:
        table = self.table
        outcomes = OUTCOMES if "outcome" in parts.bucketed.columns else ()
        schema = struct_of(table.schema, outcome=TEXT) if outcomes else table.schema
        metrics = {name: F.count_if(F.col("outcome") == name) for name in outcomes}
        commit = table.begin_replacement()
        paths = [table.new_load()]
        rows, observation = observing(
            conform_to_schema(parts.bucketed, schema), metrics
        )
        with passing_entry(table.spark) as temp_table:
            writer = parquet_writer(rows).bucketBy(parts.buckets, self.key)
            writer.saveAsTable(temp_table, "parquet", path=f"{table.uri}/{paths[0]}")
        counts = Counter(observation.get)
        if parts.loose is not None:
            (rows, observation), load_path = (
                observing(conform_to_schema(parts.loose, schema), metrics),
                table.new_load(),
            )
            parquet_writer(rows).parquet(f"{table.uri}/{load_path}")
            if observation.get["n_rows"]:
                counts.update(observation.get)
                paths.append(load_path)
        tags = {_LAYOUT: asdict(_BucketLayout(self.key, parts.buckets, paths))}
        if outcomes:
            tags[_OUTCOMES] = {name: counts[name] for name in outcomes}
        commit(paths, tags, schema, counts["n_rows"])
