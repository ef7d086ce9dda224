"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed load would lose the existing data. Instead, each
load is written to its own directory, and a small manifest then lists the directories that make up the table::

    voyages/load=20260105T060000-1f3a9c0d/part-*.parquet
    voyages/_versions/000000001.json

Only whole loads and whole partitions are replaced. Uncommitted output is never read, and readers get
snapshot isolation. Data files are never deleted or moved, which also suits object stores;
see :meth:`Table.unused_paths`. Concurrent writers to the same table are not supported.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import takewhile
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelmoss.sources.files import HadoopFolder, Journal, parquet_writer

Tags = Mapping[str, Any]

# Predicate on partition column values, which are passed as strings.
PartitionFilter = Callable[..., bool]

# Named aggregate expressions to compute during a write.
Metrics = Mapping[str, Column]

# Reduces a subset of a table's rows to a smaller, equivalent set.
Compactor = Callable[[DataFrame], DataFrame]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table."""

    name: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser knows is empty."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, in schema order. Fails if a column is missing."""
    return rows.selectExpr(
        *(
            f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            for column in schema
        )
    )


def observing(
    rows: DataFrame, figures: Metrics | None = None
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an attached observation that holds ``n_rows`` and ``figures`` after the write.

    The write tasks compute these metrics, so no second scan is needed. Retried tasks are counted only once.
    """
    observation = Observation()
    metrics = {"n_rows": F.count(F.lit(1)), **(figures or {})}
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def _parse_partition_folders(path: str) -> list[str]:
    return [name for name in path.split("/")[1:] if not name.startswith("route=")]


def partition_of(path: str) -> tuple[str | None, ...]:
    """Parse the partition values, as strings, from one of a table's data paths."""
    values = (
        unquote(name.partition("=")[2]) for name in _parse_partition_folders(path)
    )
    return tuple(None if value == NULL_PARTITION else value for value in values)


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    paths: list[str] = field(default_factory=list)
    tags: dict[str, Any] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    n_rows: int | None = None


class Table:
    """A versioned table. Each write can include ``tags``, metadata that is committed together with the data.

    Args:
        schema: The schema that loads must conform to. If omitted, each overwrite sets the schema.
        partition_by: Partition columns. Each partition can be read or overwritten independently.
        when_changed: Callback invoked with the table after each commit that changes its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        when_changed: Callable[["Table"], None] | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self._when_changed = when_changed
        self._folder = HadoopFolder(spark, path)
        self._versions = Journal(spark, f"{self._folder.path}/_versions")

    @property
    def uri(self) -> str:
        """The fully qualified URI of the table directory."""
        return self._folder.uri

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.count() > 0

    def stored_schema(self) -> StructType:
        """Return the schema of the current version."""
        return self._schema_of(self._current())

    def paths(self) -> list[str]:
        """Return the current version's data directories, relative to the table directory."""
        return self._current().paths

    def partitions(self, paths: list[str] | None = None) -> set[tuple[str | None, ...]]:
        """Return the values, as strings, of the non-empty partitions in the table or in the given paths."""
        return set(map(partition_of, self.paths() if paths is None else paths))

    def count(self) -> int:
        """Return the row count. A full overwrite records it, so a scan is only needed after other writes."""
        version = self._current()
        if not version.paths:
            return 0
        return (
            self._scan(version, version.paths).count()
            if version.n_rows is None
            else version.n_rows
        )

    def size_of(self, paths: Iterable[str]) -> int:
        """Return the total size in bytes of a subset of :meth:`paths`."""
        return sum(map(self._folder.size_of, paths))

    def tags(self) -> Tags:
        """Return the tags of the last full overwrite, merged with those of all later commits."""
        return self._current().tags

    def tag(self, tags: Tags) -> None:
        """Update the tags in a metadata-only commit."""
        version = self._current()
        self._commit(
            version,
            version.paths,
            {**version.tags, **tags},
            self._schema_of(version),
            version.n_rows,
        )

    def read(self, only: PartitionFilter | None = None) -> DataFrame:
        """Read a snapshot of the current version. A table with a declared schema but no loads reads as empty.

        ``only`` prunes partitions before their files are listed.
        """
        version = self._current()
        return self._scan(
            version,
            [
                path
                for path in version.paths
                if only is None or only(*partition_of(path))
            ],
        )

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Read a subset of :meth:`paths`."""
        return self._scan(self._current(), paths)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        version = self._current()
        if not version.number:
            self._commit(version, [], {}, self._schema_of(version))

    def clear(self) -> None:
        """Truncate the table and remove its tags, keeping the schema."""
        version = self._current()
        if version.paths or version.tags:
            self._commit(version, [], {}, self._schema_of(version))

    def replace(
        self,
        rows: DataFrame,
        tags: Tags | None = None,
        when_written: Callable[[], None] | None = None,
        figures: Metrics | None = None,
    ) -> dict[str, Any]:
        """Overwrite the table and return ``n_rows`` and the ``figures`` metrics for the new data.

        ``when_written`` is a pre-commit hook: it runs after the data is written, just before it becomes visible.
        """
        version = self._current()
        schema = self.schema or rows.schema
        observed_df, observation = observing(conform_to_schema(rows, schema), figures)
        new_paths = self._write(observed_df)
        if when_written:
            when_written()
        self._commit(version, new_paths, tags or {}, schema, observation.get["n_rows"])
        return observation.get

    def replace_routed(
        self,
        rows: DataFrame,
        route: str,
        handle_other_routes: Callable[[DataFrame], None],
        tags: Tags | None = None,
    ) -> None:
        """Overwrite the table with the rows whose ``route`` column has the given value.

        All rows are computed and written once, partitioned by route. The remaining rows are passed to
        ``handle_other_routes`` before the commit.
        """
        version = self._current()
        load_name = self.new_load()
        load_path = f"{self._folder.path}/{load_name}"
        observed_df, observation = observing(
            rows, {"n_own": F.count_if(F.col("route") == route)}
        )
        parquet_writer(observed_df).parquet(load_path, partitionBy="route")
        handle_other_routes(
            self.spark.read.schema(rows.schema)
            .parquet(load_path)
            .filter(F.col("route") != route)
        )
        route_paths = [
            path
            for path in self._contents([load_name])
            if path == f"{load_name}/route={route}"
        ]
        self._commit(
            version,
            route_paths,
            tags or {},
            self.schema or rows.drop("route").schema,
            observation.get["n_own"],
        )

    @staticmethod
    def new_load() -> str:
        """Generate a unique directory name for a new load."""
        return f"load={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def begin_replacement(self) -> Callable[[list[str], Tags, StructType, int], None]:
        """Return a function that commits an overwrite, for callers that write directly to the table directory.

        It takes the load paths, tags, schema and row count, and fails if the table has changed since this call.
        """
        return partial(self._commit, self._current())

    def append(self, rows: DataFrame, tags: Tags | None = None) -> None:
        """Append rows to the table."""
        version = self._current()
        self._add(version, version.paths, rows, [], tags)

    def replace_partitions(
        self,
        rows: DataFrame,
        tags: Tags | None = None,
        emptied: PartitionFilter | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``. Other partitions are kept unless they match ``emptied``."""
        version = self._current()
        schema = self._schema_of(version)
        new_paths = self._write(
            conform_to_schema(rows.hint("rebalance", *self.partition_by), schema)
        )
        replaced_partitions = set(map(partition_of, new_paths))
        if emptied:
            replaced_partitions |= {
                values
                for values in map(partition_of, version.paths)
                if emptied(*values)
            }
        retained_paths = [
            path
            for path in version.paths
            if partition_of(path) not in replaced_partitions
        ]
        self._commit(
            version,
            retained_paths + new_paths,
            {**version.tags, **(tags or {})},
            schema,
        )

    def as_stored(self) -> "Table":
        """Return this table with its partition columns inferred from its paths, for callers without its spec."""
        folders = [
            name
            for path in self._current().paths[:1]
            for name in _parse_partition_folders(path)
        ]
        partition_by = [name.partition("=")[0] for name in folders] or self.partition_by
        return Table(
            self.spark, self._folder.path, self.schema, partition_by, self._when_changed
        )

    def compact(
        self,
        compactor: Compactor | None = None,
        tags: Tags | None = None,
        only: list[str] | None = None,
    ) -> None:
        """Compact a stream's small loads into one load of well-sized files, applying ``compactor`` if given.

        ``only`` limits compaction to a subset of :meth:`paths`. The new load takes the position of the earliest one.
        """
        version = self._current()
        selected_paths = set(version.paths if only is None else only)
        paths_before = list(
            takewhile(lambda path: path not in selected_paths, version.paths)
        )
        paths_after = [
            path
            for path in version.paths[len(paths_before) :]
            if path not in selected_paths
        ]
        df = self._scan(version, sorted(selected_paths))
        compacted_df = compactor(df) if compactor else df
        self._add(
            version,
            paths_before,
            compacted_df.hint("rebalance", *self.partition_by),
            paths_after,
            tags,
        )

    def unused_paths(self) -> list[str]:
        """List directories orphaned by overwrites and failed loads. Safe to delete while no job uses the table."""
        active_paths = {path.partition("/route=")[0] for path in self._current().paths}
        ancestor_paths = {
            path[:index]
            for path in active_paths
            for index, char in enumerate(path)
            if char == "/"
        }
        orphaned_paths, current_level = [], self._folder.names()
        while current_level:
            orphaned_paths += [
                path
                for path in current_level
                if path not in active_paths and path not in ancestor_paths
            ]
            current_level = self._contents(
                path for path in current_level if path in ancestor_paths
            )
        return [f"{self._folder.path}/{path}" for path in orphaned_paths]

    def _current(self) -> _TableVersion:
        number = self._versions.count()
        return (
            _TableVersion(number, **self._versions.record(number))
            if number
            else _TableVersion()
        )

    def _schema_of(self, version: _TableVersion) -> StructType:
        if version.schema is not None:
            return StructType.fromJson(version.schema)
        if self.schema is None:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        return self.schema

    def _scan(self, version: _TableVersion, paths: list[str]) -> DataFrame:
        schema = self._schema_of(version)
        base_path = self._folder.path
        if not paths:
            return create_empty_df(self.spark, schema)
        options = {"basePath": base_path} if partition_of(paths[0]) else {}
        df = self.spark.read.load(
            [f"{base_path}/{path}" for path in paths], "parquet", schema, **options
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _contents(self, folders: Iterable[str]) -> list[str]:
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in self._folder.names(folder)
        ]

    def _write(self, rows: DataFrame) -> list[str]:
        """Write a new load and return its leaf directories."""
        folders = [self.new_load()]
        parquet_writer(rows).parquet(
            f"{self._folder.path}/{folders[0]}", partitionBy=self.partition_by
        )
        for _ in self.partition_by:
            folders = self._contents(folders)
        return folders

    def _add(
        self,
        version: _TableVersion,
        paths_before: list[str],
        rows: DataFrame,
        paths_after: list[str],
        tags: Tags | None,
    ) -> None:
        schema = self._schema_of(version)
        new_paths = self._write(conform_to_schema(rows, schema))
        self._commit(
            version,
            paths_before + new_paths + paths_after,
            {**version.tags, **(tags or {})},
            schema,
        )

    def _commit(
        self,
        base_version: _TableVersion,
        paths: list[str],
        tags: Tags,
        schema: StructType,
        n_rows: int | None = None,
    ) -> None:
        if any(
            len(partition_of(path)) != len(self.partition_by)
            for path in base_version.paths
        ):
            raise ValueError(
                f"{self._folder.path} is not partitioned by {self.partition_by}"
            )
        manifest = {
            "paths": paths,
            "tags": dict(tags),
            "schema": schema.jsonValue(),
            "n_rows": n_rows,
        }
        self._versions.add(manifest, after=base_version.number)
        if self._when_changed and (
            paths != base_version.paths or not base_version.number
        ):
            self._when_changed(self)
