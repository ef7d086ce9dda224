"""Register stored tables in the Spark catalogue so they can be queried in SQL without this library.

A table's directory also contains superseded and failed loads, so it cannot be registered directly. Instead, loads are
registered as partitions of an external table, and a view selects the current ones. Altering the view is atomic, so
queries never see a partial load. With a shared metastore, the views are also visible to other applications.
"""

import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from keelmoss.schemas import TEXT, struct_of
from keelmoss.sources.changes import (
    BATCH,
    CHANGE_DATE,
    MONTH_COLUMN,
    N_CHANGE_COLUMN,
    is_change_log,
)
from keelmoss.sources.tables import NULL_PARTITION, Table, partition_of

_LOAD_COLUMN = "stored_load"


def quote_identifiers(*names: str) -> str:
    """Return a comma-separated list of quoted Spark SQL identifiers."""
    return ", ".join(f"`{name.replace('`', '``')}`" for name in names)


def quote_literal(text: str | None) -> str:
    """Return an escaped Spark SQL string literal, or ``NULL`` for ``None``."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


@contextmanager
def passing_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table, and drop the table on exit. Its data files are kept."""
    table_name = f"keelmoss_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class Catalogue:
    """A database in the session catalogue, created at ``location`` if missing. No data is stored there."""

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self._spark = spark
        self._database = quote_identifiers(database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {quote_literal(location)}"
        )

    def show(self, name: str, table: Table) -> None:
        """Publish the table's current rows as the view ``name``. For a change log, also publish ``<name>_log``."""
        schema = table.stored_schema()
        query = f"SELECT {quote_identifiers(*schema.names)} FROM {self._current_loads(name, table)}"
        if is_change_log(schema):
            log_view = self._define_view(f"{name}_log", query)
            data_columns = quote_identifiers(
                *(
                    column
                    for column in schema.names
                    if column not in (N_CHANGE_COLUMN, BATCH, CHANGE_DATE, MONTH_COLUMN)
                )
            )
            net_query = f"SELECT {data_columns}, sum({N_CHANGE_COLUMN}) AS n_left FROM {log_view} GROUP BY ALL HAVING n_left > 0"
            query = f"SELECT {data_columns} FROM ({net_query}) LATERAL VIEW explode(sequence(1, n_left)) copies"
        self._define_view(name, query)

    def _current_loads(self, name: str, table: Table) -> str:
        """Register the table's current paths as partitions and return a ``FROM`` clause that reads only those."""
        schema = struct_of(table.stored_schema(), **{_LOAD_COLUMN: TEXT})
        partition_columns = [_LOAD_COLUMN, *table.partition_by]
        ddl = f"({schema.toDDL()}) USING parquet PARTITIONED BY ({quote_identifiers(*partition_columns)}) LOCATION {quote_literal(table.uri)}"
        # A schema change creates a new external table, so the existing view keeps working until it is altered.
        loads_table = f"{self._database}.{quote_identifiers(f'{name}_loads_{zlib.crc32(ddl.encode()):08x}')}"
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {loads_table} {ddl}")

        values_by_path = {
            path: (path.split("/")[0].removeprefix("load="), *partition_of(path))
            for path in table.paths()
        }
        if not values_by_path:
            return f"{loads_table} WHERE false"
        partition_specs = (
            f"PARTITION ({', '.join(f'{quote_identifiers(column)} = {quote_literal(value)}' for column, value in zip(partition_columns, values))}) "
            f"LOCATION {quote_literal(f'{table.uri}/{path}')}"
            for path, values in values_by_path.items()
        )
        self._spark.sql(
            f"ALTER TABLE {loads_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        partition_exprs = ", ".join(
            f"coalesce(string({quote_identifiers(column)}), {quote_literal(NULL_PARTITION)})"
            for column in partition_columns
        )
        current_partitions = (
            quote_literal("/".join(value or NULL_PARTITION for value in values))
            for values in values_by_path.values()
        )
        return f"{loads_table} WHERE concat_ws('/', {partition_exprs}) IN ({', '.join(current_partitions)})"

    def _define_view(self, name: str, query: str) -> str:
        view = f"{self._database}.{quote_identifiers(name)}"
        self._spark.sql(
            f"{'ALTER' if self._spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )
        return view
