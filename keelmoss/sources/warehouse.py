"""The output warehouse: the five stage tables and any other tables that jobs write."""

from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelmoss import schemas
from keelmoss.schemas import DATE, TEXT, TIME, struct_of
from keelmoss.sources.catalogue import Catalogue
from keelmoss.sources.files import HadoopFolder, Journal
from keelmoss.sources.keyed import KeyedTable
from keelmoss.sources.scratch import create_scratch_folder
from keelmoss.sources.tables import Metrics, Table, TableSpec, Tags
from keelmoss.sources.window import StoredWindow

# The five stage tables in dependency order, parents first.
STAGE_TABLE_SCHEMAS = {
    "vessels": schemas.VESSELS_SCHEMA,
    "events": schemas.EVENTS_SCHEMA,
    "voyages": schemas.VOYAGES_SCHEMA,
    "environmental": schemas.ENVIRONMENTAL_SCHEMA,
    "vessel_scores": schemas.SCORES_SCHEMA,
}

PRIMARY_KEYS = {
    "vessels": "vessel_id",
    "events": "event_id",
    "voyages": "voyage_id",
    "environmental": "id",
    "vessel_scores": "vessel_id",
}

# The tables with foreign keys to each table, children before their parents.
DEPENDENT_TABLES = {
    "vessels": ("vessel_scores", "environmental", "voyages", "events"),
    "voyages": ("environmental",),
}

# Directory for fitted models, excluded from table listings.
MODELS = "models"


def with_load_time(schema: StructType) -> StructType:
    """Add the ``loaded_at`` audit column to a schema."""
    return struct_of(schema, loaded_at=TIME)


def stamped(df: DataFrame) -> DataFrame:
    """Set ``loaded_at`` to the write timestamp."""
    return df.withColumn("loaded_at", F.current_timestamp())


def with_departure_month(samples: DataFrame) -> DataFrame:
    """Add ``departure_month``, the partition and reporting column for ocean samples."""
    return samples.withColumn("departure_month", F.trunc("start_date", "month"))


class Warehouse:
    """A directory of tables on storage shared by all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.window = StoredWindow(spark, f"{self.root}/_window")
        self._registrations = Journal(spark, f"{self.root}/_registrations")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def open(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``."""
        path = f"{self.root}/{spec.name}"
        return Table(
            self.spark,
            path,
            spec.schema,
            spec.partition_by,
            partial(self._show_in_catalogue, spec.name),
        )

    def table(self, name: str) -> Table:
        """Return a table by name. Non-stage tables use the schema of their last overwrite."""
        if name not in STAGE_TABLE_SCHEMAS:
            return self.open(TableSpec(name))
        stored_schema = with_load_time(STAGE_TABLE_SCHEMAS[name])
        if name == "environmental":
            return self.open(
                TableSpec(
                    name,
                    struct_of(stored_schema, departure_month=DATE),
                    ("departure_month",),
                )
            )
        return self.open(TableSpec(name, stored_schema))

    def keyed(self, name: str) -> KeyedTable:
        """Return a stage table wrapped for merging on its primary key."""
        return KeyedTable(self.table(name), PRIMARY_KEYS[name])

    def table_names(self, subfolder: str = "") -> list[str]:
        """Recursively list the names of all stored tables."""
        folder = HadoopFolder(self.spark, self.root)
        entries = (
            subfolder + name
            for name in folder.names(subfolder)
            if name != MODELS and "=" not in name
        )
        return [
            name
            for entry in filter(folder.is_folder, entries)
            for name in (
                [entry] if self.table(entry).exists() else self.table_names(f"{entry}/")
            )
        ]

    def register(self, database: str) -> None:
        """Give every table a view in this database of Spark's catalogue, ``dashboard/totals`` as ``dashboard_totals``.

        The warehouse remembers the database, and every later job keeps the views current. A session whose catalogue
        is only in its memory must call this again to see the tables that other applications wrote.
        """
        self.create_tables()
        if self._registrations.latest() != {"database": database}:
            self._catalogue(database)
            self._registrations.add({"database": database})
        for name in self.table_names():
            self._show_in_catalogue(name, self.table(name).as_stored())

    def _catalogue(self, database: str) -> Catalogue:
        return Catalogue(
            self.spark, database, HadoopFolder(self.spark, f"{self.root}/_database").uri
        )

    def _show_in_catalogue(self, name: str, table: Table) -> None:
        if registration := self._registrations.latest():
            self._catalogue(registration["database"]).show(
                name.replace("/", "_"), table
            )

    def read(self, name: str) -> DataFrame:
        """Read a stage table without its storage-only columns."""
        return self.table(name).read().drop("loaded_at", "departure_month", "outcome")

    def archive(self, name: str) -> Table:
        """Return the archive table holding the rows removed from a stage table, each with its ``reason``."""
        return self.open(
            TableSpec(
                f"archived_{name}",
                struct_of(with_load_time(STAGE_TABLE_SCHEMAS[name]), reason=TEXT),
            )
        )

    def readmit_vessels(self) -> None:
        """Remove vessels from the archive if they are back in ``vessels``. Their events remain archived."""
        vessel_archive = self.archive("vessels")
        if vessel_archive.paths():
            vessel_archive.replace(
                vessel_archive.read().join(
                    self.read("vessels"), "vessel_id", "left_anti"
                )
            )

    def create_tables(self) -> None:
        """Create any stage tables that do not exist yet."""
        for name in STAGE_TABLE_SCHEMAS:
            self.table(name).create()

    def reload(
        self,
        name: str,
        df: DataFrame,
        tags: Tags | None = None,
        metrics: Metrics | None = None,
    ) -> dict[str, Any]:
        """Overwrite a stage table, setting ``loaded_at``, and truncate its dependent tables.

        Dependents are truncated after the new data is written but before it is committed. A failed
        write therefore changes nothing, and referential integrity is preserved.
        Returns ``n_rows`` and the ``metrics`` observed during the write.
        """

        def truncate_dependents() -> None:
            for dependent in DEPENDENT_TABLES.get(name, ()):
                self.table(dependent).clear()

        if name == "environmental":
            df = with_departure_month(df)
        return self.table(name).replace(stamped(df), tags, truncate_dependents, metrics)

    def state(self) -> dict[str, Any]:
        """Return the active ``window`` and each stage table's row count (``rows``), using recorded counts if available."""
        return {
            "window": self.window.describe(),
            "rows": {name: self.table(name).count() for name in STAGE_TABLE_SCHEMAS},
        }

    def vessel_references(self) -> DataFrame:
        """Return the ``table_name`` and ``vessel_id`` of every row in the stage tables."""
        reference_dfs = (
            self.read(name).select(F.lit(name).alias("table_name"), "vessel_id")
            for name in STAGE_TABLE_SCHEMAS
        )
        return reduce(DataFrame.union, reference_dfs)

    def row_counts(self) -> DataFrame:
        """Return ``n_rows`` and distinct ``n_vessels`` by ``table_name`` for all stage tables, including empty ones."""
        table_names_df = self.spark.range(1).select(
            F.explode(F.lit(list(STAGE_TABLE_SCHEMAS))).alias("table_name")
        )
        references_df = self.vessel_references().withColumn("is_row", F.lit(True))
        return (
            references_df.unionByName(table_names_df, allowMissingColumns=True)
            .groupBy("table_name")
            .agg(
                F.count("is_row").alias("n_rows"),
                F.count_distinct("vessel_id").alias("n_vessels"),
            )
        )
