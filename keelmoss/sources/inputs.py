"""Read input tables using their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from keelmoss import schemas
from keelmoss.settings import FLAGS, VESSEL_TYPES
from keelmoss.sources.files import HadoopFolder


def build_search_scope(
    spark: SparkSession,
    vessel_types: Sequence[str] = VESSEL_TYPES,
    flags: Sequence[str] = FLAGS,
) -> DataFrame:
    """Build one search per vessel type and flag combination, ranked by type and then by flag."""
    searches = [
        (rank, *search)
        for rank, search in enumerate(product(vessel_types, flags), start=1)
    ]
    return spark.createDataFrame(searches, schemas.INPUT_SCHEMAS["search_scope"])


@dataclass(frozen=True)
class InputTables:
    """Reader for input tables at ``<folder>/<name>.<file_format>``, each a single file or a directory.

    Attributes:
        paths: Path overrides by table name. Use a glob to combine multiple downloads or feeds.
        file_format: ``parquet``, ``orc`` or ``json`` (JSON Lines).
        raw_grids: Whether the grids have coordinates only. If true, any index columns are ignored.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    raw_grids: bool = False

    def path(self, name: str) -> str:
        """Return the input path for the named table."""
        return self.paths.get(name, f"{self.folder}/{name}.{self.file_format}")

    def has(self, name: str) -> bool:
        """Return whether an optional table has a path override or exists in the input directory."""
        return name in self.paths or HadoopFolder(self.spark, self.path(name)).exists()

    def read(self, name: str) -> DataFrame:
        """Read the named table. Missing or corrupt files raise an error instead of returning an empty result."""
        input_schemas = schemas.INPUT_SCHEMAS | (
            schemas.RAW_GRID_SCHEMAS if self.raw_grids else {}
        )
        return self.spark.read.load(
            self.path(name), self.file_format, input_schemas[name], mode="FAILFAST"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the named table as a streaming file source, processing the oldest files first."""
        if self.raw_grids and name in schemas.RAW_GRID_SCHEMAS:
            raise ValueError(
                "a streamed grid needs its indices, since a later day could add lines to its axes"
            )
        reader = self.spark.readStream.option("mode", "FAILFAST")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(
            self.path(name), self.file_format, schemas.INPUT_SCHEMAS[name]
        )

    def search_scope(self) -> DataFrame:
        """Return the configured vessel searches, or the defaults if there is no ``search_scope`` table."""
        if self.has("search_scope"):
            return self.read("search_scope")
        return build_search_scope(self.spark)
