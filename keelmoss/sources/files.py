"""File utilities for any Hadoop-compatible file system: HDFS, object storage or local disk."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class HadoopFolder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str) -> Any:
        return self._new_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way regardless of the default file system."""
        return self._system.makeQualified(self._new_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._system.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        """Return whether the named entry is a directory."""
        return self._system.getFileStatus(self._at(name)).isDirectory()

    def size_of(self, name: str) -> int:
        """Return the total size of the named entry in bytes, including subdirectories."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in sorted order, skipping hidden entries as Spark's readers do."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(HadoopFolder):
    """A new directory owned by this application and deleted on exit unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._at(""))
        self._system.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._at(""), True)
        self._system.cancelDeleteOnExit(self._at(""))


class Journal:
    """An append-only log of versioned JSON records in a directory. The latest record is the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopFolder(spark, path)
        self._known = 0

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:09d}.json"

    def count(self) -> int:
        """Return the record count. Versions are contiguous, so exponential search avoids a directory listing."""
        latest_version, step = self._known, 1
        while step:
            if self._folder.exists(self._name(latest_version + step)):
                latest_version += step
                step *= 2
            else:
                step //= 2
        self._known = latest_version
        return latest_version

    def record(self, version: int) -> dict[str, Any]:
        """Read the record for the given version. Versions start at 1."""
        return self._folder.read_json(self._name(version))

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        count = self.count()
        return self.record(count) if count else None

    def add(self, record: dict[str, Any], after: int | None = None) -> int:
        """Append a record and return its version. If ``after`` is given, fail unless it is still the latest version."""
        version = (self.count() if after is None else after) + 1
        self._folder.create_json(self._name(version), record)
        return version


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using Zstandard unless the session sets a codec. Spark's default cannot compress random IDs."""
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )
