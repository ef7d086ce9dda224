"""Materialise intermediate results on shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar

from pyspark.sql import DataFrame, SparkSession

from keelmoss.sources.files import TemporaryFolder, parquet_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    Only local-mode sessions may leave it unset; they use a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = TemporaryFolder(
            spark, f"file://{tempfile.gettempdir()}/keelmoss-{uuid.uuid4().hex}"
        ).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory on shared storage that is deleted when the :func:`scratch_scope` or application exits."""
    folder = TemporaryFolder(
        spark, f"{get_checkpoint_dir(spark)}/keelmoss-{label}-{uuid.uuid4().hex}"
    )
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a ``with`` block or decorated function on exit.

    All results must be written to permanent storage before the scope exits.
    """
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to compute it once and truncate its lineage. Use for results always read in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_columnar(rows: DataFrame) -> DataFrame:
    """Like :func:`materialise`, but use Parquet to enable column pruning, predicate pushdown and size estimates."""
    path = f"{create_scratch_folder(rows.sparkSession, 'rows')}/data"
    parquet_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_lasting(rows: DataFrame) -> DataFrame:
    """Like :func:`materialise_columnar`, but the result outlives the enclosing scratch scope."""
    return Context().run(materialise_columnar, rows)
