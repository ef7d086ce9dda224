"""Test helpers for building small DataFrames and collecting results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelmoss import schemas

NAN = float("nan")


def july_timestamp(day: float, hours: float = 0) -> datetime:
    """Return the UTC timestamp for a day of July 2025. Days past 31 roll over into later months."""
    return datetime(2025, 7, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hours)


def _make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing columns default to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def write_input(path: Path, table_name: str, rows: Iterable[Mapping | tuple]) -> None:
    """Write rows of the named input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(schemas.INPUT_SCHEMAS[table_name], rows), path)


def make_event(
    event_type: str, start: datetime | None, end: datetime | None, **overrides: object
) -> dict:
    """Build a raw event record. ``vessel_id`` defaults to V1."""
    timestamps = {"start_time": start, "end_time": end, "loaded_at": july_timestamp(1)}
    return {"vessel_id": "V1", "event_type": event_type, **timestamps, **overrides}


def make_events_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.INPUT_SCHEMAS["vessel_events"], rows)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    column_names = columns or df.columns
    rows = [
        tuple(record.values()) for record in collect_records(df.select(*column_names))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(tuple(record.values()) for record in collect_records(df))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, with a higher metadata length limit to avoid truncation."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def precompute_results(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Yield result futures keyed by the ``name`` parameter of each selected test that uses the calling fixture.

    Query planning dominates the runtime on small datasets, so several queries run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compute, name)
        for name in (test.callspec.params["name"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)
