"""Tests for versioned tables, the warehouse, scratch storage and publishing."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.plans.updates import upsert_vessels
from keelmoss.schemas import INT, TEXT, struct_of
from keelmoss.session import run_concurrently
from keelmoss.sources.files import Journal
from keelmoss.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialise_columnar,
    scratch_scope,
    get_checkpoint_dir,
)
from keelmoss.sources.tables import Table
from keelmoss.sources.warehouse import STAGE_TABLE_SCHEMAS
from tests.builders import make_df, values

SCHEMA = struct_of(key=INT, part=TEXT)
JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


def make_failing_df(df):
    """Return a DataFrame with the same columns as ``df`` that fails during a write."""
    failing_df = df.sparkSession.range(0, 4, numPartitions=4).filter(
        F.assert_true(F.col("id") < 3).isNull()
    )
    return failing_df.select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema)
    )


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(spark, str(tmp_path / "with space"), SCHEMA, ["part"])
    partitioned_table.replace(
        make_df(spark, SCHEMA, [(1, "a"), (2, "b: %"), (3, None), (4, None)]),
        {"origin": "first"},
    )
    return partitioned_table


def list_partition_files(table, partition):
    return [file for file in table.read().inputFiles() if f"part={partition}/" in file]


def test_failed_load_leaves_rows_and_tags_unchanged(table):
    rows_before = values(table.read())
    with pytest.raises(JOB_FAILURE_ERRORS):
        table.replace(make_failing_df(table.read()), {"origin": "second"})
    assert values(table.read()) == rows_before
    assert table.tags() == {"origin": "first"}


def test_reads_have_snapshot_isolation(table):
    snapshot = table.read()
    table.replace(snapshot.filter("key = 1"))
    assert (snapshot.count(), table.read().count()) == (4, 1)


def test_only_selected_partitions_are_read_and_truncated(spark, table):
    original_files = list_partition_files(table, "a")
    assert values(table.read(only=lambda part: part in ("b: %", None)), "key") == [
        (2,),
        (3,),
        (4,),
    ]
    table.replace_partitions(
        make_df(spark, SCHEMA, [(5, "c")]),
        {"batch": 1},
        emptied=lambda part: part is None,
    )
    assert values(table.read()) == [(1, "a"), (2, "b: %"), (5, "c")]
    assert list_partition_files(table, "a") == original_files and table.tags() == {
        "origin": "first",
        "batch": 1,
    }


def test_version_manifests_list_directories_not_data_files(spark, table, tmp_path):
    table.append(make_df(spark, SCHEMA, [(5, "a")]))
    table.replace_partitions(make_df(spark, SCHEMA, [(6, None)]))
    assert not any(
        ".parquet" in manifest.read_text()
        for manifest in tmp_path.glob("*/_versions/*.json")
    )


def test_failed_upsert_leaves_table_unchanged(spark, warehouse):
    warehouse.reload("vessels", make_df(spark, schemas.VESSELS_SCHEMA, [("V1", "1")]))
    with pytest.raises(JOB_FAILURE_ERRORS):
        upsert_vessels(warehouse, make_failing_df(warehouse.read("vessels")))
    assert values(warehouse.read("vessels"), "vessel_id", "imo") == [("V1", "1")]


def test_partition_overwrite_is_idempotent(spark, table):
    for _ in range(2):
        table.replace_partitions(make_df(spark, SCHEMA, [(7, None)]))
    assert values(table.read()) == [(1, "a"), (2, "b: %"), (7, None)]


def test_compaction_preserves_rows_tags_and_old_files(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, "a")]), {"batch": 0})
    rows = values(table.read())
    files = table.read().inputFiles()
    table.compact()
    assert values(table.read()) == rows and len(list_partition_files(table, "a")) == 1
    assert table.tags() == {"origin": "first", "batch": 0}
    assert sum(
        len(list(Path(directory).rglob("*.parquet")))
        for directory in table.unused_paths()
    ) == len(files)


def test_write_with_mismatched_partitioning_is_rejected(spark, table, tmp_path):
    with pytest.raises(ValueError, match="not partitioned"):
        Table(spark, str(tmp_path / "with space")).compact()


def test_later_commit_fails_on_concurrent_write(table):
    with pytest.raises(FileExistsError):
        table.replace(table.read(), when_written=table.clear)
    assert table.read().isEmpty()


def test_undeclared_table_adopts_schema_on_each_overwrite(spark, warehouse):
    table = warehouse.table("anything")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    table.replace(make_df(spark, SCHEMA, []))
    assert warehouse.table("anything").read().columns == SCHEMA.names


def test_journal_returns_latest_record(spark, tmp_path):
    for version in range(1, 12):
        assert Journal(spark, str(tmp_path)).add({"number": version}) == version
        assert Journal(spark, str(tmp_path)).latest() == {"number": version}


def test_reload_cascades_to_dependents_only_on_success(spark, warehouse):
    def list_non_empty_tables():
        return [
            name for name in STAGE_TABLE_SCHEMAS if not warehouse.read(name).isEmpty()
        ]

    stage_dfs = {
        name: make_df(spark, schema, [{"vessel_id": "V1"}])
        for name, schema in STAGE_TABLE_SCHEMAS.items()
    }
    for name in STAGE_TABLE_SCHEMAS:
        warehouse.reload(name, stage_dfs[name])
    warehouse.create_tables()
    with pytest.raises(JOB_FAILURE_ERRORS):
        warehouse.reload("vessels", make_failing_df(stage_dfs["vessels"]))
    assert list_non_empty_tables() == list(STAGE_TABLE_SCHEMAS)

    warehouse.reload("voyages", stage_dfs["voyages"])
    assert list_non_empty_tables() == ["vessels", "events", "voyages", "vessel_scores"]
    warehouse.reload("vessels", stage_dfs["vessels"])
    assert list_non_empty_tables() == ["vessels"]
    assert warehouse.table("vessels").read().first()["loaded_at"] is not None
    assert [warehouse.read(name).columns for name in STAGE_TABLE_SCHEMAS] == [
        schema.names for schema in STAGE_TABLE_SCHEMAS.values()
    ]


def test_intermediate_results_remain_in_checkpoint_dir_until_scope_exits(spark):
    def write_scratch_files():
        return [
            Path(urlparse(file).path)
            for file in materialise_columnar(spark.range(3)).inputFiles()
        ]

    outer_files = write_scratch_files()
    with scratch_scope():
        scoped_files, _ = run_concurrently(
            spark, write_scratch_files, write_scratch_files
        )
        assert all(
            file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and file.exists()
            for file in scoped_files
        )
    assert all(file.exists() for file in outer_files) and not any(
        file.exists() for file in scoped_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
