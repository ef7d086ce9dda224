"""Tests for querying a registered warehouse with Spark SQL."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from keelmoss import cli, schemas
from keelmoss.schemas import INT, TEXT, struct_of
from keelmoss.sources.changes import ChangeLog, change_log_spec
from keelmoss.sources.tables import TableSpec
from keelmoss.sources.warehouse import Warehouse, stamped, with_departure_month
from tests.builders import make_df, values
from tests.test_storage import JOB_FAILURE_ERRORS, make_failing_df


@pytest.fixture(autouse=True)
def registered(spark, warehouse):
    warehouse.register("fleet")
    yield
    spark.sql("DROP DATABASE fleet CASCADE")


def test_sql_returns_only_current_rows_after_reload_failed_load_and_cascade(
    spark, warehouse
):
    def query_vessel_ids(table_name):
        return values(
            spark.newSession().sql(f"SELECT vessel_id FROM fleet.{table_name}")
        )

    assert query_vessel_ids("vessels") == []
    reopened_warehouse = Warehouse(spark, warehouse.root)
    for vessel_id in ("first", "second"):
        reopened_warehouse.reload(
            "vessels", make_df(spark, schemas.VESSELS_SCHEMA, [(vessel_id,)])
        )
        assert (query_vessel_ids("vessels"), query_vessel_ids("events")) == (
            [(vessel_id,)],
            [],
        )
        events = stamped(
            make_df(
                spark,
                schemas.EVENTS_SCHEMA,
                [("kept", vessel_id), ("refused", "stranger")],
            )
        )
        reopened_warehouse.table("events").replace_routed(
            events.withColumn("route", F.col("event_id")), "kept", lambda _: None
        )
    with pytest.raises(JOB_FAILURE_ERRORS):
        reopened_warehouse.reload("vessels", make_failing_df(warehouse.read("vessels")))
    assert query_vessel_ids("vessels") == query_vessel_ids("events") == [("second",)]
    assert spark.read.parquet(f"{warehouse.root}/vessels").count() == 2


def test_sql_reflects_partition_overwrite_and_prunes_other_partitions(spark, warehouse):
    def make_samples_df(*rows):
        return make_df(
            spark,
            schemas.ENVIRONMENTAL_SCHEMA,
            [{"id": n, "start_date": date(2025, month, 9)} for n, month in rows],
        )

    warehouse.reload("environmental", make_samples_df((1, 7), (2, 8)))
    warehouse.table("environmental").replace_partitions(
        stamped(with_departure_month(make_samples_df((3, 8))))
    )
    assert values(
        spark.sql("SELECT id, month(departure_month) FROM fleet.environmental").toDF(
            "id", "month"
        )
    ) == [
        (1, 7),
        (3, 8),
    ]
    august_df = spark.sql(
        "SELECT id FROM fleet.environmental WHERE departure_month = '2025-08-01'"
    )
    assert august_df.collect() == [(3,)]
    assert (
        august_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
        == 1
    )


def test_views_handle_special_partition_values_and_schema_changes(spark, warehouse):
    rows = [(1, "it's b: %"), (2, None)]
    spec = TableSpec("parts", struct_of(key=INT, part=TEXT), ("part",))
    warehouse.open(spec).replace(make_df(spark, spec.schema, rows))
    assert values(spark.table("fleet.parts")) == rows
    for report in (spark.range(1), make_df(spark, spec.schema, rows)):
        warehouse.table("dashboard/totals").replace(report)
        assert values(spark.table("fleet.dashboard_totals")) == values(report)


def test_change_log_exposes_snapshot_and_log_views(spark, warehouse):
    log = ChangeLog(warehouse.open(change_log_spec("names", struct_of(name=TEXT))))
    for batch_id, changes in enumerate([[("a", 1), ("b", 2)], [("a", -1)]]):
        log.record(
            make_df(spark, "name string, n_change long, month date", changes), batch_id
        )
    assert values(spark.table("fleet.names")) == [("b",)] * 2
    assert values(
        spark.sql("SELECT name, n_change FROM fleet.names_log WHERE batch > 0")
    ) == [("a", -1)]


def test_reregistering_restores_dropped_views_without_data_loss(
    spark, warehouse, capsys
):
    warehouse.keyed("vessels").upsert(
        stamped(make_df(spark, schemas.VESSELS_SCHEMA, [("merged",)]))
    )
    warehouse.table("dashboard/totals").replace(spark.range(1))
    spark.sql("DROP DATABASE fleet CASCADE")
    query = "SELECT vessel_id FROM fleet.vessels, fleet.dashboard_totals"
    cli.main(["register", "--warehouse", warehouse.root, "--sql", query])
    assert "merged" in capsys.readouterr().out
