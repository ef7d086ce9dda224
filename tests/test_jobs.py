"""Tests for full pipeline runs, incremental updates and the CLI, using the edge-case inputs."""

import json
import shutil
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from keelmoss import cli, schemas
from keelmoss.operators.events import with_duration
from keelmoss.plans import stages, updates, upkeep
from keelmoss.queries.sql import build_statement
from keelmoss.sources.tables import Table
from keelmoss.sources.warehouse import STAGE_TABLE_SCHEMAS, Warehouse
from tests.builders import (
    collect_row_counts,
    make_event,
    make_events_df,
    make_df,
    july_timestamp,
    values,
)
from tests.comparison import assert_matches_sql


def copy_warehouse(source: Warehouse, target: Warehouse) -> Warehouse:
    shutil.copytree(source.root, target.root)
    return target


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    """Return a warehouse populated by one full pipeline run. Tests that modify it must use a copy."""
    root = str(tmp_path_factory.mktemp("finished"))
    cli.main(["run", "--inputs", awkward_dir, "--warehouse", root])
    return Warehouse(spark, root)


def test_rescoring_from_stored_grids_matches_full_run(awkward_dir, finished, warehouse):
    path_args = [
        "--inputs",
        awkward_dir,
        "--warehouse",
        copy_warehouse(finished, warehouse).root,
    ]
    cli.main(["load-grids", *path_args])
    cli.main(["load-grids", *path_args, "--date-from", "2025-12-01"])
    cli.main(["rescore", *path_args, "--stored-grids"])
    for name in STAGE_TABLE_SCHEMAS:
        assert collect_row_counts(warehouse.read(name)) == collect_row_counts(
            finished.read(name)
        )


def test_backfill_overwrites_one_month_and_preserves_ids(
    awkward_fleet, finished, warehouse
):
    october = date(2025, 10, 1)
    voyages_df = copy_warehouse(finished, warehouse).read("voyages")
    stages.load_environmental(
        warehouse,
        voyages_df,
        awkward_fleet.all_cells.filter(F.col("obs_month") != october),
    )
    before_df = warehouse.read("environmental")
    cli.main(
        [
            "backfill",
            "--inputs",
            awkward_fleet.inputs.folder,
            "--warehouse",
            warehouse.root,
            "--month",
            "2025-10",
        ]
    )
    after_df = warehouse.read("environmental")
    assert (
        collect_row_counts(before_df)
        != collect_row_counts(after_df)
        == collect_row_counts(finished.read("environmental"))
    )
    assert all(
        "2025-10-01" in file
        for file in set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    )


def snapshot_stage_tables(warehouse):
    return {
        name: collect_row_counts(warehouse.read(name).fillna(-1.0))
        for name in STAGE_TABLE_SCHEMAS
    }


def test_backfill_and_full_rescore_leave_tables_unchanged_after_merge(
    awkward_fleet, warehouse
):
    warehouse.reload("vessels", awkward_fleet.vessels)
    warehouse.reload("events", with_duration(awkward_fleet.events))
    warehouse.reload("voyages", awkward_fleet.voyages)
    path_args = ["--inputs", awkward_fleet.inputs.folder, "--warehouse", warehouse.root]
    cli.main(["merge", *path_args])
    merged_snapshot = snapshot_stage_tables(warehouse)
    assert collect_row_counts(warehouse.read("vessel_scores")) != collect_row_counts(
        awkward_fleet.scores
    )
    assert values(
        warehouse.table("entries_without_id").read().select("reason").distinct()
    ) == [("missing_id",)]
    for command in (["backfill", "--month", "2025-07"], ["rescore"]):
        cli.main([*command, *path_args])
        assert snapshot_stage_tables(warehouse) == merged_snapshot

    rerun_summary = upkeep.refresh_from_download(
        warehouse, awkward_fleet.inputs, awkward_fleet.all_cells
    )
    assert snapshot_stage_tables(warehouse) == merged_snapshot and rerun_summary[
        "rows"
    ] == {name: row_counts.total() for name, row_counts in merged_snapshot.items()}
    for name in ("vessels", "events"):
        assert (
            rerun_summary[name]["inserted"]
            == 0
            < rerun_summary[name]["replaced"]
            == rerun_summary["rows"][name] - rerun_summary[name]["kept"]
        )


def test_event_upsert_replaces_all_matching_duplicates_and_keeps_unmatched_rows(
    spark, warehouse
):
    warehouse.reload(
        "events",
        make_df(
            spark,
            schemas.EVENTS_SCHEMA,
            [(key, "old") for key in ("a", "a", "b", "b", None, None)],
        ),
    )
    entries_df = make_df(spark, schemas.EVENTS_SCHEMA, [("a", "new")]).withColumns(
        {"page_id": F.lit(1), "entry_index": F.lit(0)}
    )
    merged_counts = collect_row_counts(
        updates.upsert_events(warehouse, entries_df).select(
            "event_id", "vessel_id", "outcome"
        )
    )
    assert merged_counts == {
        ("a", "new", "replaced"): 1,
        ("b", "old", "kept"): 2,
        (None, "old", "kept"): 2,
    }


def test_interrupted_window_advance_completes_on_retry_and_archives_each_row_once(
    spark, awkward_fleet, warehouse, monkeypatch
):
    last_transmissions = {
        "gone": "2025-07-31T23:59:59Z",
        "just": "2025-08-01T00:00:00Z",
        "junk": "soon",
        "unknown": None,
    }
    vessels = [
        {"vessel_id": vessel_id, "tx_date_to": timestamp, "usable": True}
        for vessel_id, timestamp in last_transmissions.items()
    ]
    events = [
        make_event("gap", july_timestamp(1), july_timestamp(31, 23), vessel_id="just")
    ] * 2
    events += [
        make_event("gap", july_timestamp(1), july_timestamp(32), vessel_id=vessel_id)
        for vessel_id in ("gone", "just", None)
    ]
    events += [make_event("gap", july_timestamp(1), None, vessel_id="stranger")]
    warehouse.reload("vessels", make_df(spark, schemas.VESSELS_SCHEMA, vessels))
    warehouse.table("events").replace(with_duration(make_events_df(spark, events)))

    def simulate_failure(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Table, "replace", simulate_failure)
        upkeep.advance_analysis_window(
            warehouse, awkward_fleet.all_cells, date(2025, 8, 1)
        )
    assert warehouse.read("events").count() == 6
    cli.main(
        [
            "advance",
            "--inputs",
            awkward_fleet.inputs.folder,
            "--warehouse",
            warehouse.root,
            "--to",
            "2025-08-01",
        ]
    )
    rerun_summary = upkeep.advance_analysis_window(
        warehouse, awkward_fleet.all_cells, date(2025, 8, 1)
    )

    assert (
        rerun_summary["before"]
        == rerun_summary["after"]
        == dict(zip(STAGE_TABLE_SCHEMAS, [3, 3, 0, 0, 3]))
    )
    assert values(warehouse.archive("vessels").read(), "vessel_id", "reason") == [
        ("gone", "inactive")
    ]
    archived_counts = collect_row_counts(
        warehouse.archive("events").read().select("vessel_id", "reason")
    )
    assert archived_counts == {
        ("just", "ended_before_window"): 2,
        ("gone", "vessel_retired"): 1,
    }
    remaining_rows = values(warehouse.table("events").read(), "vessel_id", "loaded_at")
    assert remaining_rows == [
        (vessel_id, july_timestamp(1)) for vessel_id in (None, "just", "stranger")
    ]


def test_every_event_type_is_counted(spark, warehouse):
    body = json.dumps(
        {
            "entries": [
                {"type": f"type {index}", "vessel": {"id": "V1"}} for index in range(60)
            ]
        }
    )
    pages_df = make_df(
        spark,
        schemas.INPUT_SCHEMAS["event_pages"],
        [{"page_id": 1, "http_status": 200, "body": body}],
    )
    summary = stages.load_events(
        warehouse,
        pages_df,
        make_df(spark, "vessel_id string, usable boolean", [("V1", True)]),
    )
    assert (
        summary == {"n_rows": 60}
        and values(warehouse.table("event_type_counts").read(), "n_events")
        == [(1,)] * 60
    )


def test_vessel_upsert_updates_loaded_at_only_for_batch_rows_and_is_idempotent(
    spark, warehouse
):
    stored_df = make_df(
        spark, schemas.VESSELS_SCHEMA, [("kept", "1"), ("found", "2")]
    ).withColumn("loaded_at", F.lit(july_timestamp(1)))
    warehouse.table("vessels").replace(stored_df)
    batch_df = make_df(spark, schemas.VESSELS_SCHEMA, [("found", None), ("new", "3")])
    first_upsert_df = updates.upsert_vessels(warehouse, batch_df).withColumn(
        "stamped", F.col("loaded_at") > july_timestamp(1)
    )
    assert values(first_upsert_df, "vessel_id", "imo", "outcome", "stamped") == [
        ("found", None, "replaced", True),
        ("kept", "1", "kept", False),
        ("new", "3", "inserted", True),
    ]
    assert values(
        updates.upsert_vessels(warehouse, batch_df), "vessel_id", "imo"
    ) == values(first_upsert_df, "vessel_id", "imo")


def test_quarantines_events_with_missing_id_or_validation_failures(spark, warehouse):
    valid_event = make_event(
        "gap", july_timestamp(1), july_timestamp(2), event_id="a", lat=1.0, lon=1.0
    )
    events_df = make_events_df(
        spark,
        [
            valid_event,
            valid_event | {"event_id": None, "start_time": july_timestamp(3)},
        ],
    )
    assert values(updates.deduplicate_events(warehouse, events_df), "event_id") == [
        ("a",)
    ]
    assert values(warehouse.table("deliveries_without_id").read(), "start_time") == [
        (july_timestamp(3),)
    ]
    updates.validate_events(warehouse, events_df)
    assert values(warehouse.table("invalid_events").read(), "broken_rules") == [
        (["missing_id", "negative_duration"],)
    ]


def test_dashboard_reports_on_stored_tables(finished, warehouse, capsys):
    cli.main(["dashboard", "--warehouse", copy_warehouse(finished, warehouse).root])
    assert "dashboard/fleet_totals" in capsys.readouterr().out
    totals = warehouse.table("dashboard/fleet_totals").read().first()
    assert totals["n_vessels"] == warehouse.read("vessel_scores").count()
    assert warehouse.table("dashboard/orphan_keys").read().isEmpty()


def test_status_lists_every_table(finished, capsys):
    cli.main(["status", "--warehouse", finished.root])
    output = capsys.readouterr().out
    assert (
        all(name in output for name in STAGE_TABLE_SCHEMAS) and "unused" not in output
    )


def test_query_result_can_be_saved(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["query", "fleet_by_type", "--inputs", awkward_dir, "--save-to", output_path]
    )
    assert_matches_sql(
        spark.read.parquet(output_path), build_statement("fleet_by_type"), awkward_dir
    )
