"""Tests for the warehouse's stored analysis window and the metrics reported by jobs."""

import json
from datetime import date

import pytest

from keelmoss import cli, schemas
from keelmoss.operators.events import with_duration
from keelmoss.plans import stages, upkeep
from keelmoss.settings import Settings
from keelmoss.sources.tables import Table
from keelmoss.sources.warehouse import STAGE_TABLE_SCHEMAS, Warehouse
from keelmoss.sources.window import WindowConflictError
from tests.builders import (
    make_event,
    make_events_df,
    make_df,
    july_timestamp,
    values,
    write_input,
)

AUGUST_START = date(2025, 8, 1)


def test_jobs_use_stored_window_and_reject_conflicting_windows(spark, warehouse):
    assert warehouse.window.describe() is None
    assert (
        warehouse.window.follow(Settings(date_from=AUGUST_START)).date_from
        == AUGUST_START
    )
    window = Warehouse(spark, warehouse.root).window
    assert window.follow() == Settings(date_from=AUGUST_START)
    assert window.follow(window.settings(gap_weight=0.1)) == Settings(
        date_from=AUGUST_START, gap_weight=0.1
    )
    for conflicting_call in (
        lambda: window.follow(Settings()),
        lambda: window.begin_move(date(2025, 7, 31)),
        lambda: window.begin_move(
            date(2025, 9, 1), Settings(date_to=date(2026, 1, 31))
        ),
    ):
        with pytest.raises(WindowConflictError):
            conflicting_call()
    assert window.describe() == {
        "date_from": "2025-08-01",
        "date_to": "2025-12-31",
        "settled": True,
    }


@pytest.fixture
def download(tmp_path):
    """Write synthetic API pages for two active vessels, each with port visits in July and August."""
    vessel_ids = ("stays", "returns")
    page = {
        "page_id": 1,
        "http_status": 200,
        "query_type": "CARGO",
        "query_flag": "NLD",
    }
    vessels = [
        {"selfReportedInfo": [{"id": vessel_id, "imo": "1"}]}
        for vessel_id in vessel_ids
    ]
    base_visit = {"type": "port_visit", "position": {"lat": 1, "lon": 1}}
    intervals = [
        {
            "start": july_timestamp(day).isoformat(),
            "end": july_timestamp(day + 1).isoformat(),
        }
        for day in (3, 20, 40, 50)
    ]
    visits = [
        base_visit
        | interval
        | {"id": f"{vessel_id} {interval}", "vessel": {"id": vessel_id}}
        for vessel_id in vessel_ids
        for interval in intervals
    ]
    for name, entries in {"vessel_pages": vessels, "event_pages": visits}.items():
        write_input(
            tmp_path / f"{name}.parquet",
            name,
            [page | {"body": json.dumps({"entries": entries})}],
        )
    for name in ("sst_cells", "chl_cells"):
        write_input(tmp_path / f"{name}.parquet", name, [])
    return str(tmp_path)


def test_merge_after_window_advance_restores_active_vessel_but_not_expired_data(
    spark, warehouse, download, monkeypatch
):
    last_tx_dates = {"stays": None, "returns": "2025-07-09", "gone": "2025-07-09"}
    vessels = [
        {"vessel_id": vessel_id, "tx_date_to": tx_date, "usable": True}
        for vessel_id, tx_date in last_tx_dates.items()
    ]
    warehouse.reload("vessels", make_df(spark, schemas.VESSELS_SCHEMA, vessels))
    events = [
        make_event(
            "gap",
            july_timestamp(60),
            july_timestamp(61),
            vessel_id=vessel_id,
            event_id=vessel_id,
        )
        for vessel_id in last_tx_dates
    ]
    warehouse.reload("events", with_duration(make_events_df(spark, events)))
    path_args = ["--inputs", download, "--warehouse", warehouse.root]

    def assert_rejected(*command):
        paths_before = [
            warehouse.table(name).paths() for name in warehouse.table_names()
        ]
        with pytest.raises(WindowConflictError):
            cli.main([*command, *path_args])
        assert [
            warehouse.table(name).paths() for name in warehouse.table_names()
        ] == paths_before

    def inject_failure(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(upkeep, "_rebuild_derived", inject_failure)
        cli.main(["advance", *path_args, "--to", "2025-08-01"])
    assert_rejected("merge")
    cli.main(["advance", *path_args, "--to", "2025-08-01"])
    for command in ("merge", "rescore"):
        assert_rejected(command, "--date-from", "2025-07-01")
        cli.main([command, *path_args])
        assert values(warehouse.read("events"), "end_time")[0] == (july_timestamp(41),)
        assert (
            values(warehouse.read("environmental"), "start_date")
            == [(july_timestamp(41).date(),)] * 2
        )

    assert values(warehouse.archive("vessels").read(), "vessel_id") == [("gone",)]
    assert values(warehouse.archive("events").read(), "vessel_id") == [
        ("gone",),
        ("returns",),
    ]
    assert warehouse.state() == {
        "window": {"date_from": "2025-08-01", "date_to": "2025-12-31", "settled": True},
        "rows": dict(zip(STAGE_TABLE_SCHEMAS, [2, 5, 2, 2, 2])),
    }


def test_excluded_vessel_is_removed_from_all_stage_tables_and_not_restored_by_merge(
    warehouse, download
):
    path_args = ["--inputs", download, "--warehouse", warehouse.root]
    cli.main(["merge", *path_args])
    for command in (["exclude", "returns", "returns", "unknown"], ["merge"]):
        cli.main([*command, *path_args])
        assert values(warehouse.vessel_references().select("vessel_id").distinct()) == [
            ("stays",)
        ]
        assert warehouse.state()["rows"] == dict(
            zip(STAGE_TABLE_SCHEMAS, [1, 4, 3, 3, 1])
        )
    assert values(warehouse.archive("vessels").read(), "vessel_id", "reason") == [
        ("returns", "excluded")
    ]
    assert (
        values(warehouse.archive("events").read(), "vessel_id", "reason")
        == [("returns", "vessel_retired")] * 4
    )
