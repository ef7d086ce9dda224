"""Tests for vessel and event ingestion (stages 1 and 2). All pages, vessels and malformed bodies are synthetic."""

import json

import pytest

from keelmoss import schemas
from keelmoss.operators.events import (
    flatten_events,
    get_latest_deliveries,
    classify_events,
)
from keelmoss.operators.vessels import flatten_vessels, select_fleet
from keelmoss.plans import stages
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.inputs import InputTables, build_search_scope
from keelmoss.sources.pages import (
    FAILED,
    UNREADABLE,
    decode_pages,
    explode_page_entries,
)
from tests.builders import (
    NAN,
    collect_row_counts,
    make_event,
    make_events_df,
    make_df,
    july_timestamp,
    collect_records,
    values,
)


def make_search_pages_df(spark, *searches):
    """Build a DataFrame with one search page per (vessel type, flag, entries) tuple."""
    rows = [
        (
            page_id,
            vessel_type,
            flag,
            july_timestamp(1),
            200,
            json.dumps({"entries": entries}),
        )
        for page_id, (vessel_type, flag, entries) in enumerate(searches)
    ]
    return make_df(spark, schemas.INPUT_SCHEMAS["vessel_pages"], rows)


def make_vessel_entry(vessel_id, **reported_fields):
    return {"selfReportedInfo": [{"id": vessel_id, **reported_fields}]}


def make_fleet(spark, *searches, settings=DEFAULT_SETTINGS):
    vessels_df = flatten_vessels(
        explode_page_entries(
            make_search_pages_df(spark, *searches), schemas.VESSEL_ENTRY_SCHEMA
        )
    )
    return select_fleet(vessels_df, build_search_scope(spark), settings)


def make_feed_pages_df(spark, *bodies):
    return make_df(
        spark,
        schemas.INPUT_SCHEMAS["event_pages"],
        [
            (page_id, 1, "GAP", 0, july_timestamp(1), 200, body)
            for page_id, body in enumerate(bodies)
        ],
    )


def feed(*entries):
    return json.dumps(
        {"entries": [{"vessel": {"id": "V1"}, **entry} for entry in entries]}
    )


def make_flattened_events_df(spark, *entries):
    return flatten_events(
        explode_page_entries(
            make_feed_pages_df(spark, feed(*entries)), schemas.EVENT_ENTRY_SCHEMA
        )
    )


def test_page_body_must_be_single_complete_json_object(spark):
    valid_body = '{"total": 1,\n "entries": [{"id": "a"}]}'
    readable_bodies = [
        valid_body,
        f" {valid_body}\n",
        "{}",
        '{"entries": null, "corrupt": "no"}',
    ]
    unreadable_bodies = [
        None,
        "",
        "null",
        "7",
        "<html>",
        valid_body[:-1],
        valid_body[:-3],
        valid_body + " x",
        valid_body + "]}",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    decoded_rows = values(
        decode_pages(
            make_feed_pages_df(spark, *readable_bodies, *unreadable_bodies),
            schemas.EVENT_ENTRY_SCHEMA,
        ),
        "page_id",
        "problem",
        "total",
    )
    assert [problem for _, problem, _ in decoded_rows] == [None] * len(
        readable_bodies
    ) + [UNREADABLE] * len(unreadable_bodies)
    assert [total for _, _, total in decoded_rows if total] == [1, 1]


def test_type_mismatch_nulls_field_and_syntax_error_drops_page(spark):
    body = feed(
        {"id": "a", "position": {"lat": "north", "lon": 4}},
        {"id": "b", "regions": {"eez": "Z1"}},
    )
    events_df = flatten_events(
        explode_page_entries(
            make_feed_pages_df(spark, body, body.replace('"north"', "north")),
            schemas.EVENT_ENTRY_SCHEMA,
        )
    )
    assert values(events_df, "event_id", "lat", "lon", "eez") == [
        ("a", None, 4, None),
        ("b", None, None, None),
    ]


def test_failed_request_yields_no_entries_regardless_of_body(spark):
    pages_df = make_feed_pages_df(spark, feed({"id": "a"})).replace(
        200, 429, "http_status"
    )
    assert values(
        decode_pages(pages_df, schemas.EVENT_ENTRY_SCHEMA), "problem", "entries"
    ) == [(FAILED, None)]


def test_registry_overrides_self_reported_info_and_former_identities_are_ignored(spark):
    entry = {
        "registryInfo": [
            {"imo": "", "shipname": " Ærø ", "geartypes": ["TUG", "X"], "lengthM": 30},
            {"callsign": "OLD"},
        ],
        "selfReportedInfo": [
            {"id": "", "imo": "9000001", "shipname": "AERO", "ssvid": ""}
        ],
        "combinedSourcesInfo": [{"vesselId": "V1"}],
    }
    (vessel,) = collect_records(make_fleet(spark, ("CARGO", "GBR", [entry])))
    assert {name: value for name, value in vessel.items() if value is not None} == {
        "vessel_id": "V1",
        "imo": "9000001",
        "mmsi": "",
        "ship_name": " Ærø ",
        "vessel_type_query": "CARGO",
        "vessel_type_gfw": "TUG",
        "length_m": 30.0,
        "usable": True,
    }


def test_deduplication_keeps_first_in_scope_record_ordered_by_type_then_flag(spark):
    fleet_df = make_fleet(
        spark,
        (
            "CARRIER",
            "GBR",
            [
                make_vessel_entry("twice"),
                make_vessel_entry("stale", transmissionDateTo="2026-01-01"),
            ],
        ),
        (
            "CARGO",
            "IRL",
            [
                make_vessel_entry("twice"),
                make_vessel_entry("stale", transmissionDateTo="2024-01-01"),
                make_vessel_entry(""),
                {},
                None,
            ],
        ),
        ("cargo", "GBR", [make_vessel_entry("out of scope")]),
    )
    assert values(fleet_df, "vessel_id", "vessel_type_query", "usable") == [
        ("twice", "CARGO", False)
    ]


def test_vessel_is_inactive_only_if_last_transmission_is_valid_and_before_window(spark):
    last_transmissions = [
        None,
        "junk",
        "2025-07-01T00:00:00Z",
        "2025-06-30T23:59:59Z",
        "2025-07-01T01:30:00+02:00",
    ]
    entries = [
        make_vessel_entry(str(index), transmissionDateTo=timestamp)
        for index, timestamp in enumerate(last_transmissions)
    ]
    assert values(make_fleet(spark, ("CARGO", "GBR", entries)), "vessel_id") == [
        ("0",),
        ("1",),
        ("2",),
    ]


def test_search_cap_is_applied_before_cleaning(spark):
    searches = (
        ("CARGO", "GBR", [{}, make_vessel_entry("a")]),
        ("CARGO", "GBR", [make_vessel_entry("b")]),
        ("CARGO", "DEU", [make_vessel_entry("c")]),
    )
    assert values(
        make_fleet(spark, *searches, settings=Settings(search_cap=2)), "vessel_id"
    ) == [("a",), ("c",)]


def test_flags_malformed_timestamps_but_not_missing_ones(spark):
    events_df = make_flattened_events_df(
        spark,
        {
            "start": "2025-07-01T12:00:00+02:00",
            "end": "2025-07-01T08:30:00Z",
            "regions": {"eez": ["Z1", "Z2"]},
        },
        {"start": "2025-07-01T00:00:00Z", "position": None, "regions": {"eez": []}},
        {"start": "", "end": "2025-07-01T00:00:00Z"},
    )
    expected = [(0, -1.5, "Z1", False), (1, None, None, False), (2, None, None, True)]
    assert (
        values(events_df, "entry_index", "duration_hrs", "eez", "bad_time") == expected
    )


def test_events_are_classified_by_first_matching_rule(spark):
    cases = [
        ({"start": "soon", "vessel": None}, "bad_time"),
        ({"end": "2020-01-01", "vessel": None}, "outside_fleet"),
        ({"vessel": {"id": "v1"}}, "outside_fleet"),
        ({"end": "2025-06-30T23:59:59Z"}, "outside_window"),
        ({"start": "2026-01-01T00:00:00Z"}, "outside_window"),
        ({"start": "2025-01-01", "end": "2025-07-01"}, "kept"),
        ({}, "kept"),
    ]
    classified_df = classify_events(
        make_flattened_events_df(spark, *(entry for entry, _ in cases)),
        make_df(spark, "vessel_id string", [("V1",)]),
    )
    assert values(classified_df, "entry_index", "outcome") == list(
        enumerate(outcome for _, outcome in cases)
    )


def test_load_events_keeps_duplicates_and_quarantines_malformed_input(spark, warehouse):
    body = feed({"id": "a", "type": "gap"}, {"id": "b", "start": "soon"})
    vessels_df = make_df(spark, "vessel_id string, usable boolean", [("V1", True)])
    summary = stages.load_events(
        warehouse, make_feed_pages_df(spark, body, body, "<html>"), vessels_df
    )
    assert summary == {"n_rows": 2} and values(
        warehouse.table("event_type_counts").read()
    ) == [("gap", 2)]
    assert values(
        warehouse.table("malformed_events").read(), "page_id", "event_id"
    ) == [(0, "b"), (1, "b")]
    assert values(
        warehouse.table("rejected_event_pages").read(), "body", "problem"
    ) == [("<html>", UNREADABLE)]


def test_latest_delivery_keeps_entire_row_and_breaks_ties_with_nulls_last(spark):
    deliveries = [
        make_event(
            "gap",
            july_timestamp(1),
            july_timestamp(9),
            event_id="a",
            lat=1.0,
            loaded_at=july_timestamp(10),
        ),
        make_event(
            "gap",
            july_timestamp(1),
            july_timestamp(2),
            event_id="a",
            lat=None,
            loaded_at=july_timestamp(11),
        ),
        make_event("gap", july_timestamp(1), july_timestamp(2), event_id="b", lat=NAN),
        make_event("gap", july_timestamp(1), july_timestamp(2), event_id="b", lat=-5.0),
        make_event("gap", july_timestamp(1), None, event_id="b", lat=9.0),
        make_event("gap", july_timestamp(1), july_timestamp(2), event_id=None),
    ]
    latest_df = get_latest_deliveries(make_events_df(spark, deliveries))
    assert values(latest_df, "event_id", "end_time", "lat", "n_deliveries") == [
        ("a", july_timestamp(2), None, 2),
        ("b", july_timestamp(2), -5, 3),
    ]


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_reads_non_parquet_feeds_from_multiple_directories_as_one_table(
    spark, awkward_fleet, tmp_path, file_format
):
    pages_df = awkward_fleet.inputs.read("event_pages")
    for feed_name in ("GAP", "PORT_VISIT"):
        pages_df.filter(pages_df.feed == feed_name).write.save(
            str(tmp_path / feed_name), file_format
        )
    inputs = InputTables(spark, "unused", {"event_pages": f"{tmp_path}/*"}, file_format)
    assert collect_row_counts(inputs.read("event_pages")) == collect_row_counts(
        pages_df
    )
