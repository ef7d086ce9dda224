"""Tests that iterative graph searches operate on a compact schema."""

from keelmoss.analytics import contacts
from tests.builders import make_event, make_events_df, make_df, july_timestamp, values


def test_encounter_groups_use_numeric_node_ids_and_are_labelled_by_min_vessel_id(
    spark, monkeypatch
):
    graphs = []
    original_hops_from = contacts.hops_from
    monkeypatch.setattr(
        contacts,
        "hops_from",
        lambda sources, graph: graphs.append(graph)
        or original_hops_from(sources, graph),
    )
    encounters = enumerate(["cb", "ba", "zy"], start=1)
    events = [
        make_event(
            "encounter",
            july_timestamp(day),
            july_timestamp(day, 1),
            lat=1.0,
            lon=1.0,
            vessel_id=vessel_id,
        )
        for day, vessel_ids in encounters
        for vessel_id in vessel_ids
    ]
    scores = make_df(
        spark,
        "vessel_id string, risk_category string",
        [("c", "Critical"), ("q", "Critical")],
    )
    groups = values(
        contacts.find_encounter_groups(make_events_df(spark, events), scores)
    )
    assert groups == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 1),
        ("c", "a", 3, 0),
        ("y", "y", 2, None),
        ("z", "y", 2, None),
    ]
    assert [graph.dtypes for graph in graphs] == [
        [("node", "bigint"), ("group", "bigint")]
    ]
