"""Tests that the voyages remaining after a vessel exclusion match a full recompute."""

import pytest

from keelmoss.operators import voyages
from keelmoss.operators.events import with_duration
from keelmoss.operators.ordered import drop_ranges_and_renumber
from keelmoss.plans import stages, upkeep
from tests.builders import collect_row_counts, make_df, get_physical_plan, values


@pytest.mark.parametrize(
    "ranges",
    [[], [(1, 3), (4, 4), (900, 999)], [(n, n + 1) for n in range(990, 0, -3)]],
)
def test_renumbering_closes_id_gaps_without_shuffle(spark, ranges):
    renumbered_df = drop_ranges_and_renumber(
        spark.range(1, 1000).selectExpr("id", "id AS old"), "id", ranges
    )
    remaining_ids = [
        n
        for n in range(1, 1000)
        if not any(first <= n <= last for first, last in ranges)
    ]
    assert values(renumbered_df) == list(enumerate(remaining_ids, start=1))
    assert "Exchange" not in get_physical_plan(renumbered_df)


def test_renumbers_voyages_when_id_gap_count_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(voyages, "MAX_HOLES", 1)
    voyages_df = make_df(
        spark, "voyage_id long, vessel_id string", enumerate("aabbbcdde", start=1)
    )
    remaining_df = voyages.drop_vessel_voyages(
        voyages_df,
        make_df(spark, "vessel_id string", [("a",), ("d",), ("d",), (None,)]),
    )
    assert values(remaining_df) == list(enumerate("bbbce", start=1))


def test_exclusion_renumbers_current_voyages_without_recomputing_them(
    awkward_fleet, warehouse, monkeypatch
):
    warehouse.reload("vessels", awkward_fleet.vessels)
    warehouse.reload("events", with_duration(awkward_fleet.events))
    stages.load_voyages(warehouse, warehouse.read("events"))
    vessels_with_voyages = warehouse.read("vessels").join(
        warehouse.read("voyages"), "vessel_id", "left_semi"
    )
    monkeypatch.setattr(
        stages,
        "derive_voyages",
        lambda events: pytest.fail("the visits were paired again"),
    )
    report = upkeep.exclude_vessels(
        warehouse,
        vessels_with_voyages.orderBy("vessel_id").limit(2),
        awkward_fleet.all_cells,
    )
    assert 0 < report["after"]["voyages"] < report["before"]["voyages"]
    assert collect_row_counts(warehouse.read("voyages")) == collect_row_counts(
        voyages.derive_voyages(warehouse.read("events"))
    )


def test_voyages_are_current_only_if_both_tables_are_unchanged_since_full_load(
    awkward_fleet, warehouse
):
    warehouse.reload("events", with_duration(awkward_fleet.events))
    stages.load_voyages(warehouse, warehouse.read("events").filter("lat > 0"))
    assert not stages.voyages_are_current(warehouse)
    for table in map(warehouse.table, ("events", "voyages")):
        stages.load_voyages(warehouse, warehouse.read("events"))
        assert stages.voyages_are_current(warehouse)
        table.append(table.read().limit(1))
        assert not stages.voyages_are_current(warehouse)
