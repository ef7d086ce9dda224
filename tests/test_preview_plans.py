"""Shuffle behaviour when previewing voyage changes."""

from keelmoss.plans import preview
from keelmoss.plans.updates import start_event_history
from tests.builders import configured, get_physical_plan


def test_filters_stored_events_to_changed_vessels_without_shuffle(
    spark, awkward_fleet, warehouse, monkeypatch
):
    start_event_history(warehouse, awkward_fleet.events)
    plans = []
    original_materialise = preview.materialise_columnar
    monkeypatch.setattr(
        preview,
        "materialise_columnar",
        lambda df: plans.append(get_physical_plan(df)) or original_materialise(df),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert preview.MergePreview(
            warehouse, awkward_fleet.inputs, awkward_fleet.all_cells
        ).voyage_changes.count()
    stored_event_plans = [plan for plan in plans if "Bucketed:" in plan]
    assert stored_event_plans and not any(
        "hashpartitioning(vessel_id" in plan for plan in stored_event_plans
    )
