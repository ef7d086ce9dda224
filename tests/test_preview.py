"""Merge previews (dry runs) compared with the actual merge."""

from pathlib import Path

from keelmoss import cli
from keelmoss.operators.events import with_duration
from keelmoss.operators.vessels import get_usable_vessel_ids
from keelmoss.plans import upkeep
from keelmoss.plans.preview import MergePreview
from keelmoss.sources.changes import compute_changes
from tests.builders import collect_row_counts, values

SCORE_COLUMNS = ("vessel_id", "fouling_exposure_score", "risk_category")


def test_preview_matches_merge_without_writing_to_warehouse(
    spark, awkward_fleet, warehouse, tmp_path
):
    fleet = awkward_fleet
    output_path = str(tmp_path / "effect")
    warehouse.reload("vessels", fleet.vessels)
    warehouse.reload("events", with_duration(fleet.events))
    common_ids_df = get_usable_vessel_ids(fleet.fresh_vessels).intersect(
        get_usable_vessel_ids(fleet.vessels)
    )
    upkeep.exclude_vessels(
        warehouse, common_ids_df.orderBy("vessel_id").limit(1), fleet.all_cells
    )
    assert warehouse.archive("vessels").count() == 1
    files_before = set(Path(warehouse.root).rglob("*"))

    preview = MergePreview(warehouse, fleet.inputs, fleet.all_cells)
    preview_changes = {
        "vessels": preview.vessel_changes,
        "events": preview.event_changes,
        "voyages": preview.voyage_changes,
    }
    preview_scores = collect_row_counts(preview.scores)
    tables_before = {
        name: warehouse.read(name).drop("voyage_id") for name in preview_changes
    }
    cli.main(
        [
            "preview",
            "--inputs",
            fleet.inputs.folder,
            "--warehouse",
            warehouse.root,
            "--save-to",
            output_path,
        ]
    )
    assert set(Path(warehouse.root).rglob("*")) == files_before

    upkeep.refresh_from_download(warehouse, fleet.inputs, fleet.all_cells)
    assert preview_scores == collect_row_counts(warehouse.read("vessel_scores"))
    for name, changes_df in preview_changes.items():
        actual_changes = collect_row_counts(
            compute_changes(
                tables_before[name], warehouse.read(name).drop("voyage_id")
            ).fillna(-1.0)
        )
        assert actual_changes and actual_changes == collect_row_counts(
            changes_df.fillna(-1.0)
        )
    saved_scores_df = spark.read.parquet(output_path).dropna(
        subset="fouling_exposure_score"
    )
    assert values(saved_scores_df, *SCORE_COLUMNS) == values(
        warehouse.read("vessel_scores"), *SCORE_COLUMNS
    )


def test_preview_of_initial_load_does_not_create_warehouse(awkward_fleet, warehouse):
    changes_df = MergePreview(
        warehouse, awkward_fleet.inputs, awkward_fleet.all_cells
    ).vessel_changes
    assert values(changes_df.groupBy("n_change").count()) == [
        (1, awkward_fleet.fresh_vessels.count())
    ]
    assert not Path(warehouse.root).exists()
