"""Tests for change logs and for bounded write amplification when a stream receives a late row."""

import math
import random
from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.operators.grids import to_long_format
from keelmoss.operators.ocean import OceanGrid
from keelmoss.operators.ordered import compute_pair_changes
from keelmoss.operators.voyages import derive_voyages
from keelmoss.queries.sql import build_statement
from keelmoss.schemas import DATE, TEXT, struct_of
from keelmoss.settings import Settings
from keelmoss.sources.changes import (
    ChangeLog,
    change_log_spec,
    compute_changes,
    replay_changes,
)
from keelmoss.sources.window import WindowConflictError
from keelmoss.streaming import idling, voyages
from keelmoss.streaming.compaction import compact
from tests.builders import (
    collect_row_counts,
    make_event,
    make_df,
    july_timestamp,
    collect_records,
    values,
)
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("n_rows, last_epoch", [(300, 1), (300, 37), (3, 4), (0, 1)])
def test_pair_changes_match_diff_between_consecutive_epochs(spark, n_rows, last_epoch):
    rng = random.Random(last_epoch)
    rows = [
        (rng.choice([None, *[7] * 40, *range(80)]), rng.randint(0, last_epoch))
        for _ in range(n_rows)
    ]

    def count_pairs_as_of(epoch):
        visible_values = [
            value for value, insert_epoch in rows if insert_epoch <= epoch
        ]
        return Counter(
            pairwise(sorted(visible_values, key=lambda value: (value is None, value)))
        )

    changes = collect_records(
        compute_pair_changes(
            make_df(spark, "value int, epoch int", rows), *[["value"]] * 3, last_epoch
        )
    )
    for epoch in range(1, last_epoch + 1):
        pair_counts = count_pairs_as_of(epoch - 1)
        for row in changes:
            pair_counts[row["value"], row["next_value"]] += row["n_change"] * (
                row["epoch"] == epoch
            )
        assert pair_counts == count_pairs_as_of(epoch)


def test_diff_omits_unchanged_rows_and_replay_restores_net_row_counts(spark):
    before, after = (
        make_df(spark, "name string", zip(names))
        for names in (["a", "a", None, "b"], ["a", None, "c"])
    )
    assert values(compute_changes(before, after)) == [("a", -1), ("b", -1), ("c", 1)]
    changes = make_df(
        spark,
        "name string, n_change long",
        [("a", 9000), ("a", -1), ("b", 1), ("b", -1), (None, 4096)],
    )
    assert collect_row_counts(replay_changes(changes)) == {("a",): 8999, (None,): 4096}


def test_change_log_supports_incremental_and_as_of_reads_after_compaction(
    spark, warehouse
):
    log = ChangeLog(
        warehouse.open(change_log_spec("names", struct_of(name=TEXT, change_date=DATE)))
    )
    first_day = date(2025, 7, 1)
    second_day = date(2025, 7, 2)
    batches = [
        [("a", first_day, 1), ("b", first_day, 1)],
        [("a", first_day, -1), ("b", second_day, -1)],
        [("c", second_day, 2)],
    ]
    for batch_id, changes in enumerate(batches):
        log.record(
            make_df(
                spark,
                "name string, change_date date, n_change long, month date",
                changes,
            ),
            batch_id,
        )
    assert values(log.changes_after(0), "name", "n_change") == [
        ("a", -1),
        ("b", -1),
        ("c", 2),
    ]

    compact(warehouse, "names")
    assert values(log.changes_after(-1), "name", "n_change") == [
        ("b", -1),
        ("b", 1),
        ("c", 2),
    ]
    assert values(log.changes_after(1), "name") == [("c",)]
    assert (values(log.rows(as_of=first_day)), values(log.rows())) == (
        [("b",)],
        [("c",)] * 2,
    )
    with pytest.raises(ValueError, match="were compacted"):
        log.changes_after(0)


def test_streamed_daily_change_log_reconstructs_earlier_snapshot(
    awkward_fleet, awkward_dir, warehouse, deliver
):
    rows = sorted(
        collect_records(awkward_fleet.events), key=lambda row: row["loaded_at"]
    )
    for batch in (rows[:700], rows[700:707], rows[707:]):
        voyages.log_voyage_changes(deliver(batch), warehouse).awaitTermination()
        compact(warehouse, "dated_visit_log_edges")
    assert_matches_sql(
        voyages.read_voyage_changes(warehouse),
        build_statement("voyage_history"),
        awkward_dir,
    )
    expected_df = derive_voyages(
        awkward_fleet.events.filter(F.col("loaded_at") < july_timestamp(62))
    ).drop("voyage_id")
    assert collect_row_counts(
        voyages.read_voyages_as_of(warehouse, july_timestamp(61).date())
    ) == collect_row_counts(expected_df)


def make_ocean_grid(spark, kelvin):
    grid = make_df(
        spark,
        schemas.INPUT_SCHEMAS["sst_cells"],
        [(july_timestamp(day), 0, 0, 1.0, 1.0, kelvin) for day in range(1, 32)],
    )
    return OceanGrid(to_long_format(grid, schemas.SST), 2.0)


def maintain_scores(stream, warehouse, kelvin=288.15):
    vessels = make_df(
        warehouse.spark, "vessel_id string, usable boolean", [("V1", True)]
    )
    return voyages.maintain_scores(
        stream, vessels, make_ocean_grid(warehouse.spark, kelvin), warehouse
    )


def make_port_visit(day, vessel_id="V1"):
    return make_event(
        "port_visit",
        july_timestamp(day),
        july_timestamp(day, 1),
        vessel_id=vessel_id,
        lat=1.0,
        lon=1.0,
    )


LATE_VISIT = make_port_visit(4)
LATE_LOITERING = make_event("loitering", july_timestamp(3, 14), july_timestamp(3, 20))


def match_waits(stream, warehouse):
    return idling.match_waits(stream, stream, warehouse)


SCORED_VISIT = {
    "scored_visit_log": 1,
    "scored_visit_log_edges": 1,
    "sampled_voyages": 3,
    "voyage_tallies": 1,
}
STREAM_CASES = {
    "voyages": (
        voyages.maintain_voyages,
        LATE_VISIT,
        {"visit_log": 1, "visit_log_edges": 1, "live_voyages": 3},
    ),
    "scores": (maintain_scores, LATE_VISIT, SCORED_VISIT | {"live_scores": 1}),
    "spells": (idling.watch_idle_spells, LATE_LOITERING, {"idle_spells": 2}),
    "waits": (match_waits, LATE_VISIT, {"arrival_log": 1, "waits": 2}),
}


@pytest.mark.parametrize(
    "start, late_row, expected", STREAM_CASES.values(), ids=STREAM_CASES
)
def test_late_row_writes_only_affected_rows(
    warehouse, deliver, start, late_row, expected
):
    visits = [(day, f"V{number}") for day in range(1, 180, 6) for number in range(20)]
    loitering_events = [
        make_event(
            "loitering",
            july_timestamp(day + 2),
            july_timestamp(day + 2, 12),
            vessel_id=vessel_id,
        )
        for day, vessel_id in visits
    ]
    start(
        deliver([*(make_port_visit(*visit) for visit in visits), *loitering_events]),
        warehouse,
    ).awaitTermination()
    existing_files = {
        file: file.read_bytes() for file in Path(warehouse.root).rglob("*.parquet")
    }

    start(deliver([late_row]), warehouse).awaitTermination()
    rows_written = Counter()
    for file in set(Path(warehouse.root).rglob("*.parquet")) - existing_files.keys():
        rows_written[file.relative_to(warehouse.root).parts[0]] += pq.read_metadata(
            file
        ).num_rows
    assert +rows_written == expected
    assert all(file.read_bytes() == content for file, content in existing_files.items())


@pytest.mark.parametrize("first_reading", [273.15, math.inf])
def test_voyage_retraction_uses_original_sample_after_grid_changes(
    warehouse, deliver, first_reading
):
    maintain_scores(
        deliver([make_port_visit(1), make_port_visit(20)]), warehouse, first_reading
    ).awaitTermination()
    compact(warehouse, "voyage_tallies")
    maintain_scores(
        deliver([make_port_visit(10)]), warehouse, 303.15
    ).awaitTermination()
    assert values(voyages.live_scores(warehouse), "n_voyages", "avg_sst_celsius") == [
        (2, 30.0)
    ]

    warehouse.window.record(Settings(date_from=date(2025, 8, 1)))
    with pytest.raises(WindowConflictError):
        maintain_scores(deliver([]), warehouse)
