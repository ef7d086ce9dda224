"""Physical plan properties that cannot be verified from query results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from keelmoss.analytics import activity, reports
from keelmoss.operators import ordered
from keelmoss.operators.events import classify_events
from keelmoss.operators.joins import with_group_aggregates, semi_join
from keelmoss.operators.sampling import sample_windows, with_ocean_samples
from keelmoss.operators.scoring import compute_vessel_signals
from keelmoss.operators.vessels import cap_per_search, get_usable_vessel_ids
from keelmoss.operators.voyages import derive_voyages, port_visits
from keelmoss.plans import grid_store
from keelmoss.sources.scratch import materialise
from tests.builders import configured, july_timestamp, get_physical_plan


def test_port_visits_use_predicate_pushdown_and_column_pruning(sample_fleet):
    plan = get_physical_plan(port_visits(sample_fleet.events))
    assert "EqualTo(event_type,port_visit)" in plan and "dist_from" not in plan


def test_time_window_filter_is_pushed_down_to_grid_scans(sample_fleet):
    assert (
        get_physical_plan(sample_fleet.cells).count("GreaterThanOrEqual(obs_time") == 2
    )


def test_stored_grid_partitions_are_pruned_by_variable_and_month(
    sample_fleet, warehouse
):
    grid_store.load_ocean_cells(warehouse, sample_fleet.all_cells)
    stored_df = warehouse.open(grid_store.OCEAN_CELLS).read()
    month_df = stored_df.where(
        "variable_name = 'CHL' AND obs_month = DATE '2025-08-01'"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*= CHL[^\]]*= 2025-08-01",
        get_physical_plan(month_df),
    )


def test_entry_filters_do_not_reparse_json(sample_fleet):
    assert (
        get_physical_plan(
            sample_fleet.found_events.where("NOT bad_time AND lat > 0")
        ).count("from_json")
        == 1
    )


def test_search_cap_is_applied_before_shuffle(sample_fleet):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(cap_per_search(sample_fleet.found_vessels, 50)),
    )


def test_small_grid_is_broadcast_and_voyages_are_shuffled_once(sample_fleet):
    plan = get_physical_plan(
        sample_windows(materialise(sample_fleet.windows), sample_fleet.ocean)
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_second_running_aggregate_pass_does_not_recompute_first_pass_offsets(
    sample_fleet,
):
    assert (
        get_physical_plan(activity.build_port_stays(sample_fleet.events)).count(
            "+- Exchange"
        )
        <= 5
    )


def test_vessel_signals_use_one_shuffle_and_no_join(sample_fleet, warehouse):
    warehouse.reload("voyages", sample_fleet.voyages)
    stored_dfs = warehouse.read("voyages"), warehouse.read("environmental")
    plan = get_physical_plan(
        compute_vessel_signals(
            get_usable_vessel_ids(sample_fleet.vessels),
            sample_fleet.events,
            *stored_dfs,
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_core_plans_avoid_python_udfs_nested_loop_joins_and_whole_vessel_windows(
    sample_fleet,
):
    for df in (
        with_ocean_samples(sample_fleet.voyages, sample_fleet.ocean),
        reports.top_risk_vessels(sample_fleet.scores, sample_fleet.vessels),
        activity.build_port_stays(sample_fleet.events),
    ):
        plan = get_physical_plan(df)
        assert not re.search(r"EvalPython|CartesianProduct|NestedLoopJoin", plan)
        assert not re.search(r"windowspecdefinition\(vessel_id#\d+, (?!_slice)", plan)


# Simulate large tables: disable automatic broadcast joins and treat a partition of a few kilobytes as large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

SKEWED_JOINS = {
    "entries to the fleet": lambda df, fleet: classify_events(
        df, get_usable_vessel_ids(fleet.fresh_vessels)
    ),
    "rows to their group": lambda df, fleet: with_group_aggregates(
        df, "vessel_id", F.count("*")
    ),
    "rows to their keys": lambda df, fleet: semi_join(df, "vessel_id", df),
}


@pytest.fixture(scope="module")
def hot_rows(spark):
    """Build a skewed DataFrame whose rows all share the same vessel, position and timestamps."""
    shared_values = {
        "vessel_id": "v2",
        "lat": 52.0,
        "lon": 4.0,
        "start_time": july_timestamp(1),
        "end_time": july_timestamp(9),
    }
    constants = shared_values | {"bad_time": False, "event_id": "e", "eez": "z"}
    df = spark.range(0, 20_000, numPartitions=8)
    return materialise(
        df.withColumns({name: F.lit(value) for name, value in constants.items()})
    )


@pytest.mark.parametrize("join", SKEWED_JOINS.values(), ids=SKEWED_JOINS)
def test_skewed_join_key_is_split_across_tasks(spark, awkward_fleet, hot_rows, join):
    with configured(spark, LARGE_DATA_CONF):
        partition_ids = (
            join(hot_rows, awkward_fleet)
            .withColumn("task", F.spark_partition_id())
            .toPandas()["task"]
        )
    assert (
        len(partition_ids) == 20_000
        and partition_ids.value_counts().max() <= 20_000 / 4
    )


def test_skewed_vessel_visits_are_shuffled_once_and_paired_across_tasks(
    hot_rows, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        ordered, "materialise_columnar", lambda df: captured_dfs.append(df) or df
    )
    derive_voyages(
        hot_rows.withColumns(
            {
                "event_type": F.lit("port_visit"),
                "end_time": F.lit(None).cast("timestamp"),
            }
        )
    )
    (pairs_df,) = captured_dfs
    plan = get_physical_plan(pairs_df)
    assert plan.count("Exchange") == 1 and "from_json" not in plan
    partition_ids = pairs_df.select(F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    assert (
        len(partition_ids) == 20_000
        and partition_ids.value_counts().max() <= 20_000 / 4
    )


def test_skewed_vessel_pair_changes_are_computed_across_tasks(hot_rows):
    changes_df = ordered.compute_pair_changes(
        hot_rows.withColumn("epoch", F.col("id") % 7), ["vessel_id"], ["id"], ["id"], 6
    )
    partition_ids = changes_df.select(F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    assert partition_ids.value_counts().max() <= len(partition_ids) / 4
