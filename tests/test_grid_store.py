"""Tests for loading grids without index columns and sampling from the packed grid store."""

import random
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keelmoss import cli, schemas
from keelmoss.operators import grids
from keelmoss.operators.sampling import sample_windows
from keelmoss.plans import grid_store, updates
from keelmoss.settings import Settings
from tests.builders import (
    NAN,
    collect_row_counts,
    configured,
    make_event,
    make_events_df,
    make_df,
    july_timestamp,
    get_physical_plan,
    values,
)
from tests.test_storage import JOB_FAILURE_ERRORS

SMALL_STRIDE_SETTINGS = Settings(sst_stride=3, chl_stride=2)


def sst_cells(spark, rows):
    return grids.to_long_format(
        make_df(spark, schemas.INPUT_SCHEMAS["sst_cells"], rows), schemas.SST
    )


@pytest.fixture(scope="module")
def full_grid(spark):
    """Return an unevenly spaced SST grid whose first latitude row is fully masked (NaN)."""
    lats = [-80.0, -0.5, 0.0, 0.01, 7.0, 7.5, 60.0]
    lons = [-180.0, -3.0, 2.0, 2.25, 179.0]
    points = product(
        enumerate(lats),
        enumerate(lons),
        (july_timestamp(0), july_timestamp(1), july_timestamp(40)),
    )
    rows = [
        (day, lat_idx, lon_idx, lat, lon, 280.0 + lon_idx if lat_idx else NAN)
        for (lat_idx, lat), (lon_idx, lon), day in points
    ]
    return make_df(
        spark,
        schemas.INPUT_SCHEMAS["sst_cells"],
        random.Random(1).sample(rows, len(rows)),
    )


def test_downsampling_raw_grid_matches_indexed_grid_without_shuffle(full_grid):
    indexed_df, raw_df = (
        grids.to_long_format(grid, schemas.SST)
        for grid in (full_grid, full_grid.drop("lat_idx", "lon_idx"))
    )
    downsampled_df = grids.downsample_cells(raw_df, SMALL_STRIDE_SETTINGS)
    assert (
        collect_row_counts(downsampled_df)
        == collect_row_counts(grids.downsample_cells(indexed_df, SMALL_STRIDE_SETTINGS))
        and downsampled_df.count() == 3 * 2 * 2
    )
    assert "hashpartitioning" not in get_physical_plan(downsampled_df)


def test_files_without_indices_require_raw_grids_flag(full_grid, warehouse, tmp_path):
    raw_df = full_grid.drop("lat_idx", "lon_idx")
    raw_df.write.parquet(f"{tmp_path}/sst_cells.parquet")
    raw_df.limit(0).withColumnRenamed("analysed_sst", "chl").write.parquet(
        f"{tmp_path}/chl_cells.parquet"
    )
    command = [
        "load-grids",
        "--inputs",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
        "--sst-stride",
        "3",
    ]
    with pytest.raises(JOB_FAILURE_ERRORS, match="has no index"):
        cli.main(command)
    for _ in range(2):
        cli.main([*command, "--raw-grids"])
    expected_df = grids.downsample_cells(
        grids.to_long_format(full_grid, schemas.SST), SMALL_STRIDE_SETTINGS
    )
    assert collect_row_counts(
        warehouse.open(grid_store.OCEAN_CELLS).read()
    ) == collect_row_counts(expected_df)
    with pytest.raises(ValueError, match="strides"):
        grid_store.read_stored_ocean(warehouse)


def test_stored_grids_use_dynamic_partition_pruning_and_return_same_samples(
    awkward_fleet, warehouse
):
    with pytest.raises(FileNotFoundError):
        grid_store.read_stored_ocean(warehouse)
    grid_store.load_ocean_cells(warehouse, awkward_fleet.all_cells)
    samples_df = sample_windows(
        awkward_fleet.windows, grid_store.read_stored_ocean(warehouse)
    )
    assert all(
        f"dynamicpruningexpression({column}" in get_physical_plan(samples_df)
        for column in ("obs_month", "region")
    )
    assert collect_row_counts(samples_df) == collect_row_counts(awkward_fleet.samples)


def test_rescoring_vessel_reads_only_matching_month_and_region_partition(
    spark, warehouse
):
    points = product(
        (july_timestamp(2), july_timestamp(33), july_timestamp(70)),
        (-50.0, 10.0, 50.0),
        (-100.0, 10.0),
    )
    grid_store.load_ocean_cells(
        warehouse,
        sst_cells(spark, [(day, 0, 0, *coords, 293.15) for day, *coords in points]),
    )
    ocean = grid_store.read_stored_ocean(warehouse)
    files = list(Path(warehouse.root, "ocean_series").rglob("*.parquet"))
    assert len(files) == 18
    for file in files:
        if "obs_month=2025-08-01/region=lat32lon0" not in str(file):
            # Corrupt the partitions that should be pruned so that reading any of them fails the job.
            file.write_bytes(b"not Parquet")

    visits = [
        make_event(
            "port_visit", july_timestamp(day), july_timestamp(day), lat=50.0, lon=10.0
        )
        for day in (32, 35)
    ]
    vessels_df = make_df(spark, "vessel_id string, usable boolean", [("V1", True)])
    updates.rescore_vessels(warehouse, vessels_df, make_events_df(spark, visits), ocean)
    assert values(warehouse.read("vessel_scores"), "avg_sst_celsius") == [(20.0,)]


def test_reloading_month_repacks_only_that_month_and_drops_stale_regions(
    spark, warehouse
):
    def load_series(*readings):
        cells_df = sst_cells(
            spark,
            [(july_timestamp(day), 0, 0, lat, 0.0, 280.0) for day, lat in readings],
        )
        grid_store.load_ocean_cells(warehouse, cells_df)
        return grid_store.read_stored_ocean(warehouse).series

    initial_df = load_series((2, 50.0), (33, 50.0), (33, -50.0))
    reloaded_df = load_series((33, 10.0))
    assert values(reloaded_df, "obs_month", "region") == [
        (date(2025, 7, 1), "lat32lon0"),
        (date(2025, 8, 1), "lat0lon0"),
    ]
    assert len(set(initial_df.inputFiles()) & set(reloaded_df.inputFiles())) == 1
    from_august_df = grid_store.read_stored_ocean(
        warehouse, Settings(date_from=date(2025, 8, 9))
    ).series
    assert from_august_df.filter(F.col("obs_month") < date(2025, 8, 1)).isEmpty()


def test_writes_one_file_per_region_regardless_of_task_count(spark, warehouse):
    cells_df = sst_cells(
        spark, [(july_timestamp(2), 0, 0, float(lat), 1.0, 280.0) for lat in range(30)]
    )
    grid_store.load_ocean_cells(warehouse, cells_df)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        series_df = grid_store.read_stored_ocean(warehouse).series
    assert (series_df.count(), len(series_df.inputFiles())) == (30, 1)
