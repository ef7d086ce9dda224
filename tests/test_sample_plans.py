"""Columns shuffled when voyage sampling windows are repartitioned by grid region."""

from datetime import date

from keelmoss.operators import ocean
from keelmoss.operators.sampling import sample_windows, build_sampling_windows
from tests.builders import july_timestamp, values
from tests.test_sampling import sst_cells, make_voyages_df


def test_sampling_window_shuffle_has_no_redundant_position_or_time_columns(
    spark, monkeypatch
):
    shuffled_dtypes = []
    original_by_split_group = ocean.by_split_group
    monkeypatch.setattr(ocean, "SMALL_GRID_BYTES", -1)
    monkeypatch.setattr(
        ocean,
        "by_split_group",
        lambda df, *args: shuffled_dtypes.extend(df.dtypes)
        or original_by_split_group(df, *args),
    )
    grid = ocean.OceanGrid(
        sst_cells(spark, [(july_timestamp(6), 30.0, -2.0, 293.15)]), 2
    )
    windows_df = build_sampling_windows(
        make_voyages_df(
            spark,
            [(july_timestamp(5, 23), july_timestamp(9, 23), (30.0, -3.0), (32.0, 1.0))],
        )
    )
    samples = values(
        sample_windows(windows_df, grid),
        "mid_lat",
        "mid_lon",
        "start_date",
        "end_date",
        "sst_celsius",
    )
    assert samples == [(31, -1, date(2025, 7, 5), date(2025, 7, 9), 20)]
    assert [
        dtype for _, dtype in shuffled_dtypes if dtype in ("double", "timestamp")
    ] == ["double", "double"]
