"""Incremental updates to voyage samples as daily ocean grids arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelmoss.operators import grids
from keelmoss.operators.ocean import OceanGrid
from keelmoss.operators.sampling import compute_window_totals
from keelmoss.schemas import CHL, DATE, DOUBLE, LONG, SST, TEXT, TIME, struct_of
from keelmoss.settings import Settings
from keelmoss.sources.scratch import materialise_columnar
from keelmoss.sources.tables import TableSpec
from keelmoss.sources.warehouse import Warehouse
from keelmoss.streaming.batches import Batch, start_job

_SAMPLE_KEY_SCHEMA = struct_of(departure_month=DATE, voyage_id=LONG, variable_name=TEXT)
_WINDOW_SCHEMA = struct_of(
    voyage_id=LONG, mid_lat=DOUBLE, mid_lon=DOUBLE, window_start=TIME, window_end=TIME
)

FIXED_WINDOWS = TableSpec(
    "fixed_windows",
    struct_of(_WINDOW_SCHEMA, departure_month=DATE),
    ("departure_month",),
)

# Store counts and sums because, unlike means, they are additive across batches.
SAMPLE_TOTALS = TableSpec(
    "sample_totals",
    struct_of(_SAMPLE_KEY_SCHEMA, n_values=LONG, value_sum=DOUBLE),
    ("departure_month",),
)


def _compute_sample_deltas(
    windows: DataFrame, cells: DataFrame, settings: Settings
) -> DataFrame:
    """Compute count and sum deltas per voyage and variable, only for windows overlapping the cells' time range."""
    min_obs_time, max_obs_time = (
        cells.agg(agg_func("obs_time")).scalar() for agg_func in (F.min, F.max)
    )
    overlapping_windows = windows.filter(
        (F.col("window_start") <= max_obs_time) & (F.col("window_end") >= min_obs_time)
    )
    voyage_keys = ["departure_month", "voyage_id"]
    totals = compute_window_totals(
        overlapping_windows,
        OceanGrid(cells, settings.box_degrees, passing=True),
        voyage_keys,
    )
    unpivot_expr = F.stack(
        F.lit(2),
        F.lit(SST),
        "n_sst_values",
        "sst_sum",
        F.lit(CHL),
        "n_chl_values",
        "chl_sum",
    )
    unpivoted_totals = totals.select(
        *voyage_keys, unpivot_expr.alias("variable_name", "n_values", "value_sum")
    )
    return unpivoted_totals.filter(F.col("n_values") > 0)


def maintain_samples(
    sst_grid: DataFrame,
    chl_grid: DataFrame,
    windows: DataFrame,
    warehouse: Warehouse,
    settings: Settings | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate both grid streams into running totals for fixed sampling windows. Days may arrive out of order.

    The windows are persisted on the first run, partitioned by departure month like the totals. A voyage is sampled
    only in that month, so each batch reads and overwrites only the partitions for the months it contains.
    """
    settings = warehouse.window.follow(settings)
    windows_table = warehouse.open(FIXED_WINDOWS)
    totals_table = warehouse.open(SAMPLE_TOTALS)
    if not totals_table.tags():
        windows_table.replace(windows.hint("rebalance", "departure_month"))

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(totals_table):
            cells = materialise_columnar(batch.rows)
            # Downsampled cells fall within the analysis window, which bounds the number of months collected.
            months = {
                month
                for (month,) in cells.select(F.col("obs_month").cast("string"))
                .distinct()
                .collect()
            }
            existing_totals, batch_windows = (
                table.read(only=lambda month: month in months)
                for table in (totals_table, windows_table)
            )
            combined_df = existing_totals.unionByName(
                _compute_sample_deltas(batch_windows, cells, settings)
            )
            updated_totals = combined_df.groupBy(*_SAMPLE_KEY_SCHEMA.names).agg(
                *(F.sum(name).alias(name) for name in ("n_values", "value_sum"))
            )
            totals_table.replace_partitions(updated_totals, batch.tags)

    cells = grids.to_long_format(sst_grid, SST).unionByName(
        grids.to_long_format(chl_grid, CHL)
    )
    return start_job(
        "maintain_samples",
        grids.downsample_cells(cells, settings),
        warehouse,
        process_batch,
        trigger_interval,
    )


def read_current_samples(warehouse: Warehouse) -> DataFrame:
    """Read the running count and mean for each voyage and variable, in the source grid's units."""
    mean = (F.col("value_sum") / F.col("n_values")).alias("mean_value")
    return (
        warehouse.open(SAMPLE_TOTALS)
        .read()
        .select("voyage_id", "variable_name", "n_values", mean)
    )
