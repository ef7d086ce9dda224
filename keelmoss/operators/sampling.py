"""Stage 4: sample ocean conditions around the midpoint of each voyage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelmoss.functions.numeric import clamp, round_exact
from keelmoss.functions.times import (
    DAY_MICROS,
    in_date_range,
    add_micros,
    utc_date,
    utc_month,
)
from keelmoss.operators.ocean import (
    BOX_COLUMNS,
    OceanSeries,
    mean_chl,
    mean_sst_celsius,
)
from keelmoss.operators.voyages import has_both_times
from keelmoss.settings import DEFAULT_SETTINGS, Settings

# Midpoints are clamped to this absolute latitude and longitude, in degrees.
MAX_MID_LAT, MAX_MID_LON = 89.0, 179.0

# Decimal places of the stored samples.
POSITION_DIGITS, SST_DIGITS, CHL_DIGITS = 4, 3, 4

# Samples are numbered within blocks of 2**15 consecutive voyage ids.
_BLOCK_BITS = 15

# Runs of 2**6 consecutive voyages, which usually belong to the same vessel, are colocated during sampling.
_RUN_BITS = 6


def is_sampled(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return true for voyages that have both timestamps and all four coordinates, and depart in a sampled month."""
    condition = has_both_times() & in_date_range(
        F.col("port_departure_time"), settings.first_month, settings.month_after
    )
    for name in ("from_lat", "from_lon", "to_lat", "to_lon"):
        condition &= F.isnotnull(name) & ~F.isnan(name)
    return condition


def _window_columns() -> dict[str, Column]:
    departure = F.col("port_departure_time")
    arrival = F.col("port_arrival_time")
    return {
        "mid_lat": clamp(
            (F.col("from_lat") + F.col("to_lat")) / 2, -MAX_MID_LAT, MAX_MID_LAT
        ),
        "mid_lon": clamp(
            (F.col("from_lon") + F.col("to_lon")) / 2, -MAX_MID_LON, MAX_MID_LON
        ),
        "departure_month": utc_month(departure),
        "window_start": departure,
        "window_end": F.when(arrival > departure, arrival).otherwise(
            add_micros(departure, DAY_MICROS)
        ),
    }


def build_sampling_windows(
    voyages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sampling position and time range for each eligible voyage.

    The midpoint is the arithmetic mean of the coordinates, so for a voyage crossing the antimeridian it lies on
    the opposite side of the globe. ``analytics.tracks`` follows the vessel's track instead.
    """
    columns = (column.alias(name) for name, column in _window_columns().items())
    return voyages.filter(is_sampled(settings)).select(
        "voyage_id", "vessel_id", *columns
    )


def voyage_bucket() -> Column:
    """Return a bucket id shared by a small run of consecutive voyages."""
    return F.shiftright("voyage_id", _RUN_BITS)


def compute_window_totals(
    windows: DataFrame,
    ocean: OceanSeries,
    keep_cols: Sequence[str] = ("voyage_id",),
    apart: Sequence[str] = (),
) -> DataFrame:
    """Compute the count and sum of each variable per window, using only cells from the departure month."""
    box_cols = map(F.col, ("mid_lat", "mid_lon", "window_start", "window_end"))
    return ocean.month_totals(
        windows,
        keep_cols,
        *box_cols,
        apart,
        voyage_bucket() if "voyage_id" in keep_cols else None,
    )


def _rounded_means() -> list[Column]:
    return [
        round_exact(mean_sst_celsius(), SST_DIGITS).alias("sst_celsius"),
        round_exact(mean_chl(), CHL_DIGITS).alias("chl_mg_m3"),
    ]


def sample_windows(windows: DataFrame, ocean: OceanSeries) -> DataFrame:
    """Return one rounded sample per window. Variables with no readings in the bounding box are null."""
    key_cols = [
        name for name in ("id", "voyage_id", "vessel_id") if name in windows.columns
    ]
    lat, lon, start_micros, end_micros = map(F.col, BOX_COLUMNS)
    return compute_window_totals(windows, ocean, [*key_cols, *BOX_COLUMNS]).select(
        *key_cols,
        round_exact(lat, POSITION_DIGITS).alias("mid_lat"),
        round_exact(lon, POSITION_DIGITS).alias("mid_lon"),
        utc_date(F.timestamp_micros(start_micros)).alias("start_date"),
        utc_date(F.timestamp_micros(end_micros)).alias("end_date"),
        *_rounded_means(),
    )


def _with_sample_ids(windows: DataFrame) -> DataFrame:
    """Number the windows by month and voyage. Unique voyage ids bound the block size, so no range sampling is needed."""
    block_cols = ["departure_month", "_block"]
    with_blocks = windows.filter(F.isnotnull("voyage_id")).withColumn(
        "_block", F.shiftright("voyage_id", _BLOCK_BITS)
    )
    n_preceding = F.sum("count").over(Window.orderBy(*block_cols)) - F.col("count")
    offsets = (
        with_blocks.groupBy(*block_cols)
        .count()
        .select(*block_cols, n_preceding.alias("id"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_cols).orderBy("voyage_id")
    )
    # Use an outer join so that Spark can eliminate it when ids are not needed, such as when counting rows to detect skew.
    return with_blocks.join(
        offsets.hint("shuffle_hash"), block_cols, "left"
    ).withColumn("id", F.col("id") + block_row_number)


def build_environmental_table(
    voyages: DataFrame, ocean: OceanSeries, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sample all eligible voyages and assign a 1-based ``id`` ordered by departure month and voyage."""
    return sample_windows(
        _with_sample_ids(build_sampling_windows(voyages, settings)), ocean
    )


def with_ocean_samples(
    voyages: DataFrame,
    ocean: OceanSeries,
    settings: Settings = DEFAULT_SETTINGS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return each voyage's id, vessel, duration and ``also`` columns, with its ocean sample if it has one.

    Equivalent to left joining voyages to their samples, but computed in one pass without that join. Voyages without
    ids must be distinct rows.
    """
    columns = _window_columns()
    columns["window_start"] = F.when(is_sampled(settings), columns["window_start"])
    id_cols = ["voyage_id"] if "voyage_id" in voyages.columns else []
    keep_cols = list(dict.fromkeys([*id_cols, "vessel_id", "days_at_sea", *also]))
    totals = compute_window_totals(
        voyages.withColumns(columns), ocean, keep_cols, apart=id_cols or voyages.columns
    )
    return totals.select(*keep_cols, *_rounded_means())
