"""Higher-resolution alternatives to sampling one bounding box at a voyage's midpoint on a downsampled grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.geo import longitude_delta, wrap_longitude
from keelmoss.functions.times import DAY_MICROS
from keelmoss.operators.grids import pad_across_date_line, filter_sampled_months
from keelmoss.operators.ocean import OceanGrid, mean_chl, mean_sst_celsius
from keelmoss.operators.sampling import is_sampled, voyage_bucket, compute_window_totals
from keelmoss.operators.voyages import has_valid_endpoints
from keelmoss.settings import DEFAULT_SETTINGS, Settings


def _interpolate_midnight_positions(
    voyages: DataFrame, settings: Settings
) -> DataFrame:
    """Interpolate voyage positions at each midnight until grid coverage ends. A voyage with none gets a null row."""
    departure = F.unix_micros("port_departure_time")
    arrival = F.unix_micros("port_arrival_time")
    first_day = F.ceil(departure / DAY_MICROS)
    last_day = F.floor(arrival / DAY_MICROS)
    last_covered_day = F.least(last_day, F.unix_date(F.lit(settings.month_after)) - 1)
    days = F.explode_outer(
        F.when(first_day <= last_covered_day, F.sequence(first_day, last_covered_day))
    )

    midnight_micros = F.col("day") * DAY_MICROS
    progress = (midnight_micros - departure) / (arrival - departure)
    lat_delta = F.col("to_lat") - F.col("from_lat")
    lon_delta = longitude_delta(F.col("from_lon"), F.col("to_lon"))
    return voyages.withColumn("day", days).select(
        "voyage_id",
        "vessel_id",
        (last_day - first_day + 1).alias("n_days"),
        F.timestamp_micros(midnight_micros).alias("at"),
        (F.col("from_lat") + lat_delta * progress).alias("lat"),
        wrap_longitude(F.col("from_lon") + lon_delta * progress).alias("lon"),
    )


def sample_along_tracks(
    voyages: DataFrame, cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each voyage's mean SST and chlorophyll, sampled around its estimated position at every midnight.

    Positions are linearly interpolated between ports, crossing the date line where that is shorter. All days
    with a value are weighted equally, regardless of month.
    """
    positions = _interpolate_midnight_positions(
        voyages.filter(is_sampled(settings) & has_valid_endpoints()), settings
    )
    ocean = OceanGrid(
        pad_across_date_line(cells, settings.box_degrees), settings.box_degrees
    )
    group_cols = ["voyage_id", "vessel_id", "n_days"]
    sample_time = F.col("at")
    return (
        ocean.month_totals(
            positions,
            group_cols,
            F.col("lat"),
            F.col("lon"),
            sample_time,
            sample_time,
            apart=["at"],
            together=voyage_bucket(),
        )
        .groupBy(*group_cols)
        .agg(
            F.avg(mean_sst_celsius()).alias("sst_celsius"),
            F.avg(mean_chl()).alias("chl_mg_m3"),
        )
    )


def sample_at_full_resolution(
    windows: DataFrame, all_cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and unrounded mean of SST and chlorophyll per sampling window, using full-resolution grids."""
    ocean = OceanGrid(filter_sampled_months(all_cells, settings), settings.box_degrees)
    return compute_window_totals(windows, ocean).select(
        "voyage_id",
        "n_sst_values",
        "n_chl_values",
        mean_sst_celsius().alias("sst_celsius"),
        mean_chl().alias("chl_mg_m3"),
    )
