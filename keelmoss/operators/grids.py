"""Transform the two ocean grids into one long-format table of cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.functions.numeric import nan_to_null
from keelmoss.functions.times import in_date_range, utc_month
from keelmoss.operators.ordered import running_sum, with_running_aggregates
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.scratch import materialise_lasting

# The value column in each variable's source grid.
_VALUE_COLUMNS = {schemas.SST: "analysed_sst", schemas.CHL: "chl"}

# Maps each coordinate column to its axis index column.
AXES = {"latitude": "lat_idx", "longitude": "lon_idx"}


def recover_axes(grid: DataFrame) -> DataFrame:
    """Return the distinct ``degrees`` on each grid ``axis``, with their zero-based ``position`` in ascending order.

    All rows are used, including masked ones. Spacing is ignored, so the axes may be irregular.
    """
    stacked = F.stack(
        F.lit(len(AXES)),
        *(expr for name in AXES for expr in (F.lit(name), F.col(name))),
    )
    coordinates = materialise_lasting(
        grid.select(stacked.alias("axis", "degrees")).dropna().distinct()
    )
    ranked = with_running_aggregates(
        coordinates, "axis", ["degrees"], {"count": running_sum(F.lit(1))}
    )
    return ranked.select(
        "axis", "degrees", (F.col("count") - 1).cast("int").alias("position")
    )


def with_axis_positions(grid: DataFrame) -> DataFrame:
    """Add ``lat_idx`` and ``lon_idx`` to a grid that has only coordinates. Rows with a null coordinate are dropped.

    The axes are materialised so Spark knows their size and can broadcast typical ones without shuffling the cells.
    """
    axes = materialise_lasting(recover_axes(grid))
    for axis, index_col in AXES.items():
        grid = grid.join(
            axes.filter(F.col("axis") == axis)
            .select("degrees", "position")
            .toDF(axis, index_col),
            axis,
        )
    return grid


def to_long_format(grid: DataFrame, variable: str) -> DataFrame:
    """Convert a source grid to long format. Masked cells keep their row, with a null value.

    If the grid has no index columns, they are derived from its own axes.
    """
    if not set(AXES.values()) <= set(grid.columns):
        grid = with_axis_positions(grid.drop(*AXES.values()))
    return grid.select(
        F.lit(variable).alias("variable_name"),
        utc_month(F.col("obs_time")).alias("obs_month"),
        *schemas.GRID_POINT_SCHEMA.names,
        nan_to_null(F.col(_VALUE_COLUMNS[variable])).alias("cell_value"),
    )


def filter_sampled_months(
    cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cells in calendar months that overlap the analysis window."""
    return cells.filter(
        in_date_range(F.col("obs_time"), settings.first_month, settings.month_after)
    )


def is_on_stride(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """True for cells whose zero-based indices on both axes are multiples of their variable's stride.

    A null index raises an error. Filtering such cells out would silently empty a grid that came without indices.
    """
    stride = F.when(
        F.col("variable_name") == schemas.SST, settings.sst_stride
    ).otherwise(settings.chl_stride)
    index_error = F.raise_error(
        "a grid cell has no index; read grids that have only coordinates as raw grids"
    )
    lat_on_stride, lon_on_stride = (
        F.coalesce(index_col, index_error) % stride == 0 for index_col in AXES.values()
    )
    return lat_on_stride & lon_on_stride


def downsample_cells(
    cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter cells to the sampled months and downsample them by the configured stride."""
    return filter_sampled_months(cells, settings).filter(is_on_stride(settings))


def pad_across_date_line(cells: DataFrame, padding_degrees: float) -> DataFrame:
    """Duplicate cells near the date line with wrapped longitudes, so bounding boxes that cross it match them."""
    longitude = F.col("longitude")
    original_and_wrapped = F.array(longitude, longitude - 360 * F.signum(longitude))
    longitudes = F.when(
        F.abs(longitude) >= 180 - padding_degrees, original_and_wrapped
    ).otherwise(F.array(longitude))
    return cells.withColumn("longitude", F.explode(longitudes))
