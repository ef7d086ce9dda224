"""Warehouse storage for ocean grids, downsampled and packed once so later jobs read only the partitions they need."""

from pyspark.sql import DataFrame

from keelmoss import schemas
from keelmoss.operators import grids
from keelmoss.operators.ocean import (
    PARTITIONED_SERIES_SCHEMA,
    StoredOcean,
    build_partitioned_series,
)
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.tables import TableSpec
from keelmoss.sources.warehouse import Warehouse

OCEAN_CELLS = TableSpec(
    "ocean_cells", schemas.OCEAN_CELLS_SCHEMA, ("variable_name", "obs_month")
)
OCEAN_SERIES = TableSpec(
    "ocean_series", PARTITIONED_SERIES_SCHEMA, ("variable_name", "obs_month", "region")
)

_STRIDES, _PACKED_FROM = "strides", "packed_from"


def _strides(settings: Settings) -> list[int]:
    return [settings.sst_stride, settings.chl_stride]


def _require_strides(warehouse: Warehouse, settings: Settings) -> None:
    stored_strides = (
        warehouse.open(OCEAN_CELLS).tags().get(_STRIDES, _strides(settings))
    )
    if stored_strides != _strides(settings):
        raise ValueError(
            f"the stored grids were thinned with the strides {stored_strides}, not {_strides(settings)}"
        )


def load_ocean_cells(
    warehouse: Warehouse, cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Downsample and store the input grids, so that later runs read only one cell in several hundred.

    Only the variable and month partitions present in ``cells`` are overwritten.
    """
    _require_strides(warehouse, settings)
    warehouse.open(OCEAN_CELLS).replace_partitions(
        grids.downsample_cells(cells, settings), {_STRIDES: _strides(settings)}
    )


def pack_ocean_cells(warehouse: Warehouse) -> None:
    """Pack the variable and month partitions loaded since the last run into series partitioned by region."""
    cells_table = warehouse.open(OCEAN_CELLS)
    series_table = warehouse.open(OCEAN_SERIES)
    paths = cells_table.paths()
    if new_paths := sorted(set(paths) - set(series_table.tags().get(_PACKED_FROM, []))):
        stale_partitions = cells_table.partitions(new_paths)
        # Rebalance to avoid small files: every task would otherwise write a file for every month and region.
        packed = build_partitioned_series(cells_table.read_paths(new_paths)).hint(
            "rebalance", *series_table.partition_by
        )
        series_table.replace_partitions(
            packed,
            {_PACKED_FROM: paths},
            lambda variable, month, _: (variable, month) in stale_partitions,
        )


def read_stored_ocean(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> StoredOcean:
    """Read the stored grids for the months of the analysis window, packing any newly loaded cells first."""
    if not warehouse.open(OCEAN_CELLS).exists():
        raise FileNotFoundError(f"no grids are stored in {warehouse.root}")
    _require_strides(warehouse, settings)
    pack_ocean_cells(warehouse)
    first_month = settings.first_month
    last_month = settings.last_month
    series = warehouse.open(OCEAN_SERIES).read(
        only=lambda variable, month, region: f"{first_month}"
        <= month
        <= f"{last_month}"
    )
    return StoredOcean(series, settings.box_degrees, first_month, last_month)
