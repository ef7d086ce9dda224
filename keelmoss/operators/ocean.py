"""Sample ocean grids within spatiotemporal bounding boxes.

The grid is pivoted into *series*: one month of daily readings for one variable at one grid point. Each box is exploded
by the months and map tiles it overlaps, which turns the range join into an equi-join and matches each nearby series
once instead of once per day. Only days inside the box are summed, so values outside it cannot affect the result.

This works well for a small grid, which Spark broadcasts. With a larger grid, each box would be shuffled once per tile
and joined to a growing number of points. Large grids are therefore partitioned by month and *region* (a square of
tiles), with an overlap equal to the box radius. Each box is then shuffled once, to the region containing its centre,
and aggregated using prefix sums. Skewed regions are split across several tasks.

Series persisted for later jobs are partitioned by month and region, so Spark can prune partitions that no box
overlaps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions import box_sums
from keelmoss.functions.exposure import kelvin_to_celsius
from keelmoss.functions.numeric import is_finite
from keelmoss.functions.times import DAY_MICROS, midnight, month_index, utc_date
from keelmoss.operators.joins import GROUP, by_split_group
from keelmoss.schemas import BOOLEAN, CHL, DATE, DOUBLE, LONG, SST, TEXT, struct_of
from keelmoss.session import estimate_size_bytes
from keelmoss.sources.scratch import materialise_columnar, materialise_lasting

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(box_sums)

TILE_DEGREES = 4.0
REGION_TILES = 8

# Stored size thresholds. Up to the first, series are joined by tile. Above the second, a task handles 1/16 of a region.
SMALL_GRID_BYTES = 256 * 2**10
_FINE_GRID_BYTES = 256 * 2**20

# Added to the region overlap so that rounding errors do not drop points on a box boundary.
_TOLERANCE_DEGREES = 1e-6

# Box centre and start/end time in microseconds. Callers can list these in ``keep`` to avoid carrying duplicate columns.
BOX_COLUMNS = ("_box_lat", "_box_lon", "_since", "_until")

_DAYS = range(31)

_TOTALS_SCHEMA = struct_of(
    n_sst_values=LONG, sst_sum=DOUBLE, n_chl_values=LONG, chl_sum=DOUBLE
)

PARTITIONED_SERIES_SCHEMA = struct_of(
    struct_of(
        _bucket=LONG,
        _is_sst=BOOLEAN,
        _lat=DOUBLE,
        _lon=DOUBLE,
        _first_reading=LONG,
        _seen=LONG,
    ),
    struct_of(**{f"_day{day}": DOUBLE for day in _DAYS}),
    variable_name=TEXT,
    obs_month=DATE,
    region=TEXT,
)

# Encode month and tile as one join key, since Spark joins fastest on a single numeric key.
_BUCKET_SQL = "(_month * 1000L + _row) * 1000 + _column"

# Bitmask of the days in a series that fall within the box's time range, bounds included.
_DAYS_IN_BOX_SQL = f"""
    shiftleft(-1L, int(least(greatest(ceil((_since - _first_reading) / {DAY_MICROS}), 0), {len(_DAYS)})))
    & ~shiftleft(-1L, int(least(greatest(floor((_until - _first_reading) / {DAY_MICROS}) + 1, 0), {len(_DAYS)})))
"""


def _tile_index(coord_col: str) -> Column:
    return F.floor(F.col(coord_col) / TILE_DEGREES)


def _explode_range(low: Column, high: Column) -> Column:
    """Generate one row per integer from ``low`` to ``high`` inclusive, or one null row if the range is empty."""
    return F.explode_outer(F.when(low <= high, F.sequence(low, high)))


def _partition_columns() -> list[Column]:
    """Derive ``obs_month`` and ``region`` from the month and tile. Regions are named after their south-west corner."""
    month = F.expr("make_date(int((_month - 1) DIV 12), (_month - 1) % 12 + 1, 1)")
    corner = (
        F.floor(F.col(tile) / REGION_TILES) * int(REGION_TILES * TILE_DEGREES)
        for tile in ("_row", "_column")
    )
    return [
        month.alias("obs_month"),
        F.format_string("lat%dlon%d", *corner).alias("region"),
    ]


def _pack_series(cells: DataFrame, *also: Column) -> DataFrame:
    """Pivot grid cells into monthly series. ``_day<d>`` is valid only if bit ``d`` of ``_seen`` is set."""
    day = F.dayofmonth(utc_date(F.col("obs_time"))) - 1
    readings = cells.filter(
        "cell_value IS NOT NULL AND NOT isnan(cell_value)"
    ).withColumns(
        {
            "day": day,
            "_month": month_index(F.col("obs_time")),
            "_row": _tile_index("latitude"),
            "_column": _tile_index("longitude"),
        }
    )
    daily_sums_sql = ", ".join(
        f"sum(if(day = {i}, cell_value, 0D)) AS _day{i}" for i in _DAYS
    )
    packed = readings.groupBy(
        F.expr(f"{_BUCKET_SQL} AS _bucket"),
        (F.col("variable_name") == SST).alias("_is_sst"),
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
        F.expr(f"unix_micros(obs_time) - day * {DAY_MICROS} AS _first_reading"),
        *also,
    ).agg(
        F.expr(
            f"struct(bit_or(shiftleft(1L, day)) AS _seen, {daily_sums_sql}) AS month"
        )
    )
    return packed.select("*", "month.*").drop("month")


def build_partitioned_series(cells: DataFrame) -> DataFrame:
    """Pack grid cells into series with partition columns, matching ``PARTITIONED_SERIES_SCHEMA``."""
    return _pack_series(cells, *_partition_columns()).withColumn(
        "variable_name", F.when(F.col("_is_sst"), SST).otherwise(CHL)
    )


def _box_columns(
    lat: Column, lon: Column, start_time: Column, end_time: Column
) -> dict[str, Column]:
    return dict(
        zip(BOX_COLUMNS, (lat, lon, F.unix_micros(start_time), F.unix_micros(end_time)))
    )


class OceanSeries:
    """Base class for sampling packed ``series`` within ``box_degrees`` of a position."""

    series: DataFrame
    box_degrees: float

    def _series_for(self, probes: DataFrame) -> DataFrame:
        return self.series

    def totals(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        lat: Column,
        lon: Column,
        start_time: Column,
        end_time: Column,
    ) -> DataFrame:
        """Return each row's ``keep`` columns with the count and sum of each variable in its bounding box.

        The ``keep`` columns must uniquely identify a row. The box is centred on ``lat`` and ``lon`` and
        spans ``start_time`` to ``end_time``. Bounds are inclusive and do not wrap at the antimeridian.
        Null and NaN readings are ignored. Counts are 0 if the box has no readings or has a null bound.
        """
        boxes = rows.withColumns(_box_columns(lat, lon, start_time, end_time))
        boxes = boxes.withColumn(
            "_month", _explode_range(month_index(start_time), month_index(end_time))
        )
        if estimate_size_bytes(self.series) <= SMALL_GRID_BYTES:
            return self._by_tile(boxes, keep)
        monthly_totals = self._by_region(boxes, keep, F.xxhash64(*keep))
        return monthly_totals.groupBy(*keep).agg(
            *(F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names)
        )

    def month_totals(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        lat: Column,
        lon: Column,
        start_time: Column,
        end_time: Column,
        apart: Sequence[str] = (),
        together: Column | None = None,
    ) -> DataFrame:
        """Compute :meth:`totals` with each box truncated to its first month, which avoids a second shuffle.

        ``apart`` lists additional key columns that identify a row but are not returned. Rows with the same ``together``
        value stay colocated when a skewed region is split, so their shared values compress. Such groups must be small.
        """
        boxes = rows.withColumns(
            _box_columns(lat, lon, start_time, end_time)
            | {"_month": month_index(start_time)}
        )
        key_cols = list(dict.fromkeys([*keep, *apart]))
        if estimate_size_bytes(self.series) <= SMALL_GRID_BYTES:
            return self._by_tile(boxes, key_cols).select(*keep, *_TOTALS_SCHEMA.names)
        return self._by_region(
            boxes, keep, F.xxhash64(*key_cols) if together is None else together
        )

    def _probes(self, boxes: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Compute each box's bounds and explode it to one row per overlapping tile."""
        lat = F.col("_box_lat")
        lon = F.col("_box_lon")
        radius = self.box_degrees
        bounds = {
            "_west": lon - radius,
            "_east": lon + radius,
            "_south": lat - radius,
            "_north": lat + radius,
        }
        passthrough_cols = dict.fromkeys([*keep, "_since", "_until", "_month"])
        return (
            boxes.select(
                *passthrough_cols,
                *(bound.alias(name) for name, bound in bounds.items()),
            )
            .withColumn(
                "_row", _explode_range(_tile_index("_south"), _tile_index("_north"))
            )
            .withColumn(
                "_column", _explode_range(_tile_index("_west"), _tile_index("_east"))
            )
        )

    def _by_region(
        self, boxes: DataFrame, keep: Sequence[str], salt_key: Column
    ) -> DataFrame:
        """Compute each box's totals within its ``_month``. Invalid boxes share a sentinel group that has no series."""
        radius = self.box_degrees
        passthrough_cols = dict.fromkeys([*keep, *BOX_COLUMNS])
        region_degrees = (
            REGION_TILES
            * TILE_DEGREES
            / (4 if estimate_size_bytes(self.series) > _FINE_GRID_BYTES else 1)
        )
        lat, lon, start_micros, end_micros = map(F.col, BOX_COLUMNS)
        is_valid = is_finite(lat) & is_finite(lon) & (start_micros <= end_micros)
        keyed_boxes = boxes.withColumns(
            {
                "_row": F.floor(lat / region_degrees),
                "_column": F.floor(lon / region_degrees),
            }
        ).select(
            *passthrough_cols,
            F.coalesce(F.when(is_valid, F.expr(_BUCKET_SQL)), F.lit(-1)).alias(GROUP),
            salt_key.alias("_lot"),
        )
        series = self._series_for(self._probes(boxes, ())).filter(
            is_finite(F.col("_lat")) & is_finite(F.col("_lon"))
        )
        series = series.withColumn(
            "_month", month_index(F.timestamp_micros("_first_reading"))
        )
        for name, coord in (("_row", F.col("_lat")), ("_column", F.col("_lon"))):
            index_bounds = (
                F.floor((coord + sign * (radius + _TOLERANCE_DEGREES)) / region_degrees)
                for sign in (-1, 1)
            )
            series = series.withColumn(name, _explode_range(*index_bounds))
        series = series.withColumn(GROUP, F.expr(_BUCKET_SQL)).drop(
            "_bucket", "_month", "_row", "_column"
        )

        def add_totals(box_table: pa.Table, series_table: pa.Table) -> pa.Table:
            lats, lons, starts, ends = (
                box_table[name].fill_null(0).to_numpy() for name in BOX_COLUMNS
            )
            lats = lats.astype(float)
            lons = lons.astype(float)
            lower_bounds = (lats - radius, lons - radius, starts)
            upper_bounds = (lats + radius, lons + radius, ends)
            is_sst = series_table["_is_sst"].to_numpy()
            for variable, mask in (("sst", is_sst), ("chl", ~is_sst)):
                coords = [
                    series_table[name].to_numpy()[mask]
                    for name in ("_lat", "_lon", "_first_reading")
                ]
                has_reading = (
                    series_table["_seen"].to_numpy()[mask, None] >> np.array(_DAYS)
                ) % 2 == 1
                readings = np.column_stack(
                    [series_table[f"_day{day}"].to_numpy()[mask] for day in _DAYS]
                )
                counts, sums = box_sums.compute_box_sums(
                    coords, has_reading, readings, lower_bounds, upper_bounds
                )
                box_table = box_table.append_column(
                    f"n_{variable}_values", [counts]
                ).append_column(f"{variable}_sum", [sums])
            return box_table

        return by_split_group(
            keyed_boxes,
            series,
            add_totals,
            struct_of(boxes.select(*keep).schema, _TOTALS_SCHEMA),
        )

    def _by_tile(self, boxes: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Compute each box's totals across all its months by joining on month and tile."""
        probes = self._probes(boxes, keep)
        join_condition = f"{_BUCKET_SQL} = _bucket AND _lat BETWEEN _south AND _north AND _lon BETWEEN _west AND _east"
        # Parenthesise by week, since one long chain of additions would give the planner a deep expression tree.
        terms = [f"if(_days & {1 << day} != 0, _day{day}, 0D)" for day in _DAYS]
        total_sql = " + ".join(
            f"({' + '.join(terms[week : week + 7])})" for week in _DAYS[::7]
        )
        return (
            probes.join(self._series_for(probes), F.expr(join_condition), "left")
            .withColumn("_days", F.expr(f"coalesce(_seen & {_DAYS_IN_BOX_SQL}, 0L)"))
            .select(
                *keep,
                "_is_sst",
                F.expr("bit_count(_days) AS _count"),
                F.expr(f"{total_sql} AS _total"),
            )
            .groupBy(*keep)
            .agg(
                F.expr("sum(if(_is_sst, _count, 0)) AS n_sst_values"),
                F.expr("sum(if(_is_sst, _total, 0D)) AS sst_sum"),
                F.expr("sum(if(_is_sst, 0, _count)) AS n_chl_values"),
                F.expr("sum(if(_is_sst, 0D, _total)) AS chl_sum"),
            )
        )


@dataclass(frozen=True)
class OceanGrid(OceanSeries):
    """Grid cells, unique by variable, point and timestamp, that are lazily packed into series.

    The series persist for the lifetime of the application, or of the current scratch scope if ``passing`` is set.
    """

    cells: DataFrame
    box_degrees: float
    passing: bool = False

    @cached_property
    def series(self) -> DataFrame:
        """The packed grid, materialised on first access."""
        materialise = materialise_columnar if self.passing else materialise_lasting
        return materialise(_pack_series(self.cells).sortWithinPartitions("_bucket"))


@dataclass(frozen=True)
class StoredOcean(OceanSeries):
    """A partitioned table of :func:`build_partitioned_series` output, sampled from ``first_month`` to ``last_month``."""

    series: DataFrame
    box_degrees: float
    first_month: date
    last_month: date

    def _series_for(self, probes: DataFrame) -> DataFrame:
        """Filter the series to tiles that overlap a box. Spark reuses the tile list for dynamic partition pruning.

        The list size is bounded by the number of tiles on the globe and sampled months, regardless of the box count.
        """
        month_bounds = (
            month_index(midnight(day)) for day in (self.first_month, self.last_month)
        )
        is_valid_tile = (F.abs("_row") <= 90 / TILE_DEGREES + 1) & (
            F.abs("_column") <= 360 / TILE_DEGREES
        )
        probed_tiles = probes.filter(
            F.col("_month").between(*month_bounds) & is_valid_tile
        ).select("_month", "_row", "_column")
        tiles = probed_tiles.distinct().select(
            F.expr(f"{_BUCKET_SQL} AS _bucket"), *_partition_columns()
        )
        matched_series = self.series.join(
            F.broadcast(tiles), tiles.columns, "left_semi"
        )
        return matched_series.drop("variable_name", "obs_month", "region")


def mean_sst_celsius() -> Column:
    """Compute mean sea surface temperature in Celsius from a row of totals; null if there are no readings."""
    return kelvin_to_celsius(F.try_divide("sst_sum", "n_sst_values"))


def mean_chl() -> Column:
    """Compute mean chlorophyll from a row of totals; null if there are no readings."""
    return F.try_divide("chl_sum", "n_chl_values")
