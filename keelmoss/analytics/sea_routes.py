"""Estimate each voyage's port-to-port route, using its at-sea events as waypoints and avoiding land."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelmoss.analytics.audits import MAX_SPEED_KMH
from keelmoss.functions import passages, sea_paths
from keelmoss.functions.exposure import kelvin_to_celsius
from keelmoss.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    is_valid_position,
    wrap_longitude,
)
from keelmoss.functions.times import DAY_MICROS, HOUR_MICROS, elapsed_hours, utc_date
from keelmoss.operators.events import filter_events_by_type
from keelmoss.operators.intervals import range_join_points
from keelmoss.operators.joins import GROUP, by_split_group
from keelmoss.operators.sampling import voyage_bucket
from keelmoss.operators.voyages import has_both_times, has_valid_endpoints
from keelmoss.schemas import DOUBLE, ENCOUNTER, GAP, INT, LOITERING, TIME, struct_of
from keelmoss.session import partitions_for
from keelmoss.sources.scratch import materialise, materialise_columnar

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sea_paths)
cloudpickle.register_pickle_by_value(passages)

_CROSSING_KEY = ("from_row", "from_column", "to_row", "to_column")
_DEPARTURE_COLUMNS = ("port_departure_time", "from_lat", "from_lon")
_ARRIVAL_COLUMNS = ("port_arrival_time", "to_lat", "to_lon")

# Path for a leg that starts and ends in the same cell. It has one move so that its end fix still produces a row.
_STATIONARY_MOVE = sea_paths.encode_moves([(0, 0), (0, 0)])

# Legs are cogrouped with temperatures in periods of this many days, which caps a group's readings per grid cell.
_PERIOD_DAYS = 8

_TRAVERSED_CELL_SCHEMA = struct_of(
    place=INT,
    lat_cell=INT,
    lon_cell=INT,
    km=DOUBLE,
    step_km=DOUBLE,
    path_km=DOUBLE,
    passed_at=TIME,
    sst_celsius=DOUBLE,
)

# Routing status of a voyage: routed, or the reason it could not be.
ROUTED = "routed"
NO_FIX = "no_fix"
IMPOSSIBLE = "impossible"

ROUTE_COLUMNS = (
    "voyage_id",
    "vessel_id",
    "status",
    "step",
    "lat_cell",
    "lon_cell",
    "is_land",
    "distance_km",
    "passed_at",
    "sst_celsius",
)


def _to_grid_cell(lat_col: str, lon_col: str) -> tuple[Column, Column]:
    return F.least(F.floor(lat_col), F.lit(89)).cast("int"), F.floor(
        wrap_longitude(F.col(lon_col))
    ).cast("int")


def _is_valid_cell() -> Column:
    return F.col("lat_cell").between(-90, 89) & F.col("lon_cell").between(-180, 179)


def _is_reachable(start_cols: Sequence[str], end_cols: Sequence[str]) -> Column:
    """Check that the implied speed between two fixes is feasible. Each is given as (time, lat, lon) column names."""
    (start_time, *origin), (end_time, *destination) = map(F.col, start_cols), map(
        F.col, end_cols
    )
    return (
        F.try_divide(
            great_circle_km(*origin, *destination), elapsed_hours(start_time, end_time)
        )
        <= MAX_SPEED_KMH
    )


def build_land_mask(sst_cells: DataFrame) -> DataFrame:
    """Build a one-degree land mask over the SST grid's extent, treating cells with only null readings as land."""
    grouped = sst_cells.groupBy(*_to_grid_cell("latitude", "longitude"))
    return grouped.agg(F.count("cell_value") == 0).toDF(
        "lat_cell", "lon_cell", "is_land"
    )


def _routing_status() -> Column:
    has_port_fixes = F.coalesce(has_both_times() & has_valid_endpoints(), F.lit(False))
    return (
        F.when(~has_port_fixes, NO_FIX)
        .when(_is_reachable(_DEPARTURE_COLUMNS, _ARRIVAL_COLUMNS), ROUTED)
        .otherwise(IMPOSSIBLE)
    )


def _partition_by_voyage(df: DataFrame) -> DataFrame:
    """Repartition by voyage bucket (``run``), which co-locates a vessel's rows and improves compression."""
    return df.withColumn("run", voyage_bucket()).repartition("run")


def _build_legs(voyages: DataFrame, events: DataFrame) -> DataFrame:
    """Build one numbered leg ending at each position fix of a voyage: both ports and the events that start en route.

    The leg ending at the departure has zero length. An event is dropped as a position outlier if the vessel could not
    reach it from the departure port, or reach the arrival port from it, in the time available.
    """
    fix_cols = ("at", "lat", "lon")

    def prefilter_reachable(pairs: pa.Table) -> np.ndarray:
        """Return a permissive reachability mask, as long voyages under a shared id span many vessels' events."""
        is_candidate = np.ones(pairs.num_rows, bool)
        for (start_time_col, *origin_cols), (end_time_col, *destination_cols) in (
            (_DEPARTURE_COLUMNS, fix_cols),
            (fix_cols, _ARRIVAL_COLUMNS),
        ):
            start_micros, end_micros = (
                pairs[name].cast(pa.int64()).to_numpy()
                for name in (start_time_col, end_time_col)
            )
            km = (
                passages.chord_distances(
                    *(
                        pairs[name].to_numpy()
                        for name in (*origin_cols, *destination_cols)
                    )
                )
                * EARTH_RADIUS_KM
            )
            is_candidate &= (
                km <= MAX_SPEED_KMH * ((end_micros - start_micros) / HOUR_MICROS) + 1
            )
        return is_candidate

    voyages = voyages.select(
        "voyage_id", "vessel_id", *_DEPARTURE_COLUMNS, *_ARRIVAL_COLUMNS
    )
    port_fixes = voyages.select(
        "voyage_id",
        "vessel_id",
        F.stack(F.lit(2), *_DEPARTURE_COLUMNS, *_ARRIVAL_COLUMNS).alias(*fix_cols),
    )
    at_sea_events = filter_events_by_type(events, LOITERING, ENCOUNTER, GAP).filter(
        is_valid_position(F.col("lat"), F.col("lon"))
    )
    event_fixes = at_sea_events.select(
        "vessel_id", F.col("start_time").alias("at"), "lat", "lon"
    )
    waypoints = (
        range_join_points(
            voyages,
            "port_departure_time",
            "port_arrival_time",
            event_fixes,
            "at",
            prefilter_reachable,
        )
        .filter(
            _is_reachable(_DEPARTURE_COLUMNS, fix_cols)
            & _is_reachable(fix_cols, _ARRIVAL_COLUMNS)
        )
        .select(*port_fixes.columns)
    )
    voyage_window = Window.partitionBy("run", "voyage_id").orderBy(*fix_cols)
    previous_position = {
        f"from_{name}": F.coalesce(F.lag(name).over(voyage_window), name)
        for name in ("lat", "lon")
    }
    endpoint_cells = dict(
        zip(
            _CROSSING_KEY,
            (*_to_grid_cell("from_lat", "from_lon"), *_to_grid_cell("lat", "lon")),
        )
    )
    return materialise_columnar(
        _partition_by_voyage(port_fixes.union(waypoints))
        .distinct()
        .withColumns({"leg": F.row_number().over(voyage_window), **previous_position})
        .withColumns(
            {
                "direct_km": great_circle_km(
                    *map(F.col, (*previous_position, "lat", "lon"))
                ),
                **endpoint_cells,
            }
        )
        .select(
            "voyage_id",
            "vessel_id",
            "leg",
            F.col("at").alias("next_at"),
            "direct_km",
            *_CROSSING_KEY,
        )
    )


def _with_paths(crossings: DataFrame, grid: sea_paths.NavigationGrid) -> DataFrame:
    """Find a path for each distinct pair of cells, adding its encoded ``moves`` and its length as ``path_km``."""

    def find_path(
        start: sea_paths.GridCell, goal: sea_paths.GridCell
    ) -> tuple[bytes, float]:
        path = grid.path(start, goal)
        *_, angle = accumulate(map(sea_paths.arc, path, path[1:]), initial=0.0)
        return sea_paths.encode_moves(path), angle * EARTH_RADIUS_KM

    def append_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            moves, km = zip(
                *(
                    find_path(endpoints[:2], endpoints[2:])
                    for endpoints in zip(*batch.to_pydict().values())
                )
            )
            yield batch.append_column("moves", pa.array(moves)).append_column(
                "path_km", pa.array(km)
            )

    # Rows are few but expensive to process, so set the partition count to stop AQE from coalescing by size.
    repartitioned = crossings.distinct().repartition(partitions_for(crossings))
    return repartitioned.mapInArrow(
        append_paths, f"{crossings.schema.toDDL()}, moves BINARY, path_km DOUBLE"
    )


def _chain_legs(legs: DataFrame, grid: sea_paths.NavigationGrid) -> DataFrame:
    """Add each leg's path, its start time (``at``), and the voyage's step index and cumulative distance at its end."""
    moving_legs = legs.filter("from_row != to_row OR from_column != to_column")
    paths = materialise_columnar(_with_paths(moving_legs.select(*_CROSSING_KEY), grid))
    # Force a sort-merge join: paths compress so well that their stored size understates the cost of a broadcast.
    leg_paths = moving_legs.join(paths.hint("merge"), list(_CROSSING_KEY)).select(
        "voyage_id", "leg", "moves", "path_km"
    )
    # A path row has a null next_at, so it sorts immediately before its leg row.
    voyage_window = Window.partitionBy("run", "voyage_id").orderBy("leg", "next_at")
    cumulative_window = voyage_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stationary_defaults = {"moves": _STATIONARY_MOVE, "path_km": 0.0}
    path_cols = {
        name: F.coalesce(F.lag(name).over(voyage_window), F.lit(value))
        for name, value in stationary_defaults.items()
    }
    progress_cols = {
        "at": F.coalesce(F.lag("next_at").over(voyage_window), "next_at"),
        "last_step": F.sum(F.length("moves")).over(cumulative_window) - 1,
        "last_km": F.sum("path_km").over(cumulative_window),
    }
    legs_and_paths = _partition_by_voyage(
        legs.unionByName(leg_paths, allowMissingColumns=True)
    )
    return (
        legs_and_paths.withColumns(path_cols)
        .filter(F.isnotnull("next_at"))
        .withColumns(progress_cols)
    )


def _explode_leg_cells(legs: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Explode legs into one row per move, adding ``_TRAVERSED_CELL_SCHEMA``. ``km`` is measured from the leg's start.

    Legs are cogrouped with the temperatures of each period they span and then exploded, so the far more numerous cell
    rows are never shuffled. Times outside the temperature data are clamped to its first or last period.
    """
    daily_sst = temperatures.filter(_is_valid_cell() & F.isnotnull("day")).withColumn(
        "day", F.unix_date("day")
    )
    list_aggregates = (
        F.collect_list(name).alias(name) for name in ("lon_cell", "celsius")
    )
    sst_by_latitude = daily_sst.groupBy("day", "lat_cell").agg(*list_aggregates)
    sst_by_latitude = materialise_columnar(
        sst_by_latitude.withColumn(GROUP, F.floor(F.col("day") / _PERIOD_DAYS))
    )
    min_period, max_period = (
        period or 0
        for period in sst_by_latitude.agg(F.min(GROUP), F.max(GROUP)).first()
    )

    def to_clamped_period(time: Column) -> Column:
        return F.greatest(
            F.lit(min_period),
            F.least(
                F.lit(max_period), F.floor(F.unix_date(utc_date(time)) / _PERIOD_DAYS)
            ),
        )

    def lookup_temperatures(sst_table: pa.Table, *key_parts: np.ndarray) -> pa.Array:
        def encode_key(
            day: np.ndarray, row: np.ndarray, column: np.ndarray
        ) -> pa.Array:
            return pa.array((day.astype(np.int64) * 180 + row) * 360 + column)

        lon_cells, celsius = (
            sst_table[name].combine_chunks() for name in ("lon_cell", "celsius")
        )
        parent_keys = (
            sst_table[name].take(lon_cells.value_parent_indices()).to_numpy()
            for name in ("day", "lat_cell")
        )
        sst_keys = encode_key(*parent_keys, lon_cells.flatten().to_numpy())
        return celsius.flatten().take(pc.index_in(encode_key(*key_parts), sst_keys))

    def explode_group(leg_table: pa.Table, sst_table: pa.Table) -> pa.Table:
        origins = (leg_table[name].to_numpy() for name in ("from_row", "from_column"))
        leg_index, move_index, row, column, angle, total_angle = passages.trace_paths(
            *origins, leg_table["moves"].to_pylist()
        )
        start_micros, end_micros = (
            leg_table[name].cast(pa.int64()).to_numpy()[leg_index]
            for name in ("at", "next_at")
        )
        km = angle * EARTH_RADIUS_KM
        path_km = total_angle * EARTH_RADIUS_KM
        progress = np.divide(km, path_km, out=np.ones_like(km), where=path_km > 0)
        passed_at = start_micros + np.floor(
            progress * (end_micros - start_micros) + 0.5
        ).astype(np.int64)
        day = passed_at // DAY_MICROS
        in_period = (
            np.clip(day // _PERIOD_DAYS, min_period, max_period)
            == leg_table[GROUP][0].as_py()
        )
        cell_cols = {
            "place": move_index,
            "lat_cell": row,
            "lon_cell": column,
            "passed_at": passed_at,
        }
        cell_cols |= {
            "km": km,
            "step_km": km - np.where(move_index > 0, np.roll(km, 1), 0.0),
            "path_km": path_km,
        }
        cells = leg_table.drop_columns("moves").take(leg_index[in_period])
        for name, values in cell_cols.items():
            cells = cells.append_column(name, [values[in_period]])
        return cells.append_column(
            "sst_celsius",
            lookup_temperatures(
                sst_table, day[in_period], row[in_period], column[in_period]
            ),
        )

    # A single-move leg produces only one row, at the leg's end time.
    first_move_time = F.when(F.length("moves") > 1, F.col("at")).otherwise(
        F.col("next_at")
    )
    legs_by_period = legs.withColumn(
        GROUP,
        F.explode(
            F.sequence(
                to_clamped_period(first_move_time), to_clamped_period(F.col("next_at"))
            )
        ),
    )
    schema = struct_of(
        legs.drop("from_row", "from_column", "moves").schema, _TRAVERSED_CELL_SCHEMA
    )
    return by_split_group(
        legs_by_period.withColumn("_lot", voyage_bucket()),
        sst_by_latitude,
        explode_group,
        schema,
        (F.length("moves") + 2) / 8,
    )


def _build_voyage_steps(
    legs: DataFrame, grid: sea_paths.NavigationGrid, temperatures: DataFrame
) -> DataFrame:
    """Build one step for each position fix of a voyage and each grid cell traversed between fixes."""
    path_km = F.col("path_km")
    hours = elapsed_hours(F.col("at"), F.col("next_at"))
    detour_km = F.greatest(
        path_km - great_circle_km(*(F.col(name) + 0.5 for name in _CROSSING_KEY)),
        F.lit(0.0),
    )
    flagged_legs = _chain_legs(legs, grid).select(
        *(
            "voyage_id",
            "vessel_id",
            "at",
            "next_at",
            "from_row",
            "from_column",
            "moves",
            "last_km",
        ),
        (F.col("last_step") - F.length("moves") + 1).alias("first_step"),
        detour_km.alias("detour_km"),
        (F.col("direct_km") + detour_km > MAX_SPEED_KMH * hours).alias("too_fast"),
    )
    step_share = F.coalesce(F.try_divide("step_km", path_km), F.lit(1.0))
    return _explode_leg_cells(flagged_legs, temperatures).select(
        *(
            "voyage_id",
            "vessel_id",
            "lat_cell",
            "lon_cell",
            "passed_at",
            "sst_celsius",
            "too_fast",
        ),
        F.lit(ROUTED).alias("status"),
        (F.col("first_step") + F.col("place")).cast("int").alias("step"),
        (F.col("last_km") - (path_km - F.col("km"))).alias("distance_km"),
        F.col("step_km").alias("km"),
        (step_share * hours).alias("hrs"),
        (step_share * F.col("detour_km")).alias("detour_km"),
    )


def _aggregate_daily_temperatures(sst_cells: DataFrame) -> DataFrame:
    readings = sst_cells.filter(F.isnotnull("cell_value"))
    grouped = readings.groupBy(
        *_to_grid_cell("latitude", "longitude"), utc_date(F.col("obs_time"))
    )
    return grouped.agg(kelvin_to_celsius(F.avg("cell_value"))).toDF(
        "lat_cell", "lon_cell", "day", "celsius"
    )


def build_route_steps(
    voyages: DataFrame, events: DataFrame, land_mask: DataFrame, sst_cells: DataFrame
) -> DataFrame:
    """Return one row per position fix of a voyage and per one-degree cell between fixes, with that day's SST.

    ``step`` is zero-based, and ``distance_km`` is measured between cell centres. ``passed_at`` is the recorded time at
    a fix and is interpolated at constant speed between fixes. Cells missing from the mask are treated as sea, with
    ``is_charted`` false. ``km``, ``hrs`` and ``detour_km`` are increments since the previous step, and ``too_fast``
    flags the steps of a leg whose implied speed exceeds ``MAX_SPEED_KMH``.

    A voyage that lacks a time or valid position at either end, or implies an impossible speed, gets only a step 0 with
    its ``status``. Pathfinding runs once per distinct pair of cells, regardless of how many voyages share it.
    """
    cell_key = ["lat_cell", "lon_cell"]
    valid_cells = land_mask.filter(_is_valid_cell())
    # Small enough to collect and broadcast: a global one-degree grid has 64,800 cells.
    mask = materialise(
        valid_cells.groupBy(*cell_key).agg(F.bool_or("is_land").alias("is_land"))
    )
    grid = sea_paths.NavigationGrid(
        frozenset(map(tuple, mask.filter("is_land").select(*cell_key).collect()))
    )

    voyages_with_status = voyages.withColumn("status", _routing_status())
    is_routed = F.col("status") == ROUTED
    unrouted = voyages_with_status.filter(~is_routed).select(
        "voyage_id", "vessel_id", "status", F.lit(0).alias("step")
    )
    return (
        _build_voyage_steps(
            _build_legs(voyages_with_status.filter(is_routed), events),
            grid,
            _aggregate_daily_temperatures(sst_cells),
        )
        .join(F.broadcast(mask), cell_key, "left")
        .withColumns(
            {
                "is_land": F.coalesce("is_land", F.lit(False)),
                "is_charted": F.isnotnull("is_land"),
            }
        )
        .unionByName(unrouted, allowMissingColumns=True)
        .select(*ROUTE_COLUMNS, "is_charted", "km", "hrs", "detour_km", "too_fast")
    )


def summarise_routes(steps: DataFrame) -> DataFrame:
    """Return each voyage's route length, share of distance under each quality flag, and time-weighted mean SST."""

    def sum_if(condition: Column, measure_col: str) -> Column:
        return F.sum(F.col(measure_col) * condition.cast("int"))

    quality_flags = {
        "land": F.col("is_land"),
        "unknown": ~F.col("is_charted"),
        "too_fast": F.col("too_fast"),
    }
    sampled_hrs = sum_if(F.isnotnull("sst_celsius"), "hrs")
    return steps.groupBy(
        "voyage_id", "vessel_id", F.col("status").alias("route_status")
    ).agg(
        F.count_if((F.col("km") > 0) | (F.col("step") == 0) & F.isnotnull("km")).alias(
            "n_squares"
        ),
        F.sum("km").alias("route_km"),
        F.sum("detour_km").alias("detour_km"),
        *(
            F.try_divide(sum_if(flag, "km"), F.sum("km")).alias(f"{name}_share")
            for name, flag in quality_flags.items()
        ),
        F.sum("hrs").alias("voyage_hrs"),
        sampled_hrs.alias("sampled_hrs"),
        F.try_divide(F.sum(F.col("sst_celsius") * F.col("hrs")), sampled_hrs).alias(
            "sst_celsius"
        ),
    )
