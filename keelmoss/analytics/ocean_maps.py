"""Datasets derived from the ocean grids: monthly maps and imputed values for missing cells."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelmoss.functions.exposure import chl_weight, kelvin_to_celsius, sst_weight
from keelmoss.functions.numeric import floor_to
from keelmoss.functions.times import utc_date
from keelmoss.functions.values import explode_constants
from keelmoss.schemas import CHL, SST
from keelmoss.sources.scratch import materialise

# Algal blooms last only weeks, so linear interpolation is unreliable over longer gaps.
MAX_GAP_DAYS = 7


def build_monthly_map(cells: DataFrame) -> DataFrame:
    """Average SST and chlorophyll by month on a common one-degree grid and add the resulting biofouling weight."""
    sst, chl = (
        F.when(F.col("variable_name") == variable, F.col("cell_value"))
        for variable in (SST, CHL)
    )
    return (
        cells.filter(F.isnotnull("cell_value"))
        .groupBy(
            "obs_month",
            floor_to(F.col("latitude"), 1).alias("lat_cell"),
            floor_to(F.col("longitude"), 1).alias("lon_cell"),
        )
        .agg(
            F.count(sst).alias("n_sst_values"),
            F.count(chl).alias("n_chl_values"),
            kelvin_to_celsius(F.avg(sst)).alias("sst_celsius"),
            F.avg(chl).alias("chl_mg_m3"),
        )
        .withColumn(
            "water_weight",
            sst_weight(F.col("sst_celsius")) * chl_weight(F.col("chl_mg_m3")),
        )
    )


def interpolate_gaps(cells: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Linearly interpolate one variable's ``filled`` values over short runs of masked or absent dates at each point.

    Each grid point has one row per day, so window partitions are bounded by the date range and cannot be skewed.
    """
    window = Window.partitionBy("lat_idx", "lon_idx").orderBy("obs_time")
    day = utc_date(F.col("obs_time"))
    value = F.col("cell_value")
    gaps = (
        cells.filter(value.isNotNull())
        .withColumns(
            {
                "gap_days": F.datediff(F.lead(day).over(window), day) - 1,
                "next_value": F.lead(value).over(window),
            }
        )
        .filter(F.col("gap_days").between(1, max_gap_days))
    )
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), "gap_days"))).select(
        "lat_idx",
        "lon_idx",
        F.date_add(day, "step").alias("obs_date"),
        (
            value
            + (F.col("next_value") - value) * F.col("step") / (F.col("gap_days") + 1)
        ).alias("filled"),
        "gap_days",
    )


def _fill_from_neighbours(state: DataFrame, stride: int) -> DataFrame:
    """Return the masked cells of ``state`` with ``filled`` set to the mean of their non-null neighbours, if any."""
    neighbour_offsets = [
        offset for offset in product((-stride, 0, stride), repeat=2) if any(offset)
    ]
    neighbour_values = (
        state.filter(F.isnotnull("filled"))
        .select("*", explode_constants(neighbour_offsets, "north", "east"))
        .selectExpr("obs_time", "lat_idx + north", "lon_idx + east", "filled")
    )
    return (
        state.filter(F.isnull("filled"))
        .union(neighbour_values)
        .groupBy("obs_time", "lat_idx", "lon_idx")
        .agg(
            F.avg("filled").alias("filled"),
            F.bool_or(F.isnull("filled")).alias("was_masked"),
        )
        .filter("was_masked")
        .drop("was_masked")
    )


def fill_masked_cells(cells: DataFrame, stride: int) -> DataFrame:
    """Iteratively impute a ``filled`` value for each masked cell of one downsampled variable from same-day neighbours.

    In each ``step``, masked cells take the mean of their non-null neighbours. Both columns are null for unreachable
    cells. Only newly filled cells can still have masked neighbours, so only their values are carried forward.
    """
    state = cells.select(
        "obs_time", "lat_idx", "lon_idx", F.col("cell_value").alias("filled")
    )
    step_results = []
    while True:
        state = materialise(_fill_from_neighbours(state, stride))
        newly_filled = state.filter(F.isnotnull("filled"))
        if newly_filled.isEmpty():
            return reduce(
                DataFrame.union,
                step_results,
                state.withColumn("step", F.lit(None).cast("int")),
            )
        step_results.append(
            newly_filled.withColumn("step", F.lit(len(step_results) + 1))
        )
