"""Vessel activity metrics: time in port, under way, loitering and in AIS gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelmoss.functions.exposure import raw_exposure
from keelmoss.functions.geo import is_valid_position
from keelmoss.functions.times import (
    DAY_MICROS,
    DAY_SECONDS,
    HOUR_MICROS,
    HOUR_SECONDS,
    elapsed_hours,
    elapsed_seconds,
    midnight,
    month_index,
    add_micros,
    utc_date,
    utc_month,
)
from keelmoss.operators.events import filter_events_by_type
from keelmoss.operators.intervals import (
    compute_covered_micros,
    merge_intervals,
    asof_join_forward,
)
from keelmoss.operators.ocean import OceanGrid, mean_sst_celsius
from keelmoss.operators.voyages import has_both_times
from keelmoss.schemas import GAP, LOITERING, PORT_VISIT
from keelmoss.settings import DEFAULT_SETTINGS, Settings

# Biofouling on a stationary hull is fastest at or above this water temperature.
WARM_THRESHOLD_CELSIUS = 20.0

# Loitering events at most this far apart are merged into one idle spell.
MAX_SESSION_GAP_MICROS = 6 * HOUR_MICROS

# Loitering counts as a berth wait if a port visit starts within this time of its end.
MAX_BERTH_DELAY_MICROS = 24 * HOUR_MICROS

_VOYAGE_TYPE = "voyage"


def filter_positive_duration_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have a vessel id and a positive duration."""
    return filter_events_by_type(events, *event_types).filter(
        F.col("end_time") > F.col("start_time")
    )


def _to_voyage_intervals(voyages: DataFrame) -> DataFrame:
    column_mapping = {
        "port_departure_time": "start_time",
        "port_arrival_time": "end_time",
    }
    return voyages.filter(has_both_times()).withColumnsRenamed(column_mapping)


def _split_by_month(intervals: DataFrame, settings: Settings) -> DataFrame:
    """Split each interval into one row per sampled ``exposure_month`` it overlaps, with the overlap in ``seconds``."""
    start = F.col("start_time")
    end = F.col("end_time")
    month = F.col("exposure_month")
    clipped_bounds = {
        "start_time": F.greatest(start, midnight(settings.first_month)),
        "end_time": F.least(end, midnight(settings.month_after)),
    }
    max_month_offset = month_index(add_micros(end, -1)) - month_index(start)
    seconds = elapsed_seconds(
        F.greatest(start, midnight(month)),
        F.least(end, midnight(F.add_months(month, 1))),
    )
    return (
        intervals.withColumns(clipped_bounds)
        .filter(end > start)
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("exposure_month", F.add_months(utc_month(start), "months_later"))
        .withColumn("seconds", seconds)
    )


def compute_monthly_exposure(
    voyages: DataFrame, events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each vessel's monthly sea, loitering and AIS gap time, and its exposure before environmental weighting.

    Voyages and events are split at month boundaries. Overlapping intervals each count in full, as in the score.
    """
    columns = ["vessel_id", "event_type", "start_time", "end_time"]
    at_sea = (
        _to_voyage_intervals(voyages)
        .withColumn("event_type", F.lit(_VOYAGE_TYPE))
        .select(*columns)
    )
    segments = _split_by_month(
        at_sea.union(
            filter_positive_duration_events(events, LOITERING, GAP).select(*columns)
        ),
        settings,
    )

    def sum_seconds(event_type: str) -> Column:
        return F.sum(
            F.when(F.col("event_type") == event_type, F.col("seconds")).otherwise(0)
        )

    totals = segments.groupBy("vessel_id", "exposure_month").agg(
        (sum_seconds(_VOYAGE_TYPE) / DAY_SECONDS).alias("sea_days"),
        (sum_seconds(LOITERING) / HOUR_SECONDS).alias("loitering_hrs"),
        (sum_seconds(GAP) / HOUR_SECONDS).alias("gap_hrs"),
    )
    exposure = raw_exposure(
        F.col("sea_days"),
        F.col("loitering_hrs"),
        F.col("gap_hrs"),
        settings.loitering_weight,
        settings.gap_weight,
    )
    # Each vessel has only one row per month here, so the window cannot be skewed by a hot key.
    cumulative_exposure = F.sum(exposure).over(
        Window.partitionBy("vessel_id").orderBy("exposure_month")
    )
    return totals.withColumns(
        {"exposure_days": exposure, "cumulative_exposure_days": cumulative_exposure}
    )


def _to_periods(merged: DataFrame, prefix: str) -> DataFrame:
    start = F.col("start_time")
    end = F.col("end_time")
    hours = elapsed_hours(start, end).alias(f"{prefix}_hrs")
    return merged.select(
        "vessel_id",
        start.alias(f"{prefix}_start"),
        end.alias(f"{prefix}_end"),
        hours,
        "n_events",
    )


def build_port_stays(events: DataFrame) -> DataFrame:
    """Merge each vessel's nested, overlapping, adjacent and duplicate port visits into continuous stays."""
    visits = filter_events_by_type(events, PORT_VISIT).filter(
        F.col("end_time") >= F.col("start_time")
    )
    stays = merge_intervals(visits.withColumn("n_events", F.lit(1)))
    return _to_periods(stays, "stay").withColumnRenamed("n_events", "n_visits")


def idle_spells(
    events: DataFrame, existing_spells: DataFrame | None = None
) -> DataFrame:
    """Sessionise each vessel's loitering events into idle spells, merging in any existing spells."""
    intervals = filter_positive_duration_events(events, LOITERING).select(
        "vessel_id", "start_time", "end_time", F.lit(1).alias("n_events")
    )
    if existing_spells is not None:
        intervals = intervals.union(
            existing_spells.select("vessel_id", "spell_start", "spell_end", "n_events")
        )
    return _to_periods(merge_intervals(intervals, MAX_SESSION_GAP_MICROS), "spell")


def with_next_port_visit(waits: DataFrame, visits: DataFrame) -> DataFrame:
    """Add the start time and EEZ of the next port visit within ``MAX_BERTH_DELAY_MICROS`` of each wait's end.

    Both are null if there is no such visit. Ties on start time are broken by the smallest EEZ, with nulls last.
    """
    visit_struct = F.struct("start_time", F.isnull("eez").alias("unknown_zone"), "eez")
    joined = asof_join_forward(
        waits,
        "end_time",
        visits.filter(F.isnotnull("start_time")),
        "start_time",
        visit_struct,
    )
    next_visit = F.when(
        F.col("next.start_time")
        <= add_micros(F.col("end_time"), MAX_BERTH_DELAY_MICROS),
        F.col("next"),
    )
    return joined.withColumns(
        {"port_arrival_time": next_visit["start_time"], "port_eez": next_visit["eez"]}
    ).drop("next")


def compute_voyage_idle_time(voyages: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each voyage's hours loitering, in AIS gaps and under way. The score counts the first two twice."""
    conditions = {
        LOITERING: F.col("event_type") == LOITERING,
        GAP: F.col("event_type") == GAP,
        "either": F.lit(True),
    }
    coverage = compute_covered_micros(
        _to_voyage_intervals(voyages),
        "voyage_id",
        filter_positive_duration_events(events, LOITERING, GAP),
        conditions,
    )
    return coverage.select(
        "voyage_id",
        "vessel_id",
        (F.col("span_micros") / HOUR_MICROS).alias("voyage_hrs"),
        (F.col(LOITERING) / HOUR_MICROS).alias("loitering_hrs"),
        (F.col(GAP) / HOUR_MICROS).alias("gap_hrs"),
        ((F.col("span_micros") - F.col("either")) / HOUR_MICROS).alias("underway_hrs"),
    )


def warm_water_loitering(
    events: DataFrame,
    ocean: OceanGrid,
    settings: Settings = DEFAULT_SETTINGS,
    threshold_celsius: float = WARM_THRESHOLD_CELSIUS,
) -> DataFrame:
    """Compute each vessel's loitering hours (total, with known SST and in warm water) and mean SST.

    Each event is sampled around its position on every date it overlaps. The mean is weighted by event duration.
    """
    lat = F.col("lat")
    lon = F.col("lon")
    seconds = F.col("seconds")
    sample_points = (
        filter_positive_duration_events(events, LOITERING)
        .filter(is_valid_position(lat, lon))
        .groupBy(
            "vessel_id",
            lat,
            lon,
            F.greatest(
                utc_date(F.col("start_time")), F.lit(settings.first_month)
            ).alias("first_day"),
            F.least(utc_date(F.col("end_time")), F.lit(settings.month_after)).alias(
                "last_day"
            ),
        )
        .agg(
            F.sum(elapsed_seconds(F.col("start_time"), F.col("end_time"))).alias(
                "seconds"
            )
        )
    )
    start = midnight(F.col("first_day"))
    end = add_micros(midnight(F.col("last_day")), DAY_MICROS - 1)
    sampled = ocean.totals(
        sample_points, sample_points.columns, lat, lon, start, end
    ).withColumn("celsius", mean_sst_celsius())

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(F.when(condition, seconds).otherwise(0))

    celsius = F.col("celsius")
    return sampled.groupBy("vessel_id").agg(
        (F.sum(seconds) / HOUR_SECONDS).alias("loitering_hrs"),
        (sum_seconds_if(celsius.isNotNull()) / HOUR_SECONDS).alias("sampled_hrs"),
        (sum_seconds_if(celsius >= threshold_celsius) / HOUR_SECONDS).alias("warm_hrs"),
        F.try_divide(
            F.sum(celsius * seconds), sum_seconds_if(celsius.isNotNull())
        ).alias("avg_sst_celsius"),
    )
