"""Stage 3: derive voyages, the intervals between a vessel's consecutive port visits."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.geo import great_circle_km, is_valid_position
from keelmoss.functions.numeric import nan_to_null
from keelmoss.functions.times import days_at_sea, utc_date
from keelmoss.operators.events import filter_events_by_type
from keelmoss.operators.ordered import (
    pair_consecutive_rows,
    with_row_number,
    compute_pair_changes,
    drop_ranges_and_renumber,
)
from keelmoss.schemas import PORT_VISIT
from keelmoss.sources.changes import CHANGE_DATE, N_CHANGE_COLUMN, net, invert_changes

# Sort visits by vessel and start time. The other columns break ties so results never depend on input order.
VISIT_ORDER = ("vessel_id", "start_time", "event_id", "end_time", "lat", "lon", "eez")

# Columns that a voyage needs from its departure and arrival visits.
_DEPARTURE_COLUMNS = ("vessel_id", "end_time", "lat", "lon", "eez")
_ARRIVAL_COLUMNS = ("vessel_id", "start_time", "lat", "lon", "eez")

# Maximum number of voyage id gaps (one per removed vessel) to close in place. More require a shuffle.
MAX_HOLES = 4096


def port_visits(events: DataFrame, *also: Column) -> DataFrame:
    """Return the port visits that have a vessel id, with the columns needed to build voyages."""
    visits = filter_events_by_type(events, PORT_VISIT).select(*VISIT_ORDER, *also)
    return visits.withColumns(
        {name: nan_to_null(F.col(name)) for name in ("lat", "lon")}
    )


def load_date() -> Column:
    """Return a delivery's ``change_date``: the UTC date of ``loaded_at``, or the current date if that is null."""
    return utc_date(F.coalesce("loaded_at", F.current_timestamp())).alias(CHANGE_DATE)


def get_visits_with_load_date(deliveries: DataFrame) -> DataFrame:
    """Return :func:`port_visits` with a :func:`load_date` column."""
    return port_visits(deliveries, load_date())


def _is_voyage() -> Column:
    arrives_after_departure = F.coalesce(
        F.col("next_start_time") > F.col("end_time"), F.lit(True)
    )
    return (F.col("vessel_id") == F.col("next_vessel_id")) & arrives_after_departure


def _voyage_columns() -> list[Column]:
    departure = F.col("end_time")
    arrival = F.col("next_start_time")
    return [
        F.col("vessel_id"),
        departure.alias("port_departure_time"),
        arrival.alias("port_arrival_time"),
        days_at_sea(departure, arrival).alias("days_at_sea"),
        F.col("lat").alias("from_lat"),
        F.col("lon").alias("from_lon"),
        F.col("next_lat").alias("to_lat"),
        F.col("next_lon").alias("to_lon"),
        F.col("eez").alias("from_eez"),
        F.col("next_eez").alias("to_eez"),
    ]


def build_voyages_from_visits(visits: DataFrame) -> DataFrame:
    """Pair each visit with the vessel's next visit, numbering the voyages from 1 by vessel and time.

    Only adjacent visits are compared: overlapping visits are not merged, and a pair with no time at
    sea is dropped. A pair with a null departure or arrival time yields a voyage of unknown duration.
    """
    pairs = pair_consecutive_rows(
        visits,
        order=VISIT_ORDER,
        own=_DEPARTURE_COLUMNS,
        following=_ARRIVAL_COLUMNS,
        keep=_is_voyage(),
    )
    return pairs.select(F.col("pair_number").alias("voyage_id"), *_voyage_columns())


def derive_voyages(events: DataFrame) -> DataFrame:
    """Derive numbered voyages for every vessel in an events table."""
    return build_voyages_from_visits(port_visits(events))


def drop_vessel_voyages(voyages: DataFrame, vessel_ids: DataFrame) -> DataFrame:
    """Drop the given vessels from stored :func:`derive_voyages` output, renumbering to match a full recompute.

    A vessel's voyages have consecutive ids and depend on no other vessel, so the remaining ids only need shifting.
    """
    dropped_by_vessel = voyages.join(vessel_ids, "vessel_id", "left_semi").groupBy(
        "vessel_id"
    )
    id_gaps = (
        dropped_by_vessel.agg(F.min("voyage_id"), F.max("voyage_id"))
        .drop("vessel_id")
        .take(MAX_HOLES + 1)
    )
    if len(id_gaps) <= MAX_HOLES:
        return drop_ranges_and_renumber(voyages, "voyage_id", id_gaps)
    remaining = voyages.join(vessel_ids, "vessel_id", "left_anti").withColumnRenamed(
        "voyage_id", "old_id"
    )
    return with_row_number(remaining, ["old_id"], "voyage_id").select(*voyages.columns)


def _compute_changes_by_epoch(
    known: DataFrame, new_visits: DataFrame, epoch: Column, last_epoch: int
) -> DataFrame:
    visits = known.select(*VISIT_ORDER, F.lit(0).alias("epoch")).union(
        new_visits.select(*VISIT_ORDER, epoch)
    )
    pairs = compute_pair_changes(
        visits, VISIT_ORDER, _DEPARTURE_COLUMNS, _ARRIVAL_COLUMNS, last_epoch
    )
    return pairs.filter(_is_voyage()).select(
        "epoch", *_voyage_columns(), N_CHANGE_COLUMN
    )


def voyage_changes(known: DataFrame, new_visits: DataFrame) -> DataFrame:
    """Return the voyages inserted or retracted by new visits, one row per voyage with its ``n_change``.

    ``known`` only needs the existing visits immediately before and after each new one. Extra visits have no effect.
    """
    return net(_compute_changes_by_epoch(known, new_visits, F.lit(1), 1).drop("epoch"))


def compute_revised_voyage_changes(
    unchanged: DataFrame, retracted: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Return the net voyage changes from retracting some visits and inserting others.

    A retraction is the inverse of an insert, so ``unchanged`` only needs the visits adjacent to the changed ones.
    """
    insert_changes, changes_to_invert = (
        _compute_changes_by_epoch(unchanged, visits, F.lit(1), 1).drop("epoch")
        for visits in (inserted, retracted)
    )
    return net(insert_changes.union(invert_changes(changes_to_invert)))


def get_load_date_range(visits: DataFrame) -> tuple[date, date]:
    """Return the earliest and latest ``change_date``, or a placeholder one-day range if there are no visits."""
    first_day, last_day = visits.agg(F.min(CHANGE_DATE), F.max(CHANGE_DATE)).first()
    return (first_day, last_day) if first_day else (date(1970, 1, 1),) * 2


def compute_daily_voyage_changes(
    known: DataFrame, new_visits: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute :func:`voyage_changes` per ``change_date``, which must be between ``first_day`` and ``last_day``."""
    epoch = F.datediff(CHANGE_DATE, F.lit(first_day)) + 1
    changes = net(
        _compute_changes_by_epoch(
            known, new_visits, epoch, (last_day - first_day).days + 1
        )
    )
    return changes.select(
        F.date_add(F.lit(first_day), F.col("epoch") - 1).alias(CHANGE_DATE), "*"
    ).drop("epoch")


def voyage_history(deliveries: DataFrame) -> DataFrame:
    """Return the daily changelog of voyages. Summing the changes up to a date gives the table as of that date."""
    visits = get_visits_with_load_date(deliveries)
    return compute_daily_voyage_changes(
        visits.limit(0), visits, *get_load_date_range(visits)
    )


def attach_voyage_ids(voyages: DataFrame, stored_voyages: DataFrame) -> DataFrame:
    """Look up missing voyage ids by joining to the stored voyages on vessel and departure time.

    An unmatched voyage gets a null id; a voyage with several matches yields one row per match.
    """
    join_keys = ["vessel_id", "port_departure_time"]
    return voyages.join(
        stored_voyages.select(*join_keys, "voyage_id"), join_keys, "left"
    )


def has_both_times() -> Column:
    """Return true for voyages with non-null departure and arrival times."""
    return (
        F.col("port_departure_time").isNotNull()
        & F.col("port_arrival_time").isNotNull()
    )


def has_valid_endpoints() -> Column:
    """Return true for voyages with valid departure and arrival coordinates."""
    return is_valid_position(F.col("from_lat"), F.col("from_lon")) & is_valid_position(
        F.col("to_lat"), F.col("to_lon")
    )


def direct_km() -> Column:
    """Return the great-circle distance between a voyage's endpoints, in kilometres."""
    return great_circle_km(
        F.col("from_lat"), F.col("from_lon"), F.col("to_lat"), F.col("to_lon")
    )
