"""Data quality checks for downloads and stored tables. Each reports problems without modifying the data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.functions.numeric import nan_to_null
from keelmoss.functions.times import in_date_range, elapsed_hours, utc_date
from keelmoss.functions.values import has_text
from keelmoss.operators.events import outside_window
from keelmoss.operators.vessels import entry_vessel_id, registry_record, reported_record
from keelmoss.operators.voyages import direct_km, has_both_times, has_valid_endpoints
from keelmoss.settings import DEFAULT_SETTINGS, Settings
from keelmoss.sources.pages import FAILED, UNREADABLE, decode_pages

# No merchant ship sustains this speed from port to port.
MAX_SPEED_KMH = 100.0

# One bad position produces two implausible voyages. This many indicates that several ships share the id.
SHARED_IDENTITY_MIN_VOYAGES = 5

_COMPARED_FIELDS = ("imo", "ssvid", "shipname", "flag", "callsign")
_MONITORED_COLUMNS = (
    "imo",
    "mmsi",
    "ship_name",
    "flag",
    "call_sign",
    "vessel_type_query",
)


# Key constraints.


def duplicate_keys(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate and null primary keys, given one single-column DataFrame per table name."""
    labelled = (
        df.select(
            F.lit(name).alias("table_name"), df[0].cast("string").alias("key_value")
        )
        for name, df in keys_by_table.items()
    )
    counts = (
        reduce(DataFrame.union, labelled)
        .groupBy("table_name", "key_value")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.filter((F.col("n_rows") > 1) | F.isnull("key_value"))


def orphan_keys(
    child_tables: Mapping[str, DataFrame], parent: DataFrame, key_column: str
) -> DataFrame:
    """Find values of ``key_column`` in the child tables that are missing from ``parent``. Null keys are ignored.

    References are aggregated before the join, so a key shared by millions of rows is looked up only once.
    """
    labelled = (
        df.select(F.lit(name).alias("child_table"), key_column)
        for name, df in child_tables.items()
    )
    references = reduce(DataFrame.union, labelled).filter(F.isnotnull(key_column))
    return (
        references.groupBy("child_table", key_column)
        .agg(F.count("*").alias("n_rows"))
        .join(parent.select(key_column), key_column, "left_anti")
        .withColumns(
            {
                "child_column": F.lit(key_column),
                "key_value": F.col(key_column).cast("string"),
            }
        )
        .select("child_table", "child_column", "key_value", "n_rows")
    )


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned values for all five foreign keys between the tables of the five stages."""
    child_tables = {name: df for name, df in tables.items() if name != "vessels"}
    vessel_orphans = orphan_keys(child_tables, tables["vessels"], "vessel_id")
    return vessel_orphans.union(
        orphan_keys(
            {"environmental": tables["environmental"]}, tables["voyages"], "voyage_id"
        )
    )


# Downloads.


def audit_search_coverage(vessel_pages: DataFrame, scope: DataFrame) -> DataFrame:
    """Count the pages (total, failed and unreadable), entries and distinct vessels for each configured search."""
    search_keys = ["query_type", "query_flag"]
    decoded = decode_pages(vessel_pages, schemas.VESSEL_ENTRY_SCHEMA)
    entries = decoded.select(
        *search_keys,
        "problem",
        F.posexplode_outer("entries").alias("entry_index", "entry")
    )
    counts = (
        entries.withColumn("vessel_id", entry_vessel_id())
        .groupBy(*search_keys)
        .agg(
            F.count_if(F.coalesce("entry_index", F.lit(0)) == 0).alias("n_pages"),
            F.count_if(F.col("problem") == FAILED).alias("n_failed"),
            F.count_if(F.col("problem") == UNREADABLE).alias("n_unreadable"),
            F.count("entry_index").alias("n_entries"),
            F.count_distinct(F.nullif("vessel_id", F.lit(""))).alias("n_vessels"),
        )
    )
    return scope.select(*search_keys).join(counts, search_keys, "left").fillna(0)


def audit_event_pagination(event_pages: DataFrame) -> DataFrame:
    """Check whether each event request's saved pages contain as many entries as the API reported.

    If several readable pages have the same offset, the most recently saved one is used.
    """
    request_keys = ["request_id", "feed"]
    is_readable = F.isnull("problem")
    page_stats = F.struct(
        "page_id",
        F.coalesce("total", F.lit(0)).alias("total"),
        F.array_size("entries").alias("size"),
    )
    offset_stats = (
        decode_pages(event_pages, schemas.struct_of(id=schemas.TEXT))
        .groupBy(*request_keys, "page_offset")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(is_readable).alias("n_readable"),
            F.max(F.when(is_readable, page_stats)).alias("standing"),
        )
    )
    request_stats = offset_stats.groupBy(*request_keys).agg(
        F.sum("n_pages").alias("n_pages"),
        F.sum(F.col("n_pages") - F.col("n_readable")).alias("n_bad_pages"),
        (F.sum("n_readable") - F.count("standing")).alias("n_repeated_pages"),
        F.max("standing.total").alias("expected_entries"),
        F.coalesce(F.sum("standing.size"), F.lit(0)).alias("received_entries"),
    )
    is_complete = F.col("received_entries") >= F.col("expected_entries")
    return request_stats.withColumn(
        "is_complete", F.coalesce(is_complete, F.lit(False))
    )


def audit_grid_completeness(
    grids: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the received, masked and absent grid cells for each variable and each day in the date range.

    A grid point counts as absent on a day if it is missing then but present on some other day.
    """
    days = F.explode(
        F.sequence(F.lit(settings.date_from), F.lit(settings.date_to))
    ).alias("obs_date")

    def audit_variable(variable: str, cells: DataFrame) -> DataFrame:
        date_spine = cells.agg(
            F.count_distinct("lat_idx", "lon_idx").alias("n_points")
        ).select("n_points", days)
        daily_counts = (
            cells.filter(
                in_date_range(F.col("obs_time"), settings.date_from, settings.day_after)
            )
            .groupBy(utc_date(F.col("obs_time")).alias("obs_date"))
            .agg(
                F.count("*").alias("n_cells"),
                F.count_if(F.isnull("cell_value")).alias("n_masked"),
            )
        )
        n_absent = (F.col("n_points") - F.col("n_cells")).alias("n_absent")
        coverage = date_spine.join(daily_counts, "obs_date", "left").fillna(0)
        return coverage.select(
            F.lit(variable).alias("variable_name"),
            "obs_date",
            "n_cells",
            "n_masked",
            n_absent,
        )

    return reduce(
        DataFrame.union,
        (audit_variable(variable, cells) for variable, cells in grids.items()),
    )


# Vessel identities.


def _explode_field_pairs(
    fields: tuple[str, ...], left: Column, right: Column, names: tuple[str, str]
) -> Column:
    """Unpivot two structs into one row per field, with the field name and its value in each struct."""
    values = [
        value for field in fields for value in (F.lit(field), left[field], right[field])
    ]
    return F.stack(F.lit(len(fields)), *values).alias("field_name", *names)


def find_identity_conflicts(search_entries: DataFrame) -> DataFrame:
    """Find self-reported identity fields that differ from the registry record, ignoring case and padding."""
    value_columns = ("registry_value", "reported_value")
    field_pairs = search_entries.select(
        "page_id",
        "entry_index",
        entry_vessel_id().alias("vessel_id"),
        _explode_field_pairs(
            _COMPARED_FIELDS, registry_record(), reported_record(), value_columns
        ),
    )
    registry, reported = (
        F.nullif(F.upper(F.trim(name)), F.lit("")) for name in value_columns
    )
    return field_pairs.filter(registry != reported).select(
        "page_id", "entry_index", "field_name", "vessel_id", *value_columns
    )


def vessel_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per monitored field that differs between a vessel's stored and incoming records."""
    old, new = (
        vessels.select("vessel_id", F.struct(*_MONITORED_COLUMNS).alias(name))
        for name, vessels in (("old", stored), ("new", incoming))
    )
    fields = _explode_field_pairs(
        _MONITORED_COLUMNS, F.col("old"), F.col("new"), ("old_value", "new_value")
    )
    field_pairs = old.join(new, "vessel_id").select("vessel_id", fields)
    return field_pairs.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


# Events and voyages.


def build_event_validation_rules(
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, Column]:
    """Map each rule name to its failure condition. The rules cover what scoring implicitly assumes about events."""
    lat = nan_to_null(F.col("lat"))
    lon = nan_to_null(F.col("lon"))
    return {
        "missing_id": ~has_text(F.col("event_id")),
        "missing_vessel": ~has_text(F.col("vessel_id")),
        "unknown_type": F.isnull("event_type")
        | ~F.col("event_type").isin(*schemas.EVENT_TYPES),
        "missing_time": F.isnull("start_time") | F.isnull("end_time"),
        "negative_duration": F.col("end_time") < F.col("start_time"),
        "missing_position": lat.isNull() | lon.isNull(),
        "position_out_of_range": (F.abs(lat) > 90) | (F.abs(lon) > 180),
        "outside_window": outside_window(settings),
    }


def invalid_events(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per event that fails validation, with the failed rule names in ``broken_rules``."""
    rules = build_event_validation_rules(settings)
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return events.filter(
        reduce(lambda left, right: left | right, rules.values())
    ).withColumn("broken_rules", failed_rules)


def count_failures_per_rule(invalid: DataFrame, events: DataFrame) -> DataFrame:
    """Count the events that fail each rule, given the output of :func:`invalid_events`."""
    names = list(build_event_validation_rules())
    counts = invalid.agg(
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in names
        )
    )
    return counts.unpivot([], names, "rule_name", "n_failed").withColumn(
        "n_checked", events.agg(F.count("*")).scalar()
    )


def find_implausible_voyages(
    voyages: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Find voyages faster than ``max_speed_kmh``, which suggest a bad position or an id shared by several ships."""
    hours = elapsed_hours(F.col("port_departure_time"), F.col("port_arrival_time"))
    return (
        voyages.filter(has_both_times() & has_valid_endpoints())
        .withColumn("distance_km", direct_km())
        .select(
            "voyage_id",
            "vessel_id",
            "distance_km",
            F.try_divide("distance_km", hours).alias("speed_kmh"),
        )
        .filter(F.col("speed_kmh") > max_speed_kmh)
    )


def find_shared_identities(
    voyages: DataFrame, min_voyages: int = SHARED_IDENTITY_MIN_VOYAGES
) -> DataFrame:
    """Find vessel ids shared by several ships, based on their implausible voyage count (``n_implausible``)."""
    counts = (
        find_implausible_voyages(voyages)
        .groupBy("vessel_id")
        .agg(F.count("*").alias("n_implausible"))
    )
    return counts.filter(F.col("n_implausible") >= min_voyages)
