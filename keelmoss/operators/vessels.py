"""Stage 1: build the vessels table from vessel search results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.functions.times import midnight, parse_utc
from keelmoss.functions.values import first_element, coalesce_non_empty, has_text
from keelmoss.settings import DEFAULT_SETTINGS, Settings

SEARCH_KEY_COLUMNS = ["vessel_type_query", "query_flag"]

# Columns present in both the registry and self-reported records, mapped to their JSON keys.
_SHARED_IDENTITY_FIELDS = {
    "imo": "imo",
    "mmsi": "ssvid",
    "ship_name": "shipname",
    "flag": "flag",
    "call_sign": "callsign",
    "tx_date_from": "transmissionDateFrom",
    "tx_date_to": "transmissionDateTo",
}


def registry_record() -> Column:
    """Return a search entry's current registry record. Later array elements are former identities."""
    return first_element(F.col("entry.registryInfo"))


def reported_record() -> Column:
    """Return a search entry's current self-reported identity record."""
    return first_element(F.col("entry.selfReportedInfo"))


def entry_vessel_id() -> Column:
    """Return a search entry's self-reported vessel id, falling back to the combined-sources id."""
    return coalesce_non_empty(
        reported_record()["id"],
        first_element(F.col("entry.combinedSourcesInfo"))["vesselId"],
    )


def flatten_vessels(entries: DataFrame) -> DataFrame:
    """Flatten each search ``entry`` into identity columns, preferring registry values to self-reported ones."""
    registry = registry_record()
    reported = reported_record()
    columns = {
        name: coalesce_non_empty(registry[key], reported[key])
        for name, key in _SHARED_IDENTITY_FIELDS.items()
    }
    columns.update(
        vessel_id=entry_vessel_id(),
        vessel_type_query=F.col("query_type"),
        vessel_type_gfw=first_element(registry["geartypes"]),
        length_m=registry["lengthM"],
        tonnage_gt=registry["tonnageGt"],
    )
    return entries.select(
        "*",
        *(columns[name].alias(name) for name in schemas.VESSEL_IDENTITY_SCHEMA.names)
    ).drop("entry")


def filter_to_scope(results: DataFrame, scope: DataFrame) -> DataFrame:
    """Keep the results of configured searches, adding each search's ``search_rank``."""
    searches = scope.groupBy(
        F.col("query_type").alias("vessel_type_query"), "query_flag"
    )
    return results.join(
        searches.agg(F.min("search_rank").alias("search_rank")), SEARCH_KEY_COLUMNS
    )


def cap_per_search(results: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` results of each search, adding their ``result_rank``.

    Spark applies the limit in every task before the shuffle, so even a large search shuffles few rows.
    """
    search_window = Window.partitionBy(*SEARCH_KEY_COLUMNS).orderBy(
        "page_id", "entry_index"
    )
    return results.withColumn("result_rank", F.row_number().over(search_window)).filter(
        F.col("result_rank") <= limit
    )


def deduplicate_vessels(results: DataFrame) -> DataFrame:
    """Deduplicate by vessel id, keeping the first result of the highest-priority search."""
    first_result = F.min_by(
        F.struct(*schemas.VESSEL_IDENTITY_SCHEMA.names),
        F.struct("search_rank", "page_id", "entry_index"),
    )
    return (
        results.filter(has_text(F.col("vessel_id")))
        .groupBy("vessel_id")
        .agg(first_result.alias("first"))
        .select("first.*")
    )


def is_active(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return false only for vessels known to have stopped transmitting before the analysis window."""
    return F.coalesce(
        parse_utc(F.col("tx_date_to")) >= midnight(settings.date_from), F.lit(True)
    )


def filter_active_vessels(
    vessels: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the vessels that may still have been transmitting when the analysis window began."""
    return vessels.filter(is_active(settings))


def flag_usable(vessels: DataFrame) -> DataFrame:
    """Add the ``usable`` flag. Only vessels with an IMO number or MMSI are tracked and scored."""
    return vessels.withColumn(
        "usable", F.col("imo").isNotNull() | F.col("mmsi").isNotNull()
    )


def get_usable_vessel_ids(vessels: DataFrame) -> DataFrame:
    """Return the ``vessel_id`` of every usable vessel."""
    return vessels.filter("usable").select("vessel_id")


def select_fleet(
    results: DataFrame, scope: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reduce flattened search results to one row per active vessel.

    Deduplication runs before the activity filter, so a vessel is dropped if its first result is stale.
    """
    in_scope = filter_to_scope(results, scope)
    if settings.search_cap is not None:
        in_scope = cap_per_search(in_scope, settings.search_cap)
    return flag_usable(filter_active_vessels(deduplicate_vessels(in_scope), settings))
