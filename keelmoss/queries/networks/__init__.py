"""Network analysis of vessels and ports."""

from pyspark.sql import DataFrame, SparkSession

from keelmoss.analytics import contacts, port_network
from keelmoss.plans.fleet import Fleet


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vessel ids that belong to the same hull, linked transitively by shared identifiers."""
    return contacts.cluster_vessel_identities(Fleet.at(spark, data_dir).vessels)


def encounter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vessels that met by matching encounter events, each of which identifies only one vessel."""
    return contacts.count_encounter_pairs(Fleet.at(spark, data_dir).events)


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the encounter graph, and each vessel's distance from a Critical vessel."""
    fleet = Fleet.at(spark, data_dir)
    return contacts.find_encounter_groups(fleet.events, fleet.scores)


def loitering_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anchorages: contiguous areas where several vessels loiter."""
    return contacts.find_loitering_hotspots(Fleet.at(spark, data_dir).events)


def port_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank port areas by PageRank centrality, to site hull cleaning where traffic converges."""
    return port_network.compute_area_pagerank(Fleet.at(spark, data_dir).voyages)


def spread_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest time fouling from the busiest port area could reach the others via time-ordered voyages."""
    fleet = Fleet.at(spark, data_dir)
    return port_network.compute_earliest_spread_times(
        fleet.voyages, fleet.settings.date_from
    )


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the main shipping lanes: routes between port areas that account for at least one in 500 trips."""
    return port_network.find_frequent_routes(
        Fleet.at(spark, data_dir).voyages
    ).withColumnRenamed("n_trips", "approx_trips")
