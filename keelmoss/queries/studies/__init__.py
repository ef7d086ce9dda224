"""Analyses of the exposure score and the activity durations it is based on."""

from pyspark.sql import DataFrame, SparkSession

from keelmoss.analytics import (
    activity,
    outliers,
    restatements,
    score_history,
    score_studies,
    tracks,
)
from keelmoss.operators import grids, voyages
from keelmoss.operators.events import get_latest_deliveries
from keelmoss.operators.ocean import OceanGrid
from keelmoss.operators.scoring import SCORED_COLUMNS, score_fleet
from keelmoss.operators.vessels import get_usable_vessel_ids
from keelmoss.plans.fleet import Fleet
from keelmoss.session import run_concurrently
from keelmoss.sources.scratch import materialise, materialise_columnar


def peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each vessel within the whole fleet and within its vessel type."""
    fleet = Fleet.at(spark, data_dir)
    return score_studies.rank_among_peers(fleet.scores, fleet.vessels)


def score_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the risk bands to nine combinations of loitering and gap weights."""
    return score_studies.compute_weight_sensitivity(Fleet.at(spark, data_dir).scores)


def voyage_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline scores with scores that weight ocean conditions by voyage duration."""
    fleet = Fleet.at(spark, data_dir)
    enriched_voyages = materialise(fleet.voyages_with_water())
    return score_studies.compute_voyage_weighted_scores(
        score_fleet(fleet.signals_from(enriched_voyages)), enriched_voyages
    )


def track_based_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure midpoint sampling bias by comparing each score with the score from along-track sampling."""
    fleet = Fleet.at(spark, data_dir)
    track_signals = fleet.signals_from(
        fleet.voyages, tracks.sample_along_tracks(fleet.voyages, fleet.cells)
    )
    return score_studies.compare_scores(
        fleet.scores, score_fleet(track_signals), "track"
    )


def score_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with the fractions of the vessel's days at sea that are covered by ocean data."""
    fleet = Fleet.at(spark, data_dir)
    enriched_voyages = materialise(fleet.voyages_with_water())
    return score_studies.compute_score_coverage(
        score_fleet(fleet.signals_from(enriched_voyages)), enriched_voyages
    )


def deduplicated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of duplicate deliveries by comparing each score with the score from deduplicated events."""
    fleet = Fleet.at(spark, data_dir)
    latest = get_latest_deliveries(fleet.events.select(*SCORED_COLUMNS, "loaded_at"))
    scores, deduplicated_events = run_concurrently(
        spark, lambda: fleet.scores, lambda: materialise_columnar(latest)
    )
    return score_studies.compare_scores(
        scores, fleet.with_events(deduplicated_events).scores, "clean"
    )


def inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% random sample, stratified by risk band, for unbiased validation of the score."""
    return score_studies.draw_inspection_sample(Fleet.at(spark, data_dir).scores)


def unusual_vessel_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels whose port stays, loitering or gaps are outliers for their type, so their scores can be reviewed."""
    fleet = Fleet.at(spark, data_dir)
    return outliers.find_outlier_vessels(fleet.scores, fleet.vessels, fleet.events)


def monthly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's monthly exposure and its running total."""
    fleet = Fleet.at(spark, data_dir)
    return activity.compute_monthly_exposure(fleet.voyages, fleet.events)


def merged_port_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge nested, overlapping and duplicate port visits into continuous stays to get the actual time in port."""
    return activity.build_port_stays(Fleet.at(spark, data_dir).events)


def idle_time_in_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each voyage into loitering, transmission gap and underway hours."""
    fleet = Fleet.at(spark, data_dir)
    return activity.compute_voyage_idle_time(fleet.voyages, fleet.events)


def warm_water_loitering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's idle time in warm water, using the temperature at its loitering locations."""
    fleet = Fleet.at(spark, data_dir)
    sst_grid = OceanGrid(
        grids.downsample_cells(fleet.sst_cells), fleet.settings.box_degrees
    )
    return activity.warm_water_loitering(fleet.events, sst_grid)


def voyage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the voyages added and retracted by each day's deliveries, in a single pass over the stored events."""
    return voyages.voyage_history(Fleet.at(spark, data_dir).events)


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each month's voyages and days at sea change after a grace period for late-arriving data."""
    return restatements.compute_monthly_restatements(voyage_history(spark, data_dir))


def daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's score and risk band as of the end of every load date."""
    fleet = Fleet.at(spark, data_dir)
    changes, _ = run_concurrently(
        spark, lambda: voyages.voyage_history(fleet.events), lambda: fleet.ocean.series
    )
    signals = score_history.build_signal_history(
        get_usable_vessel_ids(fleet.vessels), fleet.events, changes, fleet.ocean
    )
    return score_history.compute_daily_scores(signals)


def band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each vessel changed risk band, and whether new events arrived for it or only for other vessels."""
    return score_history.find_band_changes(daily_scores(spark, data_dir))
