"""Higher-resolution voyage sampling, and datasets derived from the ocean grids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelmoss.analytics import ocean_maps, sea_routes, tracks
from keelmoss.functions.exposure import CRITICAL
from keelmoss.operators import grids
from keelmoss.operators.sampling import with_ocean_samples
from keelmoss.plans import grid_store
from keelmoss.plans.fleet import Fleet
from keelmoss.sources.scratch import materialise
from keelmoss.sources.warehouse import Warehouse


def track_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ocean conditions daily along each voyage's track, across month boundaries and the date line."""
    fleet = Fleet.at(spark, data_dir)
    return tracks.sample_along_tracks(fleet.voyages, fleet.cells)


def full_resolution_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ocean conditions from every grid cell in each voyage's bounding box, without downsampling."""
    fleet = Fleet.at(spark, data_dir)
    return tracks.sample_at_full_resolution(fleet.windows, fleet.all_cells)


def critical_vessel_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voyages of Critical vessels with their ocean samples, reading only the stored tiles they overlap."""
    fleet = Fleet.at(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    grid_store.load_ocean_cells(warehouse, fleet.all_cells)
    fleet.ocean = grid_store.read_stored_ocean(warehouse)
    columns = [
        "vessel_id",
        "fouling_exposure_score",
        "voyage_id",
        "port_departure_time",
        "days_at_sea",
    ]
    voyages = fleet.voyages.join(
        fleet.scores.filter(F.col("risk_category") == CRITICAL), "vessel_id"
    )
    return with_ocean_samples(materialise(voyages), fleet.ocean, also=columns).select(
        *columns, "sst_celsius", "chl_mg_m3"
    )


def _route_steps(fleet: Fleet) -> DataFrame:
    mask = (
        fleet.inputs.read("land_mask")
        if fleet.inputs.has("land_mask")
        else sea_routes.build_land_mask(fleet.sst_cells)
    )
    return sea_routes.build_route_steps(
        fleet.voyages, fleet.events, mask, fleet.sst_cells
    )


def sea_route_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each voyage's likely route around land, with each grid cell's temperature on the day of transit."""
    return _route_steps(Fleet.at(spark, data_dir)).select(*sea_routes.ROUTE_COLUMNS)


def sea_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each reconstructed route: its distance, how much of it is certain, and its mean ocean conditions."""
    return sea_routes.summarise_routes(_route_steps(Fleet.at(spark, data_dir)))


def regrid_monthly_ocean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly one-degree map of how strongly ocean conditions favour hull fouling."""
    return ocean_maps.build_monthly_map(
        grids.filter_sampled_months(Fleet.at(spark, data_dir).all_cells)
    )


def fill_chl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate chlorophyll over time to fill short gaps caused by cloud cover and missing days."""
    return ocean_maps.interpolate_gaps(
        Fleet.at(spark, data_dir).chl_cells
    ).withColumnRenamed("filled", "chl_filled")


def fill_coastal_sst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate sea surface temperature into the masked coastal and ice cells of the downsampled grid."""
    fleet = Fleet.at(spark, data_dir)
    filled_cells = ocean_maps.fill_masked_cells(
        grids.downsample_cells(fleet.sst_cells), fleet.settings.sst_stride
    )
    return filled_cells.withColumnsRenamed(
        {"filled": "sst_kelvin", "step": "fill_round"}
    )
