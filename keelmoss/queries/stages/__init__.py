"""The five pipeline stages, their intermediate results, and end-to-end runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelmoss import schemas
from keelmoss.functions.exposure import BANDS
from keelmoss.operators import grids
from keelmoss.operators.vessels import cap_per_search, filter_to_scope
from keelmoss.plans import grid_store, stages
from keelmoss.plans.fleet import Fleet
from keelmoss.sources.inputs import InputTables
from keelmoss.sources.warehouse import Warehouse

# Maximum number of vessels the tracking API returns per page of search results.
SEARCH_PAGE_SIZE = 50


def flatten_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the parseable search pages into one vessel identity row per entry."""
    entries = Fleet.at(spark, data_dir).found_vessels
    return entries.select(
        "page_id", "entry_index", "query_flag", *schemas.VESSEL_IDENTITY_SCHEMA.names
    )


def cap_per_type_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``SEARCH_PAGE_SIZE`` results of each configured search, before any cleaning."""
    fleet = Fleet.at(spark, data_dir)
    capped = cap_per_search(
        filter_to_scope(fleet.found_vessels, fleet.inputs.search_scope()),
        SEARCH_PAGE_SIZE,
    )
    query_type = F.col("vessel_type_query").alias("query_type")
    return capped.select(
        query_type, "query_flag", "result_rank", "page_id", "entry_index", "vessel_id"
    )


def build_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: build and store the deduplicated table of active vessels from the saved search pages."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stages.load_vessels(warehouse, inputs.read("vessel_pages"), inputs.search_scope())
    return warehouse.read("vessels")


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the parseable event pages into one typed row per entry."""
    return Fleet.at(spark, data_dir).found_events.select(
        "page_id", "entry_index", *schemas.EVENTS_SCHEMA.names, "bad_time"
    )


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: build and store the table of usable vessels' events in the analysis window, from the saved pages."""
    fleet = Fleet.at(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stages.load_events(warehouse, fleet.inputs.read("event_pages"), fleet.fresh_vessels)
    return warehouse.read("events")


def build_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: build and store the table of numbered voyages between consecutive port visits."""
    warehouse = Warehouse.temporary(spark)
    stages.load_voyages(warehouse, Fleet.at(spark, data_dir).events)
    return warehouse.read("voyages")


def load_ocean_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample both grids to about one degree, and store them partitioned by variable and month."""
    warehouse = Warehouse.temporary(spark)
    grid_store.load_ocean_cells(warehouse, Fleet.at(spark, data_dir).all_cells)
    return warehouse.open(grid_store.OCEAN_CELLS).read()


def index_raw_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each grid point's axis indices from coordinates alone, and summarise its rows stored after downsampling."""
    cells = Fleet(InputTables(spark, data_dir, raw_grids=True)).all_cells
    warehouse = Warehouse.temporary(spark)
    grid_store.load_ocean_cells(warehouse, cells)
    point_columns = ["variable_name", "latitude", "longitude", "lat_idx", "lon_idx"]
    stored = (
        warehouse.open(grid_store.OCEAN_CELLS)
        .read()
        .withColumn("is_stored", F.lit(True))
    )
    return (
        cells.select(*point_columns)
        .unionByName(stored, allowMissingColumns=True)
        .groupBy(*point_columns, grids.is_on_stride().alias("kept"))
        .agg(
            F.count("is_stored").alias("n_stored_rows"),
            F.avg("cell_value").alias("mean_value"),
        )
        .withColumnsRenamed({"lat_idx": "lat_position", "lon_idx": "lon_position"})
    )


def sampling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ocean sampling area and date range for each complete voyage."""
    return Fleet.at(spark, data_dir).windows


def build_environmental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: build and store the table of mean temperature and chlorophyll per voyage."""
    fleet = Fleet.at(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stages.store_samples(warehouse, *fleet.voyages_and_ocean())
    return warehouse.read("environmental")


def vessel_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable vessel's score inputs: days at sea, idle hours and mean ocean conditions."""
    return Fleet.at(spark, data_dir).signals


def build_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5: build and store the table of each usable vessel's exposure score and risk band."""
    fleet = Fleet.at(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stages.store_scores(warehouse, fleet.vessels, fleet.signals)
    return warehouse.read("vessel_scores")
