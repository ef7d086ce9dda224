"""Links between vessels: shared identifiers, encounters at sea and common anchorages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.exposure import CRITICAL
from keelmoss.functions.geo import is_valid_position, wrap_longitude
from keelmoss.operators.events import filter_events_by_type
from keelmoss.operators.graphs import connected_components, hops_from, build_star_edges
from keelmoss.operators.joins import with_group_aggregates
from keelmoss.operators.ordered import with_row_number
from keelmoss.schemas import ENCOUNTER, LOITERING
from keelmoss.session import run_concurrently
from keelmoss.sources.scratch import materialise, materialise_columnar

# Approximate number of vessels per block in the encounter self-join. Each pair of blocks is joined independently.
PAIRING_BLOCK_SIZE = 500

# Anchorages are built from quarter-degree grid cells in which at least this many vessels loitered.
CELLS_PER_DEGREE = 4
MIN_VESSELS_PER_CELL = 3
_NUM_LON_CELLS = 360 * CELLS_PER_DEGREE


def cluster_vessel_identities(vessels: DataFrame) -> DataFrame:
    """Cluster vessels linked transitively by IMO or MMSI, using each cluster's smallest vessel id as ``hull_id``.

    Empty identifiers and all-zero placeholders are ignored.
    """
    identifiers = vessels.unpivot(
        "vessel_id", ["imo", "mmsi"], "kind", "number"
    ).filter(F.col("number").rlike("[^0]"))
    memberships = identifiers.select(
        F.col("vessel_id").alias("node"), F.struct("kind", "number").alias("group")
    )
    components = connected_components(
        vessels.select(F.col("vessel_id").alias("node")), build_star_edges(memberships)
    )
    return components.toDF("vessel_id", "hull_id", "n_identities")


def _get_encounter_participants(events: DataFrame) -> DataFrame:
    """Return one row per vessel and ``meeting``, with the vessel count, for encounters reported by several vessels."""
    participants = materialise(
        filter_events_by_type(events, ENCOUNTER)
        .filter(
            F.isnotnull("start_time")
            & F.isnotnull("end_time")
            & is_valid_position(F.col("lat"), F.col("lon"))
        )
        .select(
            F.struct("start_time", "end_time", "lat", "lon").alias("meeting"),
            "vessel_id",
        )
        .distinct()
    )
    with_counts = with_group_aggregates(
        participants, "meeting", F.count("*").alias("n_vessels")
    )
    return with_counts.filter(F.col("n_vessels") > 1)


def count_encounter_pairs(
    events: DataFrame, block: int = PAIRING_BLOCK_SIZE
) -> DataFrame:
    """Count encounters per vessel pair, matching reports on start time, end time and position.

    An encounter of n vessels unavoidably yields n (n - 1) / 2 pairs. Large encounters are split into blocks
    to avoid skew in the self-join. :func:`find_encounter_groups` does not need to enumerate pairs.
    """
    participants = _get_encounter_participants(events).withColumn(
        "blocks", F.ceil(F.col("n_vessels") / block)
    )
    block_id = F.pmod(F.xxhash64("vessel_id"), "blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = participants.select(
        "meeting",
        F.col("vessel_id").alias("vessel_a"),
        block_id.alias("of_a"),
        all_block_ids.alias("of_b"),
    )
    right = participants.select(
        "meeting",
        F.col("vessel_id").alias("vessel_b"),
        all_block_ids.alias("of_a"),
        block_id.alias("of_b"),
    )
    return (
        left.join(right.hint("merge"), ["meeting", "of_a", "of_b"])
        .filter(F.col("vessel_a") < F.col("vessel_b"))
        .groupBy("vessel_a", "vessel_b")
        .agg(
            F.count("*").alias("n_meetings"),
            F.min("meeting.start_time").alias("first_start"),
            F.max("meeting.start_time").alias("last_start"),
        )
    )


def find_encounter_groups(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Find the connected component and minimum hops to a Critical vessel for each vessel in the encounter graph.

    Both algorithms shuffle the graph on every iteration, so they use integer ids. Node ids preserve vessel id order.
    """
    participants = materialise_columnar(
        _get_encounter_participants(events).select("vessel_id", "meeting")
    )
    vessels = materialise_columnar(
        with_row_number(
            participants.select("vessel_id").distinct(), ["vessel_id"], "node"
        )
    )
    encounters = (
        participants.select("meeting")
        .distinct()
        .withColumn("group", F.monotonically_increasing_id())
    )
    indexed = participants.join(materialise_columnar(encounters), "meeting").join(
        vessels, "vessel_id"
    )
    memberships = materialise_columnar(indexed.select("node", "group"))
    critical_vessels = vessels.join(
        scores.filter(F.col("risk_category") == CRITICAL), "vessel_id", "left_semi"
    )
    components, hops = run_concurrently(
        events.sparkSession,
        lambda: connected_components(
            vessels.select("node"), build_star_edges(memberships)
        ),
        lambda: hops_from(critical_vessels, memberships),
    )
    vessel_components = components.join(hops, "node", "left").join(vessels, "node")
    return vessel_components.join(
        vessels.toDF("group_id", "component"), "component"
    ).select(
        "vessel_id",
        "group_id",
        F.col("component_size").alias("group_size"),
        F.col("hops").alias("hops_to_critical"),
    )


def _grid_cell_id(lat_cell: Column, lon_cell: Column) -> Column:
    """Return a row-major cell id, ordered south to north and then east from the antimeridian, where longitude wraps."""
    return lat_cell * _NUM_LON_CELLS + F.pmod(
        lon_cell + _NUM_LON_CELLS // 2, F.lit(_NUM_LON_CELLS)
    )


def find_loitering_hotspots(
    events: DataFrame, min_vessels: int = MIN_VESSELS_PER_CELL
) -> DataFrame:
    """Cluster adjacent grid cells where several vessels loiter into anchorages, each identified by its first cell."""
    lat, lon = F.col("lat"), F.col("lon")
    cell_id = _grid_cell_id(
        F.floor(lat * CELLS_PER_DEGREE), F.floor(wrap_longitude(lon) * CELLS_PER_DEGREE)
    )
    event_counts = materialise(
        filter_events_by_type(events, LOITERING)
        .filter(is_valid_position(lat, lon))
        .groupBy(cell_id.alias("node"), "vessel_id")
        .agg(F.count("*").alias("n_events"))
    )
    dense_cells = materialise(
        event_counts.groupBy("node")
        .count()
        .filter(F.col("count") >= min_vessels)
        .select("node")
    )

    def decode_cell_id(encoded_id: Column) -> tuple[Column, Column]:
        return (
            F.floor(encoded_id / _NUM_LON_CELLS),
            F.pmod(encoded_id, F.lit(_NUM_LON_CELLS)) - _NUM_LON_CELLS // 2,
        )

    lat_cell, lon_cell = decode_cell_id(F.col("node"))
    forward_neighbours = [
        _grid_cell_id(lat_cell + dlat, lon_cell + dlon)
        for dlat, dlon in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(F.array(*forward_neighbours)).alias("b")
    )
    hotspots = connected_components(
        dense_cells, edges.join(dense_cells.toDF("b"), "b", "left_semi")
    )

    # The global grid has about a million cells, which bounds the broadcast size.
    lat_cell, lon_cell = decode_cell_id(F.col("component"))
    return (
        event_counts.join(F.broadcast(hotspots), "node")
        .groupBy(
            lat_cell.cast("int").alias("lat_square"),
            lon_cell.cast("int").alias("lon_square"),
            F.col("component_size").alias("n_squares"),
        )
        .agg(
            F.sum("n_events").alias("n_events"),
            F.count_distinct("vessel_id").alias("n_vessels"),
        )
    )
