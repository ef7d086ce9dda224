"""Graph algorithms as iterative joins. Every step is materialised to shared storage to truncate lineage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.operators.joins import with_group_aggregates, semi_join
from keelmoss.sources.scratch import materialise, materialise_columnar, scratch_scope


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Convert (``node``, ``group``) rows into edges (``a``, ``b``) from each member to its group's minimum node.

    This gives the same connectivity as all pairs of members, with only one edge per member.
    """
    return with_group_aggregates(memberships, "group", F.min("node").alias("b")).select(
        F.col("node").alias("a"), "b"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and drop self-loops. Stored as a table because a checkpoint's size estimate compounds."""
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return materialise_columnar(
        non_loops.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` by their leaders, where they have one."""
    leader_lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    return (
        df.join(leader_lookup, column, "left")
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_leader")
    )


def _pick_min_rank_candidate(candidates: DataFrame, seed: int) -> DataFrame:
    """For each node, select the ``leader`` candidate with the lowest rank, based on a seeded hash."""
    rank = F.struct(F.xxhash64(F.lit(seed), "leader"), "leader")
    return materialise(
        candidates.groupBy("node").agg(F.min(rank)["leader"].alias("leader"))
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Point each non-isolated ``node`` at the lowest-ranked node within two hops; one pointer jump gives its ``leader``."""
    neighbours = edges.union(edges.select("b", "a")).toDF("node", "leader")
    one_hop_min = _pick_min_rank_candidate(
        neighbours.union(neighbours.select("node", "node")), seed
    )
    two_hop_min = _pick_min_rank_candidate(
        _replace_with_leaders(neighbours, "leader", one_hop_min), seed
    )
    return materialise(_replace_with_leaders(two_hop_min, "leader", two_hop_min))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with ``component``, the minimum node connected to it, and ``component_size``.

    Every node picks a nearby leader by random rank, and the graph is contracted onto those leaders until no
    edges remain. Each iteration removes a constant fraction of the nodes, so a chain of any length takes a
    logarithmic number of iterations, and no adjacency list is ever collected in one place.
    """
    levels = []
    with scratch_scope():
        edges = _simplify_edges(edges)
        while not edges.isEmpty():
            leaders = _elect_leaders(edges, seed=len(levels))
            levels.append(leaders)
            edges = _simplify_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )

    node_roots = nodes.select("node", F.col("node").alias("root"))
    if levels:
        roots = reduce(
            lambda acc, level: _replace_with_leaders(level, "leader", acc),
            reversed(levels),
        )
        node_roots = materialise(_replace_with_leaders(node_roots, "root", roots))
    aggregates = F.min("node").alias("component"), F.count("*").alias("component_size")
    return with_group_aggregates(node_roots, "root", *aggregates).drop("root")


def hops_from(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the sources with ``hops``, its shortest distance in shared groups.

    The breadth-first search expands from nodes to groups to members, so member pairs are never generated.
    """
    frontiers = [materialise(sources.select("node").distinct())]
    while not frontiers[-1].isEmpty():
        members = semi_join(
            memberships, "group", memberships.join(frontiers[-1], "node", "left_semi")
        ).select("node")
        # Edges are undirected, so any neighbour already visited is in one of the last two frontiers.
        frontiers.append(
            materialise(
                members.join(
                    reduce(DataFrame.union, frontiers[-2:]), "node", "left_anti"
                ).distinct()
            )
        )
    return reduce(
        DataFrame.union,
        (
            frontier.withColumn("hops", F.lit(hops))
            for hops, frontier in enumerate(frontiers)
        ),
    )
