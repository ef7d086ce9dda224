"""Group near-duplicate documents using MinHash LSH banding and exact verification.

1. Compute a fast similarity sketch of each text's word shingles and split it into bands. Identical shingle sets are
   deduplicated into one *node*.
2. Bucket nodes that share a band. Compare each node only with its bucket's most central node, which connects a large
   cluster of near-duplicates in linear time.
3. In buckets where a node is still disconnected from the centre, use exact shingle counts to prune nodes with too
   many exclusive shingles to match. Compare the rest with all other nodes in the bucket, in blocks. Bucket size is
   not capped, so large buckets lose no matches.

Nodes are compared in groups called *cells*, and the only pairs a task emits are verified edges. Set sizes and parity
bitmaps first identify the nodes in a cell that have a candidate match, with no false negatives. Only those nodes'
texts are shuffled to the cell, once each.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelmoss.llm.arrays import pack_binary_runs, lengths_to_run_ids, iter_text_chunks
from keelmoss.llm.bloom import BloomFilter
from keelmoss.llm.frames import (
    document_join_key,
    partition_salt,
    unique_column_names,
    stored,
    stores_result,
)
from keelmoss.llm.shingles import ShingleSets, hamming_distances
from keelmoss.operators.graphs import connected_components

_DOCUMENT_FIELD_DDL = "document struct<anonymous: boolean, doc_id: long, content: long>"
_BINS_PER_BAND = 4
# Target nodes per block. Large nodes count as one extra node for every _SHINGLES_PER_NODE shingles.
_BLOCK_NODES, _SHINGLES_PER_NODE = 4096, 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    Attributes:
        shingle_words: The number of words in a shingle.
        percent: The minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        miss_rate: The probability that banding misses a pair at the threshold. It falls sharply at higher similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 30 <= self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "needs at least one word, 30 to 100 percent and a miss rate between 0 and 1"
            )

    @property
    def _band_chance(self) -> float:
        return (min(self.percent, 99) / 100) ** _BINS_PER_BAND

    @property
    def bands(self) -> int:
        """The number of LSH bands, over-provisioned so that candidates can be required to share several."""
        return math.ceil(
            1.8 * math.log(self.miss_rate) / math.log(1 - self._band_chance)
        )

    @property
    def least_shared_bands(self) -> int:
        """The minimum number of bands matching sets share, up to the miss rate. Boilerplate alone rarely reaches it."""
        bands, prob = self.bands, self._band_chance
        binomial_pmf = (
            math.comb(bands, n) * prob**n * (1 - prob) ** (bands - n)
            for n in range(bands + 1)
        )
        return next(
            n
            for n, cumulative_prob in enumerate(accumulate(binomial_pmf))
            if cumulative_prob > self.miss_rate
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
        offsets = np.arange(len(chunk) + 1)
        band_keys = shingle_sets.band_keys(similarity.bands, _BINS_PER_BAND)
        signature_columns = {
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets.each()), pa.binary()
            ),
            "size": shingle_sets.sizes,
            "buckets": pa.ListArray.from_arrays(
                offsets * similarity.bands, band_keys.ravel()
            ),
            "parity": pack_binary_runs(*shingle_sets.parities()),
        }
        yield pa.record_batch({"document": chunk["document"], **signature_columns})


def _get_bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's ``centre`` for nodes that share enough bands to have a match."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = stored(node_buckets.groupBy("bucket").count().filter("count > 1"))
    window = Window.partitionBy("node")
    members = stored(
        node_buckets.join(shared_buckets.hint("shuffle_hash"), "bucket")
        .select(
            "bucket",
            "node",
            F.sum("count").over(window).alias("company"),
            F.count("*").over(window).alias("bands"),
        )
        .filter(F.col("bands") >= similarity.least_shared_bands)
    )
    centres = stored(
        members.groupBy("bucket").agg(
            F.max(F.struct("company", "node"))["node"].alias("centre")
        )
    )
    return stored(members.join(centres, "bucket").select("bucket", "node", "centre"))


def _get_node_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``text``. A Bloom filter drops nearly all other texts before the shuffle."""
    bloom_filter = BloomFilter.of(nodes, F.xxhash64("document"), nodes.count())

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(bloom_filter.may_hold(batch["key"].to_numpy()))

    filtered = texts.withColumn("key", F.xxhash64("document")).mapInArrow(
        prefilter, f"{_DOCUMENT_FIELD_DDL}, text string, key long"
    )
    matched = filtered.join(nodes.hint("shuffle_hash"), "document")
    return stored(matched.dropDuplicates(["document"]).select("node", "text"))


def _build_star_cells(pairs: DataFrame) -> DataFrame:
    """Build cells that compare node ``a`` with its candidates ``b``, salting high-degree nodes across many cells."""
    cell = F.struct("a", partition_salt(pairs, "b")).alias("cell")
    members = pairs.select(cell, F.explode(F.array("a", "b")).alias("node")).distinct()
    is_probe = F.col("node") == F.col("cell.a")
    return members.withColumns({"probes": is_probe, "probed": ~is_probe})


def _flag_disconnected_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and ``apart``, which flags nodes not connected to the bucket's centre."""
    joined = members.join(components, "node", "left").join(
        components.toDF("centre", "central"), "centre", "left"
    )
    is_disconnected = F.coalesce("component", "node") != F.coalesce("central", "centre")
    return stored(
        joined.select("bucket", "node", "size", is_disconnected.alias("apart"))
    )


def _list_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per node and shingle. Shingles shared across components in a chunk get one row with a null node."""
    for chunk in iter_text_chunks(batches):
        shingle_sets = ShingleSets.of(chunk["text"], width)
        row_indices = lengths_to_run_ids(shingle_sets.sizes)
        components = chunk["component"].to_numpy()[row_indices]
        _, first_indices, inverse = np.unique(
            shingle_sets.hashes, return_index=True, return_inverse=True
        )
        is_shared = np.isin(
            inverse, inverse[components != components[first_indices[inverse]]]
        )
        selected = np.flatnonzero(
            ~is_shared | (first_indices[inverse] == np.arange(len(inverse)))
        )
        node_rows = chunk.select(["node", "component"]).take(
            pa.array(row_indices[selected], mask=is_shared[selected])
        )
        yield node_rows.append_column(
            "shingle", pa.array(shingle_sets.hashes[selected].view(np.int64))
        )


def _compute_similarity_slack(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` with ``leeway``, its slack against the similarity threshold.

    Shingles exclusive to a node's component cannot occur in any node outside it. Two nodes in different
    components can therefore match only if their slack values sum to at least 0.
    """
    list_shingles = partial(_list_shingles, width=similarity.shingle_words)
    node_texts = texts.select("node", "component", "text")
    shingles = node_texts.mapInArrow(
        list_shingles, "node long, component long, shingle long"
    )
    is_exclusive = (F.min("component") == F.max("component")) & (
        F.count("component") == F.count("*")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        is_exclusive.alias("own"),
        F.min("node").alias("node"),
        F.count("*").alias("holders"),
    )
    exclusive = stored(
        shingle_stats.filter("own").select(
            F.when(F.col("holders") > 1, F.col("shingle")).alias("shingle"), "node"
        )
    )
    multi_node = shingles.join(exclusive.dropna(), "shingle", "left_semi")
    counts = (
        exclusive.filter("shingle IS NULL")
        .select("node")
        .union(multi_node.select("node"))
        .groupBy("node")
        .count()
    )
    slack = (100 - similarity.percent) * F.col("size") - (
        100 + similarity.percent
    ) * F.coalesce("count", F.lit(0))
    return texts.join(counts, "node", "left").select("node", slack.alias("leeway"))


def _prune_bucket_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of buckets that have a disconnected node, pruning those that cannot gain an edge there."""
    unresolved = stored(
        members.groupBy("bucket")
        .agg(F.expr("bool_or(apart) AND count(*) > 1 AS open"))
        .filter("open")
    )
    candidates = members.join(unresolved, "bucket", "left_semi")
    node_slack = _compute_similarity_slack(
        stored(texts.join(candidates, "node", "left_semi")), similarity
    )
    with_slack = stored(candidates.join(node_slack, "node"))
    max_slack = stored(
        with_slack.groupBy("bucket").agg(F.max("leeway").alias("largest"))
    )
    return stored(
        with_slack.join(max_slack, "bucket")
        .filter("leeway + largest >= 0")
        .select(*members.columns)
    )


def _build_block_cells(members: DataFrame) -> DataFrame:
    """Build cells that compare each node disconnected from its bucket's centre once with every other bucket member."""
    is_disconnected, n_outer, n_inner, block, other_block = map(
        F.col, ("apart", "outer", "inner", "block", "other")
    )
    block_fraction = (1 + F.floor(F.col("size") / _SHINGLES_PER_NODE)) / _BLOCK_NODES
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum(block_fraction * is_disconnected.cast("int"))).alias("outer"),
        (F.floor(F.sum(block_fraction * (~is_disconnected).cast("int"))) + 1).alias(
            "inner"
        ),
    )
    node_hash = F.xxhash64("node")
    return (
        members.join(stored(block_counts.filter(n_outer > 0)), "bucket")
        .withColumn(
            "block",
            F.when(is_disconnected, F.pmod(node_hash, n_outer)).otherwise(
                n_outer + F.pmod(node_hash, n_inner)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_disconnected, n_outer + n_inner).otherwise(n_outer) - 1,
                )
            ),
        )
        .filter(block != other_block)
        .select(
            F.struct(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("cell"),
            "node",
            (block < other_block).alias("probes"),
            # An outer (disconnected) block is compared with itself in the cell it shares with the first inner block.
            ((block > other_block) | (other_block == n_outer)).alias("probed"),
        )
    )


def _by_cell(cells: DataFrame, details: DataFrame) -> DataFrame:
    """Join node details to the cells, then partition and sort by cell with probing nodes first."""
    return (
        cells.join(details, "node")
        .repartition("cell")
        .sortWithinPartitions("cell", F.desc("probes"), "node")
    )


class _CellMember(NamedTuple):
    """A node in a cell. Every member with ``probes`` set is compared with every member with ``probed`` set."""

    cell: dict | bytes
    node: int
    component: int
    size: int
    parity: bytes
    probes: bool
    probed: bool
    shingles: np.ndarray | None = None


class _ProbeBuffer:
    """A cell's probing members, buffered in memory while the task streams the remaining members."""

    def __init__(self, members: list[_CellMember], percent: int) -> None:
        self.members, self._percent = members, percent
        self.components = np.array([member.component for member in members], np.int64)
        self._nodes, self._sizes = (
            np.array([(member.node, member.size) for member in members], np.int64)
            .reshape(-1, 2)
            .T
        )
        widths = np.array([len(member.parity) for member in members])
        self._bitmaps = [
            (
                indices,
                np.stack(
                    [
                        np.frombuffer(members[index].parity, np.uint64)
                        for index in indices
                    ]
                ),
            )
            for indices in (
                np.flatnonzero(widths == width) for width in np.unique(widths)
            )
        ]

    def possible_partners(self, member: _CellMember) -> Iterator[int]:
        """Yield indices of buffered members in other components that pass the size and parity checks for ``member``."""
        sizes, percent = self._sizes, self._percent
        is_similar_size = 100 * np.minimum(sizes, member.size) >= percent * np.maximum(
            sizes, member.size
        )
        is_eligible = (
            is_similar_size
            & (self.components != member.component)
            & ((self._nodes < member.node) | (not member.probes))
        )
        for indices, bitmaps in self._bitmaps:
            if len(selected := np.flatnonzero(is_eligible[indices])):
                distances = hamming_distances(
                    bitmaps[selected], np.frombuffer(member.parity, np.uint64)
                )
                within_bound = (100 + percent) * distances <= (100 - percent) * (
                    sizes[indices[selected]] + member.size
                )
                yield from indices[selected[within_bound]].tolist()


def _cells(
    members: Iterator[_CellMember], percent: int
) -> Iterator[tuple[_ProbeBuffer, Iterator[_CellMember]]]:
    """Yield a buffer of probing members and an iterator of probed members for each cell."""
    for _, cell in groupby(members, attrgetter("cell")):
        buffered = []
        for member in cell:
            buffered.append(member)
            if not member.probes:
                break
        yield _ProbeBuffer([m for m in buffered if m.probes], percent), filter(
            attrgetter("probed"), chain(buffered, cell)
        )


def _iter_members(batch: pa.RecordBatch, *more: list) -> Iterator[_CellMember]:
    return map(
        _CellMember,
        *(batch[name].to_pylist() for name in _CellMember._fields[:-1]),
        *more,
    )


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[tuple[bytes, int, bool, bool]]:
    """Yield each cell's members that have a candidate match, as a new cell keyed by a hash of those members.

    This lets nodes that co-occur in many buckets be verified only once.
    """
    for probe_buffer, probed_members in _cells(
        chain.from_iterable(map(_iter_members, batches)), percent
    ):
        probe_indices, probed_nodes = set(), set()
        for member in probed_members:
            if candidate_indices := set(probe_buffer.possible_partners(member)):
                probe_indices |= candidate_indices
                probed_nodes.add(member.node)
        probing_nodes = {probe_buffer.members[index].node for index in probe_indices}
        cell_id = xxhash.xxh3_128_digest(
            repr((sorted(probing_nodes), sorted(probed_nodes))).encode()
        )
        yield from (
            (cell_id, node, node in probing_nodes, node in probed_nodes)
            for node in probing_nodes | probed_nodes
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield enough edges to connect all matching nodes in each cell, verified by exact Jaccard similarity."""
    chunks = iter_text_chunks(batches)
    members = (
        _iter_members(
            chunk, ShingleSets.of(chunk["text"], similarity.shingle_words).each()
        )
        for chunk in chunks
    )
    for probe_buffer, probed_members in _cells(
        chain.from_iterable(members), similarity.percent
    ):
        for member in probed_members:
            for index in probe_buffer.possible_partners(member):
                candidate = probe_buffer.members[index]
                component = probe_buffer.components[index]
                if component != member.component:
                    n_shared = len(
                        np.intersect1d(
                            candidate.shingles, member.shingles, assume_unique=True
                        )
                    )
                    if 100 * n_shared >= similarity.percent * (
                        candidate.size + member.size - n_shared
                    ):
                        probe_buffer.components[
                            probe_buffer.components == component
                        ] = member.component
                        yield candidate.node, member.node


def _map_batches_to_rows(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the tuples it yields as a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while columns := list(zip(*islice(results, _BLOCK_NODES))):
            yield pa.record_batch(
                dict(
                    zip(
                        (field.split()[0] for field in schema.split(",")),
                        map(list, columns),
                    )
                )
            )

    return rows.mapInArrow(map_partition, schema)


def _compute_components(links: DataFrame) -> DataFrame:
    linked_nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return stored(connected_components(linked_nodes, links).select("node", "component"))


def _cluster_similar_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for nodes with at least one match."""
    members = _get_bucket_members(nodes, similarity)
    candidates = stored(
        nodes.select("node", "document", "size", "parity").join(
            members, "node", "left_semi"
        )
    )
    candidate_texts = _get_node_texts(texts, candidates.select("node", "document"))

    def find_edges(cells: DataFrame, labelled_nodes: DataFrame) -> DataFrame:
        signatures = labelled_nodes.select("node", "component", "size", "parity")
        screen = partial(_screen_candidates, percent=similarity.percent)
        verify = partial(_verify_candidates, similarity=similarity)
        screened = _map_batches_to_rows(
            _by_cell(cells, signatures),
            screen,
            "cell binary, node long, probes boolean, probed boolean",
        )
        with_texts = _by_cell(
            screened.distinct(), candidate_texts.join(signatures, "node")
        )
        return stored(_map_batches_to_rows(with_texts, verify, "a long, b long"))

    centre_pairs = (
        members.filter("node != centre").select("centre", "node").toDF("a", "b")
    )
    star_edges = find_edges(
        _build_star_cells(centre_pairs),
        candidates.withColumn("component", F.col("node")),
    )
    components = _compute_components(star_edges)
    labelled_nodes = candidates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    flagged = _flag_disconnected_nodes(
        members.join(candidates.select("node", "size"), "node"), components
    )
    labelled_texts = candidate_texts.join(
        labelled_nodes.select("node", "component", "size"), "node"
    )
    block_edges = find_edges(
        _build_block_cells(_prune_bucket_members(flagged, labelled_texts, similarity)),
        labelled_nodes,
    )
    return (
        components
        if block_edges.isEmpty()
        else _compute_components(star_edges.union(block_edges))
    )


@stores_result
def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``document`` key, shingle set ``size`` and ``leader`` (the first document in its group)."""
    texts = docs.select(document_join_key().alias("document"), "text")
    schema = f"{_DOCUMENT_FIELD_DDL}, digest binary, size long, buckets array<long>, parity binary"
    signatures = stored(
        texts.mapInArrow(partial(_compute_signatures, similarity=similarity), schema)
    )
    first_signature = F.min(F.struct("document", "size", "buckets", "parity")).alias(
        "first"
    )
    distinct_sets = (
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(first_signature)
        .select("digest", "first.*")
    )
    # Sort so that node IDs are deterministic across task retries.
    nodes = stored(
        distinct_sets.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    clustered = stored(
        nodes.select("node", "digest", "document").join(
            _cluster_similar_nodes(texts, nodes, similarity), "node"
        )
    )
    component_leaders = stored(
        clustered.groupBy("component").agg(F.min("document").alias("leader"))
    )
    candidates = (
        clustered.join(component_leaders, "component")
        .select("digest", "leader")
        .union(nodes.select("digest", "document"))
    )
    leaders = stored(candidates.groupBy("digest").agg(F.min("leader").alias("leader")))
    with_leaders = signatures.join(leaders, "digest", "left")
    return with_leaders.select(
        "document", "size", F.coalesce("leader", "document").alias("leader")
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its connected component)
    and ``kept`` (whether the two IDs are equal).

    Text is split on ASCII whitespace with A-Z lowercased. Text with too few words for a full shingle becomes a single
    shingle. Null or blank text matches nothing. Rows with the same ID are grouped independently by their text, and
    null IDs sort last. Empty input produces empty output, and other columns are not read.
    """
    doc_id = F.col("document.doc_id")
    component_id = F.col("leader.doc_id")
    is_kept = doc_id.eqNullSafe(component_id)
    groups = _assign_duplicate_groups(docs, similarity).select(
        doc_id, "size", component_id, is_kept
    )
    return groups.toDF("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each group from :func:`find_near_duplicate_groups`, preserving all columns.

    Rows with the same ID and text are deduplicated to one row.
    """
    document_col, row_number_col = unique_column_names(docs, "document", "copy")
    leaders = (
        _assign_duplicate_groups(docs, similarity)
        .filter("document = leader")
        .select(F.col("leader").alias(document_col))
    )
    return (
        docs.withColumn(document_col, document_join_key())
        .join(leaders.hint("shuffle_hash"), document_col, "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(document_col).orderBy(document_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(document_col, row_number_col)
    )
