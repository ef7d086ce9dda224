"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

A learned rotation maps each vector to a binary code, and each substring of the code keys one hash table. The tables
are partitioned into cells, and a query is sent only to the cells it probes. Each query flips progressively more bits
until it has retrieved every code within a Hamming radius likely to contain all its neighbours. This stage shuffles
only codes. The embeddings are then shuffled once to rerank the candidates within the radius.

Cost depends on the distance to the neighbours. Queries with close neighbours finish after a few probes. Vectors with
no structure need a wide radius, in which case the probes visit every code a few times.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelmoss.llm.arrays import (
    pack_binary_runs,
    flatten_text_bytes,
    lengths_to_run_ids,
    ranges,
)
from keelmoss.llm.frames import (
    Batches,
    SaltedCogroup,
    get_shuffle_partitions,
    stored,
    stores_result,
)
from keelmoss.llm.hamming import (
    WORD_BITS,
    CellIndex,
    Substrings,
    encode,
    learn_rotation,
    compute_search_radii,
)
from keelmoss.sources.files import HadoopFolder

_HIT_SCHEMA = "query_id long, vec_id long, score double"
_CANDIDATE_CODE_SCHEMA = "name long, ids long, distance int, vec_id long"
_SHARD_COMPONENTS = 1 << 22
_CELL_CODES = 1 << 18
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``size`` valid vectors, with their ``vec_id``, ``embedding`` and ``code`` in ``rows``."""

    rows: DataFrame
    size: int
    rotation: np.ndarray

    def save(self, path: str) -> None:
        """Write the index to a new directory for reuse across sessions. An existing index is never overwritten.

        The rotation is written last, so a partially written index cannot be loaded.
        """
        self.rows.write.parquet(f"{path}/vectors")
        metadata = {"size": self.size, "rotation": self.rotation.tolist()}
        HadoopFolder(self.rows.sparkSession, path).create_json("index.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by :meth:`save`."""
        metadata = HadoopFolder(spark, path).read_json("index.json")
        return cls(
            spark.read.parquet(f"{path}/vectors"),
            metadata["size"],
            np.array(metadata["rotation"]),
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _to_padded_matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a float64 matrix, zero-padded to at least ``width`` columns, and its rows' L2 norms.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, sizes.max(initial=0))))
    matrix[lengths_to_run_ids(sizes), ranges(0, sizes)] = vectors.flatten().to_numpy()
    np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _with_codes(vectors: DataFrame, rotation: np.ndarray) -> DataFrame:
    def encode_embeddings(embeddings: pa.Array) -> pa.Array:
        return pack_binary_runs(
            encode(_to_padded_matrix(embeddings, len(rotation))[0], rotation),
            np.arange(len(embeddings) + 1),
        )

    return vectors.withColumn(
        "code", F.arrow_udf(encode_embeddings, "binary")("embedding")
    )


def build_index(
    vectors: DataFrame, bits: int = 256, sample_rows: int = 4096, seed: int = 0
) -> VectorIndex:
    """Give every usable row of ``vec_id`` and ``embedding`` a code of ``bits``, a multiple of 64.

    The rotation is learned from at most ``sample_rows`` vectors, drawn by hash. Rows without an id take no part,
    nor do vectors that are null, empty or zero or hold a null or non-finite component. Shorter vectors are padded
    with zeros. Other columns are not read.
    """
    if bits < 1 or bits % WORD_BITS:
        raise ValueError(f"bits must be a positive multiple of {WORD_BITS}")
    valid_vectors = _filter_valid_vectors(vectors)
    size, width = valid_vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    row_hash = F.xxhash64(F.lit(seed), "vec_id", "embedding")
    sampled = valid_vectors.filter(
        F.pmod(row_hash, F.lit(max(1, size // (2 * sample_rows)))) == 0
    )
    matrix, norms = _to_padded_matrix(
        sampled.orderBy(row_hash)
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks(),
        width,
    )
    rotation = learn_rotation(matrix / norms[:, None], bits, seed)
    return VectorIndex(stored(_with_codes(valid_vectors, rotation)), size, rotation)


class _Vectors:
    """An index shard or query batch held as NumPy arrays."""

    def __init__(self, rows: pa.RecordBatch, width: int) -> None:
        self.ids = rows["vec_id"].to_numpy()
        matrix, self.lengths = _to_padded_matrix(rows["embedding"], width)
        self.matrix = matrix[:, :width]

    def nearest(
        self, rows: np.ndarray, queries: "_Vectors", query_index: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of ``rows`` and their exact cosine scores, one per ID, excluding the query's own ID."""
        rows = rows[self.ids[rows] != queries.ids[query_index]]
        scores = (self.matrix[rows] * queries.matrix[query_index]).sum(axis=1) / (
            self.lengths[rows] * queries.lengths[query_index]
        )
        best_by_id: dict[int, int] = {}
        for position in np.lexsort((self.ids[rows], -scores)):
            if len(best_by_id) == k:
                break
            best_by_id.setdefault(self.ids[rows[position]], position)
        return rows[list(best_by_id.values())], scores[list(best_by_id.values())]


def _unpack_codes(rows: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        flatten_text_bytes(rows["code"])[0].tobytes(), np.uint64
    ).reshape(len(rows), -1)


def _assign_cells(
    rows: pa.RecordBatch,
    row_indices: np.ndarray,
    buckets: np.ndarray,
    substrings: Substrings,
) -> pa.RecordBatch:
    bucketed = rows.take(row_indices).append_column("bucket", pa.array(buckets))
    return bucketed.append_column("key", pa.array(buckets >> substrings.local_bits))


def _index_codes(batches: Batches, substrings: Substrings) -> Batches:
    for batch in batches:
        row_indices = np.repeat(np.arange(len(batch)), substrings.tables)
        yield _assign_cells(
            batch,
            row_indices,
            substrings.buckets(_unpack_codes(batch)).ravel(),
            substrings,
        )


def _generate_probes(batches: Batches, substrings: Substrings) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch[start : start + _QUERY_BATCH_SIZE]
            buckets, flips_left = zip(
                *map(
                    substrings.probes,
                    substrings.buckets(_unpack_codes(queries)),
                    queries["flips"].tolist(),
                )
            )
            probes = _assign_cells(
                queries,
                lengths_to_run_ids(list(map(len, flips_left))),
                np.concatenate(buckets),
                substrings,
            )
            yield probes.append_column("left", pa.array(np.concatenate(flips_left)))


def _probe_cell(
    filed: pa.RecordBatch,
    probes: Batches,
    substrings: Substrings,
    k: int,
    widened: np.ndarray,
) -> Batches:
    """Yield the codes within each query's radius, narrowing the radius if this cell alone has enough close matches.

    To avoid duplicates, a code is emitted only from the table where its substring is closest to the query's.
    """
    codes = _unpack_codes(filed)
    id_counts = filed["ids"].to_numpy()
    cell = CellIndex(substrings, codes, filed["bucket"].to_numpy())
    code_metadata = filed.select(["name", "ids"])
    for batch in probes:
        matches = []
        probe_params = (batch[name].tolist() for name in ("bucket", "left", "radius"))
        for code, bucket, flips_left, radius in zip(
            _unpack_codes(batch), *probe_params
        ):
            rows, distances = cell.probe(code, bucket, flips_left)
            sufficient_radii = np.flatnonzero(
                np.cumsum(np.bincount(distances, id_counts.take(rows))) > k
            )
            selected = np.flatnonzero(
                distances <= min([radius, *widened[sufficient_radii[:1]]])
            )
            nearest_table = np.bitwise_count(
                substrings.values(codes[rows[selected]] ^ code)
            ).argmin(axis=1)
            selected = selected[nearest_table == bucket >> substrings.width]
            matches.append((rows[selected], distances[selected]))
        rows, distances = zip(*matches)
        hits = code_metadata.take(np.concatenate(rows)).append_column(
            "distance", pa.array(np.concatenate(distances))
        )
        yield hits.append_column(
            "vec_id", batch["vec_id"].take(lengths_to_run_ids(list(map(len, rows))))
        )


def _find_candidate_codes(
    queries: DataFrame, rows: DataFrame, bits: int, k: int, margin: float
) -> DataFrame:
    """Return each query's ``vec_id`` with the hash (``name``) of every code within its search radius.

    The radius is the smallest Hamming distance that covers more than ``k`` IDs, plus a margin.
    """
    ranked = rows.select(
        "code",
        F.row_number()
        .over(Window.partitionBy("vec_id").orderBy("code"))
        .alias("place"),
    )
    codes = stored(
        ranked.groupBy("code", F.xxhash64("code").alias("name")).agg(
            F.expr("count_if(place = 1) AS ids")
        )
    )
    substrings = Substrings.sized_for(bits, codes.count())
    search_radii = compute_search_radii(bits, margin)
    cell_ddl = "bucket long, key long"
    indexed_codes = codes.mapInArrow(
        partial(_index_codes, substrings=substrings),
        f"code binary, name long, ids long, {cell_ddl}",
    )
    tables = SaltedCogroup(indexed_codes, _CELL_CODES, "name")
    generate_probes = partial(_generate_probes, substrings=substrings)
    probe_cell = partial(_probe_cell, substrings=substrings, k=k, widened=search_radii)

    pending = queries.select(
        "vec_id", "code", F.lit(1).alias("flips"), F.lit(bits).alias("radius")
    )
    results = []
    while not results or not pending.isEmpty():
        probes = pending.mapInArrow(
            generate_probes,
            f"vec_id long, code binary, flips int, radius int, {cell_ddl}, left int",
        )
        hits = stored(tables.meet(probes, probe_cell, _CANDIDATE_CODE_SCHEMA))
        running_count = F.sum(F.sum("ids")).over(
            Window.partitionBy("vec_id").orderBy("distance")
        )
        sufficient_radii = (
            hits.groupBy("vec_id", "distance")
            .agg(running_count.alias("within"))
            .filter(F.col("within") > k)
        )
        required_radii = sufficient_radii.groupBy("vec_id").agg(
            F.get(F.lit(search_radii), F.min("distance")).alias("needed")
        )
        updated = stored(
            pending.join(required_radii, "vec_id", "left").withColumn(
                "radius", F.least("radius", "needed")
            )
        )
        required_flips = F.floor(F.col("radius") / substrings.tables).cast("int")
        is_done = required_flips <= F.col("flips")
        results.append(
            hits.join(updated.filter(is_done), "vec_id")
            .filter("distance <= radius")
            .select("vec_id", "name")
        )
        pending = (
            updated.filter(~is_done)
            .withColumn("flips", F.least(required_flips, 2 * F.col("flips") + 1))
            .drop("needed")
        )
    return reduce(DataFrame.union, results)


def _rerank(indexed: pa.RecordBatch, batches: Batches, width: int, k: int) -> Batches:
    """Yield each query's top ``k`` in a shard, restricted to the code hashes in ``names`` if that column exists."""
    filter_by_code = "names" in indexed.column_names
    indexed = indexed.sort_by("name") if filter_by_code else indexed
    shard = _Vectors(indexed, width)
    for batch in batches:
        queries, matches = _Vectors(batch, width), []
        for query_index in range(len(batch)):
            if not filter_by_code:
                rows = np.arange(len(indexed))
            else:
                hashes = indexed["name"].to_numpy()
                candidates = batch["names"][query_index].values.to_numpy()
                starts = np.searchsorted(hashes, candidates)
                ends = np.searchsorted(hashes, candidates, side="right")
                rows = ranges(starts, ends - starts)
            matches.append(shard.nearest(rows, queries, query_index, k))
        top_rows, scores = zip(*matches)
        hits = {
            "vec_id": shard.ids[np.concatenate(top_rows)],
            "score": np.concatenate(scores),
        }
        yield pa.record_batch(
            {"query_id": np.repeat(queries.ids, list(map(len, top_rows))), **hits}
        )


def _find_top_k(rows: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """Return each query's top ``k`` matches, ranked across the shards that share its ``key``."""
    shards = SaltedCogroup(rows.drop("code"), 1 + _SHARD_COMPONENTS // width, "vec_id")
    hits = shards.meet(
        queries.drop("code"), partial(_rerank, width=width, k=k), _HIT_SCHEMA
    )
    best_scores = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best_scores.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _prepare_distinct_queries(queries: DataFrame, index: VectorIndex) -> DataFrame:
    distinct_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    return stored(_with_codes(distinct_queries, index.rotation))


@stores_result
def nearest_neighbours(
    queries: DataFrame, index: VectorIndex, k: int, margin: float = 2.0
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact cosine similarity).

    Queries use the same schema as the input to :func:`build_index`, and invalid queries return no results. A query
    never matches its own ID, and returns all other IDs if there are fewer than ``k``. Ties go to the smaller ID.
    Duplicate IDs in the index are scored by their closest vector. Duplicate query IDs use the vector that sorts first.

    Args:
        margin: The number of standard deviations by which the radius exceeds the distance to the ``k`` nearest codes.
            A margin of 2 gives about 99% recall, which can be measured with :func:`compute_recall`.
    """
    (width, bits), distinct_queries = index.rotation.shape, _prepare_distinct_queries(
        queries, index
    )
    # Among identical vectors, only the k + 1 smallest IDs can be neighbours. Tasks drop the rest before the shuffle.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    rows = stored(
        index.rows.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
        .distinct()
    )
    shard_key = F.pmod(
        "name",
        F.lit(
            max(
                get_shuffle_partitions(queries),
                math.ceil(index.size * width / _SHARD_COMPONENTS),
            )
        ),
    )
    candidates = _find_candidate_codes(distinct_queries, rows, bits, k, margin)
    shard_candidates = candidates.groupBy("vec_id", shard_key.alias("key")).agg(
        F.collect_list("name").alias("names")
    )
    sharded_rows = rows.withColumn("name", F.xxhash64("code")).withColumn(
        "key", shard_key
    )
    return _find_top_k(
        sharded_rows, shard_candidates.join(distinct_queries, "vec_id"), width, k
    )


@stores_result
def exact_neighbours(queries: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Compute the exact result that :func:`nearest_neighbours` approximates, by brute-force search of every shard."""
    keyed_inputs = (
        rows.withColumn("key", F.lit(0))
        for rows in (index.rows, _prepare_distinct_queries(queries, index))
    )
    return _find_top_k(*keyed_inputs, len(index.rotation), k)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    n_found, n_expected = joined.agg(F.count("rank"), F.count("*")).first()
    return n_found / n_expected if n_expected else 1.0
