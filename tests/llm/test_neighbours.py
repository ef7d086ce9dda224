import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from keelmoss.llm import queries
from keelmoss.llm.hamming import (
    CellIndex,
    Substrings,
    encode,
    learn_rotation,
    compute_search_radii,
)
from keelmoss.llm.neighbours import (
    VectorIndex,
    build_index,
    exact_neighbours,
    nearest_neighbours,
    compute_recall,
)
from tests.builders import make_df, values
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows)


def reference_knn(matrix, query_ids, k):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for query in query_ids:
        cosines = (unit_vectors * unit_vectors[query]).sum(axis=1)
        nearest = [row for row in np.argsort(-cosines, kind="stable") if row != query][
            :k
        ]
        yield from (
            (query, rank, row, pytest.approx(cosines[row], abs=1e-12))
            for rank, row in enumerate(nearest, 1)
        )


def get_probe_matches(substrings, codes, query, max_flips):
    """Return (row, Hamming distance) for each probe match of one query code across all cells, including duplicates."""
    buckets, matches = substrings.buckets(codes), []
    for bucket, remaining_flips in zip(*substrings.probes(buckets[query], max_flips)):
        table_buckets = buckets[:, bucket >> substrings.width]
        cell_rows = np.flatnonzero(
            table_buckets >> substrings.local_bits == bucket >> substrings.local_bits
        )
        rows, distances = CellIndex(
            substrings, codes[cell_rows], table_buckets[cell_rows]
        ).probe(codes[query], bucket, remaining_flips)
        matches += zip(cell_rows[rows], distances)
    return matches


@pytest.mark.parametrize("substrings", [Substrings(4, 16, 16), Substrings(5, 12, 9)])
def test_probing_finds_every_code_within_the_radius(substrings):
    rng = np.random.default_rng(1)
    codes = np.packbits(
        rng.random((3000, 64)) < rng.random((3000, 1)) / 2, axis=1
    ).view(np.uint64)
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for max_flips in range(6):
        matches = dict(get_probe_matches(substrings, codes, 0, max_flips))
        assert all(distance == distances[row] for row, distance in matches.items())
        assert (
            set(np.flatnonzero(distances < substrings.tables * (max_flips + 1)))
            <= matches.keys()
        )


def test_candidate_count_grows_sublinearly_for_clustered_vectors():
    def count_candidates(size):
        rng = np.random.default_rng(size)
        vectors = np.repeat(
            rng.standard_normal((size // 10, 64)), 10, axis=0
        ) + 0.2 * rng.standard_normal((size, 64))
        codes = encode(vectors, learn_rotation(vectors[:0], 256))
        substrings = Substrings.sized_for(256, size)
        radius = compute_search_radii(256, 2.0)[
            np.sort(np.bitwise_count(codes ^ codes[0]).sum(axis=1))[5]
        ]
        return len(get_probe_matches(substrings, codes, 0, radius // substrings.tables))

    assert count_candidates(64 * 1000) < 8 * count_candidates(1000)


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    rng = np.random.default_rng(2)
    sample = rng.standard_normal((6, 32))[
        rng.integers(6, size=500)
    ] + 0.2 * rng.standard_normal((500, 32))
    learned = learn_rotation(sample, 32)
    initial = learn_rotation(sample[:0], 32)
    assert learned.T @ learned == pytest.approx(np.eye(32), abs=1e-9)
    assert np.abs(sample @ learned).mean() > 1.05 * np.abs(sample @ initial).mean()


def test_searches_clustered_and_duplicate_vectors_across_shards(spark, monkeypatch):
    monkeypatch.setattr("keelmoss.llm.neighbours._SHARD_COMPONENTS", 100 * 24)
    monkeypatch.setattr("keelmoss.llm.neighbours._CELL_CODES", 150)
    monkeypatch.setattr("keelmoss.llm.hamming._CELL_BITS", 8)
    rng = np.random.default_rng(3)
    matrix = (
        rng.standard_normal((20, 24))[rng.integers(20, size=1200)]
        + 0.3 * rng.standard_normal((1200, 24))
        + 1
    )
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, sample_rows=200)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    exact_df = exact_neighbours(queries_df, index, 5).cache()
    approx_df = nearest_neighbours(queries_df, index, 5)
    assert values(exact_df) == list(reference_knn(matrix, range(0, 1200, 10), 5))
    assert index.size == 1200 and compute_recall(approx_df, exact_df) >= 0.95
    assert values(approx_df.filter("query_id = 30"), "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 6),
        (4, 9),
        (5, 12),
    ]


def test_skips_invalid_vectors_and_returns_all_valid_ones(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (2, [0.0, 1.0]),
        (3, [1e-300]),
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(
            spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    neighbours_df = nearest_neighbours(vectors_df, build_index(vectors_df), 5)
    assert values(neighbours_df.filter("query_id = 0")) == [
        (0, 1, 3, 1.0),
        (0, 2, 2, 0.6),
        (0, 3, 1, -1.0),
    ]
    assert values(neighbours_df.groupBy("query_id").count()) == [
        (query, 3) for query in range(4)
    ]


def test_saved_index_round_trips_and_is_not_overwritten(spark, tmp_path):
    matrix = np.random.default_rng(4).standard_normal((6, 8))
    path = str(tmp_path / "index")
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df)
    index.save(path)
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(path)
    loaded = VectorIndex.load(spark, path)
    assert loaded.size == 6 and (loaded.rotation == index.rotation).all()
    assert values(nearest_neighbours(vectors_df, loaded, 5)) == list(
        reference_knn(matrix, range(6), 5)
    )


def test_empty_index_returns_no_rows_and_invalid_bit_count_is_rejected(spark):
    empty_index = build_index(make_vectors_df(spark, []))
    assert nearest_neighbours(
        make_vectors_df(spark, [(1, [1.0, 2.0])]), empty_index, 5
    ).isEmpty()
    with pytest.raises(ValueError, match="multiple of 64"):
        build_index(make_vectors_df(spark, []), bits=20)


def test_recall_on_unclustered_sample_vectors(spark, sample_dir):
    ids, embeddings = zip(
        *values(
            queries.read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    exact = {
        (query, row): score
        for query, _, row, score in reference_knn(np.array(embeddings), ids[::50], 5)
    }
    approximate = {
        (query, row): score
        for query, _, row, score in values(queries.nearest_vectors(spark, sample_dir))
    }
    assert len(approximate) == len(exact)
    assert sum(
        approximate.get(pair) == score for pair, score in exact.items()
    ) >= 0.95 * len(exact)
