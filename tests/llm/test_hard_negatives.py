import math
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelmoss.llm import queries, strassen
from keelmoss.llm.hard_negatives import (
    TopKHeaps,
    MiningConfig,
    _iter_tiles,
    mine_hard_negatives,
)
from tests.builders import NAN, collect_row_counts, configured, make_df, values
from tests.llm.corpora import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_hard_negatives(anchors, candidates, mining=MiningConfig()):
    def quantize_valid_rows(rows):
        for vec_id, vector, label in rows:
            is_complete = None not in (vec_id, vector, label, *(vector or ()))
            if is_complete and all(abs(mining.scale * x) < 2**63 for x in vector):
                yield vec_id, [math.floor(mining.scale * x) for x in vector], label

    quantized_candidates = list(quantize_valid_rows(candidates))
    for anchor_id, anchor_vector, anchor_label in quantize_valid_rows(anchors):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in quantized_candidates
        ]
        ranked = [
            row
            for row in sorted(scored, key=lambda row: (-row[0], row[1]))
            if abs(row[0]) < 2**63
        ]
        ranked = [
            (score, vec_id, label == anchor_label)
            for score, vec_id, label in ranked
            if vec_id != anchor_id
        ]
        for positive_score, positive_id, _ in [row for row in ranked if row[2]][
            : mining.positives
        ]:
            low, high = (
                mining.least_percent * positive_score,
                mining.most_percent * positive_score,
            )
            negatives = [
                row for row in ranked if not row[2] and low <= 100 * row[0] <= high
            ][: mining.negatives]
            for rank, (score, negative_id, _) in enumerate(negatives, start=1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@settings(deadline=None)
@given(
    st.tuples(*[st.integers(0, 19)] * 3), st.integers(1, 8), st.sampled_from([9, 2**62])
)
def test_strassen_matches_matmul_for_any_shape_even_on_overflow(
    shape, leaf_size, max_value
):
    rng = np.random.default_rng(shape)
    left = rng.integers(-max_value, max_value, shape[:2])
    right = rng.integers(-max_value, max_value, shape[1:])
    assert np.array_equal(strassen.multiply(left, right, leaf_size), left @ right)


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    sizes, multiply = [], strassen.multiply
    monkeypatch.setattr(
        strassen,
        "multiply",
        lambda left, *args: sizes.append(len(left)) or multiply(left, *args),
    )
    multiply(*np.ones((2, 64, 64), np.int64))
    assert Counter(sizes) == {32: 7, 16: 49}


@given(
    st.lists(st.tuples(st.integers(-3, 3), st.integers(-5, 5)), min_size=1),
    st.integers(1, 4),
)
def test_heap_merge_is_independent_of_batch_size(entries, batch_size):
    heaps = TopKHeaps(1, 3)
    for start in range(0, len(entries), batch_size):
        scores, ids = np.array(entries[start : start + batch_size]).T
        heaps.merge(np.array([0]), scores[None], ids[None])
    actual = [
        (row["score"], row["id"]) for row in heaps.entries(np.array([0]), 0).to_pylist()
    ]
    assert actual[::-1] == sorted(entries, key=lambda entry: (-entry[0], entry[1]))[:3]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=5),
    st.integers(1, 6),
    st.sampled_from([2, 1000]),
)
def test_heap_offer_keeps_top_k_eligible_scores_across_tiles(widths, k, score_bound):
    rng, heaps, offered = np.random.default_rng(widths), TopKHeaps(4, k), []
    for width in widths:
        scores, ids = rng.integers(-score_bound, score_bound, (4, width)), np.sort(
            rng.integers(-30, 30, width)
        )
        eligible = rng.random((4, width)) < [[0], [0.1], [0.5], [1]]
        heaps.offer(scores, ids, eligible)
        offered += [
            (heap, -scores[heap, col], ids[col])
            for heap, col in zip(*np.nonzero(eligible))
        ]
    actual = sorted(
        (row["anchor"], -row["score"], row["id"])
        for row in heaps.entries(np.arange(4), 0).to_pylist()
    )
    assert actual == [
        entry
        for heap in range(4)
        for entry in sorted(item for item in offered if item[0] == heap)[:k]
    ]


def test_negative_score_bounds_are_inclusive(spark):
    rows = [(0, [1.0], 0), (1, [100.0], 0), (2, [-100.0], 0), (3, [0.5], 0)]
    rows += [
        (100 + abs(score), [float(score)], 1) for score in (-50, 0, 29, 30, 90, 91)
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    assert values(
        mine_hard_negatives(
            vectors_df.filter("vec_id = 0"), vectors_df, MiningConfig(scale=1)
        )
    ) == [
        (0, 1, 1, 190, 100, 90),
        (0, 1, 2, 130, 100, 30),
        (0, 3, 1, 100, 0, 0),
    ]


@pytest.mark.parametrize("lanes, block_bytes", [(1, 1 << 30), (8, 100_000)])
def test_ties_and_edge_cases_match_reference_for_any_partitioning(
    spark, lanes, block_bytes
):
    rng = random.Random(2)
    shared_vector = [rng.uniform(-1, 1) for _ in range(37)]
    rows = [
        (n, [rng.randint(-2, 2) / 256 for _ in range(37)], min(rng.randrange(6), 3))
        for n in range(1100)
    ]
    rows += [(n, shared_vector, n % 3) for n in range(1100, 1200)]
    edge_cases = [
        (2000, None, 1),
        (2001, shared_vector, None),
        (None, shared_vector, 1),
        (2002, [1.0, None], 1),
        (2003, [NAN], 1),
    ]
    edge_cases += [
        (2004, [math.inf], 1),
        (2005, [], 1),
        (2006, [0.0] * 37, 2),
        (2007, shared_vector * 9, 0),
        (2008, shared_vector, 77),
    ]
    edge_cases += [
        (2009, [1e300], 1),
        (2010, [1e9], 1),
        (2011, [2e9], 1),
        (2012, [4e4], 1),
        (2013, [3e4], 2),
    ]
    edge_cases += [
        (-(2**63), shared_vector, 1),
        (2**63 - 1, shared_vector, 2),
        rows[7],
        (14, rows[15][1], 0),
    ]
    anchors = rows[::7] + edge_cases
    candidates = rows + edge_cases
    with configured(spark, {"spark.sql.shuffle.partitions": str(lanes)}):
        input_dfs = (
            with_clashing_columns(make_df(spark, VECTORS_SCHEMA, data))
            for data in (anchors, candidates)
        )
        triplets_df = mine_hard_negatives(*input_dfs, block_bytes=block_bytes)
    assert collect_row_counts(triplets_df) == Counter(
        reference_hard_negatives(anchors, candidates)
    )


def test_long_vector_is_included_without_padding_a_whole_tile(spark):
    rows = [
        (n, [n % 17 / 16, n % 5 / 4] * (100_000 if n == 500 else 1), n % 3)
        for n in range(1024)
    ]
    batch = [
        {"cell": 0, "anchor": None, "id": n, "embedding": vector}
        for n, vector, _ in rows
    ]
    tiles = [tile for *_, tile in _iter_tiles([pa.RecordBatch.from_pylist(batch)], 256)]
    assert [n for tile in tiles for n in tile["id"]] == list(range(1024))
    assert max(tile.vectors.nbytes for tile in tiles) <= 16 << 20
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    assert collect_row_counts(queries.build_training_triplets(vectors_df)) == Counter(
        reference_hard_negatives(rows[::100], rows)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0], 0)], [(0, [NAN], 0), (1, [NAN], 0)]],
    ids=["none", "alone", "NaN"],
)
def test_returns_no_triplets_without_a_positive(spark, rows):
    assert queries.build_training_triplets(
        make_df(spark, VECTORS_SCHEMA, rows)
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
    )
    expected = sorted(connection.sql(queries.TRAINING_TRIPLETS_SQL).fetchall())
    assert expected and values(queries.training_triplets(spark, sample_dir)) == expected
