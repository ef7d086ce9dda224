import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from keelmoss.llm import near_dedup, queries
from keelmoss.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from keelmoss.llm.shingles import ShingleSets, hamming_distances
from tests.builders import collect_row_counts, values
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    split_words,
)


def extract_shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def reference_near_dedup(rows, width):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets, roots = [extract_shingles(row[1], width) for row in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots = [min_root if root == max_root else root for root in roots]
    return Counter(
        (row[0], len(shingles), rows[root_idx][0], rows[root_idx][0] == row[0])
        for row, shingles, root_idx in zip(rows, shingle_sets, roots)
    )


def run_reference_sql(rows):
    connection = duckdb.connect()
    connection.register(
        "documents", pa.table(dict(zip(("doc_id", "text"), zip(*rows))))
    )
    return Counter(connection.sql(queries.NEAR_DUPLICATES_SQL).fetchall())


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def test_shingle_set_sizes_match_reference():
    texts = [row[1] for row in make_edge_case_rows()] + [
        "a b c",
        "a b c d",
        "A b c d a B c d a",
        "a",
    ]
    assert ShingleSets.of(pa.array(texts), 4).sizes.tolist() == [
        len(extract_shingles(text, 4)) for text in texts
    ]


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    texts = [
        make_numbered_words(f"p{pair}w", 0, end)
        for pair in range(40)
        for end in (size, size * 4 // 5)
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    sketches, (parities, offsets) = shingle_sets.sketches(192), shingle_sets.parities()
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert (
        jaccard_estimates.mean() == pytest.approx(0.8, abs=0.02)
        and jaccard_estimates.std() < 0.04
    )
    assert not (sketches[:-2] == sketches[2:]).any()
    bitmaps = np.split(parities.view(np.uint64), offsets[1:-1] // 8)
    distances = [
        hamming_distances(left[None], right)[0]
        for left, right in zip(bitmaps[::2], bitmaps[1::2])
    ]
    assert max(distances) <= size // 5 < 1.2 * np.mean(distances)


def test_lsh_band_count_depends_on_similarity_threshold():
    assert (SimilarityConfig().bands, SimilarityConfig().least_shared_bands) == (48, 5)
    assert (
        SimilarityConfig(percent=50).bands > 300
        and SimilarityConfig(percent=100).least_shared_bands >= 1
    )
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)


def test_groups_match_reference_on_skewed_buckets_chains_and_borderline_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_NODES", 16)
    rng = random.Random(1)
    at_and_below_threshold = [
        make_numbered_words(prefix, 0, 3 + n)
        for prefix in "ab"
        for n in (100, 80 - (prefix == "b"))
    ]
    chain = [make_numbered_words("c", 8 * step, 8 * step + 100) for step in range(12)]
    # A shared passage hashes these texts into the same buckets. Only those with the same ending are near-duplicates.
    duplicate_pairs = [
        f"{make_numbered_words('d', 0, 100)} {make_numbered_words(f'e{n // 2}x', 0, 16)} f{n}"
        for n in range(80)
    ]
    noisy_copies = [
        " ".join(
            f"g{position}" if rng.random() > 0.025 else f"h{rng.random()}"
            for position in range(120)
        )
        for _ in range(120)
    ]
    texts = [
        *at_and_below_threshold,
        *chain,
        *duplicate_pairs,
        *noisy_copies,
        *["The same text"] * 90,
        "the  SAME\ttext",
        "the same",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, "the same")]
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows)), SimilarityConfig(shingle_words=4)
    )
    assert collect_row_counts(groups_df) == reference_near_dedup(rows, 4)


@pytest.mark.parametrize("count, shared, own", [(600, 100, 14), (60, 4800, 1200)])
def test_shared_boilerplate_does_not_trigger_block_comparisons(
    spark, monkeypatch, count, shared, own
):
    original_by_cell = near_dedup._by_cell
    row_counts = []

    def spy_by_cell(cells, details):
        row_counts.append(cells.count())
        return original_by_cell(cells, details)

    monkeypatch.setattr(near_dedup, "_by_cell", spy_by_cell)
    rows = [
        (
            n,
            f"{make_numbered_words('a', 0, shared)} {make_numbered_words(f'b{n}x', 0, own)}",
        )
        for n in range(count)
    ]
    assert (
        find_near_duplicate_groups(documents(spark, rows)).filter("kept").count()
        == count
    )
    _, centre_stage_count, *block_stage_counts = row_counts
    assert centre_stage_count <= count and block_stage_counts == [0, 0]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_numbered_words("a", 0, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (None, text),
        (4, "other"),
        (4, "other"),
        (4, "third"),
        (5, ""),
        (6, ""),
    ]
    docs_df = with_clashing_columns(documents(spark, [*rows, (7, None)]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert values(deduplicated_df, "doc_id", "text") == [
        rows[1],
        (4, "other"),
        (4, "third"),
        (5, ""),
        (6, ""),
        (7, None),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_keeps_clashing_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sql_matches_reference_on_short_texts_chains_and_borderline_pairs():
    short_texts = [
        None,
        "",
        " \t",
        "a",
        "A",
        "a b c",
        "a  B\nc",
        "a b c d",
        "a b c d a b c d",
        "É",
        "é",
    ]
    at_and_below_threshold = [
        make_numbered_words(prefix, 0, 3 + n)
        for prefix in "ab"
        for n in (100, 80 - (prefix == "b"))
    ]
    chain = [make_numbered_words("c", 8 * step, 8 * step + 100) for step in range(12)]
    rows = list(enumerate([*short_texts, *at_and_below_threshold, *chain]))
    assert run_reference_sql(rows) == reference_near_dedup(rows, 4)


def test_sample_groups_match_reference_and_sql(spark, sample_dir):
    rows = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert (
        collect_row_counts(queries.near_duplicates(spark, sample_dir))
        == reference_near_dedup(rows, 4)
        == run_reference_sql(rows)
    )
