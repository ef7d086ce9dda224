import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelmoss.llm.arrays import GOLDEN_RATIO_64, mix64
from keelmoss.llm.fingerprints import (
    fingerprint,
    estimate_jaccard_similarity,
    extract_phrases,
)
from keelmoss.llm.parsing import parse
from tests.builders import make_df, values
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)


def parse_phrases(texts, text_index):
    """Return the (hash, start, length) of each phrase in ``texts[text_index]``, grouped by parse level."""
    levels = (
        [
            tuple(phrase)
            for index, *phrase in zip(
                level.texts, level.names, level.starts, level.lengths
            )
            if index == text_index
        ]
        for level in parse(pa.array(texts, pa.string()))
    )
    return [level for level in levels if level]


@given(
    st.text("ab é", min_size=1, max_size=200),
    st.none() | st.text("ab", max_size=9),
    st.text("ab", max_size=9),
)
@settings(deadline=None)
def test_parse_levels_cover_text_at_least_halve_in_size_and_ignore_adjacent_texts(
    text, prev_text, next_text
):
    levels = parse_phrases([text], 0)
    text_bytes = text.encode()
    bytes_by_hash = {}
    assert (
        levels == parse_phrases([prev_text, text, next_text], 1)
        and len(levels[-1]) == 1
    )
    assert all(len(upper) <= len(lower) // 2 for lower, upper in pairwise(levels))
    for level in levels:
        assert (
            b"".join(text_bytes[start : start + length] for _, start, length in level)
            == text_bytes
        )
        for phrase_hash, start, length in level:
            assert (
                bytes_by_hash.setdefault(
                    phrase_hash, text_bytes[start : start + length]
                )
                == text_bytes[start : start + length]
            )


@pytest.mark.parametrize("offset", [1, 2, 3, 777])
def test_interior_phrases_are_shift_invariant(offset):
    rng = random.Random(offset)
    passage = random_text(rng, 2000)
    padded_text = random_text(rng, 500)[:offset] + passage + random_text(rng, 50)
    for passage_level, padded_level in zip(
        parse_phrases([passage], 0), parse_phrases([padded_text], 0)
    ):
        shifted_phrases = {
            (phrase_hash, start - offset, length)
            for phrase_hash, start, length in padded_level
        }
        assert set(passage_level[6:-6]) <= shifted_phrases


def reference_phrases(text):
    """Yield the (hash, length) of every phrase from the lowest level to the root, using a non-vectorised parse."""

    def hash64(value):
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    level = [(byte, 1) for byte in text.encode()]
    while True:
        runs = [(symbol, len(list(run))) for symbol, run in groupby(level)]
        symbols = [
            (hash64(symbol_id + count * GOLDEN_RATIO_64), length * count)
            for (symbol_id, length), count in runs
        ]
        colours = [symbol_id for symbol_id, _ in symbols]
        for _ in range(4):
            bits = [0] + [
                ((colour ^ prev) & -(colour ^ prev)).bit_length() - 1
                for prev, colour in pairwise(colours)
            ]
            colours = [
                2 * bit + (colour >> bit & 1) for colour, bit in zip(colours, bits)
            ]
        local_maxima = [
            i
            for i in range(2, len(colours) - 1)
            if colours[i - 1] < colours[i] > colours[i + 1]
        ]
        level = []
        for start, end in pairwise([0, *local_maxima, len(symbols)]):
            acc = symbols[start][0] + end - start
            for symbol_id, _ in symbols[start + 1 : end]:
                acc = acc * GOLDEN_RATIO_64 + symbol_id
            level.append((hash64(acc), sum(length for _, length in symbols[start:end])))
        yield from level
        if len(level) == 1:
            return


@pytest.mark.parametrize("min_bytes", [1, 8])
def test_similarity_matches_exact_jaccard_when_sketch_holds_all_hashes(
    spark, min_bytes
):
    rng = random.Random(7)
    texts = [
        "abcdefg",
        "abcdefh",
        "a",
        "aaaaaaaaaabaaaé",
        base_text := random_text(rng, 200),
        base_text[90:] + random_text(rng, 40),
    ]

    def get_reference_hashes(text):
        *phrases, (root_hash, _) = reference_phrases(text)
        return {
            phrase_hash >> 32 for phrase_hash, length in phrases if length >= min_bytes
        } | {root_hash >> 32}

    left_fp, right_fp = (
        fingerprint(F.col(name), 10_000, min_bytes) for name in ("one", "other")
    )
    pairs_df = make_df(spark, "one string, other string", pairwise(texts))
    for left, right, actual_fp, similarity in values(
        pairs_df.withColumns(
            {
                "print": left_fp,
                "near": estimate_jaccard_similarity(left_fp, right_fp, 10_000),
            }
        )
    ):
        assert actual_fp.split(":")[1] == "-".join(
            f"{phrase_hash:08x}" for phrase_hash in sorted(get_reference_hashes(left))
        )
        assert similarity == pytest.approx(
            len(get_reference_hashes(left) & get_reference_hashes(right))
            / len(get_reference_hashes(left) | get_reference_hashes(right))
        )


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(5)
    syllables = " ".join(
        consonant + vowel for consonant in "bcdfghklmnprst" for vowel in "aeiou"
    )
    first, second, third = (random_text(rng, 1000, syllables) for _ in range(3))
    base_text = first + second
    candidates = [
        base_text,
        f"Moved: {base_text}",
        second + first,
        first + third,
        third,
        None,
    ]
    pairs_df = make_df(
        spark,
        "n int, one string, other string",
        [(n, base_text, candidate) for n, candidate in enumerate(candidates)],
    )
    similarity = estimate_jaccard_similarity(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    identical, shifted, swapped, half_overlap, unrelated, null = (
        score for _, score in values(pairs_df.select("n", similarity.alias("near")))
    )
    assert (
        identical == 1
        and min(shifted, swapped) > 0.9
        and 0.2 < half_overlap < 0.5
        and unrelated < 0.05
        and null == 0
    )


def test_edge_case_fingerprints_depend_only_on_full_text(spark):
    long_text = max((row[1] or "" for row in make_edge_case_rows()), key=len)
    docs = with_clashing_columns(
        documents(
            spark, [*make_edge_case_rows(), (1, long_text[:-1] + "!"), (2, long_text)]
        )
    )
    fingerprints_df = docs.withColumn("print", fingerprint(F.col("text")))
    pairs = {(text or "", fp) for text, fp in values(fingerprints_df, "text", "print")}
    assert (
        len(pairs) == len({text for text, _ in pairs}) == len({fp for _, fp in pairs})
    )
    assert values(
        fingerprints_df.select(
            estimate_jaccard_similarity(F.col("print"), F.col("print")).alias("near")
        ).distinct()
    ) == [(1,)]
    assert documents(spark, []).select(fingerprint(F.col("text"))).isEmpty()


def test_matching_phrase_hashes_locate_shared_passage(spark):
    rng = random.Random(6)
    passage = random_text(rng, 400)
    texts = [
        f"{random_text(rng, 70)} {passage}",
        f"{passage} {random_text(rng, 90)}",
        random_text(rng, 400),
        None,
        "",
    ]
    phrases = extract_phrases(
        with_clashing_columns(documents(spark, enumerate(texts)))
    ).toPandas()
    shared_phrases = phrases[phrases.duplicated("name", keep=False)]
    assert set(shared_phrases["doc_id"]) == {0, 1} and np.min(phrases["length"]) >= 64
    assert all(
        texts[row.doc_id][row.start : row.start + row.length] in passage
        for row in shared_phrases.itertuples()
    )
    assert extract_phrases(documents(spark, [])).isEmpty()
