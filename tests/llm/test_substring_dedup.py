import random
import re
from collections import Counter
from functools import partial

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelmoss.llm import queries, substring_dedup, superkmers
from keelmoss.llm.frames import document_join_key
from keelmoss.llm.substring_dedup import (
    remove_spans,
    drop_repeated_passages,
    repeated_spans,
)
from tests.builders import collect_row_counts, configured, collect_records, values
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_substring_dedup(rows, window):
    """Deduplicate by brute force and return a Counter of (doc_id, removed word count, remaining words)."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = WORD_PATTERN.findall(text or ""), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        results[doc_id, text] = len(removed), tuple(
            word for index, word in enumerate(words) if index not in removed
        )
    return Counter((row[0], *results[row[:2]]) for row in rows)


def outcome(df):
    return Counter(
        (
            row["doc_id"],
            row["n_removed"],
            tuple(WORD_PATTERN.findall(row["text"] or "")),
        )
        for row in collect_records(df)
    )


def test_dedup_handles_edge_cases_and_whitespace(spark):
    texts = [
        "a b c",
        " x\ta  b\nc y\r\nA b c a b",
        "q q q q",
        "b\x0bc\x0cy z\n",
        "a b\xa0c",
        None,
    ]
    docs = documents(spark, list(enumerate(texts, start=1))[::-1])
    assert values(drop_repeated_passages(docs, window=3), "doc_id", "text") == [
        (1, "a b c"),
        (2, " x\ty\r\nA b c a b"),
        (3, "q "),
        (4, "z\n"),
        (5, "a b\xa0c"),
        (6, None),
    ]


def test_superkmers_cover_each_window_once_with_bounded_size_overhead():
    text = random_text(random.Random(1), 20_000)
    document = pa.record_batch(
        {"anonymous": [False], "doc_id": [1], "content": [0], "text": [text]}
    )
    (batch,) = superkmers.build_superkmers(document, 20)
    words, records = text.split(), batch.to_pylist()
    assert all(
        record["text"].decode() == " ".join(words[record["start"] : record["end"]])
        for record in records
    )
    assert [
        start
        for record in records
        for start in range(record["start"], record["end"] - 19)
    ] == list(range(20_000 - 19))
    assert sum(len(record["text"]) for record in records) < 3.5 * len(text)


@pytest.mark.parametrize(
    "window, waves, census_share",
    [(20, 2, 1.0), (20, 1, 1e-9), (7, 3, 1.0), (1, 1, 0.5)],
)
def test_dedup_matches_brute_force_across_shuffle_settings(
    spark, window, waves, census_share
):
    rng = random.Random(window)
    passages = [random_text(rng, length) for length in (5, 19, 20, 21, 60, 60, 60)] + [
        "la " * 50,
        "tick tock " * 11,
    ]
    parts = [
        f"{random_text(rng, rng.randrange(9))} {rng.choice(passages)}"
        for _ in range(800)
    ]
    rows = [(n, " ".join(parts[4 * n : 4 * n + 4])) for n in range(200)]
    rows += [(n, rows[5][1]) for n in range(200, 300)] + [
        (300, " ".join(rng.choices("01", k=3000))),
        *make_edge_case_rows(),
    ]
    if window == 1:
        rows = [row for row in rows if not (row[1] or "").startswith("Another")]
    rng.shuffle(rows)
    docs = with_clashing_columns(documents(spark, rows).repartition(5))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "53"}):
        result = remove_spans(
            docs, repeated_spans(docs, window, waves, census_share), counts=True
        )
    assert outcome(
        result.select("doc_id", "n_removed", "text")
    ) == reference_substring_dedup(rows, window)
    assert result.columns == [*docs.columns, "n_removed"]
    assert_keeps_clashing_columns(result)


def test_only_one_text_keeps_shared_passage_when_ids_collide(spark):
    docs = documents(spark, [(1, "a b c"), (1, "a b d")] * 2)
    assert collect_row_counts(
        remove_spans(docs, repeated_spans(docs, 2), counts=True).select("n_removed")
    ) == {(0,): 2, (2,): 2}


def test_hot_minimiser_is_spread_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_HELD_BYTES", 20_000)
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choices("01", k=100))) for n in range(600)]
    docs = documents(spark, rows).repartition(3)
    texts = docs.select(document_join_key().alias("document"), "text").select(
        "document.*", "text"
    )
    emit = partial(substring_dedup._emit_superkmers, window=20, wave=0, waves=1)
    hot_buckets = substring_dedup._find_hot_buckets(texts, 20, 1.0)

    def get_max_bucket_size(known_hot_buckets):
        superkmers_df = texts.mapInArrow(
            partial(emit, crowded=known_hot_buckets), superkmers.SUPERKMER_SCHEMA
        )
        return superkmers_df.groupBy("bucket").count().agg(F.max("count")).first()[0]

    assert 10 * get_max_bucket_size(hot_buckets) < get_max_bucket_size(hot_buckets[:0])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        result = remove_spans(docs, repeated_spans(docs, census_share=1.0), counts=True)
    assert outcome(result) == reference_substring_dedup(rows, 20)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = sorted(connection.sql(queries.DEDUPLICATED_PASSAGES_SQL).fetchall())
    assert values(queries.deduplicated_passages(spark, sample_dir)) == expected
