import random
from collections import Counter

import duckdb
import pytest

from keelmoss.llm import queries
from keelmoss.llm.line_dedup import apply_bitmaps, deduplicate_lines, keep_bitmaps
from tests.builders import collect_row_counts, configured, collect_records, values
from tests.llm.corpora import (
    ascii_lower,
    assert_keeps_clashing_columns,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)


def reference_line_dedup(rows):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_by_line = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize_line(line), doc_id)
    for doc_id, text, *_ in rows:
        retained_lines = [
            line
            for line in (text or "").split("\n")
            if len(normalize_line(line)) < 10
            or first_doc_by_line[normalize_line(line)] == doc_id
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines)


def test_line_length_and_normalization_edge_cases(spark):
    docs_df = documents(
        spark,
        [
            (
                2,
                "123456789\n TEN LETTERS\t\r\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\nonly here, twice\nonly here, twice\n1234567890",
            ),
            (
                1,
                "ten letters\nten letters\n123456789\nééééééééé\néééééééééé\n1234567890\n",
            ),
            (3, "Ten Letters"),
        ],
    )
    bitmaps_df = keep_bitmaps(docs_df)
    assert values(
        apply_bitmaps(docs_df, bitmaps_df, counts=True),
        "doc_id",
        "n_lines",
        "n_dropped",
        "text",
    ) == [
        (
            1,
            7,
            0,
            "ten letters\nten letters\n123456789\nééééééééé\néééééééééé\n1234567890\n",
        ),
        (
            2,
            7,
            2,
            "123456789\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\nonly here, twice\nonly here, twice",
        ),
        (3, 1, 1, ""),
    ]
    runs_by_doc = {
        row["document"]["doc_id"]: [tuple(run.values()) for run in row["keep"]]
        for row in collect_records(bitmaps_df)
    }
    assert runs_by_doc == {2: [(0, 1), (2, 4)], 3: []}


@pytest.mark.parametrize("ranges", [1, 13])
def test_deduplicates_lines_across_partitions_and_batches(spark, ranges):
    rng = random.Random(ranges)
    lines = (
        ["in half of all the lines"] * 30
        + [f"shared line {n}" for n in range(25)]
        + ["short", ""]
    )
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for n in range(1, 200)
    ]
    rows += [(0, "\n".join(lines[:1] * 400)), *make_edge_case_rows()]
    docs_df = with_clashing_columns(documents(spark, rows))
    spark_conf = {
        "spark.sql.shuffle.partitions": str(ranges),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with configured(spark, spark_conf):
        deduplicated_df = deduplicate_lines(docs_df)
    assert collect_row_counts(deduplicated_df.select("doc_id", "text")) == Counter(
        reference_line_dedup(rows)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_keeps_clashing_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = sorted(connection.sql(queries.DEDUPLICATED_LINES_SQL).fetchall())
    assert values(queries.deduplicated_lines(spark, sample_dir)) == expected
