import random
from collections import Counter

import pytest

import corpus_pipeline
from keelmoss.llm.frames import stored
from tests.builders import make_df, values
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)

FOOTER = "Subscribe to our newsletter"
TOXIC = range(0, 120, 4)
CLEAN = [n for n in range(120) if n % 4]
NEAR_COPY = 200
EXACT_COPY = 201


def write_corpus(spark, corpus_dir, docs, labels):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output for a synthetic corpus with toxic text, a boilerplate footer and duplicates."""
    rng = random.Random(1)
    bodies = [
        f"{random_text(rng, 100)} {'blockhead' * (n in TOXIC)}" for n in range(120)
    ]
    rows = [
        (n, f"{body}\nThe end.\n{FOOTER}", "aa", "books" if n % 3 else "web", 0)
        for n, body in enumerate(bodies)
    ]
    rows += [
        (NEAR_COPY, f"{bodies[2]} too", "aa", "web", 0),
        (EXACT_COPY, *rows[3][1:]),
        *make_edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        docs,
        [(n, int(n in TOXIC)) for n in range(80)],
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = stored(stage(spark, docs, corpus_dir))
    return results


def count_doc_ids(df):
    return Counter(doc_id for (doc_id,) in values(df, "doc_id"))


def test_all_stages_except_last_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert_keeps_clashing_columns(outputs[name])


def test_removes_labelled_and_unlabelled_toxic_documents(outputs):
    assert count_doc_ids(outputs["input"]) - count_doc_ids(
        outputs["toxicity"]
    ) == Counter(TOXIC)


def test_line_dedup_keeps_first_footer_and_drops_emptied_documents(outputs):
    deduped_df = outputs["line_dedup"]
    assert count_doc_ids(outputs["toxicity"]) - count_doc_ids(deduped_df) == {
        EXACT_COPY: 1,
        None: 1,
    }
    assert count_doc_ids(deduped_df.filter(deduped_df["text"].contains(FOOTER))) == {
        1: 1
    }
    assert deduped_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_near_dedup_removes_near_and_exact_duplicates(outputs):
    assert count_doc_ids(outputs["line_dedup"]) - count_doc_ids(
        outputs["near_dedup"]
    ) == {NEAR_COPY: 1, 9007: 1}


def test_upsamples_small_source_and_packs_every_copy(outputs):
    mixed_counts = count_doc_ids(outputs["source_mixing"])
    assert {mixed_counts[n] for n in CLEAN if n % 3 == 0} == {3} and {
        mixed_counts[n] for n in CLEAN if n % 3
    } <= {0, 1}
    assert count_doc_ids(outputs["packing"].filter("piece = 0")) == mixed_counts


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main(
        [
            write_corpus(spark, tmp_path, documents(spark, []), []),
            str(tmp_path / "sequences"),
        ]
    )
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert sequences_df.isEmpty() and sequences_df.columns == [
        "sequence_id",
        "ids",
        "pieces",
    ]
