from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from keelmoss.llm import frames, mixing, queries
from tests.builders import collect_row_counts, make_df, values
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    split_words,
)

SOURCE_WEIGHTS_SCHEMA = "source string, source_size long, weight double"


def make_rates_df(spark, rates):
    return make_df(spark, "source string, rate double", rates.items())


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes_df = make_df(
        spark,
        SOURCE_WEIGHTS_SCHEMA,
        [(source, 1) for source in (None, "\U0001f6a2", "￮", "a", "B", "")],
    )
    assert dict(
        values(mixing.with_cycled_weights(sizes_df, (1, 2, 3)), "source", "weight")
    ) == {
        "": 1,
        "B": 2,
        "a": 3,
        "￮": 1,
        "\U0001f6a2": 2,
        None: 3,
    }
    weighted_df = mixing.with_named_weights(sizes_df, {"a": 4, None: 5}, default=1)
    assert values(weighted_df.where("weight > 1"), "source", "weight") == [
        (None, 5),
        ("a", 4),
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a budget of 1000, "tiny" is capped first. Its excess caps "small", whose excess is split 1:2 between "large" and null.
    sources = [
        ("tiny", 10, 3.0),
        ("small", 110, 2.0),
        ("large", 480, 1.0),
        (None, 400, 2.0),
        ("void", 0, 1.0),
    ]
    assert values(
        mixing.compute_sampling_rates(make_df(spark, SOURCE_WEIGHTS_SCHEMA, sources)),
        "source",
        "target",
        "rate",
    ) == [
        (None, pytest.approx(1280 / 3), pytest.approx(1280 / 1200)),
        ("large", pytest.approx(640 / 3), pytest.approx(640 / 1440)),
        ("small", 330, 3),
        ("tiny", 30, 3),
        ("void", 0, 0),
    ]


def test_unreachable_budget_caps_every_source_with_positive_weight(spark):
    sources_df = make_df(
        spark,
        SOURCE_WEIGHTS_SCHEMA,
        [("a", 10, 1.0), ("b", 20, 9.0), ("c", 5, None), ("d", 5, -1.0)],
    )
    assert values(mixing.compute_sampling_rates(sources_df, budget=9), "target") == [
        (0,),
        (0,),
        (30,),
        (60,),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [frames.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_repeats_by_integer_part_of_rate_and_samples_by_fractional_part(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    sources = ["few", "twice", None, "unrated"]
    docs_df = documents(spark, [(n, "text", None, sources[n % 4]) for n in range(8000)])
    rates_df = make_rates_df(spark, {"few": 0.25, "twice": 2.0, None: 1.5})
    copy_counts = collect_row_counts(
        mixing.mix_sources(docs_df, rates_df).select("source", "doc_id")
    )
    assert Counter((source, count) for (source, _), count in copy_counts.items()) == {
        ("few", 1): pytest.approx(500, abs=80),
        ("twice", 2): 2000,
        (None, 1): pytest.approx(1000, abs=90),
        (None, 2): pytest.approx(1000, abs=90),
    }
    assert (
        collect_row_counts(
            mixing.mix_sources(docs_df.repartition(3), rates_df).select(
                "source", "doc_id"
            )
        )
        == copy_counts
    )
    assert (
        collect_row_counts(
            mixing.mix_sources(docs_df, rates_df, seed=1).select("source", "doc_id")
        )
        != copy_counts
    )


def test_edge_case_rows_are_repeated_unchanged(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    sizes_df = mixing.compute_source_sizes(docs_df)
    assert dict(values(sizes_df)) == {
        source: sum(
            len(split_words(row[1]))
            for row in make_edge_case_rows()
            if row[3] == source
        )
        for *_, source, _ in make_edge_case_rows()
    }
    mixed_df = mixing.mix_sources(docs_df, sizes_df.withColumn("rate", F.lit(2.0)))
    assert mixed_df.columns == docs_df.columns and collect_row_counts(
        mixed_df
    ) == collect_row_counts(docs_df) + collect_row_counts(docs_df)
    assert_keeps_clashing_columns(mixed_df)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    rates_df = mixing.compute_sampling_rates(
        mixing.with_cycled_weights(mixing.compute_source_sizes(docs_df), (1, 2))
    )
    assert rates_df.isEmpty() and mixing.mix_sources(docs_df, rates_df).isEmpty()


def reference_mix(rows):
    """Yield expected query rows for (doc_id, text, source) input, allocating targets source by source and sampling by hash."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        budget_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        targets[source] = min(
            3 * sizes[source], budget_per_weight * weights.pop(source)
        )
    for doc_id, text, source in rows:
        content_hash = xxhash.xxh64_intdigest(text.encode(), 42)
        sampling_hash = 42
        for value, num_bytes in ((0, 4), (0, 4), (doc_id, 8), (content_hash, 8)):
            sampling_hash = xxhash.xxh64_intdigest(
                value.to_bytes(num_bytes, "little"), sampling_hash
            )
        size, (repeats, fraction) = len(split_words(text)), divmod(
            targets[source] / sizes[source], 1
        )
        yield doc_id, size, sizes[source], pytest.approx(targets[source]), size * (
            repeats + (sampling_hash / 2**64 < fraction)
        )


def test_query_matches_reference_mix(spark, sample_dir):
    rows = values(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text", "source"
    )
    assert values(queries.source_mix(spark, sample_dir)) == list(reference_mix(rows))


def test_sample_sources_are_within_tolerance_of_targets(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    assert (
        len(mix_pdf) == 1000
        and (mix_pdf["taken"] % mix_pdf["size"] == 0).all()
        and (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all()
    )
    assert mix_pdf.groupby("source_size")["target"].first().sum() == pytest.approx(
        mix_pdf["size"].sum()
    )
    for (_, target), source_pdf in mix_pdf.groupby(["source_size", "target"]):
        assert (
            abs(source_pdf["taken"].sum() - target)
            <= 2 * (source_pdf["size"] ** 2).sum() ** 0.5
        )
