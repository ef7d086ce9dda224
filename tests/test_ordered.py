"""Range-partitioned ordering, interval sweeps and quantiles compared with brute-force references on skewed data."""

import math
import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelmoss.functions.times import HOUR_MICROS
from keelmoss.operators.intervals import (
    compute_covered_micros,
    merge_intervals,
    asof_join_forward,
)
from keelmoss.operators.ordered import (
    pair_consecutive_rows,
    with_row_number,
    running_max,
    running_sum,
    with_running_aggregates,
)
from keelmoss.operators.quantiles import build_histogram, quantile
from tests.builders import configured, make_df, july_timestamp, values

INTERVALS_SCHEMA = "vessel_id string, start_time timestamp, end_time timestamp"


def random_intervals(seed, count, max_hours):
    """Generate (vessel, start hour, end hour) tuples, skewed towards one vessel and including duplicates."""
    rng = random.Random(seed)
    starts = [
        (rng.choice(["hot"] * 6 + ["a", "z"]), rng.randrange(900)) for _ in range(count)
    ]
    spans = [
        (vessel, start, start + rng.choice([1, 2, 3] * 10 + [max_hours]))
        for vessel, start in starts
    ]
    return spans + spans[:20]


def as_times(span):
    vessel, start, end, *rest = span
    return vessel, july_timestamp(1, start), july_timestamp(1, end), *rest


def test_row_numbers_are_contiguous(spark):
    words = [f"{i * 37 % 101:03}" for i in range(101)]
    numbered_df = with_row_number(
        make_df(spark, "word string", [(word,) for word in words]),
        [F.desc("word")],
        "place",
    )
    assert values(numbered_df, "place", "word") == list(
        enumerate(sorted(words, reverse=True), start=1)
    )


@pytest.mark.parametrize("count", [0, 1, 5, 200])
def test_consecutive_rows_are_paired_and_numbered_across_slices(spark, count):
    numbers = random.Random(count).choices(range(count * 2), k=count)
    pairs_df = pair_consecutive_rows(
        make_df(spark, "n int", [(n,) for n in numbers]),
        ["n"],
        ["n"],
        ["n"],
        F.expr("next_n - n != 1"),
    )
    expected = [pair for pair in pairwise(sorted(numbers)) if pair[1] - pair[0] != 1]
    assert values(pairs_df) == [
        (position, *pair) for position, pair in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_pairs_stay_ordered_with_special_values_at_slice_boundaries(spark, slices):
    texts = ["", '"\\', "é", None]
    numbers = [-math.inf, -1e-320, 0.1, math.inf, math.nan, None]
    keys = [
        (text, number, micros)
        for text in texts
        for number in numbers
        for micros in (1, 2, None)
    ]
    rows = [(*key, position) for position, key in enumerate(keys)]
    random.Random(slices).shuffle(rows)
    df = make_df(spark, "text string, number double, micros long, place int", rows)
    df = df.withColumn("at", F.timestamp_micros("micros"))
    with configured(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        pairs_df = pair_consecutive_rows(
            df,
            ["text", "number", "at"],
            ["place"],
            ["place"],
            F.isnotnull("next_place"),
        )
    assert values(pairs_df) == [
        (position, position - 1, position) for position in range(1, len(keys))
    ]


@pytest.mark.parametrize("tick", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_single_hot_key_is_distributed_across_tasks(spark, tick):
    df = spark.range(0, 4000, numPartitions=16).selectExpr(
        "'hot' AS key", f"{tick} AS tick"
    )
    aggregated_df = with_running_aggregates(
        df, "key", ["tick"], {"place": running_sum(F.lit(1))}
    ).withColumn("task", F.spark_partition_id())
    positions, partition_ids = zip(*values(aggregated_df, "place", "task"))
    assert positions == tuple(range(1, 4001))
    assert max(Counter(partition_ids).values()) <= 4000 / 4


def test_running_aggregates_continue_across_slices_and_reset_per_key(spark):
    rows = sorted(
        (vessel, i, end - 400)
        for i, (vessel, _, end) in enumerate(random_intervals(1, 200, 9))
    )
    aggregates = {
        "total": running_sum(F.col("value")),
        "record": running_max(F.col("value"), include_current=False),
    }
    aggregated_df = with_running_aggregates(
        make_df(spark, "key string, tick int, value int", rows),
        "key",
        ["tick"],
        aggregates,
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        keys, ticks, amounts = zip(*group)
        expected += zip(
            keys, ticks, accumulate(amounts), [None, *accumulate(amounts, max)]
        )
    assert values(aggregated_df, "key", "tick", "total", "record") == expected


@pytest.mark.parametrize("tolerance", [0, 6])
def test_merge_intervals_matches_reference(spark, tolerance):
    spans = random_intervals(2, 150, 200)
    merged = []
    for vessel, start, end in sorted(spans):
        if merged and merged[-1][0] == vessel and start <= merged[-1][2] + tolerance:
            merged[-1][2:] = max(merged[-1][2], end), merged[-1][3] + 1
        else:
            merged.append([vessel, start, end, 1])
    intervals_df = make_df(
        spark,
        f"{INTERVALS_SCHEMA}, n_events long",
        [as_times((*span, 1)) for span in spans],
    )
    assert values(merge_intervals(intervals_df, tolerance * HOUR_MICROS)) == [
        as_times(span) for span in merged
    ]


def test_coverage_does_not_double_count_overlaps(spark):
    spans = [
        (*span, span_id) for span_id, span in enumerate(random_intervals(3, 100, 500))
    ]
    intervals = [
        (*span, i % 2 == 0) for i, span in enumerate(random_intervals(4, 200, 60))
    ]
    coverage_df = compute_covered_micros(
        make_df(spark, f"{INTERVALS_SCHEMA}, span int", map(as_times, spans)),
        "span",
        make_df(spark, f"{INTERVALS_SCHEMA}, marked boolean", map(as_times, intervals)),
        {"by_marked": F.col("marked"), "by_any": F.lit(True)},
    )

    def reference_coverage(vessel, start, end, span_id):
        marked_hours = {
            hour
            for key, *bounds, is_marked in intervals
            if key == vessel and is_marked
            for hour in range(*bounds)
        }
        all_hours = {
            hour
            for key, *bounds, _ in intervals
            if key == vessel
            for hour in range(*bounds)
        }
        span_hours = set(range(start, end))
        return span_id, *(
            len(span_hours & hours) * HOUR_MICROS
            for hours in (span_hours, marked_hours, all_hours)
        )

    assert values(coverage_df, "span", "span_micros", "by_marked", "by_any") == [
        reference_coverage(*span) for span in spans
    ]


def test_forward_asof_join_matches_first_row_at_or_after_timestamp(spark):
    left_rows, right_rows = (
        [as_times(span) for span in random_intervals(seed, 300, 9)] for seed in (5, 6)
    )
    joined_df = asof_join_forward(
        make_df(spark, INTERVALS_SCHEMA, left_rows),
        "end_time",
        make_df(spark, INTERVALS_SCHEMA, right_rows),
        "start_time",
        F.col("end_time"),
    )

    def reference_asof_lookup(vessel, _, end):
        candidates = [row for row in right_rows if row[0] == vessel and row[1] >= end]
        return min(candidates)[2] if candidates else None

    assert values(joined_df) == [
        (*row, reference_asof_lookup(*row)) for row in sorted(left_rows)
    ]


@pytest.mark.parametrize("count", [1, 2, 7, 100])
def test_quantile_interpolation_matches_numpy(spark, count):
    numbers = [random.Random(seed).randrange(12) / 4 for seed in range(count)]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    histogram_df = build_histogram(
        make_df(spark, "x double", [(x,) for x in [*numbers, None]]), [], "x"
    )
    actual = histogram_df.agg(
        *(quantile("x", probability) for probability in probabilities)
    ).first()
    assert list(actual) == pytest.approx(np.quantile(numbers, probabilities))
