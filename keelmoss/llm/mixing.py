"""Mix sources to target weights by upsampling and downsampling whole documents.

Each source's sampling rate is derived from the source sizes and weights. Every document is emitted ``floor(rate)``
times, plus once more with probability equal to the fractional part of the rate, determined by a hash. The source
table is never collected to the driver, so it can scale to one source per web host.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.llm.frames import (
    document_join_key,
    look_up,
    unique_column_names,
    stored,
    uniform,
)
from keelmoss.operators.ordered import with_row_number

_BYTES_PER_RATE = 100


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (default: :func:`word_count`) into ``source_size`` for each ``source``, including null."""
    total_size = F.coalesce(F.sum(word_count() if size is None else size), F.lit(0))
    return stored(docs.groupBy("source").agg(total_size.alias("source_size")))


def with_named_weights(
    sizes: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add a ``weight`` column by looking up each source's name in ``weights``."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return sizes.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))


def with_cycled_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``cycle``, with sources sorted by code point and null last."""
    ranked = with_row_number(
        sizes.select("source", "source_size"),
        [F.col("source").asc_nulls_last()],
        "rank",
    )
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in cycle]), cycle_index)
    ).drop("rank")


def compute_sampling_rates(
    weighted_sources: DataFrame, budget: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Return ``source_size``, the ``target`` size in the mix, and ``rate`` (target / size) for each ``source``.

    ``budget`` times the total size is allocated in proportion to ``weight``. Each target is capped at ``max_repeats``
    times its source's size. The excess is redistributed by weight until no target exceeds its cap, and is discarded
    once all sources are capped. Sources that are empty or lack a positive weight get a target and rate of 0.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = stored(
        weighted_sources.select("source", size, clamped_weight.alias("weight"))
    )
    cap = size * float(max_repeats)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining = budget * F.sum(size) - F.sum(F.when(is_capped, cap).otherwise(0.0))
        n_capped, new_scale = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight))),
        ).first()
        if new_scale is None or n_capped == prev_n_capped:
            break
        scale = max(scale, new_scale)
        prev_n_capped = n_capped
    target = F.least(weight * scale, cap)
    rate = F.when(
        size > 0, F.least(target / size, F.lit(float(max_repeats)))
    ).otherwise(0.0)
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))


def with_source_rates(
    docs: DataFrame, rates: DataFrame, output_col: str, key: Column
) -> DataFrame:
    """Add each source's row of ``rates`` as the struct ``output_col``. ``key`` spreads skewed sources across tasks."""
    (join_col,) = unique_column_names(docs, "source")
    row_bytes = (
        F.coalesce(F.octet_length(F.col("source").cast("string")), F.lit(0)) * 2
        + _BYTES_PER_RATE
    )
    lookup_bytes = rates.agg(F.sum(row_bytes)).first()[0] or 0
    lookup = rates.select(
        F.struct("source").alias(join_col), F.struct("*").alias(output_col)
    )
    return look_up(
        docs.withColumn(join_col, F.struct("source")),
        lookup,
        join_col,
        lookup_bytes,
        key,
    ).drop(join_col)


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, key: Column | None = None
) -> DataFrame:
    """Resample documents at their source's rate, leaving their contents unchanged.

    Sampling uses a hash of ``seed`` and ``key`` (default: the ID and text), so results are reproducible regardless
    of partitioning and identical rows get the same number of copies. A null source is treated like any other. Null
    and empty texts use their source's rate, sources without a rate are dropped, and empty input produces empty output.

    Documents are shuffled only if the rates table is too large to broadcast.
    """
    key = document_join_key() if key is None else key
    rates_col, copy_col = unique_column_names(docs, "rates", "copy")
    rate = F.coalesce(F.col(rates_col)["rate"], F.lit(0.0))
    n_copies = F.floor(rate) + (uniform(F.lit(seed), key) < rate - F.floor(rate)).cast(
        "int"
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(True), n_copies.cast("int")))
    return (
        with_source_rates(docs, rates, rates_col, key)
        .withColumn(copy_col, exploded_copies)
        .drop(rates_col, copy_col)
    )
