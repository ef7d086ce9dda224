"""Removing passages that occur earlier in the corpus, word for word, by super-k-mer partitioning.

Every window of words goes to the bucket of its minimiser, packed with its neighbours (see ``superkmers``). Sorting a
bucket's windows by their bytes shows which of them start earlier elsewhere; hashes only route, and decide nothing.

No passage or group of copies weighs on one task. Tasks settle their own strings before the shuffle, so that each
sends a frequent passage about once. A minimiser that would still crowd its bucket, because very many different
windows share it, has these windows dealt out by their own hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelmoss.llm.arrays import iter_text_chunks
from keelmoss.llm.frames import (
    document_join_key,
    get_shuffle_partitions,
    unique_column_names,
    stored,
    stores_result,
    uniform,
)
from keelmoss.llm.superkmers import (
    DOCUMENT_KEY_COLUMNS,
    SUPERKMER_SCHEMA,
    find_minimiser_runs,
    build_superkmers,
    rebucket_by_window_hash,
    deduplicate_windows,
)
from keelmoss.llm.words import Words

WINDOW_WORDS = 20

# A bucket is crowded from this many strings on, or from this share of a shuffle partition if that is less.
_CROWD_STRINGS, _CROWD_SHARE = 20_000, 1 / 8
# Tasks are told of this many crowded buckets at most, the fullest ones: 4 MB.
_MAX_HOT_BUCKETS = 1 << 19
_HELD_BYTES = 2 << 20


def _list_minimisers(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        yield pa.record_batch(
            {
                "bucket": find_minimiser_runs(Words.of(chunk["text"]), window)[0].view(
                    np.int64
                )
            }
        )


def _find_hot_buckets(texts: DataFrame, window: int, census_share: float) -> np.ndarray:
    """Sorted. They only decide which way a window travels, so an estimate changes no result."""
    counted = texts.filter(uniform("doc_id", "content") < census_share)
    buckets = counted.mapInArrow(
        partial(_list_minimisers, window=window), "bucket long"
    )
    sizes = stored(buckets.groupBy("bucket").count())
    partition = sizes.agg(F.sum("count")).scalar() / get_shuffle_partitions(texts)
    limit = F.greatest(
        F.lit(2),
        F.least(partition * _CROWD_SHARE, F.lit(_CROWD_STRINGS * census_share)),
    )
    fullest = (
        sizes.filter(F.col("count") > limit)
        .orderBy(F.desc("count"), "bucket")
        .limit(_MAX_HOT_BUCKETS)
    )
    return np.sort(fullest.select("bucket").toArrow()["bucket"].to_numpy())


def _emit_superkmers(
    batches: Iterator[pa.RecordBatch],
    window: int,
    crowded: np.ndarray,
    wave: int,
    waves: int,
) -> Iterator[pa.RecordBatch]:
    """A task's strings, and the repeats that it can already tell. Those of crowded buckets wait for their copies."""
    held: list[pa.RecordBatch] = []
    held_bytes = 0
    for chunk in iter_text_chunks(batches):
        for packed in build_superkmers(chunk, window, wave, waves):
            strings, repeats = deduplicate_windows(packed, window)
            buckets = strings["bucket"].to_numpy()
            waits = np.searchsorted(crowded, buckets) < np.searchsorted(
                crowded, buckets, side="right"
            )
            yield from (repeats, strings.filter(~waits))
            held.append(strings.filter(waits))
            if (held_bytes := held_bytes + held[-1].nbytes) > _HELD_BYTES:
                strings, repeats = deduplicate_windows(pa.concat_batches(held), window)
                yield repeats
                held, held_bytes = [strings], strings.nbytes
                if held_bytes > _HELD_BYTES // 2:
                    yield rebucket_by_window_hash(strings, window)
                    held, held_bytes = [], 0
    if held:
        strings, repeats = deduplicate_windows(pa.concat_batches(held), window)
        yield from (repeats, rebucket_by_window_hash(strings, window))


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """The repeats in strings that arrive sorted by bucket. Only what is left of the open bucket is remembered."""
    left_over: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["text"].is_null())
        if len(arrived := batch.filter(batch["text"].is_valid())):
            strings, repeats = deduplicate_windows(
                pa.concat_batches([*left_over, arrived]), window
            )
            yield repeats
            left_over = [
                strings.filter(
                    strings["bucket"].to_numpy() == arrived["bucket"][-1].as_py()
                )
            ]


def _merged(spans: DataFrame) -> DataFrame:
    """One row per document, with its spans in order and joined where they overlap or touch."""
    in_order = Window.partitionBy("document").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opening = F.when(
        F.coalesce(F.col("start") > F.col("reach"), F.lit(True)), F.col("start")
    )
    return (
        spans.select(F.struct(*DOCUMENT_KEY_COLUMNS).alias("document"), "start", "end")
        .withColumn("reach", reach)
        .withColumn("start", F.max(opening).over(in_order))
        .groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


@stores_result
def repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    waves: int = 2,
    census_share: float = 0.05,
) -> DataFrame:
    """For each ``document`` that repeats something: ``spans``, the ranges [start, end) of words that are repeats.

    Words lie between ASCII white space and are compared unchanged. A word is a repeat if it lies in ``window``
    consecutive words that also start earlier: under a smaller ``doc_id``, or before them in the same text. All
    windows are judged on the input. A text that is null or shorter than a window has none, and no rows give none.

    A null id counts as the largest. Different texts under one id follow each other in the order of their hashes, and
    rows that are equal in id and text are one document. Other columns are not read.

    Args:
        waves: The strings are about three times the size of the texts. They are shuffled in this many parts, one
            after another, each of which costs a scan.
        census_share: The share of the documents from which the crowded buckets are estimated. Neither this nor
            ``waves`` changes the result.
    """
    if min(window, waves) < 1 or not 0 < census_share <= 1:
        raise ValueError(
            "needs a window of at least one word, at least one wave, and a share above 0 and up to 1"
        )
    texts = docs.select(document_join_key().alias("document"), "text").select(
        "document.*", "text"
    )
    crowded = _find_hot_buckets(texts, window, census_share)

    def repeats_in(wave: int) -> DataFrame:
        strings = texts.mapInArrow(
            partial(
                _emit_superkmers, window=window, crowded=crowded, wave=wave, waves=waves
            ),
            SUPERKMER_SCHEMA,
        )
        in_buckets = strings.repartition(
            get_shuffle_partitions(docs), "bucket"
        ).sortWithinPartitions("bucket")
        return stored(
            in_buckets.mapInArrow(
                partial(_find_repeats_in_buckets, window=window), SUPERKMER_SCHEMA
            ).drop("bucket", "text")
        )

    return _merged(reduce(DataFrame.union, map(repeats_in, range(waves))))


def _concat_outside_spans(pieces: Column, spans: Column) -> Column:
    """Join the pieces outside the spans."""
    stops = F.array_append(spans["start"], F.size(pieces))

    def run_before(stop: Column, index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        return F.array_join(F.slice(pieces, start + 1, stop - start), "")

    return F.array_join(F.transform(stops, run_before), "")


def remove_spans(docs: DataFrame, spans: DataFrame, counts: bool = False) -> DataFrame:
    """Cut the words of :func:`repeated_spans` out of each ``text``, each with the white space that follows it.

    All other white space stays, as do all rows and columns, and a null text stays null. ``counts`` adds ``n_removed``.
    """
    document, own, pieces = unique_column_names(docs, "document", "spans", "pieces")
    shortened = F.concat(
        F.regexp_extract("text", r"^\s*", 0),
        _concat_outside_spans(F.col(pieces), F.col(own)),
    )
    results = {"text": F.when(F.isnull(own), F.col("text")).otherwise(shortened)}
    if counts:
        removed = F.aggregate(
            own,
            F.lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        )
        results["n_removed"] = F.coalesce(removed, F.lit(0))
    # A generator's output is never inlined, so a text is split once and not once per span.
    split_once = F.explode(
        F.array(
            F.when(F.isnotnull(own), F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0))
        )
    )
    return (
        docs.withColumn(document, document_join_key())
        .join(spans.toDF(document, own).hint("shuffle_hash"), document, "left")
        .withColumn(pieces, split_once)
        .withColumns(results)
        .drop(document, own, pieces)
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents, with the same columns, without the passages of at least ``window`` words that occur earlier."""
    return remove_spans(docs, repeated_spans(docs, window))
