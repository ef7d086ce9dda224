"""Removing lines that an earlier document already has, without sorting any text.

Only a line's 128-bit hash, document and position are shuffled. They are range-partitioned and sorted by all three,
so the occurrences of a line arrive in order and a very common line is cut across tasks. A task streams through
its range and remembers one thing: the first document of the current hash. What it cannot know, whether its opening
hash began in an earlier range, is settled from one row per range. The result is a run-length coded bitmap of the
lines that each document keeps.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.llm.arrays import changes, lengths_to_run_ids, ranges, iter_text_chunks
from keelmoss.llm.frames import (
    document_join_key,
    unique_column_names,
    stored,
    stores_result,
)

_LINE_SCHEMA = "high long, low long, anonymous boolean, doc_id long, content long, position long, n_lines long"
_SORT_COLUMNS = ("high", "low", "anonymous", "doc_id", "content", "position")
_REPEAT, _OPENS_RANGE, _CLOSES_RANGE = range(3)


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        counts = lines.value_lengths().to_numpy().astype(np.int64)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        long_enough = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = map(
            xxhash.xxh3_128_digest,
            keys.take(long_enough).cast(pa.large_binary()).to_pylist(),
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        row = lengths_to_run_ids(counts)[long_enough]
        document = {
            name: chunk[name].take(row) for name in ("anonymous", "doc_id", "content")
        }
        place = {"position": ranges(0, counts)[long_enough], "n_lines": counts[row]}
        yield pa.record_batch({"high": high, "low": low, **document, **place})


def _tag_lines(lines: pa.RecordBatch, finding: int) -> pa.RecordBatch:
    return lines.append_column(
        "finding", pa.array(np.full(len(lines), finding, np.int8))
    )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Report a sorted range's repeats, the other lines of its opening hash, and the first line of its last hash."""
    current, still_opening = None, True
    for batch in batches:
        carried = 0 if current is None else 1
        lines = pa.concat_batches([current, batch]) if carried else batch
        new_hash = changes(lines["high"].to_numpy()) | changes(lines["low"].to_numpy())
        first = np.flatnonzero(new_hash)[np.cumsum(new_hash) - 1]
        anonymous = np.asarray(lines["anonymous"])
        doc_id = lines["doc_id"].fill_null(0).to_numpy()
        repeats = ((doc_id != doc_id[first]) | (anonymous != anonymous[first]))[
            carried:
        ]
        yield _tag_lines(batch.filter(repeats), _REPEAT)
        if still_opening:
            yield _tag_lines(
                batch.filter(~repeats & (first[carried:] == 0)), _OPENS_RANGE
            )
        current = lines.take(first[-1:])
        still_opening = still_opening and first[-1] == 0
    if current is not None:
        yield _tag_lines(current, _CLOSES_RANGE)


def _resolve_duplicate_lines(findings: DataFrame) -> DataFrame:
    """The repeats inside ranges, and the opening lines whose hash has an earlier document in an earlier range."""
    finding = F.col("finding")
    document = F.struct("anonymous", "doc_id")
    one_per_range = findings.filter(finding == _CLOSES_RANGE)
    earliest = one_per_range.groupBy("high", "low").agg(
        F.min(document).alias("earliest")
    )
    continued = findings.filter(finding == _OPENS_RANGE).join(
        F.broadcast(earliest), ["high", "low"]
    )
    across_ranges = continued.filter(document > F.col("earliest")).drop("earliest")
    return findings.filter(finding == _REPEAT).unionByName(across_ranges)


def _kept_runs(stops: Column) -> Column:
    """The non-empty runs between sorted positions."""

    def run_before(stop: Column, index: Column) -> Column:
        start = F.coalesce(F.get(stops, index - 1) + 1, F.lit(0))
        return F.struct(
            start.cast("int").alias("start"), (stop - start).cast("int").alias("length")
        )

    return F.filter(F.transform(stops, run_before), lambda run: run["length"] > 0)


@stores_result
def keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    r"""For each ``document`` that loses lines: ``n_dropped``, and ``keep``, the (start, length) runs of kept lines.

    Texts are split at ``\n``. A line's key is the line without ASCII white space at its ends, and with A to Z in
    lower case. A key of at least ``min_length`` code points keeps its lines, all of them, only under the smallest
    ``doc_id`` that has it. Rows that share an id count as one document, and so do all rows without one, which come
    last. A null text is one empty line, and no rows give none.
    """
    texts = docs.select(
        document_join_key().alias("document"), F.make_valid_utf8("text").alias("text")
    )
    lines = stored(
        texts.select("document.*", "text").mapInArrow(
            partial(_hash_lines, min_length=min_length), _LINE_SCHEMA
        )
    )
    in_order = lines.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    findings = stored(
        in_order.mapInArrow(_scan_sorted_partition, f"{_LINE_SCHEMA}, finding byte")
    )
    stops = F.array_append(F.sort_array(F.collect_set("position")), F.col("n_lines"))
    return (
        _resolve_duplicate_lines(findings)
        .groupBy(
            F.struct("anonymous", "doc_id", "content").alias("document"), "n_lines"
        )
        .agg(stops.alias("stops"))
        .select(
            "document",
            (F.size("stops") - 1).alias("n_dropped"),
            _kept_runs(F.col("stops")).alias("keep"),
        )
    )


def _has_line_of_min_length(length: int) -> Column:
    return (
        F.col("text").rlike(rf"(?=\S)[^\n]{{{length - 1},}}?\S")
        if length
        else F.lit(True)
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: bool = False, least_own_line: int = 0
) -> DataFrame:
    """Leave in each ``text`` the lines that its bitmap keeps. Without a bitmap it stays as it is, even if null.

    Args:
        counts: Add ``n_lines``, from before, and ``n_dropped``.
        least_own_line: A row that loses lines goes, unless it keeps one whose key has that many code points.
    """
    document, bitmap, lines = unique_column_names(docs, "document", "bitmap", "lines")
    table = bitmaps.select(
        F.col("document").alias(document), F.struct("n_dropped", "keep").alias(bitmap)
    )
    runs = F.transform(
        F.col(bitmap)["keep"],
        lambda run: F.slice(lines, run["start"] + 1, run["length"]),
    )
    results = {"text": F.coalesce(F.array_join(F.flatten(runs), "\n"), F.col("text"))}
    if counts:
        results["n_lines"] = F.size(lines).cast("long")
        results["n_dropped"] = F.coalesce(F.col(bitmap)["n_dropped"], F.lit(0)).cast(
            "long"
        )
    # A generator's output is never inlined, so a text is split once and not once per run.
    split_once = F.explode(F.array(F.split(F.coalesce("text", F.lit("")), "\n")))
    return (
        docs.withColumn(document, document_join_key())
        .join(table.hint("shuffle_hash"), document, "left")
        .withColumn(lines, split_once)
        .withColumns(results)
        .filter(F.isnull(bitmap) | _has_line_of_min_length(least_own_line))
        .drop(document, bitmap, lines)
    )


def deduplicate_lines(
    docs: DataFrame, min_length: int = 10, keep_stubs: bool = True
) -> DataFrame:
    """The documents, with the same columns, without the lines that :func:`keep_bitmaps` gives to earlier ones.

    A *stub* is what is left of a copy: a document that lost every line that was long enough to be compared.
    """
    return apply_bitmaps(
        docs,
        keep_bitmaps(docs, min_length),
        least_own_line=0 if keep_stubs else min_length,
    )
