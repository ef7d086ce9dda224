"""Best-fit packing of tokenised documents into training sequences, planned on a histogram of lengths.

Only documents longer than a sequence are split. Pieces of equal length are interchangeable, so best-fit decreasing
runs on the count per length and treats sequences with the same layout as one run. The plan's size depends only on
the sequence length, not on the corpus. Each piece is then assigned a slot by its rank among pieces of its length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.llm.arrays import (
    pack_binary_runs,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    iter_text_chunks,
)
from keelmoss.llm.encoding import Encoder
from keelmoss.llm.frames import (
    cache_per_worker,
    with_row_number_by_key,
    unique_column_names,
    stored,
)
from keelmoss.llm.words import tokenizer_file

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


class SlotRange(NamedTuple):
    """Slots for a rank range of equal-length pieces: ``each`` pieces per sequence, starting at ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``room``)."""

    room: int
    first: int
    sequences: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing of ``histogram[length]`` pieces per length. Sequence ids start at 0.

    The sequence with the least remaining capacity that fits a piece stays the best fit until it cannot hold another,
    so whole runs are filled at once. Each length splits off at most two runs.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    runs = [_SequenceRun(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < count:
            run = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(run.room // length, count - placed)
            n_seqs = min(run.sequences, (count - placed) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    placed,
                    placed + per_seq * n_seqs,
                    run.first,
                    per_seq,
                    capacity - run.room,
                )
            )
            placed += per_seq * n_seqs
            insort(runs, _SequenceRun(run.room - per_seq * length, run.first, n_seqs))
            if n_seqs < run.sequences:
                insort(
                    runs,
                    _SequenceRun(run.room, run.first + n_seqs, run.sequences - n_seqs),
                )
    return plan


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: Path | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields only the EOS token. Rows with a duplicate or
    null id each yield their own pieces. Empty input gives an empty result, and other columns are not read.

    Args:
        tokenizer_path: A ``tokenizers`` JSON file. Defaults to the word-level tokenizer in ``$TOKENIZER_DIR``.
    """
    tokenizer_json = (tokenizer_path or tokenizer_file(TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )
    get_encoder = cache_per_worker(docs.sparkSession, lambda: Encoder(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ids, offsets = get_encoder().encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_idx = lengths_to_run_ids(piece_counts)
            piece_idx = ranges(0, piece_counts)
            lengths = np.minimum(doc_lengths[row_idx] - piece_idx * capacity, capacity)
            position_cols = {
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
            }
            packed_ids = pack_binary_runs(ids, lengths_to_offsets(lengths))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    **position_cols,
                    "ids": packed_ids,
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` based on each row's ``length``. Both start at 0 and leave no gaps.

    Pieces of equal length are assigned slots in pseudo-random order, which also spreads out duplicate documents.
    Empty input gives an empty result.

    Raises:
        ValueError: If a length is null, or not between 1 and ``capacity``.
    """
    sort_col, rank_col, slots_col = unique_column_names(pieces, "lot", "rank", "slots")
    keyed_pieces = stored(
        pieces.withColumn(sort_col, F.xxhash64(F.monotonically_increasing_id()))
    )
    # At most `capacity` distinct lengths are valid, so collecting one more is enough to fail validation.
    plan = plan_slots(
        dict(keyed_pieces.groupBy("length").count().limit(capacity + 1).collect()),
        capacity,
    )
    columns = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), list(SlotRange._fields))
    )

    slot_range = F.col(slots_col)
    length = F.col("length")
    slot_idx = F.col(rank_col) - slot_range["first_rank"]
    join_condition = (
        (length == slot_range["length"])
        & (slot_idx >= 0)
        & (F.col(rank_col) < slot_range["end_rank"])
    )
    position_cols = {
        "sequence_id": slot_range["first_sequence"]
        + F.call_function("div", slot_idx, slot_range["each"]),
        "offset": slot_range["offset"] + slot_idx % slot_range["each"] * length,
    }
    return (
        with_row_number_by_key(keyed_pieces, "length", F.col(sort_col), rank_col)
        .join(
            F.broadcast(plan_df.select(F.struct("*").alias(slots_col))), join_condition
        )
        .withColumns(position_cols)
        .drop(sort_col, rank_col, slots_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and its ordered ``pieces`` for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return grouped.select(
        "sequence_id", ids.alias("ids"), piece_metadata.alias("pieces")
    )
