"""Align the output of two tokenizers, A and B, on the same texts using a vectorised two-pointer merge.

Model distillation and transferring token labels across vocabularies both require knowing which tokens cover the
same bytes. Two tokens whose byte ranges overlap form a *link*. Token boundaries shared by both tokenizers are
*cuts*, and the tokens between two cuts form a *group*: the shortest A and B sequences that cover the same bytes.

Alignment merges two sorted lists of offsets per document. A task merges all documents in a chunk at once, so each
step is a few NumPy operations on one state vector, and no text is shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelmoss.llm.arrays import (
    pack_binary_runs,
    lengths_to_offsets,
    changes,
    flatten_text_bytes,
    lengths_to_run_ids,
    ranges,
    iter_text_chunks,
)
from keelmoss.llm.frames import (
    cache_per_worker,
    unique_column_names,
    stored,
    stores_result,
)
from keelmoss.llm.spelling import (
    MultiTokenizerEncoder,
    TokenizerFile,
    split_space_prefixed_words,
)
from keelmoss.llm.token_pairs import (
    PairCountLookup,
    count_pairs,
    known_support,
    unknown_pairs,
)

MAX_BROADCAST_PAIRS = 1 << 19

# Split long documents into spans of this many words, each with its own merge pointers, to avoid stragglers.
_WORDS_PER_POINTER = 128

_PAIR_KEY = ["a_id", "b_id"]
_SUPPORT_COLUMNS = ["n_best", "count_sum"]


@dataclass(frozen=True)
class _Tokens:
    """One tokenizer's output for a chunk: token ids, token end offsets in bytes, and document boundaries."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def merge_token_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return every link in text order as its A token index, its B token index and whether a cut follows it.

    ``state`` has one column per document: its A pointer, its B pointer, and its exclusive end index in A. At each
    step, every document emits the link between its two current tokens and advances past whichever ends first, or
    past both at a cut. Finished documents are removed from the state.
    """
    # The sum of the two pointers is strictly increasing, so it gives each link a unique slot in text order.
    a_by_slot = np.full(len(a_ends) + len(b_ends), -1, np.int32)
    is_cut_by_slot = np.zeros(len(a_by_slot), bool)
    while state.size:
        a, b, a_stop = state
        end_diff, slot = a_ends[a] - b_ends[b], a + b
        a_by_slot[slot], is_cut_by_slot[slot] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
        if not (is_active := a < a_stop).all():
            state = state.compress(is_active, axis=1)
    slots = np.flatnonzero(a_by_slot >= 0)
    a = a_by_slot[slots].astype(np.int64)
    return a, slots - a, is_cut_by_slot[slots]


def _build_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    field_arrays = [
        pa.array(values.astype(np.int32, copy=False)) for values in fields.values()
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(field_arrays, list(fields))
    )


class _Aligner:
    """Tokenizer state that each Python worker caches across chunks."""

    def __init__(self, *files: TokenizerFile) -> None:
        self.spellers = MultiTokenizerEncoder(*files)
        self.n_ids = max(map(len, self.spellers.token_bytes))
        self.written_ids = pa.array(
            [
                f"{token}{sep}"
                for sep in (",", "|", ";", "")
                for token in range(self.n_ids)
            ]
        )


class _AlignedChunk:
    """The token alignment of a chunk of texts, with methods to build the output formats."""

    def __init__(self, texts: pa.Array, aligner: _Aligner) -> None:
        self._aligner = aligner
        words = split_space_prefixed_words(texts, aligner.spellers.by_word)
        encoded = aligner.spellers.encode(words)
        text_idx = lengths_to_run_ids(words.counts)
        is_valid = ~np.isin(
            text_idx, text_idx[np.minimum(*(counts for _, counts in encoded)) == 0]
        )
        span_starts = np.flatnonzero(
            is_valid & (ranges(0, words.counts) % _WORDS_PER_POINTER == 0)
        )
        tokens, pointers = [], []
        for token_bytes, (ids, counts) in zip(aligner.spellers.token_bytes, encoded):
            ids = ids[np.repeat(is_valid, counts)]
            word_offsets = lengths_to_offsets(counts * is_valid)
            tokens.append(
                _Tokens(
                    ids, np.cumsum(token_bytes.take(ids)), word_offsets[words.bounds]
                )
            )
            pointers.append(word_offsets[span_starts])
        self.a, self.b = tokens
        state = np.stack([*pointers, np.append(pointers[0], len(self.a.ids))[1:]])
        self._link_a, self._link_b, is_cut = merge_token_boundaries(
            self.a.ends, self.b.ends, state
        )
        self._cuts = np.flatnonzero(is_cut)
        self.link_bounds = np.searchsorted(self._link_a, self.a.bounds)
        self.group_bounds = np.searchsorted(self._cuts, self.link_bounds)

    def _positions(self, link_idx: np.ndarray | slice, offsets: np.ndarray) -> pa.Array:
        text_idx = lengths_to_run_ids(np.diff(offsets))
        a = self._link_a[link_idx] - self.a.bounds[text_idx]
        b = self._link_b[link_idx] - self.b.bounds[text_idx]
        return _build_struct_list_array(offsets, a=a, b=b)

    def links(self) -> pa.Array:
        return self._positions(slice(None), self.link_bounds)

    def cuts(self) -> pa.Array:
        return self._positions(self._cuts, self.group_bounds)

    def _distinct_pairs(self) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        bits = self._aligner.n_ids.bit_length()
        counts = np.diff(self.link_bounds)
        keys = np.sort(
            (lengths_to_run_ids(counts) << bits | self.a.ids[self._link_a]) << bits
            | self.b.ids[self._link_b]
        )
        run_starts = np.flatnonzero(changes(keys))
        distinct_keys = keys[run_starts]
        mask = (1 << bits) - 1
        link_counts = np.diff(run_starts, append=len(keys))
        offsets = np.searchsorted(run_starts, self.link_bounds)
        return offsets, {
            "a_id": distinct_keys >> bits & mask,
            "b_id": distinct_keys & mask,
            "n_links": link_counts,
        }

    def pairs(self) -> pa.Array:
        offsets, fields = self._distinct_pairs()
        return _build_struct_list_array(offsets, **fields)

    def packed_pairs(self) -> pa.Array:
        offsets, fields = self._distinct_pairs()
        return pack_binary_runs(
            np.stack(list(fields.values()), axis=1, dtype="<i4"), offsets
        )

    def groups(self) -> pa.Array:
        n_ids = self._aligner.n_ids
        sizes = np.empty(2 * len(self._cuts), np.int64)
        sizes[::2], sizes[1::2] = (
            np.diff(side[self._cuts], prepend=-1)
            for side in (self._link_a, self._link_b)
        )
        is_a = np.repeat(np.tile([True, False], len(self._cuts)), sizes)
        lookup_idx = np.empty(len(is_a), np.int32)
        side_ends = np.cumsum(sizes) - 1
        lookup_idx[np.flatnonzero(is_a)], lookup_idx[np.flatnonzero(~is_a)] = (
            self.a.ids,
            self.b.ids,
        )
        text_offsets = self.a.bounds + self.b.bounds
        # Adding n_ids selects the next separator: once each for the last token of a side, a group and a text.
        for last_idx in (side_ends, side_ends[1::2], np.unique(text_offsets)[1:] - 1):
            lookup_idx[last_idx] += n_ids
        serialised, byte_offsets = flatten_text_bytes(
            self._aligner.written_ids.take(lookup_idx)
        )
        return pack_binary_runs(serialised, byte_offsets[text_offsets]).view(
            pa.string()
        )


_OUTPUTS: dict[str, tuple[str, Callable[[_AlignedChunk], pa.Array | np.ndarray]]] = {
    "n_a": ("long", lambda chunk: np.diff(chunk.a.bounds)),
    "n_b": ("long", lambda chunk: np.diff(chunk.b.bounds)),
    "n_groups": ("long", lambda chunk: np.diff(chunk.group_bounds)),
    "n_links": ("long", lambda chunk: np.diff(chunk.link_bounds)),
    "a_ids": (
        "array<int>",
        lambda chunk: pa.ListArray.from_arrays(chunk.a.bounds, chunk.a.ids),
    ),
    "b_ids": (
        "array<int>",
        lambda chunk: pa.ListArray.from_arrays(chunk.b.bounds, chunk.b.ids),
    ),
    "links": ("array<struct<a: int, b: int>>", _AlignedChunk.links),
    "cuts": ("array<struct<a: int, b: int>>", _AlignedChunk.cuts),
    "groups": ("string", _AlignedChunk.groups),
    "pairs": ("array<struct<a_id: int, b_id: int, n_links: int>>", _AlignedChunk.pairs),
    "packed_pairs": ("binary", _AlignedChunk.packed_pairs),
}


def align_tokens(
    docs: DataFrame,
    tokenizer_a: TokenizerFile,
    tokenizer_b: TokenizerFile,
    outputs: Sequence[str] = tuple(_OUTPUTS),
) -> DataFrame:
    """Align the tokens of each row's full ``text`` and return ``doc_id`` with the columns selected by ``outputs``.

    - ``a_ids``, ``b_ids``: token ids. ``n_a``, ``n_b``, ``n_groups``, ``n_links``: token, group and link counts.
    - ``links``: the zero-based positions of the two tokens in each link. ``cuts``: the links that end a group.
    - ``groups``: the ids in each group, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``pairs``: each distinct pair of linked ids, with its link count.
    - ``packed_pairs``: ``pairs`` packed as little-endian 32-bit integers, which Spark stores and reads much faster.

    A text has no tokens if it is null or empty, or if either tokenizer does not round-trip its bytes, as happens when
    it contains a SentencePiece model's whitespace marker. Rows are aligned independently, so duplicate rows and ids
    each get a result, and empty input gives empty output. Other columns are not read.
    """
    if unknown_outputs := set(outputs) - set(_OUTPUTS):
        raise ValueError(f"no such outputs: {sorted(unknown_outputs)}")
    get_aligner = cache_per_worker(
        docs.sparkSession, lambda: _Aligner(tokenizer_a, tokenizer_b)
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            chunk = _AlignedChunk(batch["text"], get_aligner())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **{name: _OUTPUTS[name][1](chunk) for name in outputs},
                }
            )

    schema = ", ".join(
        ["doc_id long", *(f"{name} {_OUTPUTS[name][0]}" for name in outputs)]
    )
    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).mapInArrow(align, schema)


def _get_pairs_column(aligned: DataFrame) -> Column:
    return F.col(
        "packed_pairs" if "packed_pairs" in aligned.columns else "pairs"
    ).alias("pairs")


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Build a vocabulary translation table from the ``packed_pairs`` (or else ``pairs``) of :func:`align_tokens`.

    For each ``a_id`` and ``b_id``, ``n_documents`` counts the rows that link them and ``is_best`` flags the highest
    count for that A id, including ties. Counts are pre-aggregated before the shuffle, and an A id has at most one row
    per B id, so frequent tokens do not cause skew.
    """
    partials = aligned.select(_get_pairs_column(aligned)).mapInArrow(
        count_pairs, "a_id int, b_id int, n_documents long"
    )
    counts = partials.groupBy(*_PAIR_KEY).agg(F.sum("n_documents").alias("n_documents"))
    return counts.withColumn(
        "is_best",
        F.col("n_documents") == F.max("n_documents").over(Window.partitionBy("a_id")),
    )


def _compute_support(
    rows: DataFrame, counts: DataFrame, broadcast_pairs: int
) -> DataFrame:
    """Compute link support by broadcasting up to ``broadcast_pairs`` frequent pairs and shuffle-joining the rest."""
    bit_length = F.length(F.bin("n_documents"))
    # Safe to collect: there is only one row per bit length.
    histogram = dict(sorted(counts.groupBy(bit_length).count().collect(), reverse=True))
    cutoff = next(
        (
            bits
            for bits, total in zip(histogram, accumulate(histogram.values()))
            if total > broadcast_pairs
        ),
        0,
    )
    frequent_pairs = rows.sparkSession.sparkContext.broadcast(
        counts.filter(bit_length > cutoff).toArrow()
    )
    get_lookup = cache_per_worker(
        rows.sparkSession, lambda: PairCountLookup(frequent_pairs.value)
    )
    support = rows.mapInArrow(
        partial(known_support, known=get_lookup),
        "row long, n_best long, count_sum long",
    )
    if not cutoff:
        return support
    rare_pairs = rows.mapInArrow(
        partial(unknown_pairs, known=get_lookup),
        "row long, a_id int, b_id int, n_links int",
    )
    joined = rare_pairs.join(
        counts.filter(bit_length <= cutoff).hint("merge"), _PAIR_KEY
    )
    combined_support = support.union(
        joined.selectExpr("row", "if(is_best, n_links, 0)", "n_documents * n_links")
    )
    return combined_support.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in _SUPPORT_COLUMNS)
    )


@stores_result
def with_link_support(
    aligned: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``packed_pairs`` or ``pairs`` with statistics on how frequent each row's links are across all rows.

    ``n_best`` counts a row's links whose pair :func:`count_token_pairs` marks as best, and ``count_sum`` sums
    ``n_documents`` over all its links. Both are 0 for empty or null pairs. Duplicate rows count as separate documents.
    Other columns are preserved. ``broadcast_pairs`` limits the broadcast size and does not affect the result.
    """
    (id_col,) = unique_column_names(aligned, "row")
    rows = stored(
        aligned.drop(*_SUPPORT_COLUMNS).withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    row_pairs = rows.select(F.col(id_col).alias("row"), _get_pairs_column(rows))
    support = _compute_support(
        row_pairs, stored(count_token_pairs(rows)), broadcast_pairs
    ).withColumnRenamed("row", id_col)
    return (
        rows.drop("pairs", "packed_pairs")
        .join(support.hint("shuffle_hash"), id_col)
        .drop(id_col)
    )
