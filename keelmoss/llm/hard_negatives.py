"""Hard negative mining for contrastive training: find rows of another label that score close to a true positive.

Vectors are quantised to integers, so scores are exact and reproducible across machines. Every anchor is scored
against every candidate using tiled Strassen multiplication, in two passes:

1. A *positive heap* per anchor keeps the top-k candidates with the same label.
2. Each positive defines a score window, and a *window heap* keeps the top-k candidates of other labels within it.

Each task holds one bounded block of anchors and their heaps in memory and streams one shard of the candidates.
Heaps are merged by keeping the overall top k, across tiles within a task and then across shards in Spark.
Partitioning ignores labels and vectors, so neither can cause skew, and tasks emit only their heap entries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelmoss.llm import strassen
from keelmoss.llm.arrays import changes, lengths_to_run_ids, ranges
from keelmoss.llm.frames import get_shuffle_partitions, stored, stores_result

BLOCK_BYTES = 64 << 20

_TILE_ANCHORS, _TILE_CANDIDATES = 128, 1024
_TILE_COMPONENTS = 1 << 21
_NO_SCORE = np.iinfo(np.int64).min
_HEAP_ENTRY_SCHEMA = "anchor long, heap int, id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Parameters for hard negative mining.

    Attributes:
        positives: Maximum number of positives per anchor.
        negatives: Maximum number of negatives per positive.
        least_percent: Minimum negative score, as a percentage of the positive's. Lower-scoring negatives are too easy.
        most_percent: Maximum negative score, on the same scale. Higher-scoring ones are likely mislabelled positives.
        scale: Quantisation factor. A component ``x`` becomes the integer ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("the counts and the scale must be at least 1")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the window must lie within 0 to 100 percent")


@dataclass(frozen=True)
class _Tile:
    """A batch of rows and their quantised vectors, zero-padded to a common length."""

    rows: pa.RecordBatch
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, scale: int) -> "_Tile":
        """Build a tile sorted by id, dropping rows with a component that cannot be quantised to int64."""
        batch = batch.sort_by("id")
        lengths = batch["embedding"].value_lengths().to_numpy()
        padded = np.zeros((len(batch), lengths.max()))
        padded[lengths_to_run_ids(lengths), ranges(0, lengths)] = (
            batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        )
        is_valid = (np.abs(padded) < 2.0**63 / scale).all(axis=1)
        return cls(
            batch.drop_columns("embedding").filter(is_valid),
            np.floor(scale * padded[is_valid]).astype(np.int64),
        )

    def __getitem__(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def only(self, mask: np.ndarray) -> "_Tile":
        return _Tile(self.rows.filter(mask), self.vectors[mask])

    def scores(self, candidates: "_Tile") -> np.ndarray:
        """Return pairwise inner products, with ``_NO_SCORE`` for pairs that share an id or overflow int64."""
        common_dim = min(self.vectors.shape[1], candidates.vectors.shape[1])
        left = self.vectors[:, :common_dim]
        right = candidates.vectors[:, :common_dim].T
        scores = strassen.multiply(left, right)
        if (
            common_dim
            * int(np.abs(left).max(initial=0))
            * int(np.abs(right).max(initial=0))
            >= 2**63
        ):
            scores[
                np.abs(left.astype(float) @ right.astype(float) - scores) >= 2.0**63
            ] = _NO_SCORE
        scores[self["id"][:, None] == candidates["id"]] = _NO_SCORE
        return scores


class TopKHeaps:
    """A batch of bounded heaps, each keeping its top-k (score, id) entries. Ties go to the smaller id.

    Each heap is one row of both arrays, sorted worst first. The root holds the minimum score a new entry must reach.
    """

    def __init__(self, count: int, size: int) -> None:
        self.scores = np.full((count, size), _NO_SCORE)
        self.ids = np.zeros((count, size), np.int64)

    def merge(
        self, heap_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge one row of entries into each selected heap. The result is independent of merge order."""
        scores = np.hstack([self.scores[heap_indices], scores])
        ids = np.hstack([self.ids[heap_indices], ids])
        top_k = np.lexsort((~ids, scores))[:, -self.scores.shape[1] :]
        self.scores[heap_indices], self.ids[heap_indices] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)

    def offer(
        self, scores: np.ndarray, ascending_ids: np.ndarray, is_eligible: np.ndarray
    ) -> None:
        """Update each heap with the eligible entries in its row of ``scores``."""
        qualifies = is_eligible & (scores >= self.scores[:, :1])
        heap_indices = np.flatnonzero(qualifies.any(axis=1))
        masked_scores = np.where(
            qualifies[heap_indices], scores[heap_indices], _NO_SCORE
        )
        top_k = np.argsort(~masked_scores, kind="stable")[:, : self.scores.shape[1]]
        self.merge(
            heap_indices,
            np.take_along_axis(masked_scores, top_k, 1),
            ascending_ids[top_k],
        )

    def entries(self, anchors: np.ndarray, heap_number: int) -> pa.RecordBatch:
        """Return the entries as a record batch, tagged with their anchor and its per-anchor ``heap_number``."""
        filled = np.nonzero(self.scores != _NO_SCORE)
        key_columns = {
            "anchor": anchors[filled[0]],
            "heap": np.full(len(filled[0]), heap_number, np.int32),
        }
        return pa.record_batch(
            {**key_columns, "id": self.ids[filled], "score": self.scores[filled]}
        )


class _PositiveSearch:
    """Top-k search for same-label candidates, with one heap per anchor in a tile."""

    def __init__(self, anchors: _Tile, mining: MiningConfig) -> None:
        self.anchors = anchors
        self.heaps = [TopKHeaps(len(anchors.rows), mining.positives)]

    def meet(self, candidates: _Tile) -> None:
        same_label = candidates.only(
            np.isin(candidates["label"], self.anchors["label"])
        )
        self.heaps[0].offer(
            self.anchors.scores(same_label),
            same_label["id"],
            self.anchors["label"][:, None] == same_label["label"],
        )


class _WindowSearch:
    """Top-k search for different-label candidates, with one heap per positive's score window in a tile of anchors."""

    def __init__(self, anchors: _Tile, mining: MiningConfig) -> None:
        self.anchors = anchors
        self.heaps = [
            TopKHeaps(len(anchors.rows), mining.negatives)
            for _ in range(mining.positives)
        ]
        counts = anchors.rows["positive_scores"].value_lengths().to_numpy()
        # Use Python integers because multiplying a score by 100 may overflow int64.
        scores = anchors.rows["positive_scores"].flatten().to_numpy().astype(object)
        indices = ranges(0, counts), lengths_to_run_ids(counts)
        self._lows = np.ones((mining.positives, len(counts)), np.int64)
        self._highs = np.zeros_like(self._lows)
        self._lows[indices] = -(-mining.least_percent * scores // 100)
        self._highs[indices] = mining.most_percent * scores // 100

    def meet(self, candidates: _Tile) -> None:
        scores = self.anchors.scores(candidates)
        label_differs = self.anchors["label"][:, None] != candidates["label"]
        for heaps, low, high in zip(self.heaps, self._lows, self._highs):
            heaps.offer(
                scores,
                candidates["id"],
                label_differs & (scores >= low[:, None]) & (scores <= high[:, None]),
            )


_SearchFactory = Callable[[_Tile, MiningConfig], _PositiveSearch | _WindowSearch]


def _split_to_fit_tile(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each part fits a tile when padded to its longest vector, or is a single row."""
    middle = len(batch) // 2
    if (
        middle
        and len(batch) * int(batch["embedding"].value_lengths().to_numpy().max())
        > _TILE_COMPONENTS
    ):
        yield from _split_to_fit_tile(batch[:middle])
        yield from _split_to_fit_tile(batch[middle:])
    else:
        yield batch


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], scale: int
) -> Iterator[tuple[int, bool, _Tile]]:
    """Split sorted batches into tiles, yielding ``(cell, is_anchor, tile)`` tuples."""
    for batch in batches:
        cells = batch["cell"].to_numpy()
        is_anchor = np.asarray(batch["anchor"].is_valid())
        for start, end in pairwise(
            [*np.flatnonzero(changes(cells) | changes(is_anchor)), len(batch)]
        ):
            tile_size = _TILE_ANCHORS if is_anchor[start] else _TILE_CANDIDATES
            for offset in range(start, end, tile_size):
                for rows in _split_to_fit_tile(
                    batch[offset : min(offset + tile_size, end)]
                ):
                    yield cells[start], is_anchor[start], _Tile.of(rows, scale)


def _search_cells(
    batches: Iterator[pa.RecordBatch], search: _SearchFactory, mining: MiningConfig
) -> Iterator[pa.RecordBatch]:
    for _, tiles in groupby(_iter_tiles(batches, mining.scale), itemgetter(0)):
        tile_searches = []
        for _, is_anchor, tile in tiles:
            if is_anchor:
                tile_searches.append(search(tile, mining))
                continue
            for tile_search in tile_searches:
                tile_search.meet(tile)
        for completed_search in tile_searches:
            for heap_number, heaps in enumerate(completed_search.heaps):
                yield heaps.entries(completed_search.anchors["anchor"], heap_number)


def _select_eligible_vectors(vectors_df: DataFrame) -> DataFrame:
    """Drop incomplete rows and hash labels. Integer labels never collide; other types rely on the 64-bit hash."""
    non_null_df = vectors_df.select("vec_id", "label", "embedding").dropna()
    return non_null_df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64("label").alias("label"),
        "embedding",
    )


@dataclass(frozen=True)
class _SearchGrid:
    """A grid of anchor blocks by candidate shards, using only as many shards as needed for full parallelism."""

    candidates: DataFrame
    blocks: int
    mining: MiningConfig

    def best(self, anchors: DataFrame, search: _SearchFactory, size: int) -> DataFrame:
        """Return the top ``size`` entries per anchor and heap, merged across shards, with a 1-based ``rank``."""
        num_shards = math.ceil(get_shuffle_partitions(anchors) / self.blocks)
        num_cells = self.blocks * num_shards
        first_cell = F.pmod(F.xxhash64("anchor"), F.lit(self.blocks)) * num_shards
        shard = F.pmod(F.xxhash64("id"), F.lit(num_shards))
        anchor_cells_df = anchors.withColumn(
            "cell", F.explode(F.sequence(first_cell, first_cell + num_shards - 1))
        )
        candidate_cells_df = self.candidates.withColumn(
            "cell",
            F.explode(F.sequence(shard, F.lit(num_cells - 1), F.lit(num_shards))),
        )
        rank_window = Window.partitionBy("anchor", "heap").orderBy(
            F.desc("score"), "id"
        )
        return (
            anchor_cells_df.unionByName(candidate_cells_df, allowMissingColumns=True)
            .repartitionById(num_cells, F.col("cell").cast("int"))
            .sortWithinPartitions("cell", F.isnull("anchor"), "label")
            .mapInArrow(
                partial(_search_cells, search=search, mining=self.mining),
                _HEAP_ENTRY_SCHEMA,
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= size)
        )


@stores_result
def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    mining: MiningConfig = MiningConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mine training triplets (``anchor_id``, ``positive_id``, ``negative_id``) with their ``rank`` and scores.

    Both inputs need ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Ranking is by descending
    score, with ties going to the smaller id. A positive that scores below 0 has an empty window and, like any positive
    without negatives, produces no rows. If either input is empty, so is the result.

    Rows are dropped if their id, label or vector is null, or if a component is null, non-finite or overflows int64
    after scaling. Pairs whose score overflows int64 are skipped. Shorter vectors are zero-padded. Neither input is
    deduplicated by row or id, but an anchor is never paired with its own id.

    ``block_bytes`` is the per-task memory budget for anchors and heaps; it does not affect the result. Candidates are
    scanned twice, and each pass shuffles one copy per anchor block. Very long vectors use smaller tiles.
    """
    indexed_anchors_df = stored(
        _select_eligible_vectors(anchors).withColumn(
            "anchor", F.monotonically_increasing_id()
        )
    )
    num_anchors, max_dim = indexed_anchors_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    bytes_per_anchor = 8 * (max_dim or 0) + 16 * mining.positives * mining.negatives
    grid = _SearchGrid(
        _select_eligible_vectors(candidates),
        max(1, math.ceil(num_anchors * bytes_per_anchor / block_bytes)),
        mining,
    )

    ranked_df = grid.best(indexed_anchors_df, _PositiveSearch, mining.positives)
    sorted_positives = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
    positives_df = ranked_df.groupBy("anchor").agg(sorted_positives.alias("positives"))
    anchor_positives_df = stored(
        indexed_anchors_df.join(positives_df.hint("shuffle_hash"), "anchor")
    )

    anchor_scores_df = anchor_positives_df.withColumn(
        "positive_scores", F.col("positives.score")
    ).drop("positives")
    negatives_df = grid.best(anchor_scores_df, _WindowSearch, mining.negatives)
    positive = F.col("positives")[F.col("heap")]
    anchor_lookup_df = anchor_positives_df.select(
        "anchor", F.col("id").alias("anchor_id"), "positives"
    )
    return negatives_df.join(anchor_lookup_df.hint("shuffle_hash"), "anchor").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
