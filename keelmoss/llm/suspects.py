"""Find substrings associated with toxicity, to bootstrap training when only document-level labels are available."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    lengths_to_run_ids,
    mix64,
    iter_text_chunks,
)
from keelmoss.llm.frames import stored
from keelmoss.llm.stretches import Sentences, TextSpan
from keelmoss.llm.string_kernel import END, SubsequenceKernel

# Minimum odds ratio for a substring to be a toxicity candidate.
_ODDS_RATIO = 4.0
_MAX_OCCURRENCES_PER_TEXT = 3
# Per-symbol length penalty on a span's score, as a fraction of the maximum gain.
_SYMBOL_COST = 0.03


def _hash_substrings(
    symbols: np.ndarray, kernel: SubsequenceKernel
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield substring start positions and hashes for each subsequence length used by the kernel."""
    hashes = np.zeros(len(symbols) - kernel.reach, np.uint64)
    is_valid = True
    for length in range(1, kernel.longest + 1):
        next_symbols = symbols[length - 1 : length - 1 + len(hashes)]
        hashes = (hashes + next_symbols) * GOLDEN_RATIO_64
        is_valid = is_valid & (next_symbols != END)
        if length >= kernel.shortest:
            yield np.flatnonzero(is_valid), (mix64(hashes[is_valid]) >> 16).view(
                np.int64
            )


def _count_substrings(
    batches: Iterator[pa.RecordBatch], kernel: SubsequenceKernel
) -> Iterator[pa.RecordBatch]:
    """Count total and toxic occurrences. Counting up to a few per text separates rare insults from other rare words."""
    for chunk in iter_text_chunks(batches):
        sentences = Sentences.of(chunk["text"], kernel)
        text_ids = lengths_to_run_ids(np.diff(sentences.bounds[sentences.text_bounds]))
        for starts, hashes in _hash_substrings(sentences.symbols, kernel):
            keys, counts = np.unique(
                hashes * len(chunk) + text_ids[starts], return_counts=True
            )
            (substring, row_idx), counts = np.divmod(keys, len(chunk)), np.minimum(
                counts, _MAX_OCCURRENCES_PER_TEXT
            )
            offsets = np.flatnonzero(changes(substring))
            is_toxic = np.asarray(chunk["toxic"])[row_idx]
            sums = {
                "uses": np.add.reduceat(counts, offsets),
                "toxic_uses": np.add.reduceat(counts * is_toxic, offsets),
            }
            yield pa.record_batch({"substring": substring[offsets], **sums})


class ToxicSubstrings:
    """Candidate toxic substrings indexed by hash, with total evidence in ``nats`` and the ``gain`` per occurrence."""

    def __init__(self, table: pd.DataFrame, kernel: SubsequenceKernel) -> None:
        self._kernel = kernel
        self._index = pd.Index(table["substring"])
        self._gain, self._nats = (
            np.append(table[name], 0.0) for name in ("gain", "nats")
        )

    def gains(self, symbols: np.ndarray) -> np.ndarray:
        """Return per-symbol gains such that runs of toxic substrings form the highest-scoring spans."""
        gains = np.full(len(symbols), -_SYMBOL_COST * self._gain.max())
        for starts, hashes in _hash_substrings(symbols, self._kernel):
            gains[starts] += self._gain[self._index.get_indexer(hashes)]
        return gains

    def parts_of(self, spans: set[TextSpan], limit: int) -> list[str]:
        """Select up to ``limit`` top-scoring substrings, round-robin across spans so rare insults are represented."""
        symbols, offsets = self._kernel.symbols([span_text for span_text, _ in spans])
        text = symbols.tobytes().decode("utf-32-le")
        frames = []
        for size, (starts, hashes) in enumerate(
            _hash_substrings(symbols, self._kernel), start=self._kernel.shortest
        ):
            cols = {"part": [text[start : start + size] for start in starts]}
            nats = self._nats[self._index.get_indexer(hashes)]
            frames.append(
                pd.DataFrame(
                    cols
                    | {
                        "stretch": np.searchsorted(offsets, starts, side="right"),
                        "nats": nats,
                    }
                )
            )
        ranked = (
            pd.concat(frames)
            .query("nats > 0")
            .sort_values(["nats", "part"], ascending=False)
        )
        round_robin_order = np.argsort(
            ranked.groupby("stretch").cumcount().to_numpy(), kind="stable"
        )
        return list(ranked["part"].iloc[round_robin_order].unique()[:limit])


def find_toxic_substrings(
    examples: DataFrame, kernel: SubsequenceKernel, limit: int
) -> ToxicSubstrings:
    """Return up to ``limit`` substrings significantly associated with toxicity, or the top candidates if none are.

    Evidence is measured in nats. The best of ``n`` unrelated substrings reaches about ``ln(n)`` by chance.
    """
    count_partition = partial(_count_substrings, kernel=kernel)
    counts = examples.mapInArrow(
        count_partition, "substring long, uses long, toxic_uses long"
    )
    occurrences = F.col("uses")
    rate = F.col("share")
    toxic_rate_agg = F.sum("toxic_uses") / F.sum("uses")
    stats = stored(
        counts.groupBy("substring").agg(
            F.sum(occurrences).alias("uses"), toxic_rate_agg.alias("share")
        )
    )
    n_substrings, base_rate = stats.agg(
        F.count("*"), F.sum(F.rint(rate * occurrences)) / F.sum(occurrences)
    ).first()
    base_rate = F.lit(base_rate)
    non_toxic_term = F.when(
        rate < 1, (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    ).otherwise(0.0)
    kl_divergence = rate * F.log(rate / base_rate) + non_toxic_term
    candidates = stats.where(
        (rate > base_rate)
        & (rate * (1 - base_rate) >= _ODDS_RATIO * base_rate * (1 - rate))
    )
    scored = candidates.select(
        "substring",
        kl_divergence.alias("gain"),
        (occurrences * kl_divergence).alias("nats"),
    )
    top_candidates = (
        scored.orderBy(F.desc("nats"), "substring").limit(limit).toArrow().to_pandas()
    )
    is_significant = top_candidates["nats"] >= math.log1p(n_substrings)
    return ToxicSubstrings(
        top_candidates[is_significant] if is_significant.any() else top_candidates,
        kernel,
    )
