"""Language-model scoring with a probabilistic suffix tree over words.

The root is a smoothed unigram model, ``(c + 0.5) / (N + 0.5 (V + 1))``, with one vocabulary slot for unknown words.
Every other state is a context of a few words, whose parent is its longest proper suffix that is also a state. The tree
is built top-down, and retains a context if its next-token distribution diverges from its parent's. A state assigns
discounted frequencies to its frequent successors, and backs off to its parent for the remaining probability mass.

A token is predicted by the longest state that is a suffix of the preceding text. For each step on the path to that
state, the tree stores the *gain* in log probability over the parent. These gains sum to the longest state's
prediction, so scoring is a join and a sum, and the tree can be a table of any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.llm.arrays import lengths_to_offsets, iter_text_chunks
from keelmoss.llm.bloom import BloomFilter
from keelmoss.llm.frames import stored, stores_result
from keelmoss.llm.grams import Tokens, count_ngrams

_PRIOR = 0.5
_DISCOUNT = 0.75
# Each key shuffled for the join uses about as much disk space as four words of text.
_JOINED_KEYS_PER_TOKEN = 0.25


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree with its depth and the token count and vocabulary size of its training corpus.

    Attributes:
        nodes: One row per n-gram: ``key``, ``length``, ``count``, a token's ``root_gain`` over an unknown word, and
            the ``gain`` an occurrence adds below the root. Write this table to save the tree; restore with :meth:`of`.
    """

    nodes: DataFrame
    depth: int
    tokens: int
    vocabulary: int

    @classmethod
    def of(cls, nodes: DataFrame) -> "SuffixTree":
        """Create a tree from its node table."""
        return cls(nodes, *_get_ngram_stats(nodes))


def _get_ngram_stats(ngrams: DataFrame) -> tuple[int, int, int]:
    """Return the maximum context length, total token count and vocabulary size."""
    token_count = F.when(F.col("length") == 1, F.col("count"))
    max_length, n_tokens, vocab_size = ngrams.agg(
        F.max("length"), F.sum(token_count), F.count(token_count)
    ).first()
    return (max_length or 1) - 1, n_tokens or 0, vocab_size


def _root_mass(n_tokens: int, vocab_size: int) -> float:
    return n_tokens + _PRIOR * (vocab_size + 1)


def _compute_transitions(ngrams: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add the conditional ``probability`` of each n-gram's last token and its lower-order estimate, ``predicted``."""
    contexts = lower_order.select("key", "count").toDF("prefix", "visits")
    predictions = lower_order.select("key", "predicted").toDF("suffix", "predicted")
    discounted_frequency = (F.col("count") - _DISCOUNT) / F.col("visits")
    with_predictions = ngrams.join(predictions, "suffix").drop("suffix")
    return with_predictions.join(contexts, "prefix").withColumn(
        "probability", discounted_frequency
    )


def _select_divergent_contexts(
    transitions: DataFrame, nats_per_successor: float
) -> DataFrame:
    """Return contexts that diverge from their parent, with the ``backoff`` weight for its remaining predictions."""
    probability = F.col("probability")
    backoff_mass = 1 - F.sum(probability)
    backoff = backoff_mass / (1 - F.sum("predicted"))
    kl_divergence = F.sum(
        probability * F.log(probability / F.col("predicted"))
    ) + backoff_mass * F.log(backoff)
    diverges = F.col("visits") * kl_divergence >= nats_per_successor * F.count("*")
    contexts = transitions.groupBy("prefix", "visits").agg(
        backoff.alias("backoff"), diverges.alias("diverges")
    )
    return contexts.where("diverges")


@stores_result
def _build_tree_nodes(
    docs: DataFrame, depth: int, min_count: int, penalty: float
) -> DataFrame:
    unigrams, *higher_orders = count_ngrams(docs, depth + 1, min_count)
    _, n_tokens, vocab_size = _get_ngram_stats(unigrams)
    count, zero = F.col("count"), F.lit(0.0)
    nodes = unigrams.select(
        "key",
        "length",
        count,
        F.log10(count / _PRIOR + 1).alias("root_gain"),
        zero.alias("gain"),
    )
    lower_order = unigrams.where(count >= min_count).withColumn(
        "predicted", (count + _PRIOR) / _root_mass(n_tokens, vocab_size)
    )
    for length, ngrams in enumerate(higher_orders, start=2):
        transitions = stored(_compute_transitions(ngrams, lower_order))
        states = stored(
            _select_divergent_contexts(transitions, penalty * math.log(n_tokens + 1))
        )
        joined = stored(
            transitions.join(states.select("prefix", "backoff"), "prefix", "left").drop(
                "prefix"
            )
        )
        is_retained = F.isnotnull("backoff")
        gain_over_backoff = F.expr("log10(probability / (backoff * predicted))")
        nodes = nodes.union(
            states.select(
                "prefix", F.lit(length - 1), "visits", zero, F.log10("backoff")
            )
        )
        nodes = nodes.union(
            joined.where(is_retained).select(
                "key", "length", count, zero, gain_over_backoff
            )
        )
        lower_order = joined.withColumn(
            "predicted",
            F.when(is_retained, F.col("probability")).otherwise(F.col("predicted")),
        )
    gain_sums = (F.sum(name).alias(name) for name in ("root_gain", "gain"))
    return nodes.groupBy("key", "length", "count").agg(*gain_sums)


def fit_suffix_tree(
    docs: DataFrame, depth: int = 3, min_count: int = 8, penalty: float = 0.5
) -> SuffixTree:
    """Fit a tree on exact n-gram counts over each full ``text``. It grows with the corpus and stays distributed.

    Null texts are treated as empty, and duplicate rows are all counted. With empty input every token has probability 1.

    Args:
        depth: Maximum number of words in a context.
        min_count: Minimum count for a token to get its own probability in a context. The root includes all tokens.
        penalty: A context is retained if its count times its Kullback-Leibler divergence from its parent is at least
            ``penalty * ln(tokens)`` per qualifying successor. At 0.5 this is the Bayesian information criterion.
    """
    return SuffixTree.of(_build_tree_nodes(docs, depth, min_count, penalty))


def _select_frequent_nodes(tree: SuffixTree, limit: int) -> DataFrame:
    """Select at most ``limit`` nodes: high-frequency unigrams first, then the most frequent longer n-grams.

    At most ``limit / 2`` unigrams can meet the frequency threshold. Longer n-grams are selected by log-frequency bin.
    """
    count = F.col("count")
    is_unigram = F.col("length") == 1
    freq_bin = F.when(~is_unigram, F.floor(8 * F.log2(count))).when(
        count >= 2 * tree.tokens / limit, math.inf
    )
    histogram = sorted(
        tree.nodes.groupBy(freq_bin.alias("band")).count().dropna().collect(),
        reverse=True,
    )
    totals = accumulate(size for _, size in histogram)
    return tree.nodes.where(
        freq_bin.isin(
            [bin_id for (bin_id, _), total in zip(histogram, totals) if total <= limit]
        )
    )


def _estimate_scoring_passes(
    tree: SuffixTree, broadcast_hits: int, bloom: BloomFilter
) -> int:
    """Estimate the number of scoring passes at which each pass's join uses about as much disk as the full input.

    The join handles the keys of non-broadcast nodes plus Bloom filter false positives. A token has one key per n-gram
    order, so the depth bounds the number of passes regardless of tree size.
    """
    n_orders = tree.depth + 1
    total_hits = tree.nodes.agg(F.sum("count")).first()[0] or 0
    keys_per_token = min(
        n_orders,
        (total_hits - broadcast_hits) / max(tree.tokens, 1)
        + n_orders * bloom.false_share,
    )
    return max(1, math.ceil(keys_per_token / _JOINED_KEYS_PER_TOKEN))


def _sum_broadcast_nodes(
    docs: DataFrame, nodes_bc: Broadcast, bloom: BloomFilter, max_order: int
) -> DataFrame:
    """Return each document's partial sums over the broadcast nodes, with its unresolved keys in ``pending``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = nodes_bc.value
        for chunk in iter_text_chunks(batches):
            tokens, keys, row_idx = Tokens(chunk["text"]), [], []
            for ngram_keys, within_text in islice(tokens.grams(), max_order):
                starts = np.flatnonzero(within_text & bloom.may_hold(ngram_keys))
                keys.append(ngram_keys[starts].view(np.int64))
                row_idx.append(tokens.text_of[starts])
            keys, row_idx = np.concatenate(keys), np.concatenate(row_idx)
            node_idx = lookup.index.get_indexer(keys)
            hits = np.flatnonzero(node_idx >= 0)
            misses = np.flatnonzero(node_idx < 0)
            misses = misses[np.argsort(row_idx[misses], kind="stable")]
            pending_offsets = lengths_to_offsets(
                np.bincount(row_idx[misses], minlength=len(chunk))
            )
            node_idx, row_idx = node_idx[hits], row_idx[hits]
            root_gain = lookup["root_gain"].to_numpy()[node_idx]
            terms = {
                "known": root_gain > 0,
                "root_gain": root_gain,
                "gain": lookup["gain"].to_numpy()[node_idx],
            }
            sums = {
                name: np.bincount(row_idx, values, len(chunk)).astype(float)
                for name, values in terms.items()
            }
            pending = pa.ListArray.from_arrays(pending_offsets, keys[misses])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": tokens.counts,
                    **sums,
                    "pending": pending,
                }
            )

    schema = "doc_id long, n_tokens long, known double, root_gain double, gain double, pending array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, schema
    )


@stores_result
def _complete(sums: DataFrame, tree: SuffixTree) -> DataFrame:
    """Join pending keys to the tree, add their gains to the partial sums, and compute each document's scores."""
    partial_sums = stored(sums.withColumn("row", F.monotonically_increasing_id()))
    pending_gains = (
        partial_sums.select("row", F.explode("pending").alias("key"))
        .join(tree.nodes, "key")
        .select(
            "row",
            (F.col("root_gain") > 0).cast("double").alias("known"),
            "root_gain",
            "gain",
        )
    )
    oov_log_prob = math.log10(_PRIOR / _root_mass(tree.tokens, tree.vocabulary))
    base_score = F.max("n_tokens") * oov_log_prob + F.sum("root_gain")
    return (
        partial_sums.drop("pending")
        .unionByName(pending_gains, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum("known").cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.sum("gain")).alias("score"),
        )
        .drop("row")
    )


def score_texts(
    docs: DataFrame, tree: SuffixTree, local_nodes: int = 2_000_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, and the full text's log10 probability under the
    unigram model (``base_score``) and the whole tree (``score``).

    A null or empty text is scored as a single end token. Rows with duplicate or null ids are scored independently,
    empty input gives empty output, and other columns are not read.

    If much of the tree must be joined, rows are scored in several passes, each freeing its disk space for the next.

    Args:
        local_nodes: Maximum number of nodes to broadcast, at 24 bytes each. All very frequent nodes are included, so
            the join for the remaining nodes has no hot keys. Does not affect the result.
    """
    lookup = (
        _select_frequent_nodes(tree, local_nodes)
        .drop("length")
        .toArrow()
        .to_pandas()
        .set_index("key")
    )
    bloom = BloomFilter.of(tree.nodes, F.col("key"), tree.nodes.count())
    n_passes = _estimate_scoring_passes(tree, int(lookup.pop("count").sum()), bloom)
    nodes_bc = docs.sparkSession.sparkContext.broadcast(lookup)
    pass_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_passes))
    sums = (
        _sum_broadcast_nodes(docs.where(pass_id == i), nodes_bc, bloom, tree.depth + 1)
        for i in range(n_passes)
    )
    return reduce(DataFrame.union, (_complete(pass_sums, tree) for pass_sums in sums))
