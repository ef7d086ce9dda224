import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keelmoss.llm import bloom, queries, suffix_tree
from keelmoss.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.builders import values
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)

END, DEPTH, MIN_COUNT = None, 3, 8


class ReferenceSuffixTree:
    """Dictionary-based reference model that scores each token using its longest matching context."""

    def __init__(self, texts):
        sequences = [(*split_words(text), END) for text in texts]
        self.counts = Counter(
            tokens[start : start + length]
            for tokens in sequences
            for length in range(1, DEPTH + 2)
            for start in range(len(tokens) - length + 1)
        )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(map(len, sequences))
        self.successors = defaultdict(list)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= MIN_COUNT:
                self.successors[ngram[:-1]].append(ngram[-1])
        self.backoff = {}
        for context, successors in sorted(
            self.successors.items(), key=lambda item: len(item[0])
        ):
            context_probs = [self.frequency(context, token) for token in successors]
            parent_probs = [
                self.probability(context[1:], token) for token in successors
            ]
            prob_pairs = zip(
                [*context_probs, 1 - sum(context_probs)],
                [*parent_probs, 1 - sum(parent_probs)],
            )
            kl_divergence = sum(p * math.log(p / q) for p, q in prob_pairs)
            if self.counts[context] * kl_divergence >= 0.5 * math.log(
                self.tokens + 1
            ) * len(successors):
                self.backoff[context] = (1 - sum(context_probs)) / (
                    1 - sum(parent_probs)
                )
        self.states = {(), *self.backoff}

    def frequency(self, context, token):
        if not context:
            return (self.counts[token,] + 0.5) / (
                self.tokens + 0.5 * (len(self.vocabulary) + 1)
            )
        return (self.counts[(*context, token)] - 0.75) / self.counts[context]

    def probability(self, history, token):
        state = next(
            (
                history[start:]
                for start in range(len(history))
                if history[start:] in self.backoff
            ),
            (),
        )
        if not state or self.counts[(*state, token)] >= MIN_COUNT:
            return self.frequency(state, token)
        return self.backoff[state] * self.probability(state[1:], token)

    def row(self, doc_id, text):
        tokens = (*split_words(text), END)
        probs = (
            self.probability(tokens[max(0, index - DEPTH) : index], token)
            for index, token in enumerate(tokens)
        )
        score = sum(map(math.log10, probs))
        base_score = sum(math.log10(self.frequency((), token)) for token in tokens)
        return (
            doc_id,
            len(tokens),
            sum(self.counts[token,] > 0 for token in tokens),
            base_score,
            score,
        )


def random_sentences(seed, count):
    """Generate random sentences around fixed phrases whose endings depend on earlier context."""
    rng = random.Random(seed)
    phrases = ["over the sea lies land", "Under the sea lies sand", "over the hill"]
    return [
        f"{random_text(rng, 3)} {rng.choice(phrases)} {random_text(rng, rng.randrange(3))}"
        for _ in range(count)
    ]


TRAINING_ROWS = [*enumerate(random_sentences(1, 300)), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def plain():
    return ReferenceSuffixTree([row[1] for row in TRAINING_ROWS])


@pytest.fixture(scope="module")
def tree(spark):
    return fit_suffix_tree(with_clashing_columns(documents(spark, TRAINING_ROWS)))


def test_prunes_uninformative_contexts(plain):
    assert ("under", "the") in plain.states and (
        "over",
        "the",
        "sea",
    ) not in plain.states
    assert len(plain.states) < len(plain.successors) / 10
    for state in plain.states:
        assert sum(
            plain.probability(state, token) for token in [*plain.vocabulary, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("local_nodes", [1, 50, 1_000_000])
def test_scores_match_brute_force_across_broadcast_sizes(
    spark, tree, plain, local_nodes
):
    rows = [
        *enumerate(random_sentences(2, 30)),
        (99, "never seen before"),
        *make_edge_case_rows(),
    ]
    actual = values(
        score_texts(with_clashing_columns(documents(spark, rows)), tree, local_nodes)
    )
    expected = sorted(
        (plain.row(*row[:2]) for row in rows),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1:]),
    )
    assert actual == [
        (*row[:3], *(pytest.approx(score, rel=1e-9) for score in row[3:]))
        for row in expected
    ]
    assert (tree.tokens, tree.vocabulary) == (plain.tokens, len(plain.vocabulary))


def test_tree_exceeding_broadcast_and_bloom_limits_is_joined_in_batches(
    spark, tree, plain, monkeypatch
):
    original_complete = suffix_tree._complete
    join_key_counts = []

    def spy_complete(sums, tree):
        join_key_counts.append(sums.agg(F.sum(F.size("pending"))).first()[0])
        return original_complete(sums, tree)

    monkeypatch.setattr(bloom, "MAX_BYTES", 16)
    monkeypatch.setattr(suffix_tree, "_complete", spy_complete)
    rows = list(enumerate(random_sentences(4, 2000)))
    actual = values(
        score_texts(documents(spark, rows).coalesce(1), tree, local_nodes=1)
    )
    assert actual == [pytest.approx(plain.row(*row), rel=1e-9) for row in rows]
    token_counts = [row[1] for row in actual]
    total_ngrams = sum(
        count - context_length
        for count in token_counts
        for context_length in range(tree.depth + 1)
    )
    assert sum(join_key_counts) == total_ngrams and max(join_key_counts) < 0.3 * sum(
        token_counts
    )


def test_tree_beats_unigram_baseline_on_unseen_text_and_penalises_reversed_order(
    spark, tree
):
    texts = [
        " ".join(random_sentences(3, 50)),
        " ".join(reversed(" ".join(random_sentences(3, 50)).split())),
    ]
    (_, base_score, forward_score), (_, reversed_base_score, reversed_score) = values(
        score_texts(documents(spark, enumerate(texts)), tree),
        "doc_id",
        "base_score",
        "score",
    )
    assert (
        forward_score > base_score == pytest.approx(reversed_base_score)
        and base_score > reversed_score
    )


def test_empty_tables(spark, tree):
    assert score_texts(documents(spark, []), tree).isEmpty()
    empty_tree = fit_suffix_tree(documents(spark, []))
    assert values(score_texts(documents(spark, [(1, "two words")]), empty_tree)) == [
        (1, 3, 0, 0, 0)
    ]


def test_sample_documents_are_scored_by_model_fit_on_training_folds(spark, sample_dir):
    rows = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceSuffixTree(
        [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    assert values(queries.document_likelihoods(spark, sample_dir)) == [
        (
            doc_id,
            doc_id in held_out_ids,
            n_tokens,
            n_known,
            reference.tokens,
            pytest.approx(base_score),
            pytest.approx(score),
        )
        for doc_id, n_tokens, n_known, base_score, score in (
            reference.row(*row) for row in rows
        )
    ]
