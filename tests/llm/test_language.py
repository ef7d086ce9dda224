import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keelmoss.llm import language, queries
from keelmoss.llm.language import fit_language_model, identify_languages
from keelmoss.llm.lattice import Lattice, Vocabulary
from keelmoss.llm.words import Words
from tests.builders import values
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)

# Three synthetic languages. The first two share an alphabet but use different syllables.
SYLLABLES = {
    "aa": "ta re mo li ku san",
    "bb": "at er om il uk nas",
    "cc": "жи ло ва ту ре",
}
VOCABULARY = Vocabulary([b"ab", b" a", b"ba", b"aba", b" abab", b"bb", b"\xc3\xa9"])
WORDS = ["a", "abab", "babbaba", "é", "xyz", "abababababab"]


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word_bytes[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    lattice = Lattice(Words.of(pa.array(WORDS)), VOCABULARY)
    weights = np.arange(1, len(WORDS) + 1)
    likelihoods, counts = [], np.zeros(len(probs))
    for word, weight in zip(WORDS, weights):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        likelihoods.append(
            sum(probs[segmentation].prod(axis=0) for segmentation in segmentations)
        )
        for segmentation in segmentations:
            np.add.at(
                counts,
                segmentation,
                weight * probs[segmentation, 0].prod() / likelihoods[-1][0],
            )
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, 0]), weights) == pytest.approx(
        counts
    )


def test_long_word_does_not_underflow():
    lattice = Lattice(Words.of(pa.array(["z" * 999])), VOCABULARY)
    assert lattice.log_likelihoods(
        np.full(len(VOCABULARY.pieces), -20.0)
    ) == pytest.approx([-20_000])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [
        (n, random_text(rng, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    return fit_language_model(
        with_clashing_columns(documents(spark, rows + make_edge_case_rows())),
        texts_per_language=15,
    )


def test_identifies_unseen_short_texts_case_insensitively(spark, model):
    rng = random.Random(3)
    rows = [
        (n, random_text(rng, 6, SYLLABLES[lang]).upper(), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    predictions = values(
        identify_languages(documents(spark, rows), model), "lang", "lang_pred", "score"
    )
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in predictions
    )


def reference_log_likelihoods(word, piece_to_id, log_probs):
    word_bytes = f" {word}".encode()
    log_alpha = [np.zeros(log_probs.shape[1])]
    for end in range(1, len(word_bytes) + 1):
        starts = [
            start
            for start in range(max(0, end - 40), end)
            if word_bytes[start:end] in piece_to_id
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [
                    log_alpha[start] + log_probs[piece_to_id[word_bytes[start:end]]]
                    for start in starts
                ]
            )
        )
    return log_alpha[-1]


def test_scores_match_reference_forward_algorithm_including_long_unspaced_text(
    spark, model
):
    rng = random.Random(5)
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(model.vocabulary.pieces)
    }
    unspaced_texts = [
        random_text(rng, 1000).replace(" ", ""),
        "ta" * 2000,
        "中文的句子没有空格" * 150,
    ]
    expected = [
        reference_log_likelihoods(unspaced_text, piece_to_id, model.log_probs)
        for unspaced_text in unspaced_texts
    ]
    actual = Lattice(
        Words.of(pa.array(unspaced_texts)), model.vocabulary
    ).log_likelihoods(model.log_probs)
    assert actual == pytest.approx(np.array(expected), rel=1e-4)

    texts = ["tat", "Er re", "q", "mom lil", unspaced_texts[0]]
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    for text, predicted, score in values(predictions_df, "text", "lang_pred", "score"):
        word_log_likelihoods = (
            reference_log_likelihoods(word, piece_to_id, model.log_probs)
            for word in text.lower().split()
        )
        log_joint = sum(word_log_likelihoods, model.log_priors)
        assert predicted == model.languages[log_joint.argmax()]
        assert score == pytest.approx(
            np.exp(log_joint.max() - np.logaddexp.reduce(log_joint)), rel=1e-4
        )


def test_memory_does_not_grow_with_the_number_of_languages():
    lattice = Lattice(
        Words.of(pa.array(["".join(random.Random(6).choices("abc", k=200_000))])),
        VOCABULARY,
    )
    tracemalloc.start()
    lattice.log_likelihoods(np.full((len(VOCABULARY.pieces), 200), -5, np.float32))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50e6


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(4)
    text = f"{random_text(rng, 5000, SYLLABLES['aa'])} {random_text(rng, 20_000, SYLLABLES['bb'])}"
    assert values(
        identify_languages(documents(spark, [(1, text)]), model), "lang_pred"
    ) == [("bb",)]


def test_edge_case_rows_get_valid_predictions(spark, model):
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, make_edge_case_rows())), model
    )
    predictions = values(predictions_df, "text", "lang_pred", "score")
    assert Counter(text for text, *_ in predictions) == Counter(
        row[1] for row in make_edge_case_rows()
    )
    assert len(set(predictions)) == len({text for text, *_ in predictions})
    for text, predicted, score in predictions:
        if any(char.isalpha() for char in text or ""):
            assert predicted in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (predicted, score) == ("und", 0)
    assert_keeps_clashing_columns(predictions_df)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_ties_are_broken_by_language_sort_order(spark):
    tied_model = language.LanguageModel(
        VOCABULARY,
        ("x", "y"),
        np.zeros(2),
        np.full((len(VOCABULARY.pieces), 2), -math.pi),
    )
    assert values(
        identify_languages(documents(spark, [(1, "ab")]), tied_model),
        "lang_pred",
        "score",
    ) == [("x", 0.5)]


def test_predicts_undetermined_without_labelled_text(spark):
    docs_df = documents(spark, [(1, "some text", None), (2, None, "aa")])
    assert (
        values(
            identify_languages(docs_df, fit_language_model(docs_df, VOCABULARY)),
            "lang_pred",
        )
        == [("und",)] * 2
    )


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(
            documents(spark, [(n, "a", str(n)) for n in range(501)]), VOCABULARY
        )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    predictions_df = queries.document_languages(spark, sample_dir).join(
        docs_df, "doc_id"
    )
    pairs = values(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert (
        len(pairs) > 200
        and np.mean([lang == predicted for lang, predicted in pairs]) >= 0.98
    )
