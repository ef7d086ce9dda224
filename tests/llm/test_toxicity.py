import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from keelmoss.llm import queries
from keelmoss.llm.string_kernel import Landmarks, NystromSolver, SubsequenceKernel
from keelmoss.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.builders import collect_row_counts, make_df, values
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)

# These insults and the surrounding sentences are synthetic test data.
INSULTS = ["blockhead", "numbskull", "dimwit"]
LABELS_SCHEMA = "doc_id long, toxic int"
KERNEL = SubsequenceKernel()
SPELLINGS = [
    " dimwit ",
    " dimxwit",
    " dim ",
    " wit ",
    "banana",
    "a",
    " nit wit ",
    "tarelimo",
    "d i m w i t",
]


def plain_features(string, starts=None):
    """Compute the kernel's subsequence weights by enumerating all combinations of positions."""
    weights = Counter()
    for start in range(len(string)) if starts is None else starts:
        candidates = range(start + 1, min(len(string), start + 16))
        for positions in (
            (start, *rest)
            for size in (3, 4, 5)
            for rest in combinations(candidates, size)
        ):
            gaps = [high - low - 1 for low, high in pairwise(positions)]
            weight = (
                1
                if set(gaps) in ({0}, {1}, {2})
                else KERNEL.decay ** sum(gaps) * (sum(gaps) <= 2)
            )
            gap_boundary_chars = (
                string[low] + string[high]
                for low, high in pairwise(positions)
                if high - low > 1
            )
            if weight and " " not in "".join(gap_boundary_chars):
                weights["".join(string[position] for position in positions)] += weight
    return weights


def test_kernel_matches_brute_force_subsequence_enumeration():
    features = list(map(plain_features, SPELLINGS))
    expected = [
        [
            sum(weight * right[subseq] for subseq, weight in left.items())
            for right in features
        ]
        for left in features
    ]
    assert Landmarks(KERNEL, SPELLINGS).gram(SPELLINGS) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_per_position_gains_sum_to_landmark_margins():
    landmarks = Landmarks(KERNEL, SPELLINGS[:4] + SPELLINGS[6:])
    signs = np.array([1, 1, -1, -1, -1, -1, 1, -1, 1])
    coefficients = NystromSolver(landmarks).fit(
        SPELLINGS, [*map(len, SPELLINGS)], signs, signs + 1, np.full(9, 100.0)
    )
    symbols, offsets = KERNEL.symbols(SPELLINGS)
    sums = np.add.reduceat(landmarks.gains(symbols, coefficients), offsets[:-1])
    assert sums == pytest.approx(landmarks.gram(SPELLINGS) @ coefficients, abs=1e-4)
    assert (signs * (sums - 1) > 0.8).all()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    sentences = [
        (
            n,
            f"{random_text(rng, 4)} {rng.choice(INSULTS) * (n % 4 == 0)} {random_text(rng, 4)}.",
        )
        for n in range(240)
    ]
    labels = (
        [(n, int(n % 4 == 0)) for n in range(240)]
        + [(row[0], 0) for row in make_edge_case_rows()]
        + [(1, None), (777, 1)]
    )
    docs = with_clashing_columns(documents(spark, sentences + make_edge_case_rows()))
    return fit_toxicity_model(
        docs, with_clashing_columns(make_df(spark, LABELS_SCHEMA, labels))
    )


def test_detects_obfuscated_insults_in_long_text(spark, model):
    rng = random.Random(2)
    obfuscated = [
        "BLOCKHEAD!",
        "blocckhead",
        "numbxskull",
        "dimwiit",
        "d.i.m.w.i.t",
        "d i m w i t",
        "block-head",
    ]
    for insult in INSULTS:
        obfuscated += [
            f"{insult[:3]} {insult[3:]}",
            " ".join(re.findall("..?", insult)),
            "ta" * 40 + insult + "re" * 40,
        ]
        obfuscated += [separator.join(insult) for separator in ("x", "·", "  ")]
    benign = ["", "number", "ahead", "dim", "a b c", "weather"]
    rows = [
        (n, f"{random_text(rng, 3000)} {word} {random_text(rng, n)}")
        for n, word in enumerate(obfuscated + benign)
    ]
    predicted = [
        label
        for _, label in values(
            score_toxicity(documents(spark, rows), model), "doc_id", "predicted"
        )
    ]
    assert predicted == [1] * len(obfuscated) + [0] * len(benign)


def test_learns_toxic_phrase_made_of_benign_words(spark):
    rng, phrase = random.Random(4), "go eat dirt"

    def make_sentence(is_toxic):
        words = random_text(rng, 10).split()
        for part, position in zip(
            [phrase] if is_toxic else phrase.split(),
            sorted(rng.sample(range(10), 3), reverse=True),
        ):
            words.insert(position, part)
        return " ".join(words) + "."

    docs = documents(spark, [(n, make_sentence(n % 2)) for n in range(800)])
    fitted_model = fit_toxicity_model(
        docs, make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(600)])
    )
    assert (
        score_toxicity(docs.filter("doc_id >= 600"), fitted_model)
        .filter("predicted != doc_id % 2")
        .isEmpty()
    )


def test_scores_match_brute_force_over_all_sentence_spans(spark, model):
    weights = Counter()
    for landmark, coefficient in zip(
        model.machine.landmarks.strings, model.machine.coefficients
    ):
        weights.update(
            {
                subseq: coefficient * weight
                for subseq, weight in plain_features(landmark).items()
            }
        )

    def compute_reference_score(text):
        sentences = [
            [f" {word}" for word in re.findall(r"\w+", sentence)]
            for sentence in re.split(r"\. |\n", text.lower())
        ]
        string = "".join(map("".join, sentences)) + " "
        position = 0
        margins = [-1] * 3
        for words in sentences:
            gains = []
            for word in words:
                features = plain_features(
                    string, range(position, position := position + len(word))
                )
                gains.append(
                    sum(weights[subseq] * weight for subseq, weight in features.items())
                    - 0.02 * len(word)
                )
            spans = (
                slice(*bounds) for bounds in combinations(range(len(words) + 1), 2)
            )
            margins.append(
                max(
                    sum(gains[span])
                    for span in spans
                    if len("".join(words[span])) <= 48
                )
                - 1
            )
        top_margins = (min(margin, 3) for margin in sorted(margins, reverse=True)[:3])
        calibration_features = [1, *top_margins, math.log1p(len(string) / 100)]
        return 1 / (1 + math.exp(-np.dot(calibration_features, model.calibration)))

    texts = [
        "Ta, dimwi re. Numb skul\nmoli blockh",
        "kusan dim. A number ahead",
        "numbs tare lililili ta ckhea",
    ]
    scores = values(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(compute_reference_score, texts)), rel=1e-3
    )


def test_learns_rare_insult_and_tolerates_label_noise(spark):
    rng = random.Random(3)

    def make_text(insult=""):
        return " ".join(
            f"{random_text(rng, 12)} {insult} {random_text(rng, 8)}." for _ in range(3)
        )

    mislabelled = [make_text() for _ in range(8)]
    toxic = [
        *(make_text("blockhead") for _ in range(25)),
        *(make_text("numbskull") for _ in range(3)),
        *mislabelled,
    ]
    train_texts = toxic + [make_text() for _ in range(200)]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic))) for n in range(len(train_texts))],
    )
    fitted_model = fit_toxicity_model(documents(spark, enumerate(train_texts)), labels)
    eval_texts = [
        make_text("numbskull"),
        make_text("blockhead"),
        *mislabelled,
        *(make_text() for _ in range(100)),
    ]
    assert values(
        score_toxicity(documents(spark, enumerate(eval_texts)), fitted_model).filter(
            "predicted = 1"
        ),
        "doc_id",
    ) == [
        (0,),
        (1,),
    ]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    scored = score_toxicity(docs, model)
    assert all(
        0 <= score < 0.5 and predicted == 0
        for score, predicted in values(scored, "score", "predicted")
    )
    assert_keeps_clashing_columns(scored)
    toxic_docs = with_clashing_columns(documents(spark, [(None, "dimwit")]))
    assert collect_row_counts(
        drop_toxic(docs.union(toxic_docs), model)
    ) == collect_row_counts(docs)
    assert score_toxicity(documents(spark, []), model).isEmpty()


UNINFORMATIVE_CASES = [
    ([], 0.25),
    ([(1, 0)], 0.125),
    ([(1, 0), (2, 1)], 1.25 / 3),
    ([(1, 1), (2, 0)], 1.25 / 3),
    ([(2, 0), (3, 1)], 1.25 / 3),
]


@pytest.mark.parametrize(("labels", "score"), UNINFORMATIVE_CASES)
def test_uninformative_training_data_falls_back_to_prior(spark, labels, score):
    docs = documents(spark, [(1, "some words"), (2, ""), (3, " ")])
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert values(scored, "score", "predicted") == [(pytest.approx(score), 0)] * 3


def test_drops_no_rows_when_all_labels_are_toxic(spark):
    docs = documents(spark, [(1, "some words"), (2, "")])
    assert collect_row_counts(
        drop_toxic(
            docs, fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
        )
    ) == collect_row_counts(docs)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored = queries.document_toxicity(spark, large_sample_dir).join(
        queries.read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(values(scored.filter("held_out"), "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
