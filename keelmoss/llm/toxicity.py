"""Toxicity scoring with a subsequence string-kernel SVM, using the Nystrom approximation.

The kernel runs over whole sentences, spaces included, so it matches phrases as well as words, and insults obfuscated
with extra characters or spaces. A sentence's margin is that of its highest-scoring *span*: summing over the whole
sentence would dilute an insult in a long one.

The SVM is trained on labelled sentences, and labels may also be given for whole texts. All sentences of a clean
text are clean, and a toxic text's toxic sentence is the one with the highest margin, so training alternates between
selecting sentences and fitting the SVM (multiple-instance learning; Andrews et al., 2002).
"""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.llm.arrays import iter_text_chunks
from keelmoss.llm.frames import map_text_chunks, sample_per_class, stored, uniform
from keelmoss.llm.stretches import Sentences, TextSpan
from keelmoss.llm.string_kernel import END, Landmarks, NystromSolver, SubsequenceKernel
from keelmoss.llm.suspects import ToxicSubstrings, find_toxic_substrings
from keelmoss.sources.scratch import scratch_scope

THRESHOLD = 0.5

# Number of top-scoring sentences per text used for training and for computing its probability.
_TOP_MARGINS = 3
# Baseline margin of text that matches no landmark, and a per-symbol penalty that stops weak matches accumulating.
_CLEAN_MARGIN, _SYMBOL_COST = -1.0, 0.02

# Characters inserted into the obfuscated copies of toxic spans. The second occurs in no landmark.
_FILLERS = (" ", "\uffff")
_OBFUSCATION_COST = 0.25

_GainFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity model.

    Attributes:
        texts_per_class: Maximum number of texts per class, sampled by hash. Sampled texts are used in full and
            stay in Spark; the solver receives the most toxic spans of their top-scoring sentences.
        landmarks: Number of landmark strings in the kernel approximation.
        suspects: Number of candidate toxic substrings used for the initial sentence selection.
        cost: Penalty for a sentence that violates the margin (the SVM's C parameter).
        refits: Number of iterations that reselect the top-scoring sentences and refit.
        longest_stretch: Maximum length of a scored span, in symbols. Spans overlap and cover the whole text.
    """

    texts_per_class: int = 3000
    landmarks: int = 768
    suspects: int = 12_288
    cost: float = 2.0
    refits: int = 3
    longest_stretch: int = 48
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM: the landmarks and the weight of each one's kernel value in a span's margin."""

    landmarks: Landmarks
    coefficients: np.ndarray

    def gains(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's contribution to the margin of a span that contains it."""
        return self.landmarks.gains(symbols, self.coefficients) - _SYMBOL_COST


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM, plus the intercept and coefficients that map a text's top margins and length to log odds.

    ``machine`` is None if nothing in the training data separates the classes. Only the intercept is used then.
    """

    machine: KernelMachine | None
    calibration: np.ndarray
    training: TrainingConfig


def _extract_calibration_features(
    texts: pa.Array, machine: KernelMachine, training: TrainingConfig
) -> np.ndarray:
    """Return each text's features: an intercept term, top sentence margins clipped to [-1, 3], and log length.

    A margin of -1 means clean. Length is included because longer texts are more likely to match an insult by chance.
    """
    sentences = Sentences.of(texts, training.kernel)
    totals, _, _ = sentences.best_stretches(
        machine.gains(sentences.symbols), training.longest_stretch, _TOP_MARGINS
    )
    lengths = np.diff(sentences.bounds[sentences.text_bounds]) - training.kernel.reach
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.clip(totals + _CLEAN_MARGIN, -1, 3),
            np.log1p(lengths / 100),
        ]
    )


def _find_most_toxic_spans(
    examples: DataFrame, gain_fn: _GainFunction, training: TrainingConfig
) -> pd.DataFrame:
    """Collect the span (``stretch``) with the highest ``total`` gain from each of a text's top-scoring sentences."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sentences = Sentences.of(chunk["text"], training.kernel)
            top_spans = sentences.best_stretches(
                gain_fn(sentences.symbols), training.longest_stretch, _TOP_MARGINS
            )
            totals, starts, ends = (array.ravel() for array in top_spans)
            span_texts = pa.array(
                map(sentences.spelled, starts, ends + training.kernel.reach),
                pa.string(),
            )
            is_toxic = np.repeat(np.asarray(chunk["toxic"]), _TOP_MARGINS)
            yield pa.record_batch(
                {
                    "toxic": is_toxic,
                    "total": totals,
                    "spelled": span_texts,
                    "length": ends - starts,
                }
            )

    spans_df = examples.mapInArrow(
        find_spans, "toxic boolean, total double, spelled string, length long"
    )
    spans_pdf = spans_df.where("total > 0").toArrow().to_pandas()
    return spans_pdf.assign(
        stretch=list(zip(spans_pdf["spelled"], spans_pdf["length"]))
    )


def _obfuscate_span(span: TextSpan, rng: random.Random) -> TextSpan:
    """Insert one or two filler characters inside words, after every character or every second or sixth one."""
    (text, length), (period, width) = span, rng.choice([(1, 1), (1, 2), (2, 1), (6, 1)])
    filler = rng.choice(_FILLERS)
    phase = rng.randrange(period)
    insert_mask = (
        index % period == phase and min(pair) > " "
        for index, pair in enumerate(pairwise(text + " "))
    )
    parts = [
        char + filler * width * should_insert
        for char, should_insert in zip(text, insert_mask)
    ]
    return "".join(parts), len("".join(parts[:length]))


def _find_frequent_substrings(spans: set[TextSpan], limit: int) -> list[str]:
    counts = Counter(
        sorted(text[: length + 1].strip(chr(END)) for text, length in spans)
    )
    return [substring for substring, count in counts.most_common(limit) if count > 1]


def _fit_kernel_machine(
    solver: NystromSolver, *groups: tuple[Iterable[TextSpan], int, float]
) -> KernelMachine:
    """Fit the SVM to groups of spans, each with its own class sign and cost."""
    texts, *numeric_fields = zip(
        *((*span, sign, cost) for spans, sign, cost in groups for span in sorted(spans))
    )
    lengths, signs, costs = map(np.array, numeric_fields)
    targets = signs - _CLEAN_MARGIN + _SYMBOL_COST * lengths
    return KernelMachine(
        solver.landmarks, solver.fit(texts, lengths, signs, targets, costs)
    )


def _fit_alternating(
    examples: DataFrame, substrings: ToxicSubstrings, training: TrainingConfig
) -> KernelMachine | None:
    """Fit to the sentences ranked highest by the toxic substrings, then iteratively refit to the SVM's top sentences.

    Half the landmarks are toxic substrings. The rest are the most frequent toxic and clean spans.
    """
    top_spans = _find_most_toxic_spans(examples, substrings.gains, training)
    seeds, clean = (
        set(top_spans["stretch"][top_spans["toxic"] == label])
        for label in (True, False)
    )
    if not seeds:
        return None
    landmarks = {
        text
        for spans in (seeds, clean)
        for text in _find_frequent_substrings(spans, training.landmarks // 4)
    }
    landmarks.update(substrings.parts_of(seeds, training.landmarks // 2))
    solver = NystromSolver(Landmarks(training.kernel, sorted(landmarks)))
    rng = random.Random(0)
    obfuscated = (
        [_obfuscate_span(span, rng) for span in sorted(seeds)],
        1,
        _OBFUSCATION_COST * training.cost,
    )
    machine = _fit_kernel_machine(
        solver, (seeds, 1, training.cost), (clean, -1, training.cost), obfuscated
    )
    for _ in range(training.refits):
        top_spans = _find_most_toxic_spans(examples, machine.gains, training)
        clean |= set(top_spans["stretch"][~top_spans["toxic"]])
        # Skip sentences of toxic texts that score as clean: they may really be clean, or the label may be wrong.
        toxic = set(
            top_spans["stretch"][
                top_spans["toxic"] & (top_spans["total"] + _CLEAN_MARGIN > 0)
            ]
        )
        machine = _fit_kernel_machine(
            solver,
            (seeds | toxic, 1, training.cost),
            (clean, -1, training.cost),
            obfuscated,
        )
    return machine


def _calibrate(
    examples: DataFrame, machine: KernelMachine, training: TrainingConfig
) -> np.ndarray:
    """Fit a logistic regression of the labels on the calibration features, using Newton's method.

    Regularisation favours the highest margin over the other features, so one positive margin is enough unless the
    labels show otherwise. The length coefficient is constrained so that length can only lower a score.
    """
    extract_features = partial(
        _extract_calibration_features, machine=machine, training=training
    )
    features_col = map_text_chunks(
        F.col("text"),
        lambda texts: pa.array(extract_features(texts).tolist()),
        "array<double>",
    )
    table = (
        examples.select("example", "toxic", features_col.alias("evidence"))
        .toArrow()
        .sort_by("example")
    )
    features = np.array(table["evidence"].to_pylist())
    labels = table["toxic"].to_numpy()
    coefficients = _fit_logistic_regression(features, labels)
    if coefficients[-1] > 0:
        features[:, -1] = 0
        coefficients = _fit_logistic_regression(features, labels)
    return coefficients


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    penalty = np.diag([1.0, 0.05, *[0.2] * (_TOP_MARGINS - 1), 1.0])
    for _ in range(30):
        probabilities = _logistic(features @ coefficients)
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + penalty
        )
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - penalty @ coefficients
        )
    return coefficients


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per class. Their ids are broadcast, so only sampled texts are shuffled."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    sampled_labels = sample_per_class(
        valid_labels, "toxic", class_counts, limit, uniform("doc_id")
    )
    matched = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = (
        matched.groupBy("doc_id", "toxic")
        .agg(F.make_valid_utf8(F.min("text")).alias("text"))
        .dropna()
    )
    return deduplicated.select(
        F.xxhash64("text", "toxic").alias("example"), "toxic", "text"
    ).distinct()


@scratch_scope()
def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the sentences or documents (``doc_id``, ``text``) labelled in ``labels`` (``doc_id``, ``toxic``).

    Rows with a null in any of these columns are ignored, and examples are deduplicated by text and label. If nothing
    separates the classes, as when one has no words, no SVM is fitted. Every text then scores the toxic class prior,
    smoothed towards clean: 0.25 when there are no labels.
    """
    examples = stored(_sample_training_examples(docs, labels, training.texts_per_class))
    n_total, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    prior = ToxicityModel(
        None, np.log([(n_toxic + 0.25) / (n_total - n_toxic + 0.75)]), training
    )
    if n_toxic in (0, n_total):
        return prior
    machine = _fit_alternating(
        examples,
        find_toxic_substrings(examples, training.kernel, training.suspects),
        training,
    )
    return (
        prior
        if machine is None
        else ToxicityModel(machine, _calibrate(examples, machine, training), training)
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a whole text is toxic. Never null: a text without words scores as having no matches."""
    if model.machine is None:
        return F.lit(float(_logistic(model.calibration[0])))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _logistic(
                (
                    _extract_calibration_features(texts, model.machine, model.training)
                    * model.calibration
                ).sum(axis=1)
            )
        )

    return map_text_chunks(text, score_batch, "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the :func:`toxicity` of ``text``, and ``predicted``, 1 if the score is at least 0.5 and else 0.

    Null and empty texts score the same as a text with no toxic matches. Rows are scored independently, so duplicates
    get identical results and empty input gives empty output. No shuffle is needed.
    """
    scored = docs.withColumn("score", toxicity(F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`toxicity` is below the threshold, unchanged.

    A model without an SVM drops no rows, even if all its training labels were toxic.
    """
    return (
        docs
        if model.machine is None
        else docs.where(toxicity(F.col("text"), model) < threshold)
    )
