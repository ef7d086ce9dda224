"""Language identification with segmentation-marginalised unigram models.

Each language is a probability distribution over the subword pieces of one fixed public vocabulary. The likelihood
of a text is summed over all its segmentations, so it does not depend on any single tokenisation. Pieces do not span
whitespace, so the likelihood factorises over words and a task only needs to score each distinct word once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.llm.arrays import lengths_to_run_ids, iter_text_chunks
from keelmoss.llm.frames import (
    document_join_key,
    cache_per_worker,
    map_text_chunks,
    sample_per_class,
    stored,
    uniform,
    with_struct_fields,
)
from keelmoss.llm.lattice import Lattice, Vocabulary
from keelmoss.llm.words import WordCache, Words, tokenizer_file
from keelmoss.sources.scratch import scratch_scope

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_LANGUAGES = 500

_MAX_VALUES_PER_BATCH = 1 << 22
# Interpolation weight of the distribution pooled over all languages, so unseen pieces favour no language.
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` is (pieces, languages); ``log_priors`` has one entry per language."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = _words(chunk["text"])
        language_ids = np.repeat(chunk["language"].to_numpy(), words.counts)
        _, first_indices, counts = np.unique(
            words.hashes() + language_ids.astype(np.uint64),
            return_index=True,
            return_counts=True,
        )
        yield pa.record_batch(
            {
                "language": language_ids[first_indices],
                "text": words.pick(first_indices).to_arrow(),
                "count": counts,
            }
        )


def _compute_expected_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run one forward-backward pass (the E-step) over the distinct words. The result has the shape of ``log_probs``."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(log_probs.shape)
        for chunk in iter_text_chunks(batches):
            words = Words.of(chunk["text"])
            language_ids = chunk["language"].to_numpy()
            counts = chunk["count"].to_numpy()
            for language in np.unique(language_ids):
                word_indices = np.flatnonzero(language_ids == language)
                lattice = Lattice(words.pick(word_indices), vocabulary)
                totals[:, language] += lattice.expected_counts(
                    log_probs[:, language], counts[word_indices]
                )
        piece, language = np.nonzero(totals)
        yield pa.record_batch(
            {"piece": piece, "language": language, "count": totals[piece, language]}
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partial_counts, "piece long, language long, count double"
    )
    total_counts = (
        partial_counts_df.groupBy("piece", "language")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    expected_counts = np.zeros(log_probs.shape)
    expected_counts[
        total_counts["piece"].to_numpy(), total_counts["language"].to_numpy()
    ] = total_counts["count"].to_numpy()
    return expected_counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    pooled_probs = (counts.sum(axis=1, keepdims=True) + 0.5) / (
        counts.sum() + 0.5 * len(counts)
    )
    language_probs = (counts + pooled_probs) / (counts.sum(axis=0) + 1)
    return np.log(
        (1 - _SMOOTHING_WEIGHT) * language_probs + _SMOOTHING_WEIGHT * pooled_probs
    )


@scratch_scope()
def fit_language_model(
    labelled: DataFrame,
    vocabulary: Vocabulary | None = None,
    texts_per_language: int = 3000,
    passes: int = 2,
) -> LanguageModel:
    """Learn piece probabilities by expectation maximisation (EM) from ``doc_id``, ``text`` and ``lang``.

    Args:
        labelled: Training rows. Null texts or languages are ignored; if no rows remain, the model has no languages.
        vocabulary: Defaults to the multilingual vocabulary in ``$TOKENIZER_DIR``. It is never modified.
        texts_per_language: Maximum sample size per language. Sampling is hash-based and does not truncate texts.
            Language priors are computed before sampling.
        passes: Number of EM iterations, starting from a uniform distribution.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` labels. Every task holds the model, at 0.2 MB per language.
    """
    vocabulary = vocabulary or Vocabulary.read(tokenizer_file(VOCABULARY_FILE))
    valid_df = labelled.select("doc_id", "text", F.col("lang").cast("string")).dropna(
        subset=["text", "lang"]
    )
    language_counts = dict(
        sorted(valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    log_probs = _smoothed_log_probs(
        np.zeros((len(vocabulary.pieces), len(language_counts)))
    )
    if language_counts:
        language_id = F.array_position(F.lit(list(language_counts)), F.col("lang")) - 1
        word_counts_df = stored(
            sample_per_class(
                valid_df,
                "lang",
                language_counts,
                texts_per_language,
                uniform(document_join_key()),
            )
            .repartition(F.xxhash64("doc_id", "text"))
            .select(
                language_id.alias("language"), F.make_valid_utf8("text").alias("text")
            )
            .mapInArrow(_count_words, "language long, text binary, count long")
            .groupBy("language", "text")
            .agg(F.sum("count").alias("count"))
        )
        for _ in range(passes):
            log_probs = _smoothed_log_probs(
                _compute_expected_counts(word_counts_df, vocabulary, log_probs)
            )
    log_priors = np.log(
        [count / sum(language_counts.values()) for count in language_counts.values()]
    )
    return LanguageModel(
        vocabulary, tuple(language_counts), log_priors, log_probs.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole ``text``, and ``score``, its posterior probability.

    Prediction is case-insensitive, and ties go to the language that sorts first. A text that is null or has no letters
    gets ``und`` and 0, as does every text if the model has no languages. Rows are scored independently, so duplicates
    get identical results and empty input gives empty output. No shuffle is needed.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def score_words(words: Words) -> np.ndarray:
        return Lattice(words, model.vocabulary).log_likelihoods(model.log_probs)

    get_cache = cache_per_worker(
        docs.sparkSession,
        lambda: WordCache(score_words, len(model.languages), np.float32),
    )

    def predict(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        text_indices = lengths_to_run_ids(words.counts)
        log_joint = np.tile(model.log_priors, (len(texts), 1))
        block_size = _MAX_VALUES_PER_BATCH // len(model.languages)
        for block in (
            slice(start, start + block_size)
            for start in range(0, len(text_indices), block_size)
        ):
            language_scores = get_cache().rows(words.pick(block)).T
            log_joint += np.column_stack(
                [
                    np.bincount(text_indices[block], word_scores, len(texts))
                    for word_scores in language_scores
                ]
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = pa.array(model.languages).take(log_joint.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        results = [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, posterior, 0.0),
        ]
        return pa.StructArray.from_arrays(results, ["lang_pred", "score"])

    prediction = map_text_chunks(
        F.col("text"), predict, "lang_pred string, score double"
    )
    return with_struct_fields(docs, prediction, "lang_pred", "score")
