"""Encode full texts to token ids with a public tokenizer, caching the ids of each distinct word."""

import os
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from keelmoss.llm.arrays import lengths_to_offsets, ranges
from keelmoss.llm.words import WordCache, Words

_REMEMBERED_IDS = 1 << 23
_WORDS_PER_CALL = 2048
_PROBE_TEXT = "  It's a\ttest:\n\n12 words,  or\r\x0b\x0cso . "
_PLAIN_PROBE_WORDS = ["a", "the", "unbelievably", "abcdefghijklmnopqrstuvwxyz"]
_PLAIN_WORD_PATTERN = re.compile("[a-z]+")


class Encoder:
    """Produces the same token ids as the ``tokenizers`` library, without adding special tokens.

    If the tokenizer drops whitespace and no token spans it, a text's ids are the concatenation of its words' ids, so
    cached words do not need re-encoding. Any other tokenizer encodes the full texts.

    Normalising and pre-tokenizing a new word costs several times as much as applying the merges. Words containing only
    a-z skip both steps if the tokenizer leaves such words unchanged.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has one core, and every extra thread would allocate its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = self._ids([_PROBE_TEXT])[0] == list(
            chain.from_iterable(self._ids(_PROBE_TEXT.split()))
        )
        self._keeps_plain_words = self._ids(_PLAIN_PROBE_WORDS) == list(
            map(self._merged, _PLAIN_PROBE_WORDS)
        ) and not any(
            token.content.isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._pool = array("I")
        self._cache = WordCache(self._encode_words, 2, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _merged(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word)]

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        plain_mask = [
            self._keeps_plain_words and _PLAIN_WORD_PATTERN.fullmatch(word) is not None
            for word in words
        ]
        fallback_ids = iter(
            self._ids(
                [word for word, is_plain in zip(words, plain_mask) if not is_plain]
            )
        )
        return [
            self._merged(word) if is_plain else next(fallback_ids)
            for word, is_plain in zip(words, plain_mask)
        ]

    def _encode_words(self, words: Words) -> np.ndarray:
        """Append the words' token ids to the pool and return each word's start offset and token count."""
        texts = words.to_arrow().cast(pa.string()).to_pylist()
        pool_offset = len(self._pool)
        counts = []
        for batch_start in range(0, len(texts), _WORDS_PER_CALL):
            encoded = self._word_ids(texts[batch_start : batch_start + _WORDS_PER_CALL])
            counts.extend(map(len, encoded))
            self._pool.extend(chain.from_iterable(encoded))
        return np.column_stack([pool_offset + lengths_to_offsets(counts)[:-1], counts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Null texts have no tokens."""
        if not self._by_word:
            encoded = self._ids(texts.fill_null("").to_pylist())
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), lengths_to_offsets(list(map(len, encoded)))
        if len(self._pool) > _REMEMBERED_IDS:
            self._pool = array("I")
            self._cache.clear()
        words = Words.of(texts)
        starts, counts = self._cache.rows(words).T.astype(np.int64, order="C")
        return (
            np.frombuffer(self._pool, np.uint32)[ranges(starts, counts)],
            lengths_to_offsets(counts)[words.bounds],
        )
