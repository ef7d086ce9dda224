"""Lossless tokenizers whose tokens reproduce a text byte for byte, so that every token has an offset in it.

Texts are encoded with a prefix space, as if they continued another text. Token offsets are then the same whether
the library adds that space itself or receives it in the input.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keelmoss.llm.arrays import (
    pack_binary_runs,
    lengths_to_offsets,
    flatten_text_bytes,
    ranges,
)
from keelmoss.llm.words import WordCache, Words

_SPACE = 32
_SPACE_MARK = "▁"
_REMEMBERED_IDS = 10_000_000
_WORDS_PER_CALL = 2048

# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points starting at 256.
_PRINTED_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Whether a character with this UTF-8 lead byte can be whitespace.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class _LoadedTokenizer:
    """Each token id's bytes, an encoder for space-prefixed texts, and whether words are encoded independently."""

    spellings: list[bytes]
    encode: Callable[[list[str]], list[list[int]]]
    by_word: bool


def _load_byte_level(content: bytes) -> _LoadedTokenizer:
    # A task has one core, and extra threads would only increase memory usage.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    config = json.loads(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTED_BYTES)), start=256)
    )
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return _LoadedTokenizer(
        [
            token.translate(code_point_to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config.get("normalizer"),
    )


def _load_sentencepiece(content: bytes) -> _LoadedTokenizer:
    model = SentencePieceProcessor(model_proto=content)
    pieces = [model.id_to_piece(token_id) for token_id in range(model.vocab_size())]
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    return _LoadedTokenizer(
        token_bytes,
        lambda texts: model.encode([text[1:] for text in texts], num_threads=1),
        not any(map(re.compile(b"[^ ] ").search, token_bytes)),
    )


_LOADERS = {".json": _load_byte_level, ".model": _load_sentencepiece}


@dataclass(frozen=True)
class TokenizerFile:
    """A byte-level ``tokenizers`` file (``.json``), or a SentencePiece model that adds a leading space (``.model``)."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: Path | str) -> "TokenizerFile":
        """Read the file on the driver. Its content is shipped to the tasks."""
        if Path(path).suffix not in _LOADERS:
            raise ValueError(f"{path} must end in one of {sorted(_LOADERS)}")
        return cls(Path(path).suffix, Path(path).read_bytes())


def split_space_prefixed_words(texts: pa.Array, by_word: bool) -> Words:
    """Prefix each non-empty text with a space and split it into words, preserving every byte.

    A word starts at a space that neither follows a space nor precedes whitespace, since runs of whitespace can
    merge into one token. If ``by_word`` is false, each text is a single word.
    """
    data, offsets = flatten_text_bytes(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], _SPACE)
    offsets = offsets + lengths_to_offsets(non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if by_word:
        spaces = np.flatnonzero(data[:-1] == _SPACE)
        is_boundary[
            spaces[
                (data[spaces - 1] != _SPACE)
                & ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
            ]
        ] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words(
        data,
        word_offsets[:-1],
        np.diff(word_offsets),
        np.searchsorted(word_offsets, offsets),
    )


class _TokenEncoder:
    """Wraps a single tokenizer and the byte representation of its tokens."""

    def __init__(self, file: TokenizerFile) -> None:
        tokenizer = _LOADERS[file.suffix](file.content)
        self.by_word = tokenizer.by_word
        self.spellings = pa.array(tokenizer.spellings, pa.binary())
        self._encode = tokenizer.encode

    def encode_into(
        self, pool: array, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append token ids to ``pool``. Return each word's offset and token count (0 if it does not round-trip)."""
        ids, counts = array("i"), []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            encoded = self._encode(
                words.slice(batch_start, _WORDS_PER_CALL).cast(pa.string()).to_pylist()
            )
            counts.extend(map(len, encoded))
            ids.extend(chain.from_iterable(encoded))
        offsets = lengths_to_offsets(counts)
        decoded, token_offsets = flatten_text_bytes(
            self.spellings.take(np.asarray(ids))
        )
        is_lossless = np.asarray(
            pc.equal(pack_binary_runs(decoded, token_offsets[offsets]), words)
        )
        starts = len(pool) + offsets[:-1]
        pool.extend(ids)
        return starts, is_lossless * np.diff(offsets)


class MultiTokenizerEncoder:
    """Encodes :func:`split_space_prefixed_words` output with several tokenizers, caching each distinct word.

    No special tokens are added, and special token strings in the input are treated as plain text.
    """

    def __init__(self, *files: TokenizerFile) -> None:
        self._spellers = [_TokenEncoder(file) for file in files]
        self.by_word = all(encoder.by_word for encoder in self._spellers)
        self.token_bytes = [
            pc.binary_length(encoder.spellings).to_numpy() for encoder in self._spellers
        ]
        self._pool = array("i")
        self._cache = WordCache(self._encode_new, 2 * len(files), np.uint32)

    def _encode_new(self, words: Words) -> np.ndarray:
        word_array = words.to_arrow()
        return np.vstack(
            [encoder.encode_into(self._pool, word_array) for encoder in self._spellers]
        ).T

    def encode(self, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each tokenizer's concatenated ids and per-word counts. Words that do not round-trip have no ids."""
        if len(self._pool) > _REMEMBERED_IDS:
            self._pool = array("i")
            self._cache.clear()
        spans = self._cache.rows(words).T.astype(np.int64, order="C")
        pool = np.frombuffer(self._pool, np.int32)
        return [
            (pool[ranges(starts, counts)], counts)
            for starts, counts in zip(spans[::2], spans[1::2])
        ]
