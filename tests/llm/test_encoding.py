import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from keelmoss.llm.encoding import Encoder
from keelmoss.llm.packing import TOKENIZER_FILE
from keelmoss.llm.words import tokenizer_file
from tests.llm.corpora import random_text


def unchanged(tokenizer):
    return tokenizer


def with_a_token_inside_words(tokenizer):
    tokenizer.add_tokens(["remoli"])
    return tokenizer


def with_a_letter_replaced(tokenizer):
    tokenizer.normalizer = normalizers.Replace("k", "c")
    return tokenizer


@pytest.mark.parametrize(
    "variant", [unchanged, with_a_token_inside_words, with_a_letter_replaced]
)
def test_encoder_matches_full_text_tokenization(variant):
    tokenizer = variant(Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE))))
    texts = [
        random_text(random.Random(1), 2000),
        "taremoli Taremoli, it's école a1 <|endoftext|> x",
        "",
        "ku" * 3000,
    ]
    token_ids, offsets = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected
