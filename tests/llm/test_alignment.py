import hashlib
import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keelmoss.llm import queries
from keelmoss.llm.alignment import (
    align_tokens,
    merge_token_boundaries,
    count_token_pairs,
    with_link_support,
)
from keelmoss.llm.spelling import TokenizerFile
from keelmoss.llm.words import tokenizer_file
from tests.builders import collect_row_counts, make_df, collect_records, values
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)

PAIRS_SCHEMA = "doc_id long, pairs array<struct<a_id: int, b_id: int, n_links: int>>"

# Synthetic fragments for which the two tokenizers produce different token boundaries.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "     ",
    "\n",
    "\n\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
    "'ll",
    "the",
    "Word",
    "1234",
    "é",
    "ｆ",
    "слово",
    "中文",
    "\U0001f6a2",
    "—",
    "«",
    ");",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]


class ReferenceAligner:
    """Brute-force aligner that encodes whole texts and links the two tokens covering each byte."""

    def __init__(self):
        self.a = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=str(tokenizer_file("piece_bpe_32k.model"))
        )
        non_printable_bytes = [
            byte
            for byte in range(256)
            if byte <= 32 or 127 <= byte <= 160 or byte == 173
        ]
        self.byte_of = {
            chr(256 + index): byte for index, byte in enumerate(non_printable_bytes)
        }

    def a_bytes(self, token_id):
        return bytes(
            self.byte_of.get(char, ord(char)) for char in self.a.id_to_token(token_id)
        )

    def b_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align(self, text):
        prefixed_text = f" {text}" if text else ""
        a_ids, b_ids = self.a.encode(
            prefixed_text, add_special_tokens=False
        ).ids, self.b.encode(text or "")
        tokenizations = [list(map(self.a_bytes, a_ids)), list(map(self.b_bytes, b_ids))]
        if any(b"".join(tokens) != prefixed_text.encode() for tokens in tokenizations):
            a_ids, b_ids, tokenizations = [], [], [[], []]
        links_by_byte = list(
            zip(
                *(
                    [index for index, token in enumerate(tokens) for _ in token]
                    for tokens in tokenizations
                )
            )
        )
        a_ends, b_ends = (set(accumulate(map(len, tokens))) for tokens in tokenizations)
        links = sorted(set(links_by_byte))
        cuts = [links_by_byte[end - 1] for end in sorted(a_ends & b_ends)]
        groups = ";".join(
            "|".join(
                ",".join(map(str, ids[low + 1 : high + 1]))
                for ids, low, high in zip((a_ids, b_ids), *bounds)
            )
            for bounds in pairwise([(-1, -1), *cuts])
        )
        pairs = Counter((a_ids[a], b_ids[b]) for a, b in links)
        return {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "links": links,
            "cuts": cuts,
            "groups": groups,
            "pairs": pairs,
        }

    def summaries(self, rows):
        alignments = [(doc_id, self.align(text)) for doc_id, text, *_ in rows]
        doc_counts = Counter(
            pair for _, alignment in alignments for pair in alignment["pairs"]
        )
        max_counts = Counter()
        for (a_id, _), count in doc_counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        for doc_id, alignment in alignments:
            yield (
                doc_id,
                *(len(alignment[name]) for name in ("a_ids", "b_ids", "cuts", "links")),
                sum(
                    n_links
                    for pair, n_links in alignment["pairs"].items()
                    if doc_counts[pair] == max_counts[pair[0]]
                ),
                sum(
                    n_links * doc_counts[pair]
                    for pair, n_links in alignment["pairs"].items()
                ),
                alignment["groups"]
                and hashlib.sha256(alignment["groups"].encode()).hexdigest(),
            )


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def files():
    return [
        TokenizerFile.read(tokenizer_file(name)) for name in queries.ALIGNED_TOKENIZERS
    ]


def test_merges_token_boundaries_for_documents_of_different_lengths():
    state = np.array([[0, 3], [0, 3], [3, 4]])
    a_indices, b_indices, is_cut = merge_token_boundaries(
        np.array([2, 5, 6, 9]), np.array([3, 5, 6, 7, 9]), state
    )
    assert list(zip(a_indices, b_indices, is_cut)) == [
        (0, 0, 0),
        (1, 0, 0),
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 0),
        (3, 4, 1),
    ]


def test_align_tokens_matches_byte_level_reference(spark, plain, files):
    rng = random.Random(3)
    texts = [None, "", *TEXT_FRAGMENTS, "a ▁ b", "fine again", random_text(rng, 1000)]
    texts += [
        "".join(rng.choices([*TEXT_FRAGMENTS, *" " * 10], k=rng.randrange(1, 40)))
        for _ in range(1500)
    ]
    aligned_rows = collect_records(
        align_tokens(with_clashing_columns(documents(spark, enumerate(texts))), *files)
    )
    assert len(aligned_rows) == len(texts)
    for row in aligned_rows:
        expected = plain.align(texts[row["doc_id"]])
        actual = row | {
            name: [(link["a"], link["b"]) for link in row[name]]
            for name in ("links", "cuts")
        }
        actual["pairs"] = {
            (pair["a_id"], pair["b_id"]): pair["n_links"] for pair in row["pairs"]
        }
        assert {name: actual[name] for name in expected} == expected, repr(
            texts[row["doc_id"]]
        )
    assert {texts[row["doc_id"]] for row in aligned_rows if not row["n_links"]} == {
        None,
        "",
        "a ▁ b",
    }


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None), (2, "▁")], []],
    ids=["odd", "no tokens", "none"],
)
def test_query_matches_reference_on_edge_cases(spark, plain, tmp_path, rows):
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_row_counts(
        queries.token_alignments(spark, str(tmp_path))
    ) == Counter(plain.summaries(rows))


def test_query_matches_reference_on_sample_data(spark, plain, sample_dir):
    rows = values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert collect_row_counts(queries.token_alignments(spark, sample_dir)) == Counter(
        plain.summaries(rows)
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 2, 100])
def test_support_counts_documents_and_keeps_ties_for_any_broadcast_limit(
    spark, broadcast_pairs
):
    rows = [
        (1, [(7, 1, 5), (7, 2, 1), (8, 1, 1)]),
        (2, [(7, 1, 1), (7, 2, 2), (7, 3, 4)]),
        (3, []),
    ]
    aligned_df = make_df(spark, PAIRS_SCHEMA, rows)
    assert values(count_token_pairs(aligned_df)) == [
        (7, 1, 2, True),
        (7, 2, 2, True),
        (7, 3, 1, False),
        (8, 1, 1, True),
    ]
    support_df = with_link_support(with_clashing_columns(aligned_df), broadcast_pairs)
    assert values(support_df, "doc_id", "n_best", "count_sum") == [
        (1, 7, 13),
        (2, 3, 10),
        (3, 0, 0),
    ]
    assert_keeps_clashing_columns(support_df)


def test_packed_pair_support_matches_reference_across_multiple_chunks(spark):
    rng = np.random.default_rng(4)
    n_links = rng.integers(1, 9, (40, 300, 200)) * (
        rng.random((40, 300, 200)) < rng.random((300, 200)) ** 2
    )
    packed_pairs = [
        np.column_stack([*matrix.nonzero(), matrix[matrix > 0]]).astype("<i4").tobytes()
        for matrix in n_links
    ]
    aligned_df = make_df(
        spark, "doc_id long, packed_pairs binary", enumerate([*packed_pairs, b"", None])
    ).coalesce(1)
    doc_counts = (n_links > 0).sum(axis=0)
    weights = doc_counts == doc_counts.max(axis=1, keepdims=True), doc_counts
    expected = [
        *zip(range(40), *((n_links * weight).sum(axis=(1, 2)) for weight in weights)),
        (40, 0, 0),
        (41, 0, 0),
    ]
    assert values(with_link_support(aligned_df, broadcast_pairs=25_000)) == expected


def test_rejects_unknown_outputs_and_unsupported_file_extensions(spark, files):
    with pytest.raises(ValueError, match="no such outputs"):
        align_tokens(documents(spark, []), *files, outputs=["tokens"])
    with pytest.raises(ValueError, match="must end in"):
        TokenizerFile.read(tokenizer_file("byte_bpe_50k.tiktoken"))
