import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keelmoss.llm import encoding, queries
from keelmoss.llm.encoding import Encoder
from keelmoss.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_slots,
)
from keelmoss.llm.words import tokenizer_file
from tests.builders import collect_row_counts, make_df, collect_records, values
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE)))


def reference_pieces(tokenizer, rows, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_idx, start, ids[start : start + capacity].tobytes()


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
@settings(deadline=None)
def test_packing_plan_matches_best_fit_decreasing(histogram):
    expected_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        feasible_loads = [load for load in expected_loads if load + length <= 24]
        if feasible_loads:
            expected_loads[expected_loads.index(max(feasible_loads))] += length
        else:
            expected_loads.append(length)

    planned_loads = defaultdict(int)
    ranks = defaultdict(list)
    for slots in plan_slots(histogram, 24):
        for i, rank in enumerate(range(slots.first_rank, slots.end_rank)):
            sequence_id = slots.first_sequence + i // slots.each
            assert (
                planned_loads[sequence_id]
                == slots.offset + i % slots.each * slots.length
            )
            planned_loads[sequence_id] += slots.length
            ranks[slots.length].append(rank)
    assert sorted(planned_loads.values()) == sorted(expected_loads) and sorted(
        planned_loads
    ) == list(range(len(expected_loads)))
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(1)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(1, 10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 10_000
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_IDS", 1000)
    rng = random.Random(2)
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    fragments = [
        *"aB1'.,!<Σİß \t\n\r\x0b\x0c\x1c\x00̸́  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "\U0001f6a2",
    ]
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(4):
        texts = [
            None,
            "",
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]


def test_packed_sequences_round_trip_every_document(spark, tokenizer):
    rng = random.Random(3)
    rows = [(n, random_text(rng, rng.randrange(150))) for n in range(200)] + [
        (500, "a " * 127),
        (501, "a " * 128),
    ]
    rows += make_edge_case_rows()
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, rows)), capacity=128
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), capacity=128)
    expected = Counter(reference_pieces(tokenizer, rows, 128))
    assert (
        collect_row_counts(packed_df.select("doc_id", "piece", "start", "ids"))
        == expected
    )
    assert_keeps_clashing_columns(packed_df)

    sequences = collect_records(assemble_sequences(packed_df))
    unpacked = Counter()
    for sequence in sequences:
        assert (
            len(sequence["ids"])
            == 4 * sum(piece["length"] for piece in sequence["pieces"])
            <= 4 * 128
        )
        for piece in sequence["pieces"]:
            ids = sequence["ids"][
                4 * piece["offset"] : 4 * (piece["offset"] + piece["length"])
            ]
            unpacked[piece["doc_id"], piece["piece"], piece["piece"] * 128, ids] += 1
    assert unpacked == expected
    assert len(sequences) <= sum(len(seq["ids"]) for seq in sequences) / (4 * 128) + 10


def test_empty_input_returns_no_rows_and_invalid_lengths_are_rejected(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).isEmpty()
    for length in (None, 9):
        with pytest.raises(ValueError, match="1 to 8 tokens"):
            pack_pieces(make_df(spark, "length long", [(3,), (length,)]), capacity=8)


def test_sample_documents_are_packed_tightly(spark, sample_dir, tokenizer):
    packed_df = queries.packed_pieces(spark, sample_dir)
    pieces = reference_pieces(
        tokenizer,
        values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"),
        2048,
    )
    assert values(packed_df, "doc_id", "piece", "start", "ids_crc32") == [
        (*key, zlib.crc32(ids)) for *key, ids in pieces
    ]
    sequence_lengths = packed_df.toPandas().groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() <= 2048 and len(sequence_lengths) <= math.ceil(
        1.01 * sequence_lengths.sum() / 2048
    )
