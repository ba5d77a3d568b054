"""Test chunked and unchunked encoding against ``sentencepiece``, and round-trip decoding."""

import os
import random
import struct
from functools import reduce
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rxscreen.llm import jobs
from rxscreen.llm.piece_codec import SentencePieceCodec
from rxscreen.llm.sentence_pieces import (
    decode_documents,
    encode_documents,
    max_plus_product,
)
from rxscreen.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    passes_clashes_through,
    generate_text,
    records,
    read_table_rows,
    add_conflicting_columns,
)

TEXTS_WITHOUT_WORD_BREAKS = [
    "a" * 333,
    " " * 200 + "x",
    "-=" * 90 + "-" * 99,
    generate_text(1, 200).replace(" ", ""),
]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def codec(model):
    return SentencePieceCodec(model)


@pytest.fixture(scope="module")
def expected(model):
    return SentencePieceProcessor(model_proto=model)


def build_unigram_model(scores):
    """Serialize a synthetic model proto: the pieces, then the trainer and normalizer specs."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    special_pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in special_pieces
        + [(*pair, 1) for pair in scores.items()]
    ]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x18\x01\x20\x00")
    )


@given(
    st.lists(
        st.text() | st.text(" \n\rtheinga-=.é", max_size=60), min_size=1, max_size=5
    )
)
@settings(deadline=None, max_examples=300)
def test_codec_matches_sentencepiece_on_arbitrary_text(codec, expected, texts):
    ids = codec.encode(codec.normalize(pa.array(texts)))
    assert ids.to_pylist() == expected.encode(texts)
    assert codec.decode(ids).cast(pa.string()).to_pylist() == [
        t.replace("▁", " ") for t in texts
    ]


def test_concatenated_pieces_match_sentencepiece_across_vocabulary(codec, expected):
    rng = random.Random(0)
    pieces = list(map(expected.id_to_piece, range(len(expected))))
    texts = [piece + "".join(rng.choices(pieces[:3000], k=2)) for piece in pieces]
    assert codec.encode(
        codec.normalize(pa.array(texts))
    ).to_pylist() == expected.encode(texts)


@pytest.mark.parametrize("chunk_characters", [16, 37])
def test_chunking_preserves_token_ids(
    spark, as_if_large, codec, expected, chunk_characters
):
    texts = [
        *TEXTS_WITHOUT_WORD_BREAKS,
        *EDGE_CASE_TEXTS[1:],
        "日本語🙂" * 20,
        " internationalization" * 9,
    ]
    texts += [generate_text(n, 30)[: 60 + n] for n in range(40)]
    rows = records(
        encode_documents(make_documents_df(spark, texts), codec, 0, chunk_characters)
    )
    assert [row["token_ids"] for row in rows] == expected.encode(texts)


@pytest.mark.parametrize("giant_bytes", [0, 10_000])
def test_unigram_model_selects_highest_scoring_segmentation(spark, giant_bytes):
    rng = random.Random(0)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "ca",
        "abc",
        "cab",
        "▁a",
        "bca",
        "cb",
        "acb",
        "abcab",
    ]
    model = build_unigram_model({piece: -rng.uniform(1, 5) for piece in pieces})
    reference = SentencePieceProcessor(model_proto=model)
    texts = [
        "".join(rng.choices(["abc", "cab", "acb", "b", " ", "é"], k=n))
        for n in range(60)
    ]
    codec = SentencePieceCodec(model, "unigram")
    encoded = encode_documents(
        make_documents_df(spark, texts), codec, giant_bytes, chunk_characters=5
    )
    for row in records(decode_documents(encoded, codec)):
        best_score = sum(map(reference.get_score, reference.encode(row["text"])))
        assert sum(map(reference.get_score, row["token_ids"])) == pytest.approx(
            best_score
        )
        assert row["decoded_text"] == row["text"]


def test_max_plus_product_is_associative():
    rng = random.Random(0)
    cells = [(a, b) for a in range(4) for b in range(4)]
    a, b, c = (
        {cell: (rng.randrange(99), None) for cell in rng.sample(cells, 9)}
        for _ in "abc"
    )
    left = reduce(max_plus_product, (a, b, c))
    right = max_plus_product(a, max_plus_product(b, c))
    assert {k: v[0] for k, v in left.items()} == {k: v[0] for k, v in right.items()}


def test_edge_case_large_and_duplicate_rows_round_trip(spark, codec, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s></s><unk><0x41>",
        generate_text(0, 60_000),
        generate_text(0, 60_000),
        "z" * 50_000,
    ]
    texts += [" " * 200_001, "=" * 70_003]
    docs = make_documents_df(spark, texts, doc_id=[None, 1] * (len(texts) // 2))
    docs = add_conflicting_columns(docs, "token_ids", "decoded_text", "digest")
    rows = records(decode_documents(encode_documents(docs, codec), codec))
    assert sorted(row["text"] or "" for row in rows) == sorted(
        text or "" for text in texts
    )
    for row in rows:
        assert row["token_ids"] == (
            None if row["text"] is None else expected.encode(row["text"])
        )
        assert row["decoded_text"] == row["text"] and row["round_trip"]
        assert passes_clashes_through(row)
    assert (
        records(
            decode_documents(
                encode_documents(make_documents_df(spark, []), codec), codec
            )
        )
        == []
    )


def test_literal_whitespace_marker_is_flagged_as_lossy(spark, codec):
    texts = ["a▁b", "a b", "a▁b" * 99, "a b" * 99]
    rows = records(
        encode_documents(make_documents_df(spark, texts), codec, giant_bytes=50)
    )
    assert [row["round_trip"] for row in rows] == [False, True, False, True]


def test_decodes_special_and_invalid_token_ids(spark, codec, expected):
    word_id = expected.piece_to_id("▁the")
    invalid_byte_id = expected.piece_to_id("<0xFF>")
    sequences = [
        [expected.bos_id(), word_id, expected.eos_id()],
        [word_id, invalid_byte_id],
        [None, -1, 10**6],
    ]
    encoded = create_local_df(
        spark, enumerate(sequences), "doc_id long, token_ids array<int>"
    )
    decoded = [row["decoded_text"] for row in records(decode_documents(encoded, codec))]
    assert decoded == ["the", "the�", " ⁇ " * 3]


def test_job_matches_sentencepiece(spark, small_data, expected):
    texts = [row["text"] for row in read_table_rows(small_data, "documents")]
    rows = records(jobs.piece_tokens(spark, small_data))
    assert [row["token_ids"] for row in rows] == expected.encode(texts)
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )
