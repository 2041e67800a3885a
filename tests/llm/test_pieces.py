"""Tests that encoding and decoding match the SentencePiece library at the token ID level."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from claque.llm import pieces, queries
from claque.llm.piece_model import PieceModel
from tests.llm.corpus import documents, generate_text, read_columns

TEXTS = st.lists(
    st.text() | st.text("ab ethinr.\n\r▁é梦😀", max_size=60), min_size=1, max_size=8
)


def field(number: int, content: bytes) -> bytes:
    return bytes([number << 3 | 2, len(content)]) + content


def build_unigram_model() -> bytes:
    """Build a serialized unigram model with a small synthetic vocabulary and random scores."""
    rng = random.Random(1)
    vocab = "▁ a b e t h i n ▁a ab ba aba ▁th the th he in thin ▁the n. e▁t".split()
    special_tokens = [("<unk>", 2), ("<s>", 3), ("</s>", 3)]
    entries = (
        field(1, piece.encode())
        + struct.pack("<BfBB", 21, -rng.uniform(1, 9), 24, piece_type)
        for piece, piece_type in special_tokens + [(piece, 1) for piece in vocab]
    )
    return b"".join(field(1, entry) for entry in entries) + field(
        3, field(1, b"identity")
    )


@pytest.fixture(scope="module")
def bpe_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def bpe(bpe_model) -> tuple[pieces.Codec, SentencePieceProcessor]:
    return pieces.Codec(PieceModel(bpe_model)), SentencePieceProcessor(
        model_proto=bpe_model
    )


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_bpe_codec_matches_sentencepiece(bpe, texts):
    codec, reference = bpe
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row_ids) for row_ids in ids.to_pylist()
    ]


@settings(deadline=None)
@given(texts=TEXTS)
def test_unigram_model_finds_highest_scoring_segmentation(texts):
    codec = pieces.Codec(PieceModel(build_unigram_model()))
    reference = SentencePieceProcessor(model_proto=build_unigram_model())
    ids = codec.encode(pa.array(texts))
    for actual, text, expected in zip(
        ids.to_pylist(), codec.decode(ids), reference.encode(texts)
    ):
        assert sum(reference.get_score(actual)) == pytest.approx(
            sum(reference.get_score(expected))
        )
        assert text.as_py() == reference.decode(expected)


def test_shared_prefix_is_searched_once(bpe_model, monkeypatch):
    model, calls = PieceModel(bpe_model), []
    original_extend = model._extend
    monkeypatch.setattr(
        model, "_extend", lambda *args: calls.append(args) or original_extend(*args)
    )
    list(model.encode_sorted([" inter", " internal", " interne", " internet", " into"]))
    assert len(calls) == len(" inter" + "nal" + "e" + "t" + "o")


def test_decode_handles_null_special_and_invalid_ids(bpe):
    codec, reference = bpe
    hello_ids = reference.encode("hello")
    ids = pa.array(
        [None, [], [1, *hello_ids, 2], [*hello_ids, None, 10**6], [reference["<0xFF>"]]]
    )
    assert codec.decode(ids).to_pylist() == [None, "", "hello", "hello ⁇  ⁇ ", "\ufffd"]


def test_edge_case_rows_round_trip(spark, bpe):
    texts = [
        None,
        "",
        " ",
        " " * 70 + "x",
        "x" * 30_000,
        generate_text(1, 60_000, "bb"),
        "\0\t😀",
        "\0\t😀",
    ]
    docs_df = documents(
        spark, [(None, text, None, None) for text in texts], "ids", "a.b"
    )
    encoded_df = pieces.encode(docs_df, verify=True).withColumnRenamed(
        "text", "original"
    )
    rows = pieces.decode(encoded_df).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.round_trips and row.text == row.original
        assert row.ids == (None if row.text is None else bpe[1].encode(row.text))


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, bpe):
    texts = dict(read_columns(sample_dir, "documents", "doc_id", "text"))
    rows = queries.document_pieces(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: bpe[1].encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)
