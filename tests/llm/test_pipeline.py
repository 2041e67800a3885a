"""Tests that the pipeline output reflects every stage and that empty inputs give empty results."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from claque.catalog import discover_queries
from claque.llm import pii
from claque.privacy.sample_keys import PSEUDONYM_KEY
from tests.llm.corpus import documents, generate_text, write_corpus

# Synthetic card number for testing.
CARD_NUMBER = "4111111111111111"
CLEAN_ROWS = [
    (n, generate_text(n, 120), "aa", "a" if n < 20 else None) for n in range(30)
]
PII_ROW = (30, f"{generate_text(30, 117)} {CARD_NUMBER} on 1984-03-05", None, None)
LONG_ROW = (31, generate_text(31, 12_000), "aa", "b")
DROPPED_ROWS = [
    (40, None, None, None),
    (41, "", "aa", "a"),
    (42, generate_text(42, 200).replace(" ", "$$$ "), "aa", "a"),
    (43, CLEAN_ROWS[25][1], "aa", None),
    (44, LONG_ROW[1] + " more", "aa", "b"),
    (None, CLEAN_ROWS[26][1], "aa", None),
]
ROWS = [*CLEAN_ROWS, CLEAN_ROWS[27], PII_ROW, LONG_ROW, *DROPPED_ROWS]


def test_pipeline_filters_pseudonymizes_mixes_and_tokenizes(spark, tmp_path):
    docs_df = documents(spark, ROWS, "kept", "pii", "row", "ids")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copy_counts = Counter(row.doc_id for row in result)
    assert not copy_counts.keys() & {row[0] for row in DROPPED_ROWS}
    assert {copy_counts[doc_id] for doc_id in range(20)} == {1, 2}
    assert {copy_counts[doc_id] for doc_id in range(20, 31)} == {3}
    assert all(row.round_trips for row in result)

    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    texts = {row.doc_id: tokenizer.decode(row.ids) for row in result}
    pseudonymized_text = (
        pii.pseudonymize(documents(spark, [PII_ROW]), PSEUDONYM_KEY.material)
        .first()
        .text
    )
    assert texts[30] == pseudonymized_text and CARD_NUMBER not in pseudonymized_text
    assert all(texts[doc_id] == text for doc_id, text, *_ in CLEAN_ROWS)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_low_quality, corpus_pipeline.pseudonymize]
)
def test_stage_preserves_clean_rows_and_extra_columns(spark, stage):
    docs_df = documents(
        spark, [*CLEAN_ROWS, CLEAN_ROWS[0]], "kept", "pii", "row", "a.b"
    )
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert sorted(result_df.collect()) == sorted(docs_df.collect())


@pytest.mark.parametrize(
    "query", [*discover_queries("llm").values(), corpus_pipeline.run]
)
def test_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path)).collect() == []
