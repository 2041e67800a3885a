"""Test that the classifier matches exact kernel ridge regression, and its held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from claque.llm import language_id, queries
from tests.llm.corpus import documents, generate_text, read_columns, write_corpus


def grams(text: str) -> set[str]:
    padded = f" {text.lower()} "
    return {padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)}


def kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
    left = list(map(grams, left_texts))
    right = list(map(grams, right_texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
    )


def test_counts_distinct_ngrams_over_full_text():
    texts = ["Abab", "", "é", "ab " * 100_000 + "the end"]
    _, ngram_counts = language_id.extract_hashed_ngrams(pa.array([*texts, None]), 4)
    assert ngram_counts.tolist() == [*(len(grams(text)) for text in texts), 0]


def test_matches_exact_regression_when_all_texts_are_landmarks(spark):
    langs = ["aa", "bb"] * 10
    texts = [generate_text(n, 30, lang) for n, lang in enumerate(langs)]
    ignored_rows = [(None, None, "cc"), (None, "123", "cc"), (None, "text", None)]
    train_rows = (
        [(None, *row) for row in zip(texts, langs)]
        + [(1, texts[0], "aa")] * 30
        + ignored_rows
    )
    model = language_id.train(documents(spark, train_rows, "rank", "grams"), ridge=0.1)
    assert model.languages == ("aa", "bb")

    test_texts = [
        generate_text(50, 5),
        generate_text(51, 200, "bb"),
        generate_text(52, 60_000),
        generate_text(52, 60_000),
    ]
    targets = np.eye(2)[[0, 1] * 10]
    coefficients = np.linalg.solve(kernel(texts, texts) + np.eye(20) / 10, targets)
    scores = kernel(test_texts, texts) @ coefficients
    expected = [
        *zip(["aa", "bb", "aa", "aa"], scores.max(axis=1).clip(0, 1)),
        *[("und", 0)] * 3,
    ]
    docs = documents(
        spark, list(enumerate([*test_texts, None, "", "12 + 3 😀"])), "score"
    )
    predictions_df = language_id.identify_language(docs, model)
    rows = sorted(predictions_df.select("doc_id", "lang_pred", "score").collect())
    assert [row[1:] for row in rows] == [
        (lang, pytest.approx(s, abs=0.01)) for lang, s in expected
    ]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(40) if zlib.crc32(str(n).encode()) % 4 == 2]
    rows = [(n, generate_text(n, 30), "aa", None, None) for n in held_out_ids]
    result = queries.document_languages(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    assert sorted(result.collect()) == [(n, True, "und", 0.0) for n in held_out_ids]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    langs = dict(read_columns(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(langs) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
