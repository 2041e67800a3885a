"""Tests for quality metrics against a Python reference and for divergence-based filtering."""

from collections import Counter

import numpy as np
import pytest

from claque.llm import quality, queries
from tests.llm.corpus import documents, generate_text, read_columns, split_words

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> list:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    ]


def test_jensen_shannon_distance_of_known_histograms():
    distances = quality.jensen_shannon(np.array([[4, 0], [0, 4], [2, 2]]), [9, 0])
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_scoring_handles_edge_cases_and_rejects_corrupted_text(spark):
    unique_words = [f"w{n}" for n in range(30)]
    clean_rows = [
        (n, generate_text(n, 60 + 20 * n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 12)
    ]
    clean_rows += [
        (30, generate_text(30, 300, "bb"), "aa"),
        (31, generate_text(31, 300), None),
    ]
    clean_rows += [(32, generate_text(32, 250_000))]
    # Synthetic texts, deliberately corrupted.
    corrupted_rows = [
        (
            40,
            " | ".join(
                word for word in generate_text(40, 400).split() if len(word) > 4
            ),
        ),
        (41, generate_text(41, 200).replace(" ", "### ")),
        (42, " ".join(str(n * 7919) for n in range(200))),
        (43, generate_text(43, 200).upper()),
    ]
    edge_cases = [
        None,
        "",
        " \n\n \n",
        "a a a a",
        "a b\nc\r\na b\nc\n\n\na b",
        "é\u00a0😀 <\x1c> \x85",
    ]
    edge_cases += [
        " ".join(unique_words + ["x", "y", "z"] * 10),
        " ".join(unique_words[1:] + ["x", "y", "z"] * 10),
    ]
    rows = [
        *clean_rows,
        *corrupted_rows,
        clean_rows[0],
        *((None, text, None, None) for text in edge_cases),
    ]
    docs_df = documents(spark, rows, "KEPT", "n_words", "bin")
    profiles = quality.build_language_profiles(
        docs_df, common_words=8, most_languages=2
    )
    assert [profile.lang for profile in profiles] == ["aa", "bb"]
    assert set(profiles[1].words) == set("der die und zu mit für ist von".split())

    scored_rows = quality.score_documents(docs_df, profiles).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(row.text)
        assert (row.class_distance is None) == (row.n_words == 0)
    by_id = {row.doc_id: row for row in scored_rows}
    assert (
        all(by_id[row[0]].kept for row in clean_rows) and by_id[30].profile_lang == "bb"
    )
    assert not any(
        by_id[row[0]].kept or by_id[row[0]].base_failed for row in corrupted_rows
    )

    lenient_thresholds = quality.QualityThresholds(
        class_guard_chars=10**6, word_guard_words=10**6
    )
    for lenient_args in [
        (profiles, lenient_thresholds),
        ([], quality.QualityThresholds()),
    ]:
        assert all(
            row.kept
            for row in quality.score_documents(
                documents(spark, corrupted_rows), *lenient_args
            ).collect()
        )


def test_sample_matches_reference_counts_and_labels(spark, sample_dir):
    by_id = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    for doc_id, text in read_columns(sample_dir, "documents", "doc_id", "text"):
        assert [by_id[doc_id][name] for name in COUNT_COLUMNS] == reference_counts(text)
    labels = read_columns(sample_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, by_id[doc_id].kept)
        for doc_id, label in labels
        if not by_id[doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
