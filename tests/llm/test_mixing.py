"""Test that source mixing meets hand-computed targets and is unbiased and partition-independent."""

from collections import Counter

import numpy as np
import pytest

from claque.llm import queries
from claque.llm.mixing import SampleCandidate, MixConfig, apply_pivotal_step
from tests.llm.corpus import documents, read_columns, split_words
from tests.support.compare import LARGE_DATA_CONFIG, settings


@pytest.mark.parametrize(
    ("words", "chances"), [((1, 1), (0.3, 0.4)), ((50, 7), (0.9, 0.25))]
)
def test_pivotal_step_resolves_one_candidate_and_preserves_expectations(words, chances):
    outcomes = []
    for uniform_draw in np.arange(0, 1, 0.001):
        candidates = [SampleCandidate(b"", *fields) for fields in zip(words, chances)]
        resolved, remaining = apply_pivotal_step(*candidates, uniform_draw)
        assert resolved.chance in (0, 1) and 0 <= remaining.chance <= 1
        outcomes.append([candidate.chance for candidate in candidates])
    assert np.array(outcomes) @ words == pytest.approx(np.dot(words, chances))
    assert np.mean(outcomes, axis=0) == pytest.approx(chances, abs=0.002)


def test_targets_are_capped_at_three_copies_and_met_with_deep_tree(spark):
    counts = {"B": 200, "a": 3, "b": 40, "é": 30, None: 7}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "word " * 10, None, source) for n, source in enumerate(sources)]
    rows += [(None, None, None, "B"), (900, " ", None, "a"), (900, " ", None, "a")]
    docs = documents(spark, rows, "size", "unit", "_copies")
    mix = MixConfig((1, 2, 3), fan_in=6)
    with settings(spark, LARGE_DATA_CONFIG):
        plan = mix.plan(docs).collect()

    # Of 2,800 words, "a" is capped at 90, null at 210 and "b" at 1,200. The others get 650 each.
    targets = {"B": 650, "a": 90, "b": 1200, "é": 650, None: 210}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {
        s: sum(row.taken for row in plan if row.source == s) for s in counts
    } == targets
    assert len(plan) == len(rows) and all(
        row.copies <= 3 * bool(row.size) for row in plan
    )

    mixed_df = mix.apply(docs.repartition(5))
    assert mixed_df.columns == docs.columns
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert copy_counts == {row.doc_id: row.copies for row in plan if row.copies}


def test_handles_named_weights_and_duplicate_rows(spark):
    rows = [(1, "a b", None, "x")] * 3 + [
        (2, "c " * 100_000, None, "y"),
        (3, "", None, "z"),
    ]
    plan = MixConfig({"x": 1, "z": 5}).plan(documents(spark, rows)).collect()
    expected = [(1, 2, 6, 18.0, 6)] * 3 + [
        (2, 100_000, 100_000, 0.0, 0),
        (3, 0, 0, 0.0, 0),
    ]
    assert sorted(row[:5] for row in plan) == expected


def test_sample_data_mix_is_within_half_a_document_of_each_target(spark, sample_dir):
    word_counts = {
        n: len(split_words(t))
        for n, t in read_columns(sample_dir, "documents", "doc_id", "text")
    }
    plan = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in plan} == word_counts
    sources = sorted({row.source for row in plan})
    weights = [1 + n % 3 for n in range(len(sources))]
    for source, weight in zip(sources, weights):
        source_rows = [row for row in plan if row.source == source]
        assert source_rows[0].target == pytest.approx(
            sum(word_counts.values()) * weight / sum(weights)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )
