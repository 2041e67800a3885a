"""Test that passage deduplication exactly matches a brute-force sliding-window scan."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest

from claque.llm import queries
from claque.llm.induced_sort import sort_suffixes
from claque.llm.passage_dedup import deduplicate_passages
from claque.llm.spill import PriorityQueue, Spill, SpillableArray
from tests.llm.corpus import documents, generate_text, read_columns
from tests.support.compare import LARGE_DATA_CONFIG, assert_rows_equal, settings


def reference_dedup(rows: list[tuple], length: int) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def make_tape(spill: Spill, data: bytes) -> SpillableArray:
    symbols = np.frombuffer(data, np.uint8)
    return SpillableArray(
        spill, (symbols[start : start + 100] for start in range(0, len(data), 100))
    )


def test_priority_queue_is_stable_across_spilled_runs(tmp_path):
    keys = np.random.default_rng(1).integers(-20, 20, 3000)
    entries = np.column_stack([keys, np.arange(len(keys))])
    with Spill(str(tmp_path), 2000) as spill:
        drained = np.vstack(list(PriorityQueue(spill, np.split(entries, 100)).drain()))
        assert spill.bytes_written
    assert drained.tolist() == sorted(entries.tolist())
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("memory_bytes", [150, 4000, 1 << 20])
@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"a",
        b"a" * 70,
        b"mississippi",
        bytes(range(256))[::-3] * 2,
        b"abaababaabaab" * 15,
        (b"c" * 30 + b"a" + b"b" * 30) * 3,
        bytes(random.Random(1).choices(b"\0a\xff", k=250)),
    ],
    ids=len,
)
def test_suffix_array_and_lcp_match_naive_sort(tmp_path, data, memory_bytes):
    suffix_array = sorted(
        range(len(data)), key=lambda start: data[start:], reverse=True
    )
    suffixes = [b"", *(data[start:] for start in suffix_array)]
    lcp = [
        min(len(os.path.commonprefix(pair)), 40) for pair in zip(suffixes, suffixes[1:])
    ]
    with Spill(str(tmp_path), memory_bytes) as spill:
        actual = [
            tuple(row)
            for batch in sort_suffixes(make_tape(spill, data), 40)
            for row in batch
        ]
    assert actual == list(zip(suffix_array, lcp))


def test_suffix_sort_peak_memory_is_below_output_size(tmp_path):
    data = generate_text(1, 50_000).encode()
    tracemalloc.start()
    with Spill(str(tmp_path), 1 << 18) as spill:
        spill.batch_rows = 2048
        result_bytes = sum(
            batch.nbytes for batch in sort_suffixes(make_tape(spill, data), 100)
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result_bytes == 16 * len(data) > peak_bytes


@pytest.mark.parametrize(
    ("length", "options"),
    [(100, {}), (1, {}), (12, {"memory_bytes": 100_000, "passages_per_anchor": 3})],
)
def test_edge_case_texts_match_brute_force(spark, length, options):
    passage = generate_text(1, 70, "bb")
    boundary = generate_text(2, 60)[: length + 1]
    texts = [
        None,
        "",
        "short",
        passage,
        passage,
        "ab" * 300,
        "\0" * 250,
        "é" * 90,
        "ü" + "é" * 90,
    ]
    texts += [
        boundary[:length],
        f"<{boundary[: length - 1]}>",
        f"[{boundary[:length]}]",
        boundary[:5],
        boundary[5:],
    ]
    texts += [
        f"{generate_text(n, 9)} {passage[n:]} {generate_text(-n, n)}"
        for n in range(3, 30)
    ]
    texts += [f"{generate_text(3, 8_000 if length == 100 else 50)} {passage}" * 2]
    rows = list(zip(random.Random(1).sample(range(-20, 90), len(texts)), texts))
    with settings(spark, LARGE_DATA_CONFIG):
        result = deduplicate_passages(
            documents(spark, rows), length, **options
        ).collect()
    actual = {row.doc_id: (list(map(tuple, row.removed)), row.kept) for row in result}
    assert actual == reference_dedup(rows, length)


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 70)
    rows = [
        (1, text),
        (1, text),
        (1, other_text),
        (2, text),
        (3, other_text, None, None),
        (None, text),
    ]
    result = deduplicate_passages(documents(spark, rows, "kept", "_marks", "start"))
    expected_texts = [
        (1, text),
        (1, text),
        (1, other_text),
        (2, ""),
        (3, ""),
        (None, text),
    ]
    expected = [
        (doc_id, deduped_text.encode(), "_marks", "start")
        for doc_id, deduped_text in expected_texts
    ]
    assert_rows_equal(result.select("doc_id", "kept", "_marks", "start"), expected)


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = read_columns(sample_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, (spans, deduped_bytes) in reference_dedup(rows, 100).items():
        num_removed = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(deduped_bytes).hexdigest()
        expected.append(
            (doc_id, len(deduped_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)
