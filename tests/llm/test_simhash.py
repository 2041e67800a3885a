"""Tests that SimHash clusters match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from claque.llm import queries
from claque.llm.gray_index import GrayIndex, gray_rank
from claque.llm.simhash import SimHash
from claque.sources.dataset import create_local_df
from tests.llm.corpus import (
    brute_force_components,
    documents,
    generate_text,
    read_columns,
    split_words,
)
from tests.support.compare import LARGE_DATA_CONFIG, assert_rows_equal, settings


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(s), 42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by random walks of 1-5 bit flips, to straddle the Hamming threshold."""
    rng = random.Random(count)
    fingerprints = {0, 2**64 - 1, 2**63}
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "A\vb", "É a\u00a0b C c", "a b c d", "x " * 70_000],
    ids=len,
)
def test_edge_case_fingerprints_match_reference(text):
    assert SimHash().fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes_df = spark.range(256).select(F.shiftleft("id", 56).alias("code"))
    sorted_codes = [
        row.code % 2**64 for row in codes_df.orderBy(gray_rank(F.col("code"))).collect()
    ]
    assert {(a ^ b).bit_count() for a, b in zip(sorted_codes, sorted_codes[1:])} == {1}


@pytest.mark.parametrize("count", [3, 17, 300])
def test_index_matches_brute_force_hamming_search(count):
    fingerprints = np.array(generate_clustered_fingerprints(count), np.uint64)
    actual = np.hstack(
        [np.array(pairs) for pairs in GrayIndex(fingerprints).search(fingerprints, 3)]
    )
    expected = np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3)
    assert sorted(actual.T.tolist()) == expected.tolist()


@pytest.mark.parametrize(("distance", "block_size"), [(3, 16), (4, 1000)])
def test_links_connect_dense_buckets_across_blocks(spark, distance, block_size):
    fingerprints = {
        code - (code >> 63 << 64): code for code in generate_clustered_fingerprints(400)
    }
    nodes_df = create_local_df(spark, [(node,) for node in fingerprints], "node long")
    with settings(spark, LARGE_DATA_CONFIG):
        edges = {
            frozenset(row)
            for row in SimHash(3, distance, block_size).links(nodes_df).collect()
        }
    _, expected = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )
    _, actual = brute_force_components(
        {n: n for n in fingerprints}, lambda a, b: frozenset((a, b)) in edges
    )
    assert actual == expected


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = read_columns(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    _, cluster_ids = brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", cluster_ids[n], cluster_ids[n] == n)
        for n in fingerprints
    ]
    assert_rows_equal(queries.simhash_classes(spark, sample_dir), expected)


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    long_text = generate_text(1, 40_000)
    short_text = generate_text(2, 80)
    rows = [
        (9, long_text),
        (7, long_text + " more"),
        (None, long_text),
        (3, None, None, None),
        (5, ""),
        (4, " "),
    ]
    rows += [
        (8, short_text),
        (8, short_text),
        (8, short_text, "bb"),
        (8, generate_text(3, 80)),
        (None, generate_text(4, 80)),
    ]
    rows += [(100 + n, short_text.upper()) for n in range(40)]
    docs_df = documents(spark, rows, "fingerprint", "first", "_id", "a.b")
    with settings(spark, LARGE_DATA_CONFIG):
        deduplicated_df = SimHash().keep_first(docs_df)
        assert deduplicated_df.columns == docs_df.columns
        expected = [
            (7, long_text + " more"),
            (3, None),
            (8, short_text),
            (8, generate_text(3, 80)),
            rows[10],
        ]
        assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
