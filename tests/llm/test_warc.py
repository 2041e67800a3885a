"""Tests for WARC round trips and selective reads in index lookups. All pages are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from claque.llm import queries
from claque.llm.capture_index import CaptureIndex, Shard, build_url_key
from claque.llm.sql import ARCHIVED_PAGES_SQL
from claque.llm.tasks import RangeReader
from claque.llm.warc import Archive, Record
from claque.sources.dataset import create_local_df
from tests.llm.corpus import TABLE_SCHEMAS, generate_text
from tests.support.compare import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    assert_rows_equal,
    settings,
)


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "https://WWW.Example.com/A b?q=1#top": "com,example,www)/A+b?q=1",
        "http://me:secret@example.com:8080": "com,example):8080",
        "no scheme": "",
        None: "",
    }
    urls_df = create_local_df(spark, [(url,) for url in expected_keys], "url string")
    assert (
        dict(urls_df.select("url", build_url_key(F.col("url"))).collect())
        == expected_keys
    )


def test_truncated_record_is_rejected():
    member = Record({"WARC-Type": "response"}, b"HTTP/1.1 200 OK\r\n\r\nbody").member(1)
    assert Record.parse(member).payload == b"body"
    with pytest.raises(ValueError):
        Record.parse(gzip.compress(gzip.decompress(member)[:-5]))


def test_edge_case_pages_round_trip_with_small_files_and_blocks(spark, tmp_path):
    duplicate_html = "é" * 50
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    responses = [
        (1, "http://a.example.com/1", duplicate_html),
        (1, "http://a.example.com/1", duplicate_html),
        (None, "http://example.com", duplicate_html),
        (2, None, None),
        (3, "", ""),
        (4, "http://example.com.evil.org/\r\nWARC-Type: x y", warc_like_html),
        (5, "http://example-two.com/long", generate_text(1, 200_000)),
        (6, "http://b.org/", "x" * 99),
        (7, "https://b.org/#again", "x" * 99),
    ]
    revisits = [
        (page_id, "http://hot.org/same", duplicate_html) for page_id in range(10, 70)
    ]
    pages_df = create_local_df(spark, revisits + responses, TABLE_SCHEMAS["pages"])
    pages_df = pages_df.withColumn("digest", F.lit(1))
    archive = Archive(spark, str(tmp_path / "an archive"))
    with settings(spark, LARGE_DATA_CONFIG):
        archive.write(pages_df, file_bytes=2000, block_entries=4)
    expected = [
        (page_id, url, "response", None, (html or "").encode())
        for page_id, url, html in responses
    ]
    expected += [
        (page_id, url, "revisit", 1, duplicate_html.encode())
        for page_id, url, _ in revisits
    ]
    assert_rows_equal(archive.read(pages_df), expected)

    domains_df = create_local_df(
        spark, [("Example.com",), ("absent.net",), (None,)], "domain string"
    )
    assert_rows_equal(archive.read_domains(domains_df), expected[:3])
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert content.count(duplicate_html.encode()) == 3
    assert content.count(b"\r\nWARC-Type: ") == len(expected)
    with pytest.raises(FileExistsError):
        archive.write(pages_df)


def test_lookup_reads_only_the_matching_block(spark, tmp_path, monkeypatch):
    entries_df = spark.range(1000).selectExpr(
        "format_string('k%04d', id) AS key", "string(id) entry"
    )
    CaptureIndex(spark, str(tmp_path)).write(entries_df, block_entries=10)
    [index_file] = tmp_path.rglob("*.cdx.gz")
    with RangeReader(str(index_file.parent)) as reader:
        shard = Shard(reader, index_file.name.removesuffix(".cdx.gz"))
        original_read = reader.read
        calls = []
        monkeypatch.setattr(
            reader, "read", lambda *args: calls.append(args) or original_read(*args)
        )
        assert list(shard.entries("k0503", "k0505")) == [
            ["k0503", "503"],
            ["k0504", "504"],
        ]
    [(_, _, length)] = calls
    assert length < index_file.stat().st_size / 50


def test_sample_matches_sql(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, ARCHIVED_PAGES_SQL)


def test_wide_range_and_hot_shard_lookups_are_spread_across_partitions(spark, tmp_path):
    entries_df = spark.range(900).selectExpr(
        "format_string('k%04d', id) AS key", "string(id) entry"
    )
    index = CaptureIndex(spark, str(tmp_path))
    with settings(spark, LARGE_DATA_CONFIG):
        index.write(entries_df, block_entries=10)
    wide_range_df = create_local_df(spark, [("k", "l")], "low string, high string")
    skewed_ranges_df = entries_df.filter("key < 'k0100'").selectExpr(
        "key AS low", "key || ' ' AS high"
    )
    for ranges_df, row_count in [(wide_range_df, 900), (skewed_ranges_df, 100)]:
        partition_ids = [
            pid
            for (pid,) in index.find(ranges_df).select(F.spark_partition_id()).collect()
        ]
        assert (
            len(partition_ids) == row_count
            and max(map(partition_ids.count, partition_ids)) < row_count / 2
        )
