"""Tests for reading and writing CSV. The malformed records are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from claque import schemas
from claque.functions.csv_fields import NULL_MARKERS
from claque.jobs.ingest import Snapshot
from claque.operators.records import parse_records, rejected
from claque.sources import exports
from claque.sources.csv import read_csv, read_csv_inferred, write_single_csv
from claque.sources.dataset import create_empty_df, create_local_df
from claque.sources.exports import read_csv_export
from claque.sources.tables import CsvTable
from tests.support.compare import (
    LARGE_DATA_CONFIG,
    SPARK_ERRORS,
    assert_rows_equal,
    settings,
)


def read_text(spark, directory, content, schema, **options):
    (directory / "input.csv").write_text(content, newline="")
    return read_csv(
        spark,
        str(directory / "input.csv"),
        create_empty_df(spark, schema).schema,
        **options,
    )


def make_raw_records_df(spark, header, records):
    rows = (
        (record_id, "file", header, record) for record_id, record in enumerate(records)
    )
    return create_local_df(spark, rows, schemas.RAW_RECORD)


def as_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


edge_case_texts = st.text(',"\r\n\\ \t#\0a🔥﻿', max_size=6)


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.none() | edge_case_texts] * 2), min_size=30, max_size=60)
)
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    table = CsvTable(spark, str(tmp_path_factory.mktemp("export")))
    table.replace(create_local_df(spark, rows, "first string, last string"))
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(
        read_csv(spark, table.folders(), table.read().schema, null_markers=()), rows
    )


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(edge_case_texts, edge_case_texts), min_size=50, max_size=80))
def test_parses_records_from_stdlib_csv_writer(spark, rows):
    parsed = parse_records(
        make_raw_records_df(spark, "LANG,full_text", map(as_record, rows))
    )
    expected = [(lang or None, text or None, None) for lang, text in rows]
    assert_rows_equal(parsed.select("lang", "full_text", "rejection"), expected)


def test_malformed_records_report_first_rejection_reason(spark):
    cases = {
        None: "empty",
        "": "empty",
        '1,,"cut short': "bad_quoting",
        '1,,say "hi"': "bad_quoting",
        '1,,"a"b,extra': "bad_quoting",
        "1,,two\nlines": "bad_quoting",
        "1,": "field_count",
        "1.2K,yesterday,text": "bad_counter",
        "1,yesterday,text": "bad_time",
    }
    records = make_raw_records_df(
        spark, "reply_count,created_at,full_text", [*cases, ",,"]
    )
    assert_rows_equal(
        rejected(parse_records(records)).select("csv_record", "reason"), cases.items()
    )


def test_long_field_is_not_truncated(spark):
    text = 'a""b\n' * 200_000
    parsed = parse_records(make_raw_records_df(spark, "full_text", [as_record([text])]))
    assert parsed.first().full_text == text


def test_preserves_extra_columns_with_arbitrary_names(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.ingest(
        make_raw_records_df(spark, ",username,Record_ID,a.b c,fields", ["0,ann,r,x,y"])
    )
    extra_fields = snapshot.tweets().drop(*schemas.TWEET.names).first().asDict()
    assert extra_fields == {
        "record_id": 0,
        "a.b c": "x",
        "fields": "y",
        "source_record_id": "r",
    }


def test_resolves_columns_by_name_and_preserves_id_digits(spark, tmp_path):
    content = (
        "extra,N,At,id\r\nx,3.0,Wed Feb 14 23:05:09 +0700 2024,1750000000000000001\r\n"
        "y,,2024-01-01 00:09:58.778549,007\r\n"
    )
    assert_rows_equal(
        read_text(spark, tmp_path, content, "id string, n bigint, at timestamp_ntz"),
        [
            ("1750000000000000001", 3, datetime(2024, 2, 14, 23, 5, 9)),
            ("007", None, datetime(2024, 1, 1, 0, 9, 58, 778549)),
        ],
    )


def test_null_markers_are_null_in_every_column(spark, tmp_path):
    content = "a,n\n" + "".join(f'"{marker}",{marker}\n' for marker in NULL_MARKERS)
    assert_rows_equal(
        read_text(spark, tmp_path, content, "a string, n bigint"), [(None, None)] * 19
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns n"):
        read_text(spark, tmp_path, "a\nx\n", "a string, n bigint")


@pytest.mark.parametrize("record", ["x,many", "x", "x,1,2"])
def test_strict_read_fails_on_malformed_record(spark, tmp_path, record):
    with pytest.raises(SPARK_ERRORS):
        read_text(spark, tmp_path, f"a,n\n{record}\n", "a string, n bigint").collect()


def test_infers_column_types(spark, tmp_path):
    (tmp_path / "report.csv").write_text("name,count,rate\nann,1,inf\nbob,2,0.5\n")
    report = read_csv_inferred(spark, str(tmp_path))
    assert report.dtypes == [
        ("name", "string"),
        ("count", "bigint"),
        ("rate", "double"),
    ]


def test_write_single_csv_overwrites_only_on_success_and_removes_temp_files(
    spark, tmp_path
):
    target = tmp_path / "report.csv"
    write_single_csv(spark.range(3, numPartitions=3), str(target), order_by=["id"])
    assert target.read_text() == "id\n0\n1\n2\n"
    with pytest.raises(SPARK_ERRORS):
        write_single_csv(
            spark.range(1).selectExpr("int(raise_error('stop')) AS id"), str(target)
        )
    assert target.read_text() == "id\n0\n1\n2\n"
    write_single_csv(spark.range(0), str(target))
    assert target.read_text() == "id\n"
    assert list(tmp_path.iterdir()) == [target]


def test_write_single_csv_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(IsADirectoryError):
        write_single_csv(spark.range(1), str(tmp_path / "taken"))


@pytest.mark.parametrize("split_bytes", ["61", "1000000"])
def test_records_are_independent_of_input_split_size(spark, tmp_path, split_bytes):
    rng, expected = random.Random(3), []
    for name, header, line_sep in [("a.csv", "x,y", "\n"), ("b.csv", "Y,X", "\r\n")]:
        texts = (
            "".join(rng.choices('ab,"\n\n\r', k=rng.randrange(9))) for _ in range(160)
        )
        records = [
            *map(as_record, zip(texts, texts)),
            as_record(["long", "line\n" * 60]),
        ]
        (tmp_path / name).write_text(line_sep.join([header, *records, ""]), newline="")
        expected += [(name, header, record) for record in records]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = read_csv_export(spark, [str(tmp_path)]).records.collect()
    assert_rows_equal(
        [(Path(r.file_name).name, r.header_line, r.csv_record) for r in actual],
        expected,
    )
    assert len({row.record_id for row in actual}) == len(actual)


def test_unterminated_quote_does_not_consume_next_record(spark, tmp_path):
    records = [
        '1,"cut',
        "2,plain",
        '3,"two\nlines"',
        '4,stray"quote',
        '5,"cut again',
        "6,last",
    ]
    content = "\n".join(['﻿"id","text"', *records[:4], "", *records[4:]])
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(content.encode()))
    actual = read_csv_export(spark, [str(tmp_path)]).records
    assert actual.columns == schemas.RAW_RECORD.names
    assert_rows_equal(
        actual.select("header_line", "csv_record"), [("id,text", r) for r in records]
    )


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [("5", "100"), ("23", "2"), ("999", "1")]
)
def test_handles_leading_blank_lines_and_fields_starting_with_newline(
    spark, tmp_path, monkeypatch, split_bytes, batch_rows
):
    records = [
        '1,"cut',
        "2,plain",
        '3,"\nmore\ntext"',
        '4,"ends with,\n"',
        '5,"\n,"',
        "6,last",
    ]
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(["", " \r", "", "id,text", *records])
        )
    monkeypatch.setattr(exports, "_BYTES_PER_PORTION", 3000)
    split_config = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, split_config):
        actual = sorted(read_csv_export(spark, [str(tmp_path)]).records.collect())
    assert [row[2:] for row in actual] == [
        ("id,text", record) for record in records * 2
    ]
    assert [row.record_id for row in actual[:7]] == [5, 6, 7, 10, 12, 14, 19]


def test_records_within_a_split_are_never_shuffled(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(
        'id,text\n0,"two\nlines"\n' + "1,plain\n" * 20_000
    )
    with settings(spark, LARGE_DATA_CONFIG):
        records = read_csv_export(spark, [str(tmp_path)]).records
        records.explain()
        assert "partitioning(" not in capsys.readouterr().out
        assert records.count() == 20_001


def test_rejects_files_with_too_many_extra_columns(spark, tmp_path):
    valid = ("username,mood", ["ann,glad"])
    headerless = ("1,bob,hello", ["2,cal,hi"])
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.ingest(
        make_raw_records_df(spark, *valid).union(
            make_raw_records_df(spark, *headerless)
        ),
        most_extras=2,
    )
    assert_rows_equal(snapshot.tweets().select("username", "mood"), [("ann", "glad")])
    assert_rows_equal(
        snapshot.rejected(), [(0, "file", "too_many_columns", "2,cal,hi")]
    )


def test_custom_timestamp_formats_preserve_wall_clock_time(spark):
    timestamps = [
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00+07:00",
        "2024-02-30T00:00:00Z",
        "soon",
    ]
    records = make_raw_records_df(spark, "created_at", timestamps)
    parsed = parse_records(records, time_formats=["yyyy-MM-dd'T'HH:mm:ssXXX"])
    expected = [(datetime(2024, 3, 10, 2, 30), None), (None, "bad_time")] * 2
    assert_rows_equal(parsed.select("created_at", "rejection.reason"), expected)


def test_large_partition_is_split_into_files_for_parallel_reads(spark, tmp_path):
    df = spark.range(0, 250_000, numPartitions=1).selectExpr(
        "id", "'two\\nlines' AS text"
    )
    table = CsvTable(spark, str(tmp_path))
    table.replace(df)
    intact_records = (
        table.read()
        .filter("text = 'two\\nlines'")
        .selectExpr("id", "_metadata.file_name")
    )
    rows_per_file = (
        intact_records.groupBy("file_name").count().orderBy("file_name").collect()
    )
    assert [count for _, count in rows_per_file] == [100_000, 100_000, 50_000]
    assert table.read().exceptAll(df).isEmpty()


def test_max_records_per_file_applies_to_tables_but_not_single_csv(spark, tmp_path):
    df = spark.range(0, 5, numPartitions=1)
    table = CsvTable(spark, str(tmp_path / "table"))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        table.replace(df)
        write_single_csv(df, str(tmp_path / "one.csv"), order_by=["id"])
    assert len(table.read().inputFiles()) == 3
    assert (tmp_path / "one.csv").read_text().split() == ["id", *"01234"]
