"""Read raw exports as records: ``record_id``, ``file_name``, ``header_line`` and ``csv_record``.

In multiline mode, Spark's CSV reader assigns a whole file to one task. This module instead reads
files as lines, in splits, and each task concatenates the lines that a quoted field spans.

Only *marked* lines affect record boundaries: those that would not leave an already open quote open.
A *run* is a sequence of marked lines in which each could close a quote opened by the previous one.
Runs are resolved independently. A first pass summarizes each split in one row to find the runs that
cross split boundaries (*seams* in column names). Only their lines are shuffled, and the record text
is never materialized.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claque import schemas
from claque.functions.csv_fields import QUOTED_CONTENT_PATTERN
from claque.operators.columns import alias_columns, union_all
from claque.operators.ordering import with_running_totals
from claque.plans.tasks import Columns, map_partitions
from claque.plans.workspace import save
from claque.sources.dataset import create_empty_df
from claque.sources.files import require_paths

_FIELD = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_LEAVES_QUOTE_OPEN = rf'\A(?:{_FIELD},)*+"{QUOTED_CONTENT_PATTERN}\z'
_ENDS_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\r?\z"
_NO_PART_OF_A_NAME = '["\r﻿]'
_BLANK = " \t\r﻿"

# Split summaries are broadcast in chunks of roughly this size.
_BYTES_PER_PORTION = 16 * 1024 * 1024
_BYTES_PER_SUMMARY = 64


class Export(NamedTuple):
    """Raw ``records``, plus a cheaper-to-scan DataFrame with all their ``header_line`` values."""

    records: DataFrame
    headers: DataFrame


def read_export(spark: SparkSession, path: str) -> Export:
    """Read an export as Parquet records if the path ends in ``.parquet``, otherwise as CSV."""
    require_paths(spark, path)
    if path.rstrip("/").endswith(".parquet"):
        records = spark.read.schema(schemas.RAW_RECORD).parquet(path)
        return Export(records, records)
    return read_csv_export(spark, [path])


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a hash of the names, sizes and modification times of the files under a path."""
    require_paths(spark, path)
    listing = (
        spark.read.option("recursiveFileLookup", True).format("binaryFile").load(path)
    )
    return str(
        listing.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def read_csv_export(spark: SparkSession, paths: Sequence[str]) -> Export:
    """Read all non-blank CSV records unparsed, each with the header of its source file.

    The header is the first non-blank line. ``record_id`` is the record's starting line number,
    counted across files in name order. A record truncated inside a quoted field is kept as a
    separate malformed record and is not merged with later records. The files are scanned more than
    once and must not change between scans.
    """
    lines = _read_lines(spark, paths)
    splits = save(_describe_splits(lines)).rows
    chunks = splits.groupBy("portion").agg(
        F.min("file_name"), F.max("file_name"), F.bool_or("has_seam")
    )
    record_dfs, boundary_dfs = [], []
    for chunk_id, first_file, last_file, has_boundary_runs in chunks.collect():
        chunk_splits = splits.filter(F.col("portion") == chunk_id)
        chunk_lines = lines.filter(F.col("file_name").between(first_file, last_file))
        chunk_lines = chunk_lines.drop("file_name", "offset")
        record_dfs.append(_interior_records(chunk_lines, chunk_splits))
        if has_boundary_runs:
            boundary_dfs.append(
                _boundary_lines(chunk_lines, chunk_splits.filter("has_seam"))
            )
    if boundary_dfs:
        record_dfs.append(_boundary_records(union_all(boundary_dfs)))
    records = (
        union_all(record_dfs)
        if record_dfs
        else create_empty_df(spark, schemas.RAW_RECORD)
    )
    trimmed_df = records.withColumn("csv_record", F.rtrim("csv_record", F.lit("\r")))
    return Export(
        trimmed_df.filter(F.col("csv_record") != ""), splits.select("header_line")
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines in file order, flagging those that could open or close a quoted field."""
    text = F.make_valid_utf8("value")
    quote_prefixed = F.concat(F.lit('"'), text)
    has_quote = text.contains('"')
    file_name = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start")
    return spark.read.text(list(paths), lineSep="\n").select(
        *alias_columns(
            file_name=file_name,
            offset=offset,
            split=F.xxhash64(file_name, offset),
            text=text,
            is_marked=has_quote & ~quote_prefixed.rlike(_LEAVES_QUOTE_OPEN),
            opens=has_quote & text.rlike(_LEAVES_QUOTE_OPEN),
            closes=has_quote & quote_prefixed.rlike(_ENDS_RECORD),
        )
    )


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split with its file header, first line number and boundary runs.

    Interior records start in the range [``own_start``, ``own_stop``). Earlier lines belong to
    ``head_seam`` and later lines to ``tail_seam``.
    """
    summaries = map_partitions(
        lines,
        _summarize_split_batches,
        "file_name string, offset long, split long, size long, filled_at long, filled string, "
        "first_closes boolean, head_stop long, last_opens boolean, tail_start long",
    )
    file_window = Window.partitionBy("file_name").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("file_name").orderBy(F.desc("offset"))
    was_open = F.last("last_opens", ignorenulls=True).over(preceding_window)
    will_close = F.last("first_closes", ignorenulls=True).over(reverse_window)
    continues_prev = F.col("is_joined")
    continues_in_next = F.lead("is_joined", 1, False).over(file_window)
    lines_before = F.sum("size").over(file_window) - F.col("size")
    header = F.regexp_replace(
        F.first("filled", True).over(file_window), _NO_PART_OF_A_NAME, ""
    )
    run_spans_split = continues_prev & (F.col("head_stop") > F.col("tail_start"))
    metadata_df = summaries.withColumn(
        "is_joined", (was_open & will_close).eqNullSafe(True)
    ).select(
        *("file_name", "offset", "split", "size"),
        *alias_columns(
            header_line=header,
            header_at=F.min(lines_before + F.col("filled_at")).over(file_window)
            - lines_before,
            own_start=F.when(continues_prev, F.col("head_stop")).otherwise(0),
            own_stop=F.when(continues_in_next, F.col("tail_start")).otherwise(
                F.col("size")
            ),
            has_seam=continues_prev | continues_in_next,
            new_seam=F.when(continues_in_next & ~run_spans_split, F.col("split")),
        ),
    )
    run_id = F.last("new_seam", ignorenulls=True)
    boundary_cols = {
        "head_seam": run_id.over(preceding_window),
        "tail_seam": run_id.over(file_window),
    }
    with save(metadata_df.withColumns(boundary_cols)) as splits:
        row_bytes = (
            F.octet_length(F.concat_ws("", "file_name", "header_line"))
            + _BYTES_PER_SUMMARY
        )
        totals = with_running_totals(
            splits, ["file_name", "offset"], end=F.col("size"), room=row_bytes
        )
    return totals.withColumns(
        {
            "first_line": F.col("end") - F.col("size") + 1,
            "portion": F.floor(F.col("room") / _BYTES_PER_PORTION),
        }
    )


def _interior_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for offset, batch in _iter_aligned_batches(batches, "split"):
            bounds, texts = _assemble_records(batch)
            yield batch["split"][: len(texts)], offset + bounds[:-1], offset + bounds[
                1:
            ], texts

    records = map_partitions(
        lines, assemble, "split long, line long, stop long, text string"
    )
    return (
        records.join(F.broadcast(splits), "split")
        .filter("line >= own_start AND line < own_stop AND stop > header_at + 1")
        .select(F.col("first_line") + F.col("line"), "file_name", "header_line", "text")
        .toDF(*schemas.RAW_RECORD.names)
    )


def _boundary_lines(lines: DataFrame, splits: DataFrame) -> DataFrame:
    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for offset, batch in _iter_aligned_batches(batches, "split"):
            yield *batch.columns, offset + np.arange(len(batch))

    numbered_lines = map_partitions(
        lines.join(F.broadcast(splits), "split", "left_semi"),
        add_line_numbers,
        "split long, text string, is_marked boolean, opens boolean, closes boolean, line long",
    )
    return (
        numbered_lines.join(F.broadcast(splits), "split")
        .filter("(line < own_start OR line >= own_stop) AND line > header_at")
        .select(
            F.expr("if(line < own_start, head_seam, tail_seam)").alias("seam"),
            (F.col("first_line") + F.col("line")).alias("record_id"),
            *("file_name", "header_line", "text", "is_marked", "opens", "closes"),
        )
    )


def _boundary_records(lines: DataFrame) -> DataFrame:
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, batch in _iter_aligned_batches(batches, "seam"):
            bounds, texts = _assemble_records(batch)
            metadata = batch.select(["record_id", "file_name", "header_line"]).take(
                bounds[:-1]
            )
            yield *metadata.columns, texts

    sorted_lines = lines.repartition("seam").sortWithinPartitions("seam", "record_id")
    return map_partitions(sorted_lines, assemble, schemas.RAW_RECORD.simpleString())


def _summarize_split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each split's first non-blank line and the boundaries of its first and last runs."""
    for split, split_batches in groupby(
        _iter_aligned_batches(batches, "split"), lambda x: x[1]["split"][0]
    ):
        first_nonblank, head, tail = None, None, (None, 0)
        for offset, batch in split_batches:
            index = pc.index(
                pc.equal(pc.utf8_trim(batch["text"], _BLANK), ""), False
            ).as_py()
            if index >= 0:
                first_nonblank = first_nonblank or (
                    offset + index,
                    batch["text"][index].as_py(),
                )
            marked, runs = _runs(batch)
            if len(marked):
                head = head or (
                    batch["closes"][marked[0]].as_py(),
                    offset + marked[runs[1] - 1] + 1,
                )
                tail = batch["opens"][marked[-1]].as_py(), offset + marked[runs[-2]]
        num_lines = offset + len(batch)
        row = (
            batch["file_name"][0].as_py(),
            batch["offset"][0].as_py(),
            split.as_py(),
            num_lines,
        )
        yield [
            [value]
            for value in row
            + (first_nonblank or (None, None))
            + (head or (None, num_lines))
            + tail
        ]


def _assemble_records(lines: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """Assemble lines into records, returning the record boundary offsets and the record texts.

    The marked lines of a run are paired. An unpaired line is treated as a truncated record. It is
    the run's last line, unless that line can only close a quote, in which case it is the first.
    """
    marked, runs = _runs(lines)
    run_lengths = np.diff(runs)
    skip_first = (run_lengths % 2 == 1) & ~np.asarray(lines["opens"])[
        marked[runs[1:] - 1]
    ]
    run_positions = np.arange(len(marked)) - np.repeat(
        runs[:-1] + skip_first, run_lengths
    )
    closing_indices = np.flatnonzero((run_positions > 0) & (run_positions % 2 == 1))
    depth_delta = np.zeros(len(lines) + 1, np.int64)
    (
        depth_delta[marked[closing_indices - 1] + 1],
        depth_delta[marked[closing_indices] + 1],
    ) = (1, -1)
    bounds = np.flatnonzero(np.cumsum(depth_delta) == 0)
    return bounds, pc.binary_join(pa.ListArray.from_arrays(bounds, lines["text"]), "\n")


def _runs(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of marked lines, and the run boundaries as offsets into those indices."""
    marked = np.flatnonzero(lines["is_marked"])
    opens, closes = (np.asarray(lines[flag])[marked] for flag in ("opens", "closes"))
    is_boundary = np.ones(len(marked) + 1, bool)
    is_boundary[1:-1] = ~(opens[:-1] & closes[1:])
    return marked, np.flatnonzero(is_boundary)


def _iter_aligned_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (line offset, batch) pairs for each key, rebatched so that no run spans two batches.

    Lines are buffered only while a quote may be open, so a split can be of any size.
    """

    def slice_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pc.run_end_encode(batch[key]).run_ends.to_pylist()
            yield from (batch[start:stop] for start, stop in pairwise([0, *ends]))

    for _, group in groupby(slice_by_key(), lambda batch_slice: batch_slice[key][0]):
        offset, buffer = 0, []
        for batch_slice in group:
            buffer.append(batch_slice)
            if len(buffer) > 1 and not batch_slice["is_marked"].true_count:
                continue
            lines = pa.concat_batches(buffer)
            marked, runs = _runs(lines)
            run_may_continue = len(marked) and lines["opens"][marked[-1]].as_py()
            stop = int(marked[runs[-2]]) if run_may_continue else len(lines)
            if stop:
                yield offset, lines[:stop]
            offset = offset + stop
            buffer = [lines[stop:]] if run_may_continue else []
        if buffer:
            yield offset, pa.concat_batches(buffer)
