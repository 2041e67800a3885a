"""Read and write RFC 4180 CSV, with a header, quotes escaped by doubling and multiline fields."""

import uuid
from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from claque.functions.csv_fields import NULL_MARKERS, null_if_marker, parse_value
from claque.operators.columns import column_named, columns_of_type, map_columns
from claque.sources import files

_MAX_RECORDS_PER_FILE_SETTING = "spark.sql.files.maxRecordsPerFile"
_DEFAULT_MAX_RECORDS_PER_FILE = 100_000
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": _TIME_FORMAT,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    # Override the default (NUL), or the parser drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Use a sentinel found in no file, so an empty field reads as null and "" as an empty string.
    "nullValue": uuid.uuid4().hex,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that preserves whitespace, microseconds, and empty strings versus nulls.

    Multiline CSV is not splittable, so each file is read back by a single task. Files are therefore
    capped at ``spark.sql.files.maxRecordsPerFile`` rows, or 100,000 if that is not set.
    """
    max_records = df.sparkSession.conf.get(
        _MAX_RECORDS_PER_FILE_SETTING, str(_DEFAULT_MAX_RECORDS_PER_FILE)
    )
    return df.write.format("csv").options(
        **_WRITE_OPTIONS, maxRecordsPerFile=max_records
    )


def write_single_csv(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Write a single CSV file, replacing any existing file only after the write completes.

    Rows are computed in parallel but written by a single task. Use this for human-readable
    reports, and ``CsvTable`` for data on the scale of the tweets table.
    """
    spark = df.sparkSession
    single_partition_df = df.repartition(1)
    if order_by:
        single_partition_df = single_partition_df.sortWithinPartitions(*order_by)
    with files.OwnFolder(
        spark, files.get_parent_dir(spark, path), "_pending"
    ) as staging_dir:
        csv_writer(single_partition_df).option("maxRecordsPerFile", 0).save(
            staging_dir.path
        )
        (part_file,) = files.list_names(spark, staging_dir.path)
        files.overwrite_file(spark, f"{staging_dir.path}/{part_file}", path)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read the schema's columns by header name, ignoring case, order and extra columns.

    Values matching a null marker become null; pass no markers to read strings verbatim. The read
    fails on a missing column, a malformed record, a type mismatch or inconsistent headers across
    files. Use ``sources.exports`` to read such files and quarantine the bad records.
    """
    raw_df = _reader(spark).csv(paths)
    header_map = {name.lower(): name for name in raw_df.columns}
    missing = [name for name in schema.names if name.lower() not in header_map]
    if missing:
        raise ValueError(f"{paths} lacks the columns {', '.join(missing)}")

    fields_to_parse = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]

    def normalize_nulls(field: StructField) -> Column:
        markers = {*null_markers, ""} if field in fields_to_parse else null_markers
        return null_if_marker(column_named(header_map[field.name.lower()]), markers)

    df = raw_df.select(
        F.inline(F.array(F.struct(*(normalize_nulls(f).alias(f.name) for f in schema))))
    )
    return df.withColumns(
        {f.name: parse_value(column_named(f.name), f.dataType) for f in fields_to_parse}
    )


def read_csv_inferred(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files with schema inference, which costs an extra pass over the data.

    Integers are always 64-bit, so that the schema does not change as counters grow.
    """
    reader = _reader(spark).options(
        inferSchema=True, positiveInf="inf", negativeInf="-inf"
    )
    df = reader.csv(paths)
    return map_columns(
        df, columns_of_type(df, IntegerType), lambda col: col.cast("bigint")
    )


def round_trip_csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that loads ``csv_writer`` output losslessly, given the same schema."""
    return _reader(spark).option("timestampNTZFormat", _TIME_FORMAT)


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("csv").options(**_READ_OPTIONS)
