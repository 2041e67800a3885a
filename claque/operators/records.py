"""Parse raw CSV records into typed tweets, using the header of each record's source file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque import schemas
from claque.functions import csv_fields
from claque.functions.times import try_parse_timestamp
from claque.operators.columns import evaluate_once

MAX_EXTRA_COLUMNS = 1_000

_RESERVED_COLUMNS = ("record_id", "rejection")
_TYPED_COLUMNS = (*schemas.COUNTER_COLUMNS, "created_at")


def split_records(records: DataFrame) -> DataFrame:
    """Add the header's ``names``, the field values (``texts``) and any format error (``flaw``).

    Values are unquoted, and missing-value markers are converted to null.
    """
    record = F.col("csv_record")
    fields = F.col("fields")
    split_df = evaluate_once(
        records,
        names=csv_fields.parse_header("header_line"),
        fields=csv_fields.split_fields(record),
    )
    format_error = (
        F.when(record.isNull() | (record == ""), "empty")
        .when(~csv_fields.is_well_quoted(record, fields), "bad_quoting")
        .when(F.size(fields) != F.size("names"), "field_count")
    )
    values = F.transform(
        fields, lambda field: csv_fields.null_if_marker(csv_fields.unquote(field))
    )
    return split_df.withColumns({"texts": values, "flaw": format_error}).drop("fields")


def find_extra_columns(
    headers: DataFrame, limit: int = MAX_EXTRA_COLUMNS
) -> tuple[list[str], bool]:
    """Return the ``header_line`` columns not in the tweet schema, and whether the list is complete.

    Headerless files can produce more distinct names than a table can hold, so the list is capped
    at ``limit``. Names from headers with the most tweet columns take priority, then names from
    the shortest headers.
    """
    names = (
        headers.select("header_line")
        .distinct()
        .select(csv_fields.parse_header("header_line"))
    )
    names = names.toDF("names").withColumn("name", F.explode("names"))
    tweet_column_count = F.size(F.array_intersect("names", F.lit(schemas.TWEET.names)))
    candidates = (
        names.filter(~F.col("name").isin("", *schemas.TWEET.names))
        .groupBy("name")
        .agg(F.min(F.struct(-tweet_column_count, F.size("names"))).alias("oddness"))
        .orderBy("oddness", "name")
        .take(limit + 1)
    )
    return sorted(row.name for row in candidates[:limit]), len(candidates) <= limit


def parse_records(
    records: DataFrame,
    extra_cols: Sequence[str] = (),
    time_formats: Sequence[str] = (),
    reject_unknown_columns: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Parse each record into ``record_id``, the tweet columns, ``extra_cols`` and ``rejection``.

    Each column is read from the first header field with its name, and is null if the header has
    none. ``rejection`` is null for a valid record, and otherwise holds the file name, reason, raw
    record and raw timestamp. An extra column named ``record_id`` or ``rejection`` is prefixed
    with ``source_``.

    ``time_formats`` lists additional formats for ``created_at``. Unrequested columns are dropped,
    unless ``reject_unknown_columns`` is set, in which case the whole record is rejected.
    ``carried`` lists columns of ``records`` to pass through.
    """
    counters = {
        name: csv_fields.try_parse_counter(_raw_field(name))
        for name in schemas.COUNTER_COLUMNS
    }
    split_df = split_records(records).withColumn("time_text", _raw_field("created_at"))
    timestamp = try_parse_timestamp(F.col("time_text"), time_formats)
    typed_df = evaluate_once(split_df, **counters, created_at=timestamp)
    errors = [F.col("flaw")]
    if reject_unknown_columns:
        unknown_cols = F.array_except(
            "names", F.lit(["", *schemas.TWEET.names, *extra_cols])
        )
        errors.append(F.when(F.size(unknown_cols) > 0, "too_many_columns"))
    reason = F.coalesce(
        *errors,
        *(
            F.when(_failed_to_parse(name), "bad_counter")
            for name in schemas.COUNTER_COLUMNS
        ),
        F.when(_failed_to_parse("created_at"), "bad_time"),
    )
    error_details = F.struct("file_name", "reason", "csv_record", "time_text")
    rejection = F.when(F.col("reason").isNotNull(), error_details)
    return evaluate_once(typed_df, reason=reason).select(
        "record_id",
        *(
            n if n in _TYPED_COLUMNS else _raw_field(n).alias(n)
            for n in schemas.TWEET.names
        ),
        *(
            _raw_field(n).alias(f"source_{n}" if n in _RESERVED_COLUMNS else n)
            for n in extra_cols
        ),
        *carried,
        rejection.alias("rejection"),
    )


def readable(parsed: DataFrame) -> DataFrame:
    """Return the records that parsed as valid tweets."""
    return parsed.filter(F.col("rejection").isNull()).drop("rejection")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected records, each with the first rejection reason that applies."""
    invalid_df = parsed.filter(F.col("rejection").isNotNull())
    return invalid_df.select("record_id", "rejection.*").drop("time_text")


def reparse_timestamps(parsed: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Retry parsing ``created_at`` with additional formats for records rejected as ``bad_time``.

    On success, the reason and raw record in ``rejection`` are set to null. The timestamp is
    validated last, so these records have no other errors and their other columns are already
    parsed.
    """
    timestamp = try_parse_timestamp(F.col("rejection.time_text"), time_formats)
    has_bad_time = F.col("rejection.reason") == "bad_time"
    rejection = F.col("rejection")
    reparsed = parsed.withColumn(
        "created_at", F.coalesce("created_at", F.when(has_bad_time, timestamp))
    )
    null_string = F.lit(None).cast("string")
    cleared = rejection.withField("reason", null_string).withField(
        "csv_record", null_string
    )
    is_recovered = has_bad_time & F.col("created_at").isNotNull()
    return reparsed.withColumn(
        "rejection", F.when(is_recovered, cleared).otherwise(rejection)
    )


def _raw_field(name: str) -> Column:
    return F.get("texts", (F.array_position("names", name) - 1).cast("int"))


def _failed_to_parse(name: str) -> Column:
    return F.col(name).isNull() & _raw_field(name).isNotNull()
