"""Strict parsing of RFC 4180 fields.

Spark's ``from_csv`` silently repairs malformed quoting and requires a fixed column order.
Neither is acceptable for raw exports, so their records are split with a regular expression instead.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType

from claque.functions.times import try_parse_timestamp

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',("{QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
_COUNTER_PATTERN = r"\A-?\d{1,18}(?:\.0)?\z"


def parse_header(header_line: Column | str) -> Column:
    """Split a header line into lowercase column names."""
    return F.split(F.lower(header_line), ",")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and dropping unmatched characters."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN))


def is_well_quoted(record: Column, fields: Column) -> Column:
    """Return whether ``split_fields`` matched every character of the record."""
    return F.array_join(fields, ",") == record


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_marker(text: Column, markers: Collection[str] = NULL_MARKERS) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*markers), text) if markers else text


def try_parse_counter(text: Column) -> Column:
    """Parse a string like ``3`` or ``3.0`` as an integer, returning null for anything else."""
    return F.when(text.rlike(_COUNTER_PATTERN), F.substring_index(text, ".", 1)).cast(
        "bigint"
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, failing the query on invalid input."""
    if isinstance(data_type, TimestampNTZType):
        value = try_parse_timestamp(text)
    elif isinstance(data_type, IntegralType):
        value = F.regexp_replace(text, r"\.0\z", "").try_cast(data_type)
    else:
        value = text.try_cast(data_type)
    return require_converted(value, text, data_type)


def require_converted(
    converted: Column, original: Column, data_type: DataType
) -> Column:
    """Return ``converted``, or fail the query with the original value if the cast nulled it."""
    message = F.concat(
        F.lit(f"Not a valid {data_type.simpleString()}: "), original.cast("string")
    )
    return F.when(original.isNotNull(), F.coalesce(converted, F.raise_error(message)))
