"""Profile values and infer column types in the raw CSV exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.functions.times import try_parse_timestamp
from claque.operators.columns import evaluate_once
from claque.operators.records import split_records

_INTEGER_PATTERN = r"\A-?\d++\z"
_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_VALUE_TYPES = ("null", "integer", "decimal", "time", "text")


def infer_types(records: DataFrame) -> DataFrame:
    """Return the inferred type and the value counts by type for each file and column.

    One non-numeric value widens an integer column to string, and one malformed ID can widen its
    whole column to double, losing precision. The counts show where that would happen.
    """
    fields_df = (
        split_records(records)
        .filter(F.col("flaw").isNull())
        .select("file_name", "names", F.posexplode("texts").alias("place", "text"))
        .withColumn("column_name", F.get("names", "place"))
        .filter(F.array_position("names", F.col("column_name")) == F.col("place") + 1)
    )
    type_counts_df = (
        evaluate_once(fields_df, kind=_infer_value_type(F.col("text")))
        .groupBy("file_name", "column_name")
        .agg(
            *(
                F.count_if(F.col("kind") == value_type).alias(f"{value_type}_values")
                for value_type in _VALUE_TYPES
            )
        )
    )
    counts = {value_type: F.col(f"{value_type}_values") for value_type in _VALUE_TYPES}
    numeric_count = counts["integer"] + counts["decimal"]
    non_null_count = numeric_count + counts["time"] + counts["text"]
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(counts["integer"] == non_null_count, "bigint")
        .when(numeric_count == non_null_count, "double")
        .when(counts["time"] == non_null_count, "timestamp")
        .otherwise("string")
    )
    return type_counts_df.select(
        "file_name",
        "column_name",
        inferred_type.alias("inferred_type"),
        *counts.values(),
    )


def _infer_value_type(text: Column) -> Column:
    # Run cheap checks first so that most fields skip regex evaluation.
    may_be_number = F.ascii(text).between(ord("-"), ord("9"))
    may_be_timestamp = F.octet_length(text) >= len("2024-03-06 23:05:09")
    is_integer = text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
    return (
        F.when(text.isNull(), "null")
        .when(may_be_number & is_integer, "integer")
        .when(may_be_number & text.rlike(_DECIMAL_PATTERN), "decimal")
        .when(may_be_timestamp & try_parse_timestamp(text).isNotNull(), "time")
        .otherwise("text")
    )
