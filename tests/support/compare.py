"""Compare results with expected rows or DuckDB output, ignoring row order."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from claque import schemas
from claque.operators.skew import HOT_KEY_SETTING
from claque.privacy.sample_keys import CURRENT_KEY
from tests.support import fernet

# Force small inputs through the large-data code paths: shuffle joins, hot keys and many partitions.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "32768",
    "spark.sql.shuffle.partitions": "3",
    HOT_KEY_SETTING: "15",
}

SPARK_ERRORS = (PySparkException, Py4JJavaError)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against a dataset's Parquet tables."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), result_df.dtypes
    assert_rows_equal(result_df, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats to nine digits."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_equal, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_tweets_encrypted(result_df: DataFrame, tweets: Sequence[dict]) -> None:
    """Assert rows match ``tweets``, with unique tokens for IDs and double quotes for apostrophes."""
    rows = [row.asDict() for row in result_df.collect()]
    tokens = [
        row[name]
        for row in rows
        for name in schemas.ID_COLUMNS
        if row[name] is not None
    ]
    plaintexts = {
        token: fernet.decrypt(token, CURRENT_KEY.material) for token in tokens
    }
    assert len(plaintexts) == len(tokens), "tokens repeat"
    assert None not in plaintexts.values(), "a token does not open"

    def replace_apostrophes(name: str, value: object) -> object:
        is_free_text = isinstance(value, str) and name not in schemas.ID_COLUMNS
        return value.replace("'", '"') if is_free_text else value

    assert_rows_equal(
        (
            (
                row | {name: plaintexts.get(row[name]) for name in schemas.ID_COLUMNS}
            ).values()
            for row in rows
        ),
        ([replace_apostrophes(*item) for item in tweet.items()] for tweet in tweets),
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
