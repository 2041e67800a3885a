"""Stage raw records as a typed snapshot, so that CSV is parsed only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claque.operators.records import (
    MAX_EXTRA_COLUMNS,
    find_extra_columns,
    parse_records,
    rejected,
    reparse_timestamps,
)
from claque.plans.sizing import ensure_parallelism
from claque.plans.workspace import scratch_scope
from claque.sources.exports import read_export
from claque.sources.tables import Table

_READABLE = "readable"
_READMITTED = "readmitted"
_REJECTED = "rejected"


class Snapshot:
    """Tweets from the latest ingest, with rejected records in a separate partition."""

    def __init__(self, spark: SparkSession, path: str):
        parse_status = (
            F.when(F.col("rejection").isNull(), _READABLE)
            .when(F.col("rejection.reason").isNull(), _READMITTED)
            .otherwise(_REJECTED)
        )
        self._table = Table(spark, path, partition=parse_status)

    def ingest(
        self,
        raw_df: DataFrame,
        expected_extras: Sequence[str] = (),
        headers: DataFrame | None = None,
        time_formats: Sequence[str] = (),
        most_extras: int = MAX_EXTRA_COLUMNS,
    ) -> None:
        """Overwrite the snapshot in a single pass over the records, without a shuffle.

        Columns outside the tweet schema pass through as strings and are discovered from
        ``headers`` if provided. ``expected_extras`` are included even if no file contains them.
        All records from files whose extra columns exceed the ``most_extras`` limit are rejected.
        """
        found_columns, within_limit = find_extra_columns(
            raw_df if headers is None else headers, most_extras
        )
        extra_columns = list(dict.fromkeys([*expected_extras, *found_columns]))
        parsed_df = parse_records(
            ensure_parallelism(raw_df), extra_columns, time_formats, not within_limit
        )
        self._table.replace(parsed_df)

    @scratch_scope()
    def ingest_export(self, path: str, time_formats: Sequence[str] = ()) -> None:
        """Overwrite the snapshot from the CSV files or Parquet table of records at ``path``."""
        raw_df, headers_df = read_export(self._table.spark, path)
        self.ingest(raw_df, headers=headers_df, time_formats=time_formats)

    def readmit(self, time_formats: Sequence[str]) -> None:
        """Reparse rejected records with additional timestamp formats and readmit those that parse.

        Only rejected records are read and rewritten. The commit is atomic, so no record is ever
        duplicated or missing, and the call is idempotent.
        """
        reparsed_df = reparse_timestamps(self._table.read([_REJECTED]), time_formats)
        self._table.replace_partitions(reparsed_df, [_REJECTED])

    def tweets(self) -> DataFrame:
        """Return one row per valid record, including readmitted records."""
        return self._table.read([_READABLE, _READMITTED]).drop("rejection")

    def tweets_by_origin(self) -> DataFrame:
        """Return the rows of ``tweets()`` with an ``is_readmitted`` flag."""
        df = self._table.read([_READABLE, _READMITTED])
        return df.withColumn("is_readmitted", F.col("rejection").isNotNull()).drop(
            "rejection"
        )

    def rejected(self) -> DataFrame:
        """Return each rejected record with its source file, rejection reason and raw text."""
        return rejected(self._table.read([_REJECTED]))
