"""Feed any streaming job from a landing directory of CSV exports."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claque import schemas
from claque.operators.records import parse_records, readable, rejected
from claque.plans.workspace import cached
from claque.sources import files
from claque.sources.dataset import create_empty_df
from claque.sources.exports import read_csv_export
from claque.sources.tables import IdempotencyKey, Table
from claque.streaming.runtime import (
    EVERY_FIVE_MINUTES,
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    foreach_batch_sink,
)

_MAX_FILES_PER_BATCH = 1_000


class CsvFeed:
    """Converts each micro-batch of new CSV files to Parquet exactly once for a downstream job.

    ``fetched_at`` is the source file's modification time in the session time zone. Malformed
    records are quarantined, unless the job consumes raw records, in which case it gets them all.
    The Parquet files are stored in the job's directory and, like the exports, hold plaintext IDs.
    """

    def __init__(self, job: StreamJob, time_formats: Sequence[str] = ()):
        self._job = job
        self._time_formats = time_formats
        self._deliveries = f"{job.folder}/deliveries"
        self._rejected = Table(job.spark, f"{job.folder}/rejected")

    def start(
        self, landing: str, trigger: Trigger = EVERY_FIVE_MINUTES
    ) -> list[StreamingQuery]:
        """Start streaming from the landing directory and start the downstream job."""
        return [
            self._follow(landing, trigger),
            *self._job.start(self._deliveries, trigger),
        ]

    def catch_up(self, landing: str) -> None:
        """Run the job on all files added since the last checkpoint, then stop."""
        self._follow(landing, AVAILABLE_NOW).awaitTermination()
        self._job.catch_up(self._deliveries)

    def rejected(self) -> DataFrame:
        """Return the quarantined records with their rejection reasons."""
        return self._rejected.read()

    def _follow(self, landing: str, trigger: Trigger) -> StreamingQuery:
        spark = self._job.spark
        self._deliver("start", create_empty_df(spark, self._job.schema))
        files_df = stream_new_files(spark, landing)
        sink = foreach_batch_sink(files_df, "append", self._convert).trigger(**trigger)
        return sink.start(checkpointLocation=f"{self._job.folder}/_checkpoints/csv")

    def _convert(self, files_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        raw_df = read_raw_records(self._job.spark, files_df)
        if self._job.schema == schemas.RAW_RECORD:
            self._deliver(str(idempotency_key.number), raw_df)
            return
        timestamped_df = raw_df.join(F.broadcast(files_df), "file_name")
        with cached(
            parse_records(
                timestamped_df, (), self._time_formats, carried=["fetched_at"]
            )
        ) as parsed_df:
            self._rejected.append(rejected(parsed_df), idempotency_key)
            self._deliver(
                str(idempotency_key.number), readable(parsed_df).drop("record_id")
            )
        self._rejected.compact()

    def _deliver(self, batch_name: str, df: DataFrame) -> None:
        spark = self._job.spark
        target_path = f"{self._deliveries}/{batch_name}"
        if not files.exists(spark, target_path):
            with files.OwnFolder(spark, self._job.folder, "_pending") as staging:
                df.write.parquet(staging.path)
                files.move(spark, staging.path, target_path)


def stream_new_files(spark: SparkSession, landing: str) -> DataFrame:
    """Stream the ``file_name`` and ``fetched_at`` of each new file in bounded micro-batches."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .load(
            landing, recursiveFileLookup=True, maxFilesPerTrigger=_MAX_FILES_PER_BATCH
        )
        .selectExpr(
            "_metadata.file_path AS file_name",
            "CAST(modificationTime AS timestamp_ntz) AS fetched_at",
        )
    )


def read_raw_records(spark: SparkSession, files_df: DataFrame) -> DataFrame:
    """Read the raw records for a ``stream_new_files`` batch, using each file's own header."""
    paths = [_uri_to_escaped_path(row.file_name) for row in files_df.collect()]
    return read_csv_export(spark, paths).records


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a URI and escape glob characters, since Spark readers expect decoded glob paths."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
