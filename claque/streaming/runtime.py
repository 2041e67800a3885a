"""Shared runtime for streaming jobs: the file source, triggers and replay of stored rows."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claque import schemas
from claque.plans.sizing import session_sized_for, ensure_parallelism
from claque.plans.workspace import cached, scratch_scope
from claque.sources import files
from claque.sources.tables import IdempotencyKey

Trigger = Mapping[str, Any]

EVERY_FIVE_MINUTES: Trigger = {"processingTime": "5 minutes"}
AVAILABLE_NOW: Trigger = {"availableNow": True}


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a landing directory.

    Checkpoints and output share one directory. When restarted on that directory, the job resumes
    from its checkpoints without losing or double-counting rows.
    """

    schema: StructType = schemas.FETCHED_TWEET

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted sinks by name. ``stream_df`` may come from any source."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Configure Spark's built-in exactly-once file sink on a subdirectory of the job."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """Read the rows committed by an ``append_to`` sink."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def start(
        self, landing: str, trigger: Trigger = EVERY_FIVE_MINUTES, **source_options: Any
    ) -> list[StreamingQuery]:
        """Start streaming from the landing directory and its subdirectories.

        Options are passed to the file source; ``maxBytesPerTrigger`` splits a backlog into batches.
        """
        reader = self.spark.readStream.schema(self.schema)
        reader = reader.options(recursiveFileLookup=True, **source_options)
        return [
            sink.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/_checkpoints/{name}"
            )
            for name, sink in self.sinks(reader.parquet(landing)).items()
        ]

    @scratch_scope()
    def catch_up(self, landing: str, **source_options: Any) -> None:
        """Process all files added since the last checkpoint, then stop."""
        queries = self.start(landing, AVAILABLE_NOW, **source_options)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def foreach_batch_sink(
    df: DataFrame,
    output_mode: str,
    handler: Callable[[DataFrame, IdempotencyKey], None],
) -> DataStreamWriter:
    """Build a sink that calls ``handler`` with each micro-batch and its idempotency key.

    A retried batch gets the same key. The batch is materialized and cached first, so the streaming
    state is updated exactly once even if the handler reads the batch several times or skips it as
    already applied. Scratch data saved by the handler is deleted after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), scratch_scope():
            handler(batch_df, IdempotencyKey("stream", batch_id))

    return df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def replay(
    job: StreamJob, df: DataFrame, arrival_order: Column, num_batches: int = 3
) -> DataFrame:
    """Replay stored rows through a job in arrival order and return its result.

    The numeric ``arrival_order`` is split into equal-width ranges, one per batch. The job is
    restarted between batches, and its session is replaced with one sized for ``df``.
    """
    spark = job.spark = session_sized_for(df)
    first, last = df.agg(F.min(arrival_order), F.max(arrival_order)).first()
    progress = (arrival_order - first) / (last - first) if first != last else F.lit(0)
    batch_index = F.least(F.floor(progress * num_batches), F.lit(num_batches - 1)).cast(
        "string"
    )
    with (
        files.OwnFolder(spark, job.folder, "staged") as staging,
        files.OwnFolder(spark, job.folder, "landing") as landing,
    ):
        if first is None:
            df.write.parquet(f"{staging.path}/empty")
        else:
            batched_df = ensure_parallelism(df).withColumn(
                "delivery", F.lpad(batch_index, 6, "0")
            )
            batched_df.write.partitionBy("delivery").parquet(staging.path)
        for name in files.list_names(spark, staging.path):
            files.move(spark, f"{staging.path}/{name}", f"{landing.path}/{name}")
            job.catch_up(landing.path)
    return job.result()
