"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claque.plans.sizing import clone_session_with
from claque.sources.files import OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[OwnFolder]] = ContextVar("made_in_scope")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where neither that nor a checkpoint folder is set, a single machine gets a temporary folder.
    A cluster has no safe default.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="claque-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared folder."""
    return _scratch_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results of a block or decorated job on exit, even on failure.

    DataFrames that read them must not be used after the block. Results created outside any scope
    are not cleaned up.
    """
    created_folders: list[OwnFolder] = []
    reset_token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(reset_token)
        for folder in created_folders:
            folder.remove()


def keeps_only_its_result(
    function: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its output and delete its intermediate results."""

    @wraps(function)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(save, function(*args, **kwargs)).rows

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def in_small_partitions(rows: DataFrame, most_rows: int) -> Iterator[DataFrame]:
    """Yield the data with at most ``most_rows`` rows per partition, valid within the block.

    Oversized partitions are split into files of at most that many rows. Unlike a shuffle, this
    gives the same row order on every read.
    """
    partition_sizes = rows.groupBy(F.spark_partition_id()).count()
    if partition_sizes.filter(F.col("count") > most_rows).isEmpty():
        yield rows
        return
    spark = rows.sparkSession
    # Set the file open cost to a full partition so that no two files are packed into one task.
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    read_session = clone_session_with(
        spark, "spark.sql.files.openCostInBytes", max_partition_bytes
    )
    with OwnFolder(spark, shared_folder(spark), "parts") as folder:
        rows.write.option("maxRecordsPerFile", most_rows).parquet(folder.path)
        yield read_session.read.schema(rows.schema).parquet(folder.path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse, preserving its partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_free(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and delete its shuffle files without waiting for garbage collection."""
    checkpointed_df = checkpoint(rows)
    source_rdd = rows.rdd
    # Spark cleans only resolved dependencies; toDebugString() forces it to resolve them.
    source_rdd.toDebugString()
    source_rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame written to the shared folder, with the metrics observed during the write.

    As a context manager, it yields the DataFrame and deletes its files on exit.
    """

    rows: DataFrame
    figures: dict[str, Any]
    folder: OwnFolder

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.folder.remove()


def save(rows: DataFrame, **figures: Column) -> MaterializedFrame:
    """Materialize a DataFrame as Parquet and compute aggregate metrics in the same pass.

    Unlike a checkpoint, the result has accurate size statistics for planning later joins. This
    matters after joins and in loops, where Spark's estimates multiply at every step.
    """
    spark = rows.sparkSession
    folder = _scratch_folder(spark, "saved")
    observation = Observation()
    if figures:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    return MaterializedFrame(
        materialized_df, observation.get if figures else {}, folder
    )


def _scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    folder = OwnFolder(spark, shared_folder(spark), label)
    _scope_folders.get([]).append(folder)
    return folder
