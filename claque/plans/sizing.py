"""Size estimates and size-based tuning of partitions and broadcast joins."""

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_BYTES_PER_PARTITION = 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024
_LARGE_INPUT_BYTES_PER_CORE = 32 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the source files without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_reliable_size_estimate(df: DataFrame) -> bool:
    """Return whether ``df`` scans all rows and columns of a stored table, so file sizes apply."""
    plan = df._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return source.nodeName() == "LogicalRelation" and source.output().size() == len(
        df.columns
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A few small files would produce only a few tasks. Large inputs already have enough splits and
    are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < cores * _LARGE_INPUT_BYTES_PER_CORE
        else df
    )


def choose_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced for small inputs.

    Spark coalesces small partitions automatically, except in streaming state and in joins with a
    cached, partitioned table.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_PARTITION + 2,
    )
    return min(
        max(min_partitions, size_bytes // _LARGE_INPUT_BYTES_PER_CORE),
        shuffle_partitions(spark),
    )


def session_sized_for(df: DataFrame) -> SparkSession:
    """Clone the session of ``df`` with shuffle partitions set by ``choose_partition_count``."""
    return clone_session_with(
        df.sparkSession, _SHUFFLE_PARTITIONS, choose_partition_count(df)
    )


def clone_session_with(
    parent: SparkSession, config_key: str, config_value: str | int
) -> SparkSession:
    """Clone a session, overriding one config value."""
    child = parent.newSession()
    inherited_conf = child.conf.getAll
    for name, value in parent.conf.getAll.items():
        if inherited_conf.get(name) != value:
            child.conf.set(name, value)
    child.conf.set(config_key, config_value)
    return child
