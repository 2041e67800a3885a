"""Joins and deduplication that keep shuffles balanced when keys are skewed."""

from collections import defaultdict
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.operators.columns import unique_column_name
from claque.plans.sizing import (
    fits_broadcast,
    has_reliable_size_estimate,
    shuffle_partitions,
)
from claque.plans.workspace import save

HOT_KEY_SETTING = "spark.claque.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_HOT_KEYS_PER_PARTITION = 2
_PAIRS_PER_HOT_ROW = 20


def hot_key_threshold(df: DataFrame) -> int:
    """Return the row count at which a key is considered too large for a single task."""
    return int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, key: Column | str) -> dict:
    """Return a mapping of hot key values, including null, to their row counts.

    At most two keys per shuffle partition are returned. Any key beyond that limit therefore has
    less than half the rows of an average partition, and needs no splitting.
    """
    return _collect_top_keys(
        df.groupBy(key).count().toDF("key", "n"), hot_key_threshold(df)
    )


def null_safe_isin(key: str, values: Collection) -> Column:
    """Check whether the key is in ``values``, treating null as a regular value."""
    is_match = F.col(key).isin([value for value in values if value is not None])
    return (
        F.col(key).isNull() | is_match
        if None in values
        else F.col(key).isNotNull() & is_match
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with a small, bounded number of rows per key.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise a single shuffle join is
    used, in which hot keys are salted across several tasks and their lookup rows are replicated.
    The salt comes from the input partition ID, so it is deterministic across task retries.

    ``counted_in`` is a cheaper DataFrame for hot key detection, such as the scan that ``df``
    derives from; it must contain at least one join key. ``how`` is inner or any left join type.
    """
    if not fits_broadcast(lookup) and not has_reliable_size_estimate(lookup):
        lookup = save(lookup).rows
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    join_keys = [on] if isinstance(on, str) else on
    keys_df = df if counted_in is None else counted_in
    key_hash = _key_hash(
        df, lookup, [key for key in join_keys if key in keys_df.columns]
    )
    hot_keys = find_hot_keys(keys_df, key_hash)
    if not hot_keys:
        return df.join(lookup, on, how)
    num_salts = _tasks_per_key(
        key_hash, hot_keys, hot_key_threshold(df), shuffle_partitions(df.sparkSession)
    )
    return _salted_join(df, lookup, join_keys, how, num_salts, F.spark_partition_id())


def skewed_block_join(
    left: DataFrame, right: DataFrame, on: list[str], salt_by: str
) -> DataFrame:
    """Inner-join two DataFrames, splitting keys with a very high fan-out into blocks.

    Such keys have few input rows, so Spark's size-based skew join handling misses them. Their left
    rows are salted by the hash of ``salt_by``, and their right rows are replicated to every block.
    """
    key_hash = _key_hash(left, right, on)
    tagged_keys = left.select(key_hash, F.lit(True)).union(
        right.select(key_hash, F.lit(False))
    )
    num_pairs = F.count_if("is_left").cast("double") * F.count_if(~F.col("is_left"))
    pair_counts = (
        tagged_keys.toDF("key", "is_left").groupBy("key").agg(num_pairs.alias("n"))
    )
    threshold = hot_key_threshold(left) * _PAIRS_PER_HOT_ROW
    if not (hot_keys := _collect_top_keys(pair_counts, threshold)):
        return left.join(right, on)
    num_salts = _tasks_per_key(
        key_hash, hot_keys, threshold, shuffle_partitions(left.sparkSession)
    )
    return _salted_join(left, right, on, "inner", num_salts, F.hash(salt_by))


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, ahead of a global deduplication.

    Streaming ``dropDuplicates`` has no partial aggregation, and would shuffle every copy of a row
    to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    num_salts: Column,
    salt_by: Column,
) -> DataFrame:
    """Join with left rows salted by ``salt_by`` and right rows replicated ``num_salts`` times.

    Salted keys get consecutive partitions in a dedicated range, because hashed salts would collide.
    """
    key_hash = _key_hash(left, right, on)
    num_partitions = shuffle_partitions(left.sparkSession)
    salt_col = unique_column_name("salt", left, right)

    def partition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        partition_id = (
            F.pmod(key_hash, num_partitions).cast("int") + F.col(salt_col)
        ) % num_partitions
        partition_id += F.when(num_salts > 1, num_partitions).otherwise(0)
        return (
            df.withColumn(salt_col, salt)
            .withColumn(salt_col, partition_id)
            .repartitionById(2 * num_partitions, salt_col)
        )

    replicated = partition_by_salt(
        right, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).hint("merge")
    return (
        partition_by_salt(left, F.pmod(salt_by, num_salts))
        .join(replicated, [*on, salt_col], how)
        .drop(salt_col)
    )


def _key_hash(left: DataFrame, right: DataFrame, on: list[str]) -> Column:
    """Hash the join keys, cast to common types so that both sides produce the same hash."""
    common_schema = left.select(*on).union(right.select(*on)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )


def _collect_top_keys(counts: DataFrame, min_count: int) -> dict:
    max_keys = _HOT_KEYS_PER_PARTITION * shuffle_partitions(counts.sparkSession)
    return dict(
        counts.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "key")
        .take(max_keys)
    )


def _tasks_per_key(
    key: Column, hot_keys: dict, rows_per_task: int, max_tasks: int
) -> Column:
    """Return each key's task count, rounded up to a power of two so a few set lookups suffice."""
    keys_by_task_count = defaultdict(list)
    for value, size in hot_keys.items():
        keys_by_task_count[
            min(1 << int(size // rows_per_task).bit_length(), max_tasks)
        ].append(value)
    cases = (
        F.when(key.isin(values), count) for count, values in keys_by_task_count.items()
    )
    return F.coalesce(*cases, F.lit(1))
