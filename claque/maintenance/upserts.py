"""Upserts that keep one current row per key. Merges are idempotent and order-independent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claque import schemas
from claque.operators.accounts import TOTAL_COLUMNS
from claque.operators.columns import alias_columns, nullify_non_finite
from claque.operators.ordering import Order, max_row_per_key
from claque.operators.posts import filter_not_null, row_engagement
from claque.sources.tables import Table

_ID_BUCKETS = 64
_ID_PREFIX_DIGITS = 4
_ACCOUNT_BUCKETS = 16


def tweet_table(spark: SparkSession, path: str) -> Table:
    """Return a tweet table partitioned by hashed ID prefix.

    IDs increase over time, so a batch spans few prefixes and the other partitions are not
    rewritten. Hashing the prefix bounds the partition count regardless of the ID distribution.
    """
    id_prefix = F.substring("id_str", 1, _ID_PREFIX_DIGITS)
    return Table(spark, path, partition=F.pmod(F.xxhash64(id_prefix), _ID_BUCKETS))


def daily_table(spark: SparkSession, path: str) -> Table:
    """Return a tweet table partitioned by post date."""
    return Table(spark, path, partition=F.col("post_date"))


def activity_table(
    spark: SparkSession, path: str, num_buckets: int = _ACCOUNT_BUCKETS
) -> Table:
    """Return an account table partitioned by username hash. Always reopen with the same ``num_buckets``."""
    return Table(spark, path, partition=F.pmod(F.xxhash64("username"), num_buckets))


def upsert(table: Table, batch: DataFrame, key: Order, order_by: Order) -> list[str]:
    """Upsert a batch, keeping the maximum row per key according to ``order_by``.

    The key must determine the partition. Rewrites only the affected partitions and returns them.
    """
    table.create(batch.schema)
    affected_partitions = table.partitions_of(batch)
    merged = max_row_per_key(
        table.read(affected_partitions).unionByName(batch), key, order_by
    )
    table.replace_partitions(table.clustered(merged), affected_partitions)
    return affected_partitions


def merge_tweets(table: Table, batch: DataFrame) -> None:
    """Upsert the latest fetch of each tweet, breaking ties by the highest column values."""
    upsert(
        table,
        filter_not_null(batch, "id_str"),
        ["id_str"],
        ["fetched_at", *schemas.TWEET.names],
    )


def backfill(table: Table, batch: DataFrame) -> list[str]:
    """Upsert late-arriving and refetched tweets into a ``daily_table``; return the rewritten dates."""
    dated_tweets = filter_not_null(batch, "id_str", "created_at").withColumns(
        {"post_date": F.col("created_at").cast("date"), "engagement": row_engagement()}
    )
    order_by = ["fetched_at", "engagement", *schemas.TWEET.names]
    return upsert(table, dated_tweets, ["post_date", "id_str"], order_by)


def daily_changes(
    before: DataFrame, after: DataFrame, affected_dates: list[str]
) -> DataFrame:
    """Return daily totals after a backfill, with the tweets added and whether the date was rewritten."""
    previous_counts = before.groupBy("post_date").agg(
        F.count("*").alias("earlier_tweets")
    )
    totals = after.groupBy("post_date").agg(
        *alias_columns(distinct_tweets=F.count("*"), engagement=F.sum("engagement"))
    )
    return totals.join(previous_counts, "post_date", "left").select(
        *totals.columns,
        (F.col("distinct_tweets") - F.zeroifnull("earlier_tweets")).alias(
            "added_tweets"
        ),
        F.col("post_date").cast("string").isin(affected_dates).alias("is_touched"),
    )


def merge_activity(table: Table, reports: DataFrame) -> None:
    """Upsert each account's row from its latest run, tracking its first and last run times.

    ``reports`` may hold any number of runs, which are merged in one pass. Totals are overwritten,
    never summed, and accounts missing from the new runs are retained. For an ``activity_table``,
    only the affected buckets are rewritten.
    """
    incoming = nullify_non_finite(filter_not_null(reports, "username")).select(
        *schemas.ACTIVITY_REPORT.names,
        *alias_columns(first_run_at=F.col("run_at"), last_run_at=F.col("run_at")),
    )
    table.create(schemas.CURRENT_ACTIVITY)
    latest = F.max(
        F.struct("last_run_at", "engagement", *TOTAL_COLUMNS, "engagement_rate")
    )
    affected_partitions = (
        None if table.partition is None else table.partitions_of(incoming)
    )
    merged = (
        table.read(affected_partitions)
        .unionByName(incoming)
        .groupBy("username")
        .agg(*alias_columns(first_run_at=F.min("first_run_at"), latest=latest))
        .select("username", "first_run_at", "latest.*")
        .select(*schemas.CURRENT_ACTIVITY.names)
    )
    if affected_partitions is None:
        table.replace(merged)
    else:
        table.replace_partitions(table.clustered(merged), affected_partitions)
