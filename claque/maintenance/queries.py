"""Run the maintenance jobs on a dataset directory: load the tweets, then apply the updates."""

from pyspark.sql import DataFrame, SparkSession

from claque.jobs.reports import Reports
from claque.maintenance import upserts
from claque.maintenance.totals import RunningTotals, refresh
from claque.operators.accounts import account_totals
from claque.plans.workspace import new_scratch_path
from claque.sources.dataset import read_table, read_tweets
from claque.sources.tables import IdempotencyKey


def upsert_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the tweet table and return each tweet's latest fetched version."""
    table = upserts.tweet_table(spark, new_scratch_path(spark, "latest-tweets"))
    upserts.merge_tweets(table, read_tweets(spark, data_dir))
    upserts.merge_tweets(table, read_table(spark, data_dir, "tweet_updates"))
    return table.read()


def upsert_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog of activity reports and return the current row for each account."""
    table = upserts.activity_table(spark, new_scratch_path(spark, "current-activity"))
    upserts.merge_activity(table, read_table(spark, data_dir, "activity_reports"))
    return table.read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the updates to the stored account totals and return account flags before and after."""
    scratch_dir = new_scratch_path(spark, "running-totals")
    totals = RunningTotals(spark, f"{scratch_dir}/totals")
    totals.add(account_totals(read_tweets(spark, data_dir)), IdempotencyKey("tweets"))
    updates = read_table(spark, data_dir, "tweet_updates")
    refresh(totals, Reports(spark, scratch_dir), updates, "tweet_updates")
    return totals.flags()


def backfill_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the updates into tweets partitioned by posting date and return the daily totals."""
    table = upserts.daily_table(spark, new_scratch_path(spark, "daily-tweets"))
    upserts.backfill(table, read_tweets(spark, data_dir))
    before = table.read()
    affected_partitions = upserts.backfill(
        table, read_table(spark, data_dir, "tweet_updates")
    )
    return upserts.daily_changes(before, table.read(), affected_partitions)
