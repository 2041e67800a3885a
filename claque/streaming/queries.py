"""Run the streaming jobs against a dataset directory.

Stored rows are replayed in three batches, and the job is stopped and restarted between batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claque.functions.fernet import Key
from claque.functions.times import to_epoch_micros
from claque.plans.workspace import new_scratch_path
from claque.privacy import sample_keys
from claque.sources.dataset import read_table, read_tweets
from claque.streaming.alerts import BurstAlertJob, FlagChangeAlertJob, WatchlistJob
from claque.streaming.ingest import EncryptedIngestJob
from claque.streaming.reports import (
    DeduplicatedActivityJob,
    ReportRefreshJob,
    WindowTotalsJob,
)
from claque.streaming.runtime import StreamJob, replay


def stream_refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both reports as tweets arrive and return the final buzzer report."""
    job = ReportRefreshJob(spark, new_scratch_path(spark, "report-stream"))
    return _replay_by_fetch_time(job, read_tweets(spark, data_dir))


def stream_ingest_protect(
    spark: SparkSession, data_dir: str, key: Key = sample_keys.CURRENT_KEY
) -> DataFrame:
    """Parse and encrypt raw records as they arrive and return the encrypted table."""
    job = EncryptedIngestJob(spark, new_scratch_path(spark, "ingest-stream"), key)
    return replay(job, read_table(spark, data_dir, "raw_tweets"), F.col("record_id"))


def stream_activity_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account totals over tweets and their updates, using each tweet's latest fetch."""
    job = DeduplicatedActivityJob(spark, new_scratch_path(spark, "activity-stream"))
    updates_df = read_table(spark, data_dir, "tweet_updates")
    return _replay_by_fetch_time(
        job, read_tweets(spark, data_dir).unionByName(updates_df)
    )


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by five-minute event-time window, separating rows over an hour late."""
    job = WindowTotalsJob(spark, new_scratch_path(spark, "window-stream"))
    return _replay_by_fetch_time(job, read_tweets(spark, data_dir))


def stream_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming tweets from accounts listed in an earlier buzzer report."""
    reports_df = read_table(spark, data_dir, "buzzer_reports")
    job = WatchlistJob(spark, new_scratch_path(spark, "watchlist-stream"), reports_df)
    return _replay_by_fetch_time(job, read_tweets(spark, data_dir))


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each ten-minute window in which an account posted at least five times."""
    job = BurstAlertJob(spark, new_scratch_path(spark, "burst-stream"))
    return _replay_by_fetch_time(job, read_tweets(spark, data_dir))


def stream_flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that gained or lost the buzzer flag at each refresh."""
    job = FlagChangeAlertJob(spark, new_scratch_path(spark, "flag-stream"))
    return _replay_by_fetch_time(job, read_tweets(spark, data_dir))


def _replay_by_fetch_time(job: StreamJob, tweets_df: DataFrame) -> DataFrame:
    return replay(job, tweets_df, to_epoch_micros("fetched_at"))
