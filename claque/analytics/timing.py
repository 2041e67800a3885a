"""Posting time analytics. Unlike bots, people are inactive at night and post in irregular bursts."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claque.functions.numbers import floor_div, total
from claque.functions.times import (
    MINUTE,
    SECOND,
    is_night,
    to_epoch_micros,
    time_bucket,
    try_parse_timestamp,
)
from claque.operators.accounts import BUZZER_FACTOR, is_above_mean
from claque.operators.columns import alias_columns
from claque.operators.posts import filter_not_null, posts, row_engagement, with_hour
from claque.operators.sequences import TimeSlicedWindow
from claque.plans.workspace import checkpoint
from claque.sources.dataset import create_local_df


def hourly_activity(tweets: DataFrame, factor: float = BUZZER_FACTOR) -> DataFrame:
    """Aggregate tweets, accounts and engagement by hour and buzzer flag, including empty hours."""
    account_hours = checkpoint(
        with_hour(filter_not_null(tweets, "username"))
        .groupBy("username", "hour_of_day")
        .agg(
            *alias_columns(
                tweet_count=F.count("full_text"), engagement=F.sum(row_engagement())
            )
        )
        .withColumn("overall", F.sum("engagement").over(Window.partitionBy("username")))
    )
    accounts = account_hours.select("username", "overall").distinct()
    active_hours = filter_not_null(account_hours, "hour_of_day").withColumns(
        {"is_buzzer": is_above_mean(accounts, "overall", factor), "accounts": F.lit(1)}
    )
    hour_spine = create_local_df(
        tweets.sparkSession,
        product(range(24), (False, True)),
        "hour_of_day int, is_buzzer boolean",
    )
    agg_exprs = (
        total(name).alias(name) for name in ("tweet_count", "accounts", "engagement")
    )
    all_hours = active_hours.unionByName(hour_spine, allowMissingColumns=True)
    return all_hours.groupBy("hour_of_day", "is_buzzer").agg(*agg_exprs)


def aggregate_hourly_activity_by_run(archive: DataFrame) -> DataFrame:
    """Aggregate archived row counts and engagement by run and hour, parsed from ``created_at``.

    Rows with a missing or unparseable timestamp have a null hour. No decryption key is needed.
    """
    parsed = with_hour(
        archive.withColumn("created_at", try_parse_timestamp(F.col("created_at")))
    )
    agg_exprs = alias_columns(
        row_count=F.count("*"), engagement=F.sum(row_engagement())
    )
    return parsed.groupBy("run_at", "hour_of_day").agg(*agg_exprs)


def build_hour_profiles(tweets: DataFrame) -> DataFrame:
    """Compute each account's active hours, peak hour, night share and hourly entropy in bits."""
    hourly_posts = F.col("count")
    total_posts = F.sum("count")
    entropy = (
        F.log2(total_posts) - F.sum(hourly_posts * F.log2(hourly_posts)) / total_posts
    )
    hourly_counts = with_hour(posts(tweets)).groupBy("username", "hour_of_day").count()
    return hourly_counts.groupBy("username").agg(
        *alias_columns(
            posts=total_posts,
            active_hours=F.count("*"),
            peak_hour=F.max_by("hour_of_day", hourly_posts * 24 - F.col("hour_of_day")),
            night_share=total(F.when(is_night(F.col("hour_of_day")), hourly_posts))
            / total_posts,
            hour_entropy=F.when(F.count("*") > 1, entropy).otherwise(0.0),
        )
    )


def sessionize_posts(tweets: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Split each account's posts into sessions at gaps longer than ``timeout_minutes``.

    Posts in the same time bucket of that length always share a session. They are pre-aggregated,
    so the per-account window processes one row per bucket regardless of posting volume.
    """
    timeout_micros = timeout_minutes * MINUTE
    agg_exprs = alias_columns(
        started_at=F.min("started_at"),
        ended_at=F.max("ended_at"),
        posts=F.sum("posts"),
        engagement=F.sum("engagement"),
    )
    created_at = F.col("created_at")
    buckets = (
        posts(tweets)
        .withColumns(
            {"started_at": created_at, "ended_at": created_at, "posts": F.lit(1)}
        )
        .groupBy("username", time_bucket(created_at, timeout_micros))
        .agg(*agg_exprs)
    )
    account_window = Window.partitionBy("username").orderBy("started_at")
    gap = to_epoch_micros("started_at") - to_epoch_micros(
        F.lag("ended_at").over(account_window)
    )
    return (
        buckets.withColumn("after_pause", gap > timeout_micros)
        .withColumn("session", F.count_if("after_pause").over(account_window))
        .groupBy("username", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def compute_posting_cadence(tweets: DataFrame, min_posts: int = 10) -> DataFrame:
    """Compute each account's median, mode and maximum gap between posts, in whole seconds.

    Accounts with fewer than ``min_posts`` posts are excluded. The exact median is computed from a
    histogram of gap lengths. Gaps sum to the observed time span, so an account has at most
    sqrt(2 * span) distinct lengths, about 8,000 for a year.
    """
    post_counts = posts(tweets).groupBy("username", "created_at").count()
    gap_seconds = floor_div(
        to_epoch_micros("created_at") - to_epoch_micros("previous.created_at"), SECOND
    )
    gaps_per_timestamp = F.array(
        F.struct(*alias_columns(gap=gap_seconds, times=F.lit(1))),
        F.struct(*alias_columns(gap=F.lit(0), times=F.col("count") - 1)),
    )
    gap_window = Window.partitionBy("username").orderBy("gap")
    gap_histogram = (
        TimeSlicedWindow(tweets, "username", "created_at")
        .with_previous(post_counts)
        .select("username", F.inline(gaps_per_timestamp))
        .filter("gap IS NOT NULL AND times > 0")
        .groupBy("username", "gap")
        .agg(F.sum("times").alias("times"))
        .withColumn("so_far", F.sum("times").over(gap_window))
        .withColumn("overall", F.sum("times").over(Window.partitionBy("username")))
        .filter(F.col("overall") + 1 >= min_posts)
    )
    return gap_histogram.groupBy("username").agg(
        *alias_columns(
            posts=F.sum("times") + 1,
            median_gap=F.min(
                F.when(F.col("so_far") * 2 >= F.col("overall"), F.col("gap"))
            ),
            common_gap=F.max_by("gap", F.struct("times", -F.col("gap"))),
            common_share=F.max("times") / F.sum("times"),
            longest_gap=F.max("gap"),
        )
    )
