"""Track changes in buzzer flags, usernames and engagement counters across days and fetches."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claque.analytics.rules import filter_above_group_mean
from claque.functions.numbers import total
from claque.functions.times import HOUR, to_epoch_micros
from claque.operators.accounts import BUZZER_FACTOR
from claque.operators.columns import alias_columns
from claque.operators.posts import filter_not_null, row_engagement
from claque.operators.sequences import TimeSlicedWindow
from claque.operators.skew import join_lookup
from claque.plans.workspace import checkpoint


def find_rolling_buzzers(
    tweets: DataFrame, days: int = 7, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Find the accounts flagged in the ``days``-day rolling window ending on each posting date."""
    daily_engagement = checkpoint(
        _aggregate_daily_engagement(
            filter_not_null(tweets, "username", "created_at"), "created_at"
        )
    )
    window_ends = daily_engagement.select(F.col("day").alias("window_end")).distinct()
    last_window_end = F.date_add("day", days - 1)
    exploded = daily_engagement.withColumn(
        "window_end", F.explode(F.sequence("day", last_window_end))
    )
    window_totals = (
        join_lookup(exploded, window_ends, "window_end", "left_semi")
        .groupBy("window_end", "username")
        .agg(*alias_columns(engagement=F.sum("engagement"), active_days=F.count("*")))
    )
    return filter_above_group_mean(window_totals, "window_end", factor)


def compute_flag_periods(tweets: DataFrame, factor: float = BUZZER_FACTOR) -> DataFrame:
    """Replay the report as of each fetch date and return each account's contiguous flagged periods.

    An account's running total only changes on dates when it has rows. Each total is compared with
    the cutoff of every replay until the next change. Totals at or below the minimum cutoff are
    filtered out first.
    """
    account_window = Window.partitionBy("username").orderBy("day")
    running_totals = checkpoint(
        _aggregate_daily_engagement(tweets, "fetched_at").withColumns(
            {
                "so_far": F.sum("engagement").over(account_window),
                "is_new": F.lag("day").over(account_window).isNull(),
                "next_day": F.lead("day").over(account_window),
            }
        )
    )
    cutoffs_by_date = _compute_daily_cutoffs(running_totals, factor)
    dates = F.lit(list(cutoffs_by_date)).cast("array<date>")
    cutoffs = F.lit(list(cutoffs_by_date.values())).cast("array<bigint>")

    last_replay_index = F.coalesce(
        F.array_position(dates, F.col("next_day")) - 1, F.lit(len(cutoffs_by_date))
    )
    replay_indices = F.sequence(
        F.array_position(dates, F.col("day")), last_replay_index
    ).cast("array<int>")
    flagged = (
        filter_not_null(running_totals, "username")
        .filter(F.col("so_far") > F.array_min(cutoffs))
        .withColumn("replay", F.explode(replay_indices))
        .filter(F.col("so_far") > F.element_at(cutoffs, F.col("replay")))
    )
    flag_row_number = F.row_number().over(
        Window.partitionBy("username").orderBy("replay")
    )
    period_metrics = alias_columns(
        first_date=F.element_at(dates, F.min("replay")),
        last_date=F.element_at(dates, F.max("replay")),
        replays=F.count("*"),
        is_current=F.max("replay") == len(cutoffs_by_date),
    )
    flags_with_period = flagged.withColumn("spell", F.col("replay") - flag_row_number)
    return (
        flags_with_period.groupBy("username", "spell")
        .agg(*period_metrics)
        .drop("spell")
    )


def build_username_history(tweets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the usernames each user ID has posted under.

    Timestamp ties resolve to the username that sorts first. Reverting to an earlier username
    creates a new version.
    """
    valid_tweets = filter_not_null(tweets, "user_id_str", "username", "created_at")
    user_window = TimeSlicedWindow(valid_tweets, "user_id_str", "created_at")
    observations = valid_tweets.groupBy("user_id_str", "created_at").agg(
        F.min("username").alias("username")
    )
    changes = user_window.with_previous(observations, "username").filter(
        ~F.col("username").eqNullSafe(F.col("previous.username"))
    )
    return user_window.with_succession(changes).select(
        "user_id_str",
        F.col("position").alias("version_no"),
        "username",
        *alias_columns(valid_from=F.col("created_at"), valid_to=F.col("next_time")),
    )


def compute_counter_growth(fetches: DataFrame) -> DataFrame:
    """Compute peak hourly engagement growth and count decreases for each refetched tweet."""
    snapshots = (
        filter_not_null(fetches, "id_str")
        .groupBy("id_str", "fetched_at")
        .agg(F.max(row_engagement()).alias("value"))
    )
    tweet_window = TimeSlicedWindow(fetches, "id_str", "fetched_at")
    snapshot_pairs = filter_not_null(
        tweet_window.with_previous(snapshots, "value"), "previous"
    )
    engagement_delta = F.col("value") - F.col("previous.value")
    elapsed_hours = (
        to_epoch_micros("fetched_at") - to_epoch_micros("previous.fetched_at")
    ) / HOUR
    return snapshot_pairs.groupBy("id_str").agg(
        *alias_columns(
            readings=F.count("*") + 1,
            first_engagement=F.min_by("previous.value", "fetched_at"),
            last_engagement=F.max_by("value", "fetched_at"),
            peak_per_hour=F.max(engagement_delta / elapsed_hours),
            falls=F.count_if(engagement_delta < 0),
        )
    )


def _aggregate_daily_engagement(tweets: DataFrame, timestamp_column: str) -> DataFrame:
    day = F.col(timestamp_column).cast("date").alias("day")
    return tweets.groupBy("username", day).agg(
        F.sum(row_engagement()).alias("engagement")
    )


def _compute_daily_cutoffs(
    account_totals: DataFrame, factor: float
) -> dict[date, int | None]:
    """Map each date, in order, to its engagement cutoff, or ``None`` if no accounts exist yet."""
    has_username = F.col("username").isNotNull()
    daily_increments = account_totals.groupBy("day").agg(
        F.count_if(has_username & F.col("is_new")),
        total(F.when(has_username, F.col("engagement"))),
    )
    cutoffs = {}
    account_count = 0
    total_engagement = 0
    for day, new_accounts, new_engagement in sorted(daily_increments.collect()):
        account_count += new_accounts
        total_engagement += new_engagement
        cutoffs[day] = (
            Fraction(str(factor)) * total_engagement // account_count
            if account_count
            else None
        )
    return cutoffs
