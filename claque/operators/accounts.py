"""Per-account aggregations and buzzer detection.

Accounts are identified by exact username; rows with a null username are excluded. An account's
engagement is the sum of retweets and replies over all its rows, including duplicates. A *buzzer*
is an account whose engagement is strictly above a factor (default 3) times the mean over all
accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.functions.numbers import mean_cutoff, total
from claque.operators.columns import suffix_columns, nullify_non_finite
from claque.operators.posts import filter_not_null, row_engagement
from claque.operators.skew import join_lookup

BUZZER_FACTOR = 3
TOTAL_COLUMNS = ("tweet_count", "retweet_count", "reply_count")


def account_totals(tweets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate tweet, retweet and reply counts per account, plus any ``extra_aggs``.

    Only rows with non-null text count as tweets; retweets and replies are summed over all rows.
    Partial aggregation runs before the shuffle, so very active accounts do not cause skew.
    """
    return (
        filter_not_null(tweets, "username")
        .groupBy("username")
        .agg(
            F.count("full_text").alias("tweet_count"),
            total("retweet_count").alias("retweet_count"),
            total("reply_count").alias("reply_count"),
            *extra_aggs,
        )
    )


def with_engagement(totals: DataFrame) -> DataFrame:
    """Add ``engagement`` and its rate per tweet, which is null when ``tweet_count`` is 0."""
    activity = totals.withColumn("engagement", row_engagement())
    return activity.withColumn("engagement_rate", _per_tweet("engagement"))


def user_activity(tweets: DataFrame) -> DataFrame:
    """Build the activity report, with one row per account."""
    return with_engagement(account_totals(tweets))


def activity_order() -> list[Column]:
    """Return the activity report's sort order: engagement and tweet count descending, then username."""
    return [F.desc("engagement"), F.desc("tweet_count"), F.asc("username")]


def with_ratios(activity: DataFrame) -> DataFrame:
    """Add the retweets-per-tweet and replies-per-tweet ratios."""
    return activity.withColumns(
        {
            "retweet_engagement": _per_tweet("retweet_count"),
            "reply_engagement": _per_tweet("reply_count"),
        }
    )


def is_above_mean(
    accounts: DataFrame, column: str = "engagement", factor: float = BUZZER_FACTOR
) -> Column:
    """Return whether an integer column is strictly above ``factor`` times its mean over ``accounts``."""
    return (
        F.col(column)
        > accounts.agg(mean_cutoff(column, factor).alias("cutoff")).scalar()
    )


def find_buzzers(activity: DataFrame, factor: float = BUZZER_FACTOR) -> DataFrame:
    """Build the buzzer report. ``activity`` is scanned twice, so materialize or cache it first."""
    return with_ratios(activity.filter(is_above_mean(activity, factor=factor)))


def join_activity(
    buzzers: DataFrame, activity: DataFrame, *extra_keys: str
) -> DataFrame:
    """Inner-join the buzzer and activity reports on ``username`` and any ``extra_keys``.

    The reports may come from different runs, so both sets of metrics are kept.
    """
    left = suffix_columns(
        buzzers, (*TOTAL_COLUMNS, "engagement", "engagement_rate"), "_buzzers"
    )
    right = suffix_columns(
        activity, ("tweet_count", "engagement", "engagement_rate"), "_user_activity"
    )
    return nullify_non_finite(left.join(right, ["username", *extra_keys]))


def account_engagement(tweets: DataFrame) -> DataFrame:
    """Aggregate only ``engagement`` per ``username``, which avoids reading the text column."""
    engagement = F.sum(row_engagement()).alias("engagement")
    return filter_not_null(tweets, "username").groupBy("username").agg(engagement)


def flag_accounts(tweets: DataFrame, factor: float = BUZZER_FACTOR) -> DataFrame:
    """Compute ``engagement`` and ``is_buzzer`` for every account in a single scan of the tweets."""
    accounts = account_engagement(tweets)
    return accounts.withColumn("is_buzzer", is_above_mean(accounts, factor=factor))


def with_buzzer_flag(
    df: DataFrame, tweets: DataFrame, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Add ``is_buzzer``, computed over all of ``tweets``, to a DataFrame with a ``username`` column."""
    buzzers = flag_accounts(tweets, factor).filter("is_buzzer")
    flags = buzzers.select("username", F.lit(True).alias("is_buzzer"))
    flagged = join_lookup(df, flags, "username", "left", counted_in=tweets)
    return flagged.fillna(False, ["is_buzzer"])


def sum_for_buzzers(column: str) -> Column:
    """Sum a column over the rows where ``is_buzzer`` is true, returning 0 if there are none."""
    return total(F.when(F.col("is_buzzer"), F.col(column)))


def _per_tweet(column: str) -> Column:
    return F.try_divide(column, "tweet_count")
