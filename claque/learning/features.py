"""Numeric features for posts and accounts. All values are non-null and finite."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.functions.text import hashtags, mentions
from claque.functions.times import is_night
from claque.operators.columns import alias_columns
from claque.operators.posts import (
    POST_KEY,
    REPLY_TARGET,
    filter_not_null,
    row_engagement,
)

# Available at posting time.
CONTENT_FEATURES = ("is_reply", "hashtags", "mentions", "has_link", "text_length")
# Available only after users have interacted with the post.
ENGAGEMENT_FEATURES = ("engagement", "retweets", "replies", "likes")

BEHAVIOUR_FEATURES = (
    "volume",
    *CONTENT_FEATURES,
    "retweets",
    "replies",
    "likes",
    "engagement_spread",
    "night_share",
    "hour_focus",
    "second_focus",
)


def log_count(count: Column) -> Column:
    """Return ``ln(1 + count)``, treating null and negative counts as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))


def to_cyclic_angle(position: Column, period: int) -> Column:
    """Convert a position in a cycle, such as the hour of day, to radians."""
    return position * (2 * math.pi / period)


def build_post_features(tweets_df: DataFrame) -> DataFrame:
    """Return one row per post with log-scaled ``CONTENT_FEATURES`` and ``ENGAGEMENT_FEATURES``."""
    text = F.coalesce("full_text", F.lit(""))
    counts = {
        "is_reply": F.col(REPLY_TARGET).isNotNull().cast("int"),
        "hashtags": F.size(hashtags(text)),
        "mentions": F.size(mentions(text)),
        "has_link": text.contains("://").cast("int"),
        "text_length": F.length(text),
        "engagement": row_engagement(),
        "retweets": F.col("retweet_count"),
        "replies": F.col("reply_count"),
        "likes": F.col("favorite_count"),
    }
    log_max_counts = {name: log_count(F.max(count)) for name, count in counts.items()}
    return tweets_df.groupBy(*POST_KEY).agg(*alias_columns(**log_max_counts))


def build_account_features(tweets_df: DataFrame) -> DataFrame:
    """Return one row per account with its ``posts`` count and ``BEHAVIOUR_FEATURES``.

    ``hour_focus`` is near 0 for an account that posts evenly throughout the day. ``second_focus``
    is near 1 for a scheduled account that always posts at the same second of the minute.
    """

    def compute_concentration(position: Column, period: int) -> Column:
        angle = to_cyclic_angle(position, period)
        resultant_length = F.hypot(F.sum(F.sin(angle)), F.sum(F.cos(angle)))
        # Subtract sqrt(n) to correct for chance alignment in small samples.
        return F.zeroifnull((resultant_length - F.sqrt(F.count(angle))) / F.count("*"))

    averaged_columns = (*CONTENT_FEATURES, "retweets", "replies", "likes")
    return (
        build_post_features(filter_not_null(tweets_df, "username"))
        .groupBy("username")
        .agg(
            *alias_columns(
                posts=F.count("*"),
                volume=F.log(F.count("*")),
                **{name: F.avg(name) for name in averaged_columns},
                engagement_spread=F.stddev_pop("engagement"),
                night_share=F.count_if(is_night(F.hour("created_at"))) / F.count("*"),
                hour_focus=compute_concentration(F.hour("created_at"), 24),
                second_focus=compute_concentration(F.second("created_at"), 60),
            )
        )
    )
