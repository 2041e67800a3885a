"""Approximate aggregations using mergeable sketches whose size is independent of the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claque.functions.text import mentions
from claque.operators.accounts import account_engagement
from claque.operators.columns import alias_columns
from claque.operators.posts import filter_not_null, explode_hashtags

PERMILLES = (250, 500, 750, 900, 990, 999)

# 2^14 registers give a standard error of 0.8% and use at most 16 KiB.
_HLL_PRECISION = 14


def estimate_engagement_quantiles(
    tweets: DataFrame, permilles: Sequence[int] = PERMILLES, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate account engagement quantiles to within a relative rank error of ``rank_error``."""
    probabilities = [permille / 1000 for permille in permilles]
    estimates = F.percentile_approx(
        "engagement", probabilities, math.ceil(1 / rank_error)
    )
    return (
        account_engagement(tweets)
        .agg(*alias_columns(accounts=F.count("*"), estimates=estimates))
        .select("accounts", F.posexplode("estimates").alias("place", "engagement"))
        .select(
            F.lit(list(permilles))[F.col("place")].alias("permille"),
            "accounts",
            "engagement",
        )
    )


def build_daily_reach_sketches(tweets: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of accounts (``summary``) per hashtag and posting date."""
    # Hash first so that empty usernames are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("username"), _HLL_PRECISION)
    return (
        explode_hashtags(filter_not_null(tweets, "username", "created_at"))
        .groupBy("hashtag", F.col("created_at").cast("date").alias("post_date"))
        .agg(sketch.alias("summary"))
    )


def estimate_hashtag_reach(daily_sketches: DataFrame) -> DataFrame:
    """Count active days and estimate distinct accounts for each hashtag, weekly and overall.

    ``span`` is the week's start date (Monday), or ``all`` for the overall row.
    """
    week_start = F.date_sub("post_date", F.weekday("post_date")).cast("string")
    estimated_accounts = F.hll_sketch_estimate(F.hll_union_agg("summary"))
    return (
        daily_sketches.withColumn("span", F.explode(F.array(week_start, F.lit("all"))))
        .groupBy("hashtag", "span")
        .agg(*alias_columns(active_days=F.count("*"), accounts=estimated_accounts))
    )


def estimate_top_mentions(tweets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every handle with at least ``min_share`` of all mentions, and none below half of that.

    Each task keeps a fixed-size frequent-items sketch, and only the sketches are shuffled. The
    estimation error is below ``min_share / 4``, so a ``0.75 * min_share`` cutoff meets both bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    frequent_items = F.call_function(
        "approx_top_k", F.lower("handle"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        tweets.filter(F.col("full_text").contains("@"))
        .select(F.explode(mentions("full_text")).alias("handle"))
        .agg(*alias_columns(frequent=frequent_items, total_mentions=F.count("*")))
        .select(F.inline("frequent").alias("handle", "mentions"), "total_mentions")
        .filter(F.col("mentions") >= 0.75 * min_share * F.col("total_mentions"))
    )
