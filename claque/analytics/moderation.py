"""Select accounts and tweets for moderator review, and evaluate the rule against the verdicts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.analytics.rules import FACTORS, aggregate_per_factor
from claque.operators.accounts import BUZZER_FACTOR, account_engagement, flag_accounts
from claque.operators.ordering import max_row_per_key, top_n_per_group
from claque.operators.posts import filter_not_null, row_engagement
from claque.operators.skew import join_lookup
from claque.plans.workspace import checkpoint


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` for each reviewed username."""
    decided_reviews = filter_not_null(reviews, "username", "is_buzzer")
    return decided_reviews.groupBy("username").agg(
        F.max_by("is_buzzer", "review_id").alias("verdict")
    )


def evaluate_rule_accuracy(
    tweets: DataFrame, reviews: DataFrame, factors: Sequence[float] = FACTORS
) -> DataFrame:
    """Compute the confusion matrix, precision and recall on reviewed accounts for each factor."""
    accounts = account_engagement(tweets)
    verdict = F.col("verdict")

    def build_metrics(_: float, is_flagged: Column) -> dict[str, Column]:
        true_positives = F.count_if(is_flagged & verdict)
        return {
            "true_positives": true_positives,
            "false_positives": F.count_if(is_flagged & ~verdict),
            "false_negatives": F.count_if(~is_flagged & verdict),
            "true_negatives": F.count_if(~is_flagged & ~verdict),
            "precision_rate": F.try_divide(true_positives, F.count_if(is_flagged)),
            "recall_rate": F.try_divide(true_positives, F.count_if(verdict)),
        }

    reviewed_accounts = accounts.join(get_latest_verdicts(reviews), "username")
    return aggregate_per_factor(reviewed_accounts, accounts, factors, build_metrics)


def sample_accounts_for_review(
    tweets: DataFrame,
    reviews: DataFrame,
    sample_size: int = 100,
    seed: int = 0,
    factor: float = BUZZER_FACTOR,
) -> DataFrame:
    """Sample ``sample_size`` flagged and ``sample_size`` unflagged accounts with no verdict yet.

    Sampling takes the lowest seeded username hashes, so it is uniform and independent of row
    order. ``weight`` is the number of candidates that each sampled account represents.
    """
    candidates = checkpoint(
        flag_accounts(tweets, factor)
        .join(get_latest_verdicts(reviews), "username", "left_anti")
        .select("username", F.col("is_buzzer").alias("is_flagged"), "engagement")
    )
    sort_keys = [F.xxhash64(F.lit(seed), "username"), "username"]
    sampled = top_n_per_group(
        candidates, ["is_flagged"], sort_keys, sample_size, "ticket"
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(sample_size))
    weights = candidates.groupBy("is_flagged").agg(weight.alias("weight"))
    return sampled.join(weights, "is_flagged").select(*candidates.columns, "weight")


def get_top_tweets(
    tweets: DataFrame, top_n: int = 3, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Return each buzzer's ``top_n`` tweets, ranked by their peak engagement across fetches."""
    buzzers = flag_accounts(tweets, factor).filter("is_buzzer")
    buzzer_totals = buzzers.select(
        "username", F.col("engagement").alias("account_engagement")
    )
    snapshots = filter_not_null(tweets, "username", "id_str").select(
        "username", "id_str", "full_text", row_engagement().alias("tweet_engagement")
    )
    peak_snapshots = max_row_per_key(
        join_lookup(snapshots, buzzer_totals, "username"),
        ["username", "id_str"],
        ["tweet_engagement", "full_text"],
    )
    sort_keys = [F.desc("tweet_engagement"), "id_str"]
    return top_n_per_group(
        peak_snapshots, ["username"], sort_keys, top_n, "tweet_rank"
    ).select(
        "username",
        "tweet_rank",
        "id_str",
        "full_text",
        "tweet_engagement",
        "account_engagement",
    )
