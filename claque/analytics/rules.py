"""Variants of the buzzer rule, each addressing one of its limitations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.functions.numbers import compute_cutoff, exact_mean, mean_cutoff, total
from claque.operators.accounts import (
    BUZZER_FACTOR,
    is_above_mean,
    account_engagement,
    user_activity,
    with_ratios,
)
from claque.operators.columns import alias_columns
from claque.operators.ordering import with_running_totals
from claque.operators.posts import filter_not_null, row_engagement
from claque.operators.skew import join_lookup
from claque.plans.workspace import checkpoint

FACTORS = (1, 2, 3, 5, 10)


def aggregate_per_factor(
    df: DataFrame,
    accounts: DataFrame,
    factors: Sequence[float],
    build_metrics: Callable[[float, Column], dict[str, Column]],
) -> DataFrame:
    """Aggregate ``df`` in a single pass, returning one row of metrics per factor.

    ``build_metrics`` receives the factor and a boolean column indicating whether a row's
    engagement exceeds that multiple of the mean engagement in ``accounts``.
    """
    cutoffs = F.array(*(mean_cutoff("engagement", factor) for factor in factors))
    metric_structs = []
    for index, factor in enumerate(factors):
        is_flagged = F.col("engagement") > F.col("cutoffs")[index]
        metric_structs.append(
            F.struct(
                *alias_columns(
                    factor=F.lit(factor), **build_metrics(factor, is_flagged)
                )
            )
        )
    with_cutoffs = df.withColumn(
        "cutoffs", accounts.agg(cutoffs.alias("cutoffs")).scalar()
    )
    return with_cutoffs.agg(F.array(*metric_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def filter_above_group_mean(
    accounts: DataFrame, group_key: str, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Keep rows above ``factor`` times their group's mean engagement and add that ``threshold``."""
    accounts = checkpoint(accounts)
    threshold_columns = alias_columns(
        cutoff=mean_cutoff("engagement", factor),
        threshold=factor * exact_mean("engagement"),
    )
    with_cutoffs = join_lookup(
        accounts, accounts.groupBy(group_key).agg(*threshold_columns), group_key
    )
    return with_cutoffs.filter(F.col("engagement") > F.col("cutoff")).drop("cutoff")


def sweep_factors(tweets: DataFrame, factors: Sequence[float] = FACTORS) -> DataFrame:
    """Compute the threshold, buzzer count and total buzzer engagement for each factor."""
    accounts = account_engagement(tweets)
    mean = exact_mean("engagement")

    def build_metrics(factor: float, is_flagged: Column) -> dict[str, Column]:
        return {
            "accounts": F.count("*"),
            "mean_engagement": mean,
            "threshold": factor * mean,
            "buzzers": F.count_if(is_flagged),
            "buzzer_engagement": total(F.when(is_flagged, F.col("engagement"))),
        }

    return aggregate_per_factor(accounts, accounts, factors, build_metrics)


def rank_accounts(tweets: DataFrame, factor: float = BUZZER_FACTOR) -> DataFrame:
    """Return each account's ratios, rank and cumulative engagement share at or above that rank.

    Ranks are computed per distinct engagement value, so large groups of ties collapse to one row.
    """
    accounts = checkpoint(user_activity(tweets))
    cumulative_histogram = with_running_totals(
        _count_accounts_by_engagement(accounts),
        [F.desc("engagement")],
        accounts_so_far=F.col("accounts"),
        engagement_so_far=F.col("accounts") * F.col("engagement"),
    )
    total_engagement = accounts.agg(F.sum("engagement")).scalar()
    ranks = cumulative_histogram.select(
        "engagement",
        (F.col("accounts_so_far") - F.col("accounts") + 1).alias("engagement_rank"),
        F.try_divide("engagement_so_far", total_engagement).alias("cumulative_share"),
        is_above_mean(accounts, factor=factor).alias("is_buzzer"),
    )
    report = with_ratios(accounts)
    return join_lookup(report, ranks, "engagement").select(
        *report.columns, *ranks.columns[1:]
    )


def compare_flags_after_dedup(
    tweets: DataFrame, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Return the accounts flagged before or after deduplicating tweets to their latest fetch.

    Rows with a null ID cannot be deduplicated and are always counted.
    """
    latest_engagement = F.max(
        F.struct("fetched_at", row_engagement().alias("engagement"))
    ).engagement
    deduped_engagement = F.when(
        F.col("id_str").isNull(), F.col("every_fetch")
    ).otherwise(F.col("latest"))
    accounts = checkpoint(
        filter_not_null(tweets, "username")
        .groupBy("username", "id_str")
        .agg(
            *alias_columns(
                every_fetch=F.sum(row_engagement()), latest=latest_engagement
            )
        )
        .groupBy("username")
        .agg(
            *alias_columns(
                raw_engagement=F.sum("every_fetch"),
                engagement=F.sum(deduped_engagement),
            )
        )
    )
    flags = {
        "was_buzzer": is_above_mean(accounts, "raw_engagement", factor),
        "is_buzzer": is_above_mean(accounts, "engagement", factor),
    }
    return accounts.withColumns(flags).filter("was_buzzer OR is_buzzer")


def find_buzzers_by_user_id(
    tweets: DataFrame, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Find buzzers by stable user ID, with their username count and top username by engagement."""
    username_sort_key = F.struct((-F.col("engagement")).alias("negated"), "username")
    authors = checkpoint(
        filter_not_null(tweets, "user_id_str")
        .groupBy("user_id_str", "username")
        .agg(F.sum(row_engagement()).alias("engagement"))
        .groupBy("user_id_str")
        .agg(
            F.min(F.when(F.col("username").isNotNull(), username_sort_key)).alias(
                "top"
            ),
            *alias_columns(
                engagement=F.sum("engagement"), usernames=F.count("username")
            ),
        )
    )
    return authors.filter(is_above_mean(authors, factor=factor)).select(
        "user_id_str",
        "engagement",
        "usernames",
        *alias_columns(
            top_username=F.col("top.username"),
            top_username_engagement=-F.col("top.negated"),
        ),
    )


def find_buzzers_by_language(
    tweets: DataFrame, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Find buzzers relative to each language's mean engagement. Null languages map to ``und``."""
    accounts = (
        filter_not_null(tweets, "username")
        .groupBy(F.coalesce(F.lower("lang"), F.lit("und")).alias("lang"), "username")
        .agg(
            *alias_columns(
                tweet_count=F.count("full_text"), engagement=F.sum(row_engagement())
            )
        )
    )
    return filter_above_group_mean(accounts, "lang", factor)


def find_iqr_outliers(
    tweets: DataFrame, iqr_multiplier: int = 3, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Find accounts with engagement above ``Q3 + iqr_multiplier * IQR``, using exact quartiles.

    This upper ``fence`` is robust to a few extreme values. ``is_buzzer`` holds the mean rule's
    flag for comparison.
    """
    accounts = checkpoint(account_engagement(tweets))
    cumulative_histogram = with_running_totals(
        _count_accounts_by_engagement(accounts),
        ["engagement"],
        so_far=F.col("accounts"),
    ).withColumn("overall", accounts.agg(F.count("*")).scalar())

    def quartile(number: int) -> Column:
        reaches_quartile = F.col("so_far") * 4 >= F.col("overall") * number
        return F.min(F.when(reaches_quartile, F.col("engagement")))

    upper_fence = quartile(3) + iqr_multiplier * (quartile(3) - quartile(1))
    return (
        accounts.withColumn(
            "fence", cumulative_histogram.agg(upper_fence.alias("fence")).scalar()
        )
        .filter(F.col("engagement") > F.col("fence"))
        .withColumn("is_buzzer", is_above_mean(accounts, factor=factor))
    )


def assign_buzzer_tiers(tweets: DataFrame, factor: float = BUZZER_FACTOR) -> DataFrame:
    """Assign tiers by reapplying the rule to unflagged accounts until no more are flagged.

    Each iteration leaves exactly the accounts at or below some engagement value. The threshold for
    every such subset is precomputed from running totals, so each tier needs only one lookup.
    """
    accounts = checkpoint(account_engagement(tweets))
    tier_candidates = with_running_totals(
        _count_accounts_by_engagement(accounts),
        ["engagement"],
        rest_accounts=F.col("accounts"),
        rest_engagement=F.col("accounts") * F.col("engagement"),
    )
    engagement_sum = F.col("rest_engagement")
    account_count = F.col("rest_accounts")
    threshold_columns = alias_columns(
        cutoff=compute_cutoff(engagement_sum, account_count, factor),
        threshold=factor * (engagement_sum / account_count),
    )
    tier_candidates = checkpoint(
        tier_candidates.select("engagement", *threshold_columns)
    ).orderBy(F.desc("engagement"))

    tiers = []
    candidate = tier_candidates.first()
    while candidate and candidate.engagement > max(candidate.cutoff, 0):
        tiers.append(candidate)
        candidate = tier_candidates.filter(
            F.col("engagement") <= max(candidate.cutoff, 0)
        ).first()

    cutoffs = F.lit([max(tier.cutoff, 0) for tier in tiers]).cast("array<bigint>")
    thresholds = F.lit([tier.threshold for tier in tiers]).cast("array<double>")
    tier_index = F.size(F.filter(cutoffs, lambda cutoff: cutoff >= F.col("engagement")))
    flagged = accounts.filter(F.col("engagement") > F.array_min(cutoffs))
    return flagged.withColumns(
        {"tier": tier_index + 1, "threshold": F.get(thresholds, tier_index)}
    )


def _count_accounts_by_engagement(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("engagement").agg(F.count("*").alias("accounts"))
