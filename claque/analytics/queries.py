"""Query entry points that run each analysis on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from claque.analytics import content, moderation, over_time, rules, sketches, timing
from claque.plans.sizing import ensure_parallelism
from claque.plans.workspace import new_scratch_path
from claque.sources.dataset import read_table, read_tweets
from claque.sources.tables import Table


def buzzer_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold and flagged account count for factors 1, 2, 3, 5 and 10."""
    return rules.sweep_factors(read_tweets(spark, data_dir))


def account_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ratios, engagement rank and cumulative share of total engagement."""
    return rules.rank_accounts(read_tweets(spark, data_dir))


def buzzers_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buzzer flags before and after deduplicating tweets."""
    return rules.compare_flags_after_dedup(read_tweets(spark, data_dir))


def buzzers_by_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buzzers by stable user ID, so that username changes do not affect detection."""
    return rules.find_buzzers_by_user_id(read_tweets(spark, data_dir))


def buzzers_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buzzers within each language, so that small communities have their own threshold."""
    return rules.find_buzzers_by_language(read_tweets(spark, data_dir))


def robust_buzzers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-engagement IQR outliers, including the mean rule's flag for comparison."""
    return rules.find_iqr_outliers(read_tweets(spark, data_dir))


def buzzer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buzzer tiers by iteratively applying the rule to the remaining unflagged accounts."""
    return rules.assign_buzzer_tiers(read_tweets(spark, data_dir))


def rolling_week_buzzers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's buzzers over a trailing seven-day window."""
    return over_time.find_rolling_buzzers(read_tweets(spark, data_dir))


def buzzer_flag_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which a daily report would have flagged each account."""
    return over_time.compute_flag_periods(read_tweets(spark, data_dir))


def username_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user ID's usernames with their validity periods."""
    return over_time.build_username_history(read_tweets(spark, data_dir))


def counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tweet's engagement growth between fetches, including tweet updates."""
    updates = read_table(spark, data_dir, "tweet_updates")
    return over_time.compute_counter_growth(
        read_tweets(spark, data_dir).unionByName(updates)
    )


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buzzer and non-buzzer activity by hour of day. Always returns 48 rows."""
    return timing.hourly_activity(read_tweets(spark, data_dir))


def archive_posting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each archived run's activity by hour of day to detect shifts during a campaign."""
    return timing.aggregate_hourly_activity_by_run(
        read_table(spark, data_dir, "encrypted_tweets")
    )


def account_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account's posts by hour of day to identify accounts active at all hours."""
    return timing.build_hour_profiles(read_tweets(spark, data_dir))


def posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's posts, splitting on inactivity gaps longer than 30 minutes."""
    return timing.sessionize_posts(read_tweets(spark, data_dir))


def posting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure posting regularity for accounts with ten or more posts to detect scheduling."""
    return timing.compute_posting_cadence(read_tweets(spark, data_dir))


def hashtag_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each hashtag's usage that comes from buzzers."""
    return content.compute_hashtag_amplification(read_tweets(spark, data_dir))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a hashtag's account count exceeds three times its prior seven-day mean."""
    return content.trending_hashtags(read_tweets(spark, data_dir))


def copy_paste_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages of five or more words posted by at least three accounts."""
    return content.find_copy_paste_campaigns(
        ensure_parallelism(read_tweets(spark, data_dir))
    )


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each conversation's size, participants, time range and buzzer tweet count."""
    return content.summarize_conversations(read_tweets(spark, data_dir))


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and buzzer engagement by language and location, with all subtotals."""
    return content.build_engagement_rollup(read_tweets(spark, data_dir))


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mean rule's precision and recall against moderator verdicts at five factors."""
    reviews = read_table(spark, data_dir, "account_reviews")
    return moderation.evaluate_rule_accuracy(read_tweets(spark, data_dir), reviews)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 100 flagged and 100 unflagged accounts for moderator review."""
    reviews = read_table(spark, data_dir, "account_reviews")
    return moderation.sample_accounts_for_review(read_tweets(spark, data_dir), reviews)


def top_tweets_per_buzzer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three tweets by engagement for each flagged account."""
    return moderation.get_top_tweets(read_tweets(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate account engagement quantiles for comparison with the buzzer threshold."""
    return sketches.estimate_engagement_quantiles(read_tweets(spark, data_dir))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per hashtag, then merge them to estimate weekly and overall reach."""
    sketch_table = Table(spark, new_scratch_path(spark, "reach-summaries"))
    sketch_table.replace(
        sketches.build_daily_reach_sketches(read_tweets(spark, data_dir))
    )
    return sketches.estimate_hashtag_reach(sketch_table.read())


def approx_top_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most mentioned handles, which are the likely subjects of a campaign."""
    return sketches.estimate_top_mentions(read_tweets(spark, data_dir))
