"""Content amplification metrics by hashtag, message, conversation, language and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claque.functions.numbers import total
from claque.functions.text import plain_words
from claque.operators.accounts import BUZZER_FACTOR, sum_for_buzzers, with_buzzer_flag
from claque.operators.columns import evaluate_once, alias_columns
from claque.operators.posts import filter_not_null, row_engagement, explode_hashtags
from claque.operators.skew import join_lookup
from claque.plans.workspace import checkpoint


def compute_hashtag_amplification(
    tweets: DataFrame, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Compute uses, accounts and buzzer share per hashtag, counting each hashtag once per tweet."""
    account_hashtag_counts = (
        explode_hashtags(filter_not_null(tweets, "username", "id_str"))
        .groupBy("hashtag", "username")
        .agg(F.count_distinct("id_str").alias("tweets"))
    )
    return (
        with_buzzer_flag(account_hashtag_counts, tweets, factor)
        .groupBy("hashtag")
        .agg(
            *alias_columns(
                uses=F.sum("tweets"),
                accounts=F.count("*"),
                buzzer_uses=sum_for_buzzers("tweets"),
                buzzers=F.count_if("is_buzzer"),
                buzzer_share=sum_for_buzzers("tweets") / F.sum("tweets"),
            )
        )
    )


def trending_hashtags(
    tweets: DataFrame, days: int = 7, factor: float = 3, min_accounts: int = 5
) -> DataFrame:
    """Find dates on which a hashtag's account count exceeds ``factor`` times its trailing mean.

    The first ``days`` days of the data have an incomplete baseline and are excluded.
    """
    dated_tweets = filter_not_null(tweets, "username", "created_at").withColumn(
        "post_date", F.col("created_at").cast("date")
    )
    first_eligible_date = dated_tweets.agg(
        F.date_add(F.min("post_date"), days).alias("first")
    ).scalar()
    baseline_window = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(-days, -1)
    )
    account_count = F.col("accounts")
    return (
        explode_hashtags(dated_tweets)
        .groupBy("hashtag", "post_date")
        .agg(F.count_distinct("username").alias("accounts"))
        .withColumn("earlier", F.zeroifnull(F.sum(account_count).over(baseline_window)))
        .filter(
            (account_count >= min_accounts)
            & (account_count * days > F.col("earlier") * factor)
        )
        .filter(F.col("post_date") >= first_eligible_date)
        .select(
            "hashtag",
            "post_date",
            account_count,
            (F.col("earlier") / days).alias("baseline"),
        )
    )


def find_copy_paste_campaigns(
    tweets: DataFrame, min_words: int = 5, min_accounts: int = 3
) -> DataFrame:
    """Find messages duplicated across at least ``min_accounts`` accounts.

    Matching ignores case, whitespace, mentions, hashtags and links. Most messages are unique, so
    a prefilter on hash counts drops them before grouping by the full text.
    """
    tokenized = evaluate_once(
        filter_not_null(tweets, "username", "full_text"), words=plain_words("full_text")
    )
    messages = checkpoint(
        tokenized.filter(F.size("words") >= min_words)
        .select(
            F.array_join("words", " ").alias("message"),
            "username",
            "id_str",
            "created_at",
        )
        .withColumn("hash", F.xxhash64("message"))
    )
    frequent_hashes = (
        messages.groupBy("hash").count().filter(F.col("count") >= min_accounts)
    )
    return (
        join_lookup(messages, frequent_hashes.select("hash"), "hash", "left_semi")
        .groupBy("message")
        .agg(
            *alias_columns(
                accounts=F.count_distinct("username"),
                distinct_tweets=F.count_distinct("id_str"),
                first_at=F.min("created_at"),
                last_at=F.max("created_at"),
            )
        )
        .filter(F.col("accounts") >= min_accounts)
    )


def summarize_conversations(
    tweets: DataFrame, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Summarize each conversation's root author, tweets, buzzer tweets, accounts and time range."""
    conversation_key = "conversation_id_str"
    posts = filter_not_null(tweets, conversation_key, "id_str").select(
        conversation_key, "id_str", "username", "created_at"
    )
    tweet_stats = (
        with_buzzer_flag(posts, tweets, factor)
        .groupBy(conversation_key, "id_str")
        .agg(
            F.bool_or("is_buzzer").alias("is_buzzer"),
            *alias_columns(first_at=F.min("created_at"), last_at=F.max("created_at")),
        )
        .groupBy(conversation_key)
        .agg(
            *alias_columns(
                distinct_tweets=F.count("*"), buzzer_tweets=F.count_if("is_buzzer")
            ),
            *alias_columns(first_at=F.min("first_at"), last_at=F.max("last_at")),
        )
    )
    root_username = F.min(F.when(F.col("opened"), F.col("username")))
    participant_stats = (
        posts.groupBy(conversation_key, "username")
        .agg(F.bool_or(F.col("id_str") == F.col(conversation_key)).alias("opened"))
        .groupBy(conversation_key)
        .agg(*alias_columns(root_username=root_username, accounts=F.count("username")))
    )
    metric_columns = (
        "distinct_tweets",
        "buzzer_tweets",
        "accounts",
        "first_at",
        "last_at",
    )
    return tweet_stats.join(participant_stats, conversation_key).select(
        conversation_key, "root_username", *metric_columns
    )


def build_engagement_rollup(
    tweets: DataFrame, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Aggregate accounts, buzzers and engagement by language, by location, by both and overall."""
    base_engagement = (
        filter_not_null(tweets, "username")
        .groupBy(
            "username",
            *alias_columns(
                lang=_normalize_label("lang"), place=_normalize_label("location_1")
            ),
        )
        .agg(F.sum(row_engagement()).alias("drawn"))
    )
    account_keys = ["username", "is_buzzer"]
    grouping_sets = [
        [*account_keys, *dimensions]
        for dimensions in (["lang", "place"], ["lang"], ["place"], [])
    ]
    has_lang = F.col("lang").isNotNull()
    has_place = F.col("place").isNotNull()
    group_level = (
        F.when(has_lang & has_place, "lang_place")
        .when(has_lang, "lang")
        .when(has_place, "place")
        .otherwise("total")
    )
    return (
        with_buzzer_flag(base_engagement, tweets, factor)
        .groupingSets(grouping_sets, *account_keys, "lang", "place")
        .agg(F.sum("drawn").alias("drawn"))
        .groupBy(group_level.alias("group_level"), "lang", "place")
        .agg(
            *alias_columns(
                accounts=F.count("*"),
                buzzers=F.count_if("is_buzzer"),
                engagement=total("drawn"),
                buzzer_engagement=sum_for_buzzers("drawn"),
            )
        )
    )


def _normalize_label(column: str) -> Column:
    trimmed = F.trim(column)
    return F.when(trimmed != "", F.lower(trimmed)).otherwise("unknown")
