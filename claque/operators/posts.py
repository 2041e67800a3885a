"""Tweet transformations shared by several analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.functions.text import hashtags

POST_KEY = ("username", "id_str", "created_at")
REPLY_TARGET = "in_reply_to_screen_name_1"


def row_engagement() -> Column:
    """Return retweets plus replies per row, treating nulls as 0. Excludes likes and quotes."""
    return F.coalesce("retweet_count", F.lit(0)) + F.coalesce("reply_count", F.lit(0))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def with_hour(tweets: DataFrame) -> DataFrame:
    """Add ``hour_of_day`` (0 to 23) from the tweet's wall-clock posting time."""
    return tweets.withColumn("hour_of_day", F.hour("created_at"))


def posts(tweets: DataFrame) -> DataFrame:
    """Deduplicate repeated fetches to one row per post, keeping the maximum engagement."""
    engagement = F.max(row_engagement()).alias("engagement")
    return filter_not_null(tweets, *POST_KEY).groupBy(*POST_KEY).agg(engagement)


def replies(tweets: DataFrame) -> DataFrame:
    """Return the replies to other accounts, adding the replied-to handle as ``target``."""
    return tweets.withColumn("target", F.col(REPLY_TARGET)).filter("username != target")


def explode_hashtags(tweets: DataFrame) -> DataFrame:
    """Return one row per hashtag occurrence, adding the lowercased tag as ``hashtag``."""
    tagged = tweets.filter(F.col("full_text").contains("#"))
    occurrences = tagged.withColumn("hashtag", F.explode(hashtags("full_text")))
    return occurrences.withColumn("hashtag", F.lower("hashtag"))
