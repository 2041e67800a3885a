"""Completeness and freshness metrics for the collected tweets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from claque.functions.numbers import floor_div, total
from claque.functions.times import SECOND, to_epoch_micros
from claque.operators.columns import column_named, columns_of_type, alias_columns
from claque.operators.posts import filter_not_null
from claque.sources.dataset import create_local_df

_SECONDS_PER_HOUR = 3_600


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, exact distinct, blank and negative value counts.

    All columns share one aggregation by column and value, so the table is scanned once and
    frequent values are partially aggregated before the shuffle.
    """
    string_values = F.array(*(column_named(name).cast("string") for name in df.columns))
    value_groups = df.select(
        F.posexplode(string_values).alias("place", "value")
    ).groupBy("place", "value")
    placeholders = create_local_df(
        df.sparkSession,
        [(position, None, 0) for position in range(len(df.columns))],
        "place int, value string, count bigint",
    )
    value = F.col("value")

    def count_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    def restrict_to_type(data_type: type[DataType], metric: Column) -> Column:
        positions = [df.columns.index(name) for name in columns_of_type(df, data_type)]
        return F.when(F.col("place").isin(positions), metric)

    metrics = alias_columns(
        column_name=F.lit(df.columns)[F.col("place")],
        row_count=F.sum("count"),
        null_count=count_where(value.isNull()),
        distinct_count=F.count(value),
        blank_count=restrict_to_type(StringType, count_where(F.trim(value) == "")),
        max_length=restrict_to_type(StringType, F.max(F.length(value)).cast("bigint")),
        negative_count=restrict_to_type(
            IntegralType, count_where(value.startswith("-"))
        ),
    )
    return (
        value_groups.count()
        .unionByName(placeholders)
        .groupBy("place")
        .agg(*metrics)
        .drop("place")
    )


def arrival_delays(tweets: DataFrame, refresh_seconds: int = 300) -> DataFrame:
    """Summarize the latency from posting to first fetch, per posting date.

    Tweets are bucketed as ``early`` (fetch timestamp precedes the post), ``within_refresh``,
    ``within_hour`` or ``late``. ``extra_rows`` counts the fetches after each tweet's first.
    """
    first_fetch_df = (
        filter_not_null(tweets, "id_str", "created_at")
        .groupBy("id_str")
        .agg(
            *alias_columns(
                posted=F.min("created_at"),
                fetched=F.min("fetched_at"),
                rows=F.count("*"),
            )
        )
        .withColumn(
            "delay",
            floor_div(to_epoch_micros("fetched") - to_epoch_micros("posted"), SECOND),
        )
    )
    delay = F.col("delay")
    return first_fetch_df.groupBy(F.col("posted").cast("date").alias("post_date")).agg(
        *alias_columns(
            distinct_tweets=F.count("*"),
            early=F.count_if(delay < 0),
            within_refresh=F.count_if(delay.between(0, refresh_seconds)),
            within_hour=F.count_if(
                delay.between(refresh_seconds + 1, _SECONDS_PER_HOUR)
            ),
            late=F.count_if(delay > max(refresh_seconds, _SECONDS_PER_HOUR)),
            max_delay_seconds=F.max(delay),
            extra_rows=F.sum(F.col("rows") - 1),
        )
    )
