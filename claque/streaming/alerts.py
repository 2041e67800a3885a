"""Streaming jobs that generate alerts for moderators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from claque.functions.numbers import exact_mean, mean_cutoff
from claque.functions.times import HOUR, time_bucket
from claque.maintenance.upserts import upsert
from claque.operators.accounts import BUZZER_FACTOR
from claque.operators.columns import alias_columns
from claque.operators.posts import POST_KEY, filter_not_null, row_engagement
from claque.operators.skew import deduplicate_within_batches, join_lookup
from claque.plans.workspace import save
from claque.sources.tables import IdempotencyKey, Table
from claque.streaming.runtime import StreamJob, foreach_batch_sink


class WatchlistJob(StreamJob):
    """Emits each tweet whose author had appeared in a buzzer report as of its fetch time."""

    def __init__(self, spark: SparkSession, folder: str, buzzer_reports: DataFrame):
        super().__init__(spark, folder)
        self._reports = buzzer_reports
        fetch_date = F.col("fetched_at").cast("date")
        self._matches = Table(spark, f"{folder}/matches", partition=fetch_date)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        listing = F.struct("listed_at", "listed_engagement")
        hourly_listings = save(
            filter_not_null(self._reports, "username")
            .groupBy("username", F.col("run_at").alias("listed_at"))
            .agg(F.max("engagement").alias("listed_engagement"))
            .groupBy("username", time_bucket("listed_at", HOUR).alias("hour"))
            .agg(F.collect_list(listing).alias("listings"))
        ).rows

        def append_matches(tweets: DataFrame, idempotency_key: IdempotencyKey) -> None:
            hourly_df = tweets.withColumn("hour", time_bucket("fetched_at", HOUR))
            listings_as_of_fetch = F.filter(
                "listings", lambda x: x.listed_at <= F.col("fetched_at")
            )
            matches = (
                join_lookup(
                    hourly_df,
                    listings_in_force(hourly_listings, hourly_df),
                    ["username", "hour"],
                )
                .withColumn("latest", F.array_max(listings_as_of_fetch))
                .filter("latest IS NOT NULL")
                .select(*tweets.columns, "latest.*")
            )
            self._matches.append(self._matches.clustered(matches), idempotency_key)
            self._matches.compact()

        tweet_stream = stream.select("id_str", "username", "created_at", "fetched_at")
        return {
            "matches": foreach_batch_sink(
                filter_not_null(tweet_stream, "username"), "append", append_matches
            )
        }

    def result(self) -> DataFrame:
        return self._matches.read()


def listings_in_force(by_hour: DataFrame, tweets: DataFrame) -> DataFrame:
    """Return ``listings`` for each ``username`` and ``hour`` in the tweets, plus the preceding one.

    The latest listing is forward-filled to avoid comparing each tweet with the full history.
    """
    preceding_window = Window.partitionBy("username").orderBy("hour")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_listing = F.array(F.max(F.array_max("listings")).over(preceding_window))
    return (
        tweets.select("username", "hour", F.lit(True).alias("is_asked"))
        .unionByName(by_hour, allowMissingColumns=True)
        .groupBy("username", "hour")
        .agg(
            *alias_columns(
                is_asked=F.bool_or("is_asked"),
                listings=F.flatten(F.collect_list("listings")),
            )
        )
        .withColumn("listings", F.array_compact(F.concat(previous_listing, "listings")))
        .filter("is_asked AND size(listings) > 0")
        .drop("is_asked")
    )


class BurstAlertJob(StreamJob):
    """Maintains one alert per account and sliding window with at least ``least_posts`` posts.

    Deduplication state never expires, so a refetched post counts once however late it arrives; use
    the RocksDB state store. Alerts are upserted, so a growing burst updates its existing alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        least_posts: int = 5,
        window: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, folder)
        self._least_posts = least_posts
        self._window = F.window("created_at", window, slide)
        window_date = F.col("window_start").cast("date")
        self._alerts = Table(spark, f"{folder}/alerts", partition=window_date)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        bursts = (
            deduplicate_within_batches(
                filter_not_null(stream, *POST_KEY).select(*POST_KEY)
            )
            .dropDuplicates()
            .groupBy("username", self._window.start.alias("window_start"))
            .agg(F.count("*").alias("posts"))
            .filter(F.col("posts") >= self._least_posts)
        )
        return {"alerts": foreach_batch_sink(bursts, "update", self._record)}

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _record(self, bursts: DataFrame, _: IdempotencyKey) -> None:
        upsert(self._alerts, bursts, ["username", "window_start"], ["posts"])


class FlagChangeAlertJob(StreamJob):
    """Emits alerts in each micro-batch for accounts that ``gained`` or ``lost`` the buzzer flag.

    Each alert includes the ``refresh`` number, the latest fetch time processed (``as_of``), the
    account's engagement and the threshold. The current flag state is derived from the alerts
    table itself, so the two stay consistent after a restart.
    """

    _COLUMNS = (
        "refresh bigint, as_of timestamp_ntz, username string, change string, "
        "engagement bigint, threshold double"
    )

    def __init__(self, spark: SparkSession, folder: str, factor: float = BUZZER_FACTOR):
        super().__init__(spark, folder)
        self._factor = factor
        self._alerts = Table(spark, f"{folder}/alerts")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self._alerts.create(StructType.fromDDL(self._COLUMNS))
        accounts = (
            filter_not_null(stream, "username")
            .groupBy("username")
            .agg(
                *alias_columns(
                    engagement=F.sum(row_engagement()), fetched_at=F.max("fetched_at")
                )
            )
        )
        return {"alerts": foreach_batch_sink(accounts, "complete", self._announce)}

    def result(self) -> DataFrame:
        return self._alerts.read()

    def holders(self) -> DataFrame:
        """Return the currently flagged usernames: those whose latest alert is ``gained``."""
        has_flag = F.max_by(F.col("change") == "gained", "refresh").alias("has_flag")
        return (
            self.result()
            .groupBy("username")
            .agg(has_flag)
            .filter("has_flag")
            .select("username")
        )

    def _announce(self, accounts: DataFrame, idempotency_key: IdempotencyKey) -> None:
        global_aggs = alias_columns(
            as_of=F.max("fetched_at"),
            cutoff=mean_cutoff("engagement", self._factor),
            threshold=self._factor * exact_mean("engagement"),
        )
        is_buzzer = F.col("engagement") > F.col("overall.cutoff")
        changes = (
            self.holders()
            .withColumn("was_buzzer", F.lit(True))
            .join(accounts, "username", "right")
            .withColumn(
                "overall",
                accounts.agg(F.struct(*global_aggs).alias("overall")).scalar(),
            )
            .filter(is_buzzer != F.col("was_buzzer").isNotNull())
        )
        alerts = changes.select(
            F.lit(idempotency_key.number + 1).cast("bigint").alias("refresh"),
            "overall.as_of",
            "username",
            F.when(is_buzzer, "gained").otherwise("lost").alias("change"),
            "engagement",
            "overall.threshold",
        )
        self._alerts.append(alerts, idempotency_key)
        self._alerts.compact()
