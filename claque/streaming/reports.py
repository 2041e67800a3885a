"""Streaming aggregations that are updated as tweets arrive.

Tweets can arrive weeks late and must still be counted, so none of these jobs uses a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claque.functions.numbers import total
from claque.functions.times import HOUR, to_epoch_micros
from claque.jobs.reports import Reports
from claque.maintenance.totals import RunningTotals
from claque.maintenance.upserts import tweet_table
from claque.operators.accounts import (
    BUZZER_FACTOR,
    TOTAL_COLUMNS,
    account_totals,
    with_engagement,
)
from claque.operators.columns import alias_columns
from claque.operators.posts import filter_not_null, row_engagement
from claque.plans.sizing import fits_broadcast
from claque.plans.workspace import cached
from claque.sources.tables import IdempotencyKey, Table
from claque.streaming.runtime import StreamJob, foreach_batch_sink


class ReportRefreshJob(StreamJob):
    """Keeps the activity and buzzer reports up to date; ``result`` returns the buzzer report.

    The state is three counters per account. Any tweet can shift the mean, so an account can lose
    its flag without posting. Both reports are therefore fully overwritten on every refresh.
    """

    def __init__(self, spark: SparkSession, folder: str, factor: float = BUZZER_FACTOR):
        super().__init__(spark, folder)
        self.reports = Reports(spark, folder, factor)

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        def publish_reports(totals_df: DataFrame, _: IdempotencyKey) -> None:
            self.reports.publish_computed(with_engagement(totals_df))

        return {
            "reports": foreach_batch_sink(
                account_totals(stream_df), "complete", publish_reports
            )
        }

    def result(self) -> DataFrame:
        return self.reports.buzzers.read()


class DeduplicatedActivityJob(StreamJob):
    """Maintains account totals using only the latest fetch of each tweet.

    Applied fetches are stored in a table. Each batch looks up its tweets in the affected ID-range
    partitions, appends the fetches that supersede stored ones, and adds the deltas to the totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._readings = tweet_table(spark, f"{folder}/readings")
        self._totals = RunningTotals(spark, f"{folder}/totals")

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Structs compare field by field, so this order determines which fetch of a tweet is kept.
        reading_fields = alias_columns(
            fetched_at=F.col("fetched_at"),
            retweet_count=F.zeroifnull("retweet_count"),
            reply_count=F.zeroifnull("reply_count"),
            tweet_count=F.col("full_text").isNotNull().cast("bigint"),
        )
        fetches_df = filter_not_null(stream_df, "username", "id_str").select(
            "username", "id_str", F.struct(*reading_fields).alias("reading")
        )
        return {"totals": foreach_batch_sink(fetches_df, "append", self._apply)}

    def result(self) -> DataFrame:
        return self._totals.activity()

    def _apply(self, batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        key_columns = ["username", "id_str"]
        self._readings.create(batch_df.schema)
        existing_df = self._readings.read(self._readings.partitions_of(batch_df))
        if fits_broadcast(batch_keys_df := batch_df.select(*key_columns)):
            existing_df = existing_df.join(
                F.broadcast(batch_keys_df), key_columns, "left_semi"
            )
        changed_df = (
            existing_df.withColumn("earlier", F.col("reading"))
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*key_columns)
            .agg(*alias_columns(reading=F.max("reading"), earlier=F.max("earlier")))
            .filter("reading IS DISTINCT FROM earlier")
        )
        delta_columns = [
            (F.col("reading")[name] - F.zeroifnull(F.col("earlier")[name])).alias(name)
            for name in TOTAL_COLUMNS
        ]
        # Commit totals first: a retry computes the same deltas until the readings are committed.
        with cached(changed_df):
            self._totals.add(
                changed_df.select("username", *delta_columns), idempotency_key
            )
            self._readings.append(
                self._readings.clustered(changed_df.drop("earlier")), idempotency_key
            )
        self._readings.compact()


class WindowTotalsJob(StreamJob):
    """Aggregates row counts and engagement by event-time (``created_at``) window.

    Late rows are counted and stored separately. Lateness depends on a row's ``fetched_at`` rather
    than on processing order, so a replay or a backlog produces the same totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "5 minutes",
        late_hours: float = 1,
    ):
        super().__init__(spark, folder)
        self._window = window_duration
        self._late_hours = late_hours
        self._totals = Table(spark, f"{folder}/totals")

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        timestamped_df = filter_not_null(stream_df, "created_at")
        is_late = (
            to_epoch_micros("fetched_at") - to_epoch_micros("created_at")
            > self._late_hours * HOUR
        )
        window = F.window("created_at", self._window)
        totals_df = timestamped_df.groupBy(window.start.alias("window_start")).agg(
            *alias_columns(
                timely_rows=F.count_if(~is_late),
                late_rows=F.count_if(is_late),
                engagement=total(F.when(~is_late, row_engagement())),
            )
        )
        return {
            "totals": foreach_batch_sink(totals_df, "complete", self._totals.replace),
            "late_rows": self.append_to("late_rows", timestamped_df.filter(is_late)),
        }

    def result(self) -> DataFrame:
        return self._totals.read()

    def late_rows(self) -> DataFrame:
        """Return the late rows with all of their columns."""
        return self.appended("late_rows", self.schema)
