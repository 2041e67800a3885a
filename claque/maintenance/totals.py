"""Incremental account totals, updated per batch without rescanning historical tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claque.jobs.reports import Reports
from claque.operators.accounts import (
    BUZZER_FACTOR,
    TOTAL_COLUMNS,
    is_above_mean,
    account_totals,
    with_engagement,
)
from claque.operators.posts import row_engagement
from claque.sources.tables import IdempotencyKey, Table


class RunningTotals:
    """Persisted totals per account, including its engagement before the latest update."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def add(self, deltas: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Add per-``username`` deltas to the three totals, at most once per idempotency key."""
        incoming = deltas.withColumn("earlier_engagement", F.lit(None).cast("bigint"))
        if self._table.exists():
            existing = self._table.read().withColumn(
                "earlier_engagement", row_engagement()
            )
            incoming = incoming.unionByName(existing)
        sums = (
            F.sum(name).alias(name) for name in (*TOTAL_COLUMNS, "earlier_engagement")
        )
        self._table.replace(incoming.groupBy("username").agg(*sums), idempotency_key)

    def activity(self) -> DataFrame:
        """Return the activity report for all batches added so far."""
        return with_engagement(self._table.read().drop("earlier_engagement"))

    def flags(self, factor: float = BUZZER_FACTOR) -> DataFrame:
        """Return activity with previous and current buzzer flags, each based on the mean at that time."""
        accounts = with_engagement(self._table.read())
        was_buzzer = F.coalesce(
            is_above_mean(accounts, "earlier_engagement", factor), F.lit(False)
        )
        flags = {
            "was_buzzer": was_buzzer,
            "is_buzzer": is_above_mean(accounts, factor=factor),
        }
        return accounts.withColumns(flags).drop("earlier_engagement")


def refresh(
    totals: RunningTotals, reports: Reports, batch: DataFrame, batch_id: str
) -> None:
    """Add a batch of tweets to the totals, once per ``batch_id``, and overwrite both reports."""
    totals.add(account_totals(batch), IdempotencyKey(batch_id))
    reports.publish(totals.activity())
