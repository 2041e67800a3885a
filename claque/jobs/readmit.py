"""Reprocess records rejected for their timestamp format and update account engagement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claque.jobs.ingest import Snapshot
from claque.jobs.reports import Reports
from claque.operators.accounts import (
    BUZZER_FACTOR,
    is_above_mean,
    account_totals,
    with_engagement,
)
from claque.operators.columns import alias_columns
from claque.operators.posts import row_engagement
from claque.plans.workspace import save


def readmit_records(
    spark: SparkSession,
    output_dir: str,
    time_formats: Sequence[str],
    factor: float = BUZZER_FACTOR,
) -> DataFrame:
    """Readmit quarantined records that parse with ``time_formats`` and overwrite the reports.

    The exports are not reread and the protected copy is unchanged. Returns each account's
    ``readmitted`` count, latest readmitted post timestamp, ``engagement``, and buzzer flags as
    ingested and after readmission, each against its own mean. Idempotent, even after a failure.
    """
    snapshot = Snapshot(spark, f"{output_dir}/snapshot")
    snapshot.readmit(time_formats)
    is_readmitted = F.col("is_readmitted")
    agg_exprs = alias_columns(
        readmitted=F.count_if(is_readmitted),
        last_readmitted_at=F.max(F.when(is_readmitted, F.col("created_at"))),
        earlier_engagement=F.sum(F.when(~is_readmitted, row_engagement())),
    )
    accounts_df = save(
        with_engagement(account_totals(snapshot.tweets_by_origin(), *agg_exprs))
    ).rows
    Reports(spark, output_dir, factor).publish_computed(accounts_df)
    flags = alias_columns(
        was_buzzer=F.coalesce(
            is_above_mean(accounts_df, "earlier_engagement", factor), F.lit(False)
        ),
        is_buzzer=is_above_mean(accounts_df, factor=factor),
    )
    return accounts_df.select(
        "username", "readmitted", "last_readmitted_at", "engagement", *flags
    )
