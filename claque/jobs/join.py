"""Join job: join the buzzer and activity reports into a single named CSV file."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claque import schemas
from claque.functions.times import time_literal
from claque.operators.accounts import join_activity
from claque.operators.columns import union_all
from claque.plans.parallel import parallel_map, run_concurrently
from claque.sources import files
from claque.sources.csv import (
    csv_writer,
    round_trip_csv_reader,
    read_csv,
    write_single_csv,
)
from claque.sources.dataset import create_empty_df
from claque.sources.tables import resolve_data_paths

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published report or plain CSV files by column name. ``null`` is a valid username."""
    return read_csv(spark, resolve_data_paths(spark, path), schema, null_markers=())


def get_preview_rows(joined_df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top joined rows by engagement, in a deterministic order."""
    return joined_df.orderBy(F.desc("engagement_buzzers"), *joined_df.columns).limit(
        num_rows
    )


def join_reports(
    spark: SparkSession, buzzers_path: str, activity_path: str, output_file: str
) -> DataFrame:
    """Join the two reports, write ``output_file``, show a preview and return the full result.

    Raises ``FileNotFoundError`` if an input is missing; the buzzer report is checked first.
    """
    files.require_paths(spark, buzzers_path, activity_path)
    buzzers_df = read_report(spark, buzzers_path, schemas.BUZZER_REPORT)
    activity_df = read_report(spark, activity_path, schemas.ACTIVITY_REPORT)
    write_single_csv(
        join_activity(buzzers_df, activity_df), output_file, order_by=["username"]
    )
    published_df = (
        round_trip_csv_reader(spark).schema(schemas.JOINED_REPORT).load(output_file)
    )
    get_preview_rows(published_df).show(PREVIEW_ROWS)
    return published_df


def export_runs(buzzers_df: DataFrame, activity_df: DataFrame, output_dir: str) -> None:
    """Write report histories as one CSV partition per ``run_at``, as ``join_runs`` expects."""

    def write_history(history_df: DataFrame, report_name: str) -> None:
        iso_time_without_colons = F.translate(F.col("run_at").cast("string"), " :", "T")
        output_df = history_df.withColumn("run", iso_time_without_colons)
        csv_writer(output_df.drop("run_at")).partitionBy("run").save(
            f"{output_dir}/{report_name}"
        )

    run_concurrently(
        buzzers_df.sparkSession,
        lambda: write_history(buzzers_df, schemas.POTENTIAL_BUZZERS.name),
        lambda: write_history(activity_df, schemas.USER_ACTIVITY.name),
    )


def join_runs(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Publish one joined file per run and return their union with a ``run_at`` column.

    Runs with a missing report are logged and skipped.
    """
    buzzers_dir = f"{reports_dir}/{schemas.POTENTIAL_BUZZERS.name}"
    activity_dir = f"{reports_dir}/{schemas.USER_ACTIVITY.name}"
    empty_df = create_empty_df(spark, schemas.with_run_at(schemas.JOINED_REPORT))

    def join_run(partition: str) -> DataFrame:
        run_at = partition.removeprefix("run=")
        output_file = f"{reports_dir}/{schemas.BUZZERS_USER_ACTIVITY.name}/{run_at}.csv"
        try:
            joined_df = join_reports(
                spark,
                f"{buzzers_dir}/{partition}",
                f"{activity_dir}/{partition}",
                output_file,
            )
        except FileNotFoundError as error:
            log.warning("Skipping %s. %s", partition, error)
            return empty_df
        return joined_df.withColumn(
            "run_at", time_literal(datetime.fromisoformat(run_at))
        )

    partitions = sorted(
        {*files.list_names(spark, buzzers_dir), *files.list_names(spark, activity_dir)}
    )
    return union_all([empty_df, *parallel_map(spark, join_run, partitions)])
