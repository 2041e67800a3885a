"""Entry points that run the batch jobs on a dataset directory.

Each call writes to a new directory under ``spark.checkpoint.dir`` and returns the published output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claque import schemas
from claque.functions.fernet import Key
from claque.functions.times import ISO, SPREADSHEET
from claque.jobs import chain, detect, join, readmit
from claque.jobs.ingest import Snapshot
from claque.jobs.reports import Reports
from claque.operators.accounts import find_buzzers, join_activity, user_activity
from claque.plans.sizing import ensure_parallelism
from claque.plans.workspace import checkpoint, new_scratch_path, save
from claque.privacy import sample_keys
from claque.sources.csv import read_csv, write_single_csv
from claque.sources.dataset import read_table, read_tweets, table_path
from claque.sources.tables import CsvTable

JDBC_URL_SETTING = "spark.claque.jdbc.url"


def detect_buzzers_job(
    spark: SparkSession, data_dir: str, key: Key = sample_keys.CURRENT_KEY
) -> DataFrame:
    """Run the detection pipeline on the raw exports and return the published buzzer report."""
    source = table_path(data_dir, "raw_tweets")
    return detect.detect_buzzers(
        spark, source, new_scratch_path(spark, "detection"), key
    )


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw records into a typed snapshot and return the valid rows with their image URLs."""
    snapshot = Snapshot(spark, new_scratch_path(spark, "snapshot"))
    snapshot.ingest(
        read_table(spark, data_dir, "raw_tweets"), expected_extras=["image_url"]
    )
    return snapshot.tweets().select("record_id", *schemas.TWEET.names, "image_url")


def readmit_records_job(
    spark: SparkSession, data_dir: str, time_formats: Sequence[str] = (ISO, SPREADSHEET)
) -> DataFrame:
    """Ingest strictly, reparse rejected records with ``time_formats`` and return the changes."""
    output_dir = new_scratch_path(spark, "readmission")
    Snapshot(spark, f"{output_dir}/snapshot").ingest(
        read_table(spark, data_dir, "raw_tweets")
    )
    return readmit.readmit_records(spark, output_dir, time_formats)


def user_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish account totals by descending engagement and return them with row numbers."""
    reports = Reports(spark, new_scratch_path(spark, "reports"))
    return reports.publish_activity(user_activity(read_tweets(spark, data_dir)))


def potential_buzzers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the accounts with more than three times the mean engagement."""
    reports = Reports(spark, new_scratch_path(spark, "reports"))
    reports.publish_buzzers(user_activity(read_tweets(spark, data_dir)))
    return reports.buzzers.read()


def buzzers_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joined report directly from the tweets, without intermediate report files."""
    activity_df = checkpoint(user_activity(read_tweets(spark, data_dir)))
    return join_activity(find_buzzers(activity_df), activity_df)


def joined_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 buzzers by engagement, matching the join job's preview."""
    return join.get_preview_rows(buzzers_user_activity(spark, data_dir))


def join_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join job on both reports of every historical run and return the joined rows."""
    reports_dir = new_scratch_path(spark, "report-runs")
    buzzers_df = read_table(spark, data_dir, "buzzer_reports")
    join.export_runs(
        buzzers_df, read_table(spark, data_dir, "activity_reports"), reports_dir
    )
    return join.join_runs(spark, reports_dir)


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tweets as CSV and read them back by column name."""
    csv_table = CsvTable(spark, new_scratch_path(spark, "export"))
    csv_table.replace(ensure_parallelism(read_tweets(spark, data_dir)))
    return read_csv(spark, csv_table.folders(), schemas.FETCHED_TWEET)


def single_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the buzzer report as a single named file sorted by username, and read it back."""
    path = f"{new_scratch_path(spark, 'export')}/potential_buzzers.csv"
    with save(user_activity(read_tweets(spark, data_dir))) as activity_df:
        write_single_csv(find_buzzers(activity_df), path, order_by=["username"])
    return join.read_report(spark, path, schemas.BUZZER_REPORT)
