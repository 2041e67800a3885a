"""End-to-end detection as a single streaming query over a landing directory of CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claque import schemas
from claque.functions.fernet import FernetKey, Key
from claque.jobs.reports import Reports
from claque.maintenance.totals import RunningTotals
from claque.operators.accounts import BUZZER_FACTOR, account_totals
from claque.operators.records import parse_records, readable, rejected
from claque.plans.parallel import run_concurrently
from claque.plans.workspace import cached
from claque.privacy.protection import protect
from claque.sources.dataset import create_empty_df
from claque.sources.tables import CsvTable, IdempotencyKey, Table
from claque.streaming.csv_feed import stream_new_files, read_raw_records
from claque.streaming.runtime import EVERY_FIVE_MINUTES, Trigger, foreach_batch_sink


def start_detection_stream(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    key: Key,
    trigger: Trigger = EVERY_FIVE_MINUTES,
    factor: float = BUZZER_FACTOR,
    time_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Start or resume detection on the CSV files in ``landing``, which must arrive atomically.

    Each micro-batch is parsed once. Under ``output_dir``, tweets are appended to ``encrypted_data``
    and added to the per-account ``totals``, malformed records go to ``rejected``, and both reports
    are overwritten. Processed files are never reread, and only ``rejected`` has plaintext ID
    columns. Each table tracks its committed batches, so retries after a restart are idempotent.
    """
    key = FernetKey.of(key)
    encrypted_table = CsvTable(spark, f"{output_dir}/{schemas.ENCRYPTED_DATA.name}")
    quarantine_table = Table(spark, f"{output_dir}/rejected")
    totals = RunningTotals(spark, f"{output_dir}/totals")
    reports = Reports(spark, output_dir, factor)

    def process_batch(files_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(
            parse_records(read_raw_records(spark, files_df), (), time_formats)
        ) as parsed_df:
            tweets_df = readable(parsed_df).drop("record_id")
            run_concurrently(
                spark,
                lambda: quarantine_table.append(rejected(parsed_df), idempotency_key),
                lambda: encrypted_table.append(
                    protect(tweets_df, key), idempotency_key
                ),
                lambda: totals.add(account_totals(tweets_df), idempotency_key),
            )
        reports.publish_computed(totals.activity())
        quarantine_table.compact()

    if not (reports.activity.exists() and reports.buzzers.exists()):
        reports.publish_computed(create_empty_df(spark, schemas.ACTIVITY_REPORT))
    sink = foreach_batch_sink(
        stream_new_files(spark, landing), "append", process_batch
    ).trigger(**trigger)
    return sink.start(checkpointLocation=f"{output_dir}/_checkpoints/detection")
