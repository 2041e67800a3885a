"""Command-line interface. Keys and passwords come from the environment, never from arguments."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from claque import schemas
from claque.catalog import QUERIES
from claque.functions.fernet import FernetKey
from claque.jobs.chain import run_raw_to_warehouse
from claque.jobs.cycles import run_refresh_cycle
from claque.jobs.detect import detect_buzzers
from claque.jobs.join import join_reports
from claque.jobs.load import LOADED, LoadOutcome, load_files, output_files
from claque.jobs.readmit import readmit_records
from claque.operators.accounts import BUZZER_FACTOR
from claque.plans.session import create_session
from claque.plans.workspace import scratch_scope
from claque.sources.database import Database, login_from_environment
from claque.sources.tables import CsvTable, Table
from claque.sources.warehouse import CatalogWarehouse, ParquetWarehouse, Warehouse
from claque.streaming.alerts import BurstAlertJob, FlagChangeAlertJob, WatchlistJob
from claque.streaming.csv_feed import CsvFeed
from claque.streaming.detection import start_detection_stream
from claque.streaming.ingest import EncryptedIngestJob
from claque.streaming.reports import (
    DeduplicatedActivityJob,
    ReportRefreshJob,
    WindowTotalsJob,
)
from claque.streaming.runtime import EVERY_FIVE_MINUTES, AVAILABLE_NOW, StreamJob

EXIT_BAD_INPUT = 2
EXIT_LOAD_REJECTED = 3

Options = argparse.Namespace

_STREAMS: dict[str, Callable[[SparkSession, Options], StreamJob]] = {
    "reports": lambda spark, options: ReportRefreshJob(
        spark, options.output, options.factor
    ),
    "activity": lambda spark, options: DeduplicatedActivityJob(spark, options.output),
    "windows": lambda spark, options: WindowTotalsJob(spark, options.output),
    "flags": lambda spark, options: FlagChangeAlertJob(
        spark, options.output, options.factor
    ),
    "bursts": lambda spark, options: BurstAlertJob(spark, options.output),
    "watchlist": lambda spark, options: _create_watchlist(spark, options),
    "protect": lambda spark, options: EncryptedIngestJob(
        spark, options.output, _key("key")
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claque").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except (FileNotFoundError, ValueError) as error:
        print(f"claque: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT


def _detect(options: Options) -> None:
    """Ingest raw exports, write the encrypted copy and publish both reports."""
    key, spark = _key("key"), _spark(options)
    job_args = options.factor, options.key_every_tweet, options.time_format
    detect_buzzers(spark, options.source, options.output, key, *job_args).show()


def _join(options: Options) -> None:
    """Join the buzzer report to the activity report and write a single CSV file."""
    join_reports(
        _spark(options), options.buzzers, options.activity, options.output_file
    )


def _load(options: Options) -> int:
    """Append the four files of an output folder to the warehouse tables."""
    spark = _spark(options)
    return _report(
        load_files(
            spark, _create_warehouse(spark, options), output_files(options.output)
        )
    )


def _chain(options: Options) -> int:
    """Run detect, join and load as a single pipeline."""
    key, spark = _key("key"), _spark(options)
    warehouse = _create_warehouse(spark, options)
    job_args = options.factor, options.time_format
    return _report(
        run_raw_to_warehouse(
            spark, options.source, options.output, warehouse, key, *job_args
        )
    )


def _cycle(options: Options) -> int:
    """Run detect, join and load as separate jobs, and report totals for every file and table."""
    key, spark = _key("key"), _spark(options)
    results = run_refresh_cycle(
        spark, options.source, options.output, _create_warehouse(spark, options), key
    )
    for table, batch_rows, engagement, outcome, table_rows in results:
        print(
            f"{table}: {outcome} ({batch_rows} rows with engagement {engagement}, {table_rows} in the table)"
        )
    return (
        0 if all(result.outcome == LOADED for result in results) else EXIT_LOAD_REJECTED
    )


@scratch_scope()
def _readmit(options: Options) -> None:
    """Reprocess quarantined records with extra timestamp formats and republish both reports."""
    accounts = readmit_records(
        _spark(options), options.output, options.time_format, options.factor
    )
    accounts.filter("readmitted > 0 OR was_buzzer != is_buzzer").show()


def _watch(options: Options) -> None:
    """Run the full detection pipeline on CSV exports as they arrive in a folder."""
    key, spark = _key("key"), _spark(options)
    trigger = AVAILABLE_NOW if options.once else {"processingTime": options.every}
    job_args = trigger, options.factor, options.time_format
    start_detection_stream(
        spark, options.exports, options.output, key, *job_args
    ).awaitTermination()


def _stream(options: Options) -> None:
    """Run a streaming job on a landing folder."""
    spark = _spark(options)
    job = _STREAMS[options.job](spark, options)
    if options.from_csv:
        job = CsvFeed(job, options.time_format)
    if options.once:
        job.catch_up(options.landing)
    else:
        job.start(options.landing, {"processingTime": options.every})
        spark.streams.awaitAnyTermination()


@scratch_scope()
def _query(options: Options) -> None:
    """Run a query on a dataset folder, and show or publish its result."""
    query = QUERIES[options.name]
    parameters = inspect.signature(query).parameters
    keys = {name: _key(name) for name in parameters if name.endswith("key")}
    spark = _spark(options)
    result = query(spark, options.dataset, **keys)
    if options.publish:
        (CsvTable if options.csv else Table)(spark, options.publish).replace(result)
    else:
        result.show()


def _list_queries(_: Options) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _list_folders(options: Options) -> None:
    """List the folders that hold a published table's current rows."""
    table = Table(_spark(options), options.table)
    if not table.exists():
        raise FileNotFoundError(f"No table has been published at {options.table}")
    for folder in table.superseded() if options.superseded else table.folders():
        print(folder)


def _generate_key(_: Options) -> None:
    """Print a new random key."""
    print(FernetKey.generate().reveal())


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "source": {"help": "a CSV file or folder, or a .parquet table of raw records"},
        "output": {"help": "the job's output folder"},
        "warehouse": {"help": "a folder, a JDBC URL, or catalog:NAMESPACE"},
        "buzzers": {"help": "the buzzer report"},
        "activity": {"help": "the activity report"},
        "output_file": {"help": "the CSV file to publish"},
        "job": {"choices": list(_STREAMS)},
        "landing": {"help": "the folder in which Parquet files arrive"},
        "exports": {"help": "the folder in which CSV exports arrive"},
        "name": {
            "choices": list(QUERIES),
            "metavar": "name",
            "help": "see the command 'list'",
        },
        "dataset": {"help": "a folder of Parquet tables"},
        "table": {"help": "a published table"},
        "--factor": {
            "type": float,
            "default": BUZZER_FACTOR,
            "help": "multiple of the mean",
        },
        "--key-every-tweet": {
            "action": "store_true",
            "help": "give tweets without a conversation ID a token too, so that they can be loaded",
        },
        "--time-format": {
            "action": "append",
            "default": [],
            "help": "a further form of posting times: iso, spreadsheet or a Spark datetime pattern",
        },
        "--from-csv": {
            "action": "store_true",
            "help": "the arriving files are CSV exports",
        },
        "--every": {
            "default": EVERY_FIVE_MINUTES["processingTime"],
            "help": "refresh interval",
        },
        "--once": {
            "action": "store_true",
            "help": "process what has arrived, then stop",
        },
        "--listed": {
            "help": "the Parquet history of buzzer reports, for the watchlist"
        },
        "--publish": {"help": "the table to replace with the result"},
        "--csv": {"action": "store_true", "help": "publish as CSV rather than Parquet"},
        "--superseded": {
            "action": "store_true",
            "help": "list those that can be expired instead",
        },
    }
    stream_options = (
        "--every",
        "--once",
        "--factor",
        "--listed",
        "--from-csv",
        "--time-format",
    )
    commands = {
        "detect": (
            _detect,
            "source",
            "output",
            "--factor",
            "--key-every-tweet",
            "--time-format",
        ),
        "join": (_join, "buzzers", "activity", "output_file"),
        "load": (_load, "output", "warehouse"),
        "all": (_chain, "source", "output", "warehouse", "--factor", "--time-format"),
        "cycle": (_cycle, "source", "output", "warehouse"),
        "readmit": (_readmit, "output", "--time-format", "--factor"),
        "watch": (
            _watch,
            "exports",
            "output",
            "--every",
            "--once",
            "--factor",
            "--time-format",
        ),
        "stream": (_stream, "job", "landing", "output", *stream_options),
        "query": (_query, "name", "dataset", "--publish", "--csv"),
        "list": (_list_queries,),
        "folders": (_list_folders, "table", "--superseded"),
        "new-key": (_generate_key,),
    }
    parser = argparse.ArgumentParser(
        prog="claque", description="Find amplifier accounts in posts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, *arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def _spark(options: Options) -> SparkSession:
    return SparkSession.getActiveSession() or create_session(options.command)


def _key(name: str) -> FernetKey:
    env_var = f"CLAQUE_{name.upper()}"
    try:
        return FernetKey.of(os.environ.get(env_var))
    except ValueError as error:
        raise ValueError(f"{env_var}: {error}") from None


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    if options.warehouse.startswith("catalog:"):
        return CatalogWarehouse(spark, options.warehouse.removeprefix("catalog:"))
    if not options.warehouse.startswith("jdbc:"):
        return ParquetWarehouse(spark, options.warehouse)
    return Database(spark, options.warehouse, login_from_environment())


def _create_watchlist(spark: SparkSession, options: Options) -> WatchlistJob:
    if not options.listed:
        raise ValueError("The watchlist needs --listed")
    reports = spark.read.schema(schemas.DATASET["buzzer_reports"]).parquet(
        options.listed
    )
    return WatchlistJob(spark, options.output, reports)


def _report(results: Sequence[LoadOutcome]) -> int:
    for table, _, outcome, batch_rows, table_rows in results:
        print(
            f"{table}: {outcome} ({batch_rows} rows offered, {table_rows} in the table)"
        )
        if (table, outcome) == (schemas.ENCRYPTED_DATA.name, "null_key"):
            print(
                "Some tweets have no conversation ID; run detect with --key-every-tweet"
            )
    return (
        0 if all(result.outcome == LOADED for result in results) else EXIT_LOAD_REJECTED
    )
