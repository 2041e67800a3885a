"""Run a refresh cycle as three independent jobs that share fixed paths, and summarise the loads."""

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claque import schemas
from claque.functions.fernet import Key
from claque.functions.numbers import total
from claque.jobs.detect import detect_buzzers
from claque.jobs.join import join_reports, read_report
from claque.jobs.load import LOADED, load_files, output_files
from claque.operators.posts import row_engagement
from claque.plans.parallel import parallel_map
from claque.sources.tables import LATEST
from claque.sources.warehouse import Warehouse

# Columns shared by all four outputs.
_ENGAGEMENT_SCHEMA = StructType(
    [schemas.TWEET["retweet_count"], schemas.TWEET["reply_count"]]
)


class TableLoadSummary(NamedTuple):
    """File metrics, load outcome and post-load row count for one table."""

    table_name: str
    file_rows: int
    file_engagement: int
    outcome: str
    table_rows: int


def get_output_paths(output_dir: str) -> dict[schemas.TableSpec, str]:
    """Map each table to a path that exposes only its current rows to any CSV reader."""
    paths = output_files(output_dir).items()
    return {
        spec: path if path.endswith(".csv") else f"{path}/{LATEST}"
        for spec, path in paths
    }


def run_refresh_cycle(
    spark: SparkSession, source: str, output_dir: str, warehouse: Warehouse, key: Key
) -> list[TableLoadSummary]:
    """Run the detection, join and load jobs on the current export at ``source``.

    The jobs share only paths, so a scheduler can also run them one at a time. Outputs are
    overwritten, and each is appended to its table atomically. Metrics are read back from the files
    and tables. Every call starts a new load and generates new keys for the protected tweets; use
    ``run_raw_to_warehouse`` for a resumable load.
    """
    paths = get_output_paths(output_dir)
    detect_buzzers(spark, source, output_dir, key, key_every_tweet=True)
    report_paths = paths[schemas.POTENTIAL_BUZZERS], paths[schemas.USER_ACTIVITY]
    join_reports(spark, *report_paths, paths[schemas.BUZZERS_USER_ACTIVITY])
    outcomes = {
        load.table_name: load.outcome for load in load_files(spark, warehouse, paths)
    }

    def build_summary(spec: schemas.TableSpec) -> TableLoadSummary:
        published_df = read_report(spark, paths[spec], _ENGAGEMENT_SCHEMA)
        row_count, engagement = published_df.agg(
            F.count("*"), total(row_engagement())
        ).first()
        outcome = outcomes[spec.name] if row_count else LOADED
        return TableLoadSummary(
            spec.name, row_count, engagement, outcome, warehouse.size(spec)
        )

    return parallel_map(spark, build_summary, paths)
