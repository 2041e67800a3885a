"""Run the data quality checks on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from claque import schemas
from claque.operators.records import parse_records, rejected
from claque.plans.sizing import ensure_parallelism
from claque.plans.workspace import new_scratch_path
from claque.quality import deliveries, exports, snapshot
from claque.sources.dataset import read_table, read_tweets, require_tables
from claque.sources.tables import Table

_LOAD_INPUTS = {
    "buzzer_reports": schemas.POTENTIAL_BUZZERS,
    "activity_reports": schemas.USER_ACTIVITY,
    "encrypted_tweets": schemas.ENCRYPTED_DATA,
}


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and value counts by type for each column of each raw export."""
    return exports.infer_types(
        ensure_parallelism(read_table(spark, data_dir, "raw_tweets"))
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unparseable raw records and rejection reasons to a quarantine table and return it."""
    records = ensure_parallelism(read_table(spark, data_dir, "raw_tweets"))
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    quarantine.replace(rejected(parse_records(records)))
    return quarantine.read()


def check_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's inputs with row and key counts. Fails on a missing table or column."""
    require_tables(spark, data_dir, list(_LOAD_INPUTS))
    return deliveries.build_inventory(_load_inputs(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, duplicate and redelivered primary keys in the load inputs."""
    return deliveries.find_key_violations(_load_inputs(spark, data_dir))


def load_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in the load inputs that are incompatible with their warehouse types."""
    return deliveries.find_type_violations(_load_inputs(spark, data_dir))


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between each run's activity report and buzzer report."""
    activity = read_table(spark, data_dir, "activity_reports")
    return deliveries.reconcile(activity, read_table(spark, data_dir, "buzzer_reports"))


def tweet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct, blank and negative values in each tweet column."""
    return snapshot.profile_columns(ensure_parallelism(read_tweets(spark, data_dir)))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tweet ingestion latency per posting date against the five-minute refresh interval."""
    return snapshot.arrival_delays(read_tweets(spark, data_dir))


def _load_inputs(spark: SparkSession, data_dir: str) -> list[deliveries.LoadInput]:
    return [
        deliveries.LoadInput(name, read_table(spark, data_dir, name), spec)
        for name, spec in _LOAD_INPUTS.items()
    ]
