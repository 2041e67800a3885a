"""Publish the activity report and the buzzer report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claque import schemas
from claque.operators.accounts import BUZZER_FACTOR, activity_order, find_buzzers
from claque.operators.ordering import with_row_numbers
from claque.plans.parallel import run_concurrently
from claque.plans.workspace import save
from claque.sources.csv import round_trip_csv_reader
from claque.sources.tables import Report


class Reports:
    """The activity and buzzer reports, each with its current version in a ``latest`` subdirectory.

    A report's rows are globally sorted when its CSV files are read in filename order.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, factor: float = BUZZER_FACTOR
    ):
        self.activity = Report(spark, f"{output_dir}/{schemas.USER_ACTIVITY.name}")
        self.buzzers = Report(spark, f"{output_dir}/{schemas.POTENTIAL_BUZZERS.name}")
        self.factor = factor

    def publish(self, activity_df: DataFrame) -> None:
        """Overwrite both reports, computing ``activity_df`` only once."""
        with save(activity_df.select(*schemas.ACTIVITY_REPORT.names)) as accounts_df:
            self.publish_computed(accounts_df)

    def publish_computed(self, activity_df: DataFrame) -> None:
        """Overwrite both reports from activity that is already cached or stored."""
        accounts_df = activity_df.select(*schemas.ACTIVITY_REPORT.names)
        run_concurrently(
            activity_df.sparkSession,
            lambda: self.activity.replace(accounts_df.orderBy(*activity_order())),
            lambda: self._replace_buzzers(accounts_df),
        )

    def publish_buzzers(self, activity_df: DataFrame) -> None:
        """Overwrite only the buzzer report."""
        with save(activity_df) as accounts_df:
            self._replace_buzzers(accounts_df)

    def publish_activity(self, activity_df: DataFrame) -> DataFrame:
        """Overwrite only the activity report and return it with row numbers in ``report_row``."""
        numbered_df = with_row_numbers(activity_df, activity_order(), "report_row")
        self.activity.replace(numbered_df.drop("report_row"))
        return numbered_df

    def flagged_activity(self) -> DataFrame:
        """Read the ``latest`` activity and set ``is_buzzer`` for accounts in the buzzer report."""
        spark = self.activity.spark
        activity_df = (
            round_trip_csv_reader(spark)
            .schema(schemas.ACTIVITY_REPORT)
            .load(self.activity.latest)
        )
        buzzers_df = (
            round_trip_csv_reader(spark)
            .schema(schemas.BUZZER_REPORT)
            .load(self.buzzers.latest)
        )
        flags_df = buzzers_df.select("username", F.lit(True).alias("is_buzzer"))
        return activity_df.join(flags_df, "username", "left").fillna(
            False, ["is_buzzer"]
        )

    def _replace_buzzers(self, accounts_df: DataFrame) -> None:
        self.buzzers.replace(find_buzzers(accounts_df, self.factor).orderBy("username"))
