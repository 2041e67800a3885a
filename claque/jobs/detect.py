"""Detection job: build a protected copy of the tweets and both reports from raw exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claque import schemas
from claque.functions.fernet import FernetKey, Key
from claque.jobs.ingest import Snapshot
from claque.jobs.reports import Reports
from claque.operators.accounts import BUZZER_FACTOR, user_activity
from claque.operators.tokens import MISSING_ID
from claque.plans.parallel import run_concurrently
from claque.plans.runs import Run
from claque.privacy.protection import protect
from claque.sources.exports import listing_digest
from claque.sources.tables import BulkReport


class DetectionPipeline:
    """The detection stages and their outputs, stored under one directory.

    With ``key_every_tweet``, a missing conversation ID is encrypted as a placeholder rather than
    left null, so that the protected copy can be loaded into a table keyed by that token.
    ``time_formats`` lists additional timestamp formats, as accepted by ``try_parse_timestamp``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output_dir: str,
        key: Key,
        factor: float = BUZZER_FACTOR,
        key_every_tweet: bool = False,
        time_formats: Sequence[str] = (),
    ):
        self._spark = spark
        self._source = source
        self._key = FernetKey.of(key)
        self._key_every_tweet = key_every_tweet
        self._time_formats = list(time_formats)
        self.parameters = {
            "source": source,
            "source_files": listing_digest(spark, source),
            "time_formats": self._time_formats,
            "factor": factor,
            "key": self._key.fingerprint(),
            "key_every_tweet": key_every_tweet,
        }
        self.snapshot = Snapshot(spark, f"{output_dir}/snapshot")
        self.protected = BulkReport(
            spark, f"{output_dir}/{schemas.ENCRYPTED_DATA.name}"
        )
        self.reports = Reports(spark, output_dir, factor)

    def run_stages(self, run: Run) -> None:
        """Ingest, then run protect and report concurrently, since both only read the snapshot."""
        run.stage(
            "ingest",
            lambda: self.snapshot.ingest_export(self._source, self._time_formats),
        )
        run_concurrently(
            self._spark,
            lambda: run.stage("protect", self._protect),
            lambda: run.stage("report", self._report),
        )

    def _protect(self) -> None:
        tweets_df = self.snapshot.tweets().drop("record_id")
        if self._key_every_tweet:
            tweets_df = tweets_df.fillna(MISSING_ID, [schemas.ENCRYPTED_DATA.key])
        self.protected.replace(protect(tweets_df, self._key))

    def _report(self) -> None:
        self.reports.publish(user_activity(self.snapshot.tweets()))


def detect_buzzers(
    spark: SparkSession,
    source: str,
    output_dir: str,
    key: Key,
    factor: float = BUZZER_FACTOR,
    key_every_tweet: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Run detection on the exports at ``source`` and return the published buzzer report.

    Overwrites ``snapshot``, ``encrypted_data``, ``user_activity`` and ``potential_buzzers`` in
    ``output_dir``. Rerunning after a failure skips the completed stages, unless the source files
    have changed.
    """
    pipeline = DetectionPipeline(
        spark, source, output_dir, key, factor, key_every_tweet, time_formats
    )
    with Run(
        spark, f"{output_dir}/_runs", {"job": "detect", **pipeline.parameters}
    ) as run:
        pipeline.run_stages(run)
    return pipeline.reports.buzzers.read()
