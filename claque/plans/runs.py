"""Multi-stage jobs that resume from the point of failure."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from claque.sources import files

log = logging.getLogger(__name__)


class Run:
    """A resumable job run that records each completed stage in a journal directory.

    If the journal's latest run is incomplete and has the same ``parameters``, it is resumed.
    Otherwise a new run starts and every stage is rerun. Exiting the ``with`` block without an
    exception marks the run as finished.
    """

    def __init__(
        self, spark: SparkSession, journal_dir: str, parameters: dict[str, Any]
    ):
        self._spark = spark
        run_ids = files.list_names(spark, journal_dir)
        latest_run_id = int(run_ids[-1]) if run_ids else 0
        self._folder = f"{journal_dir}/{latest_run_id:08d}"
        is_incomplete = self._has("parameters") and not self._has("finished")
        if (
            not is_incomplete
            or files.read_json(spark, self._note("parameters")) != parameters
        ):
            self._folder = f"{journal_dir}/{latest_run_id + 1:08d}"
            files.create_json(spark, self._note("parameters"), parameters)

    def stage(self, name: str, func: Callable[[], Any]) -> Any:
        """Run the stage unless this run has completed it, and return its JSON-serializable result.

        ``func`` must be idempotent: it is rerun if the job fails before its result is recorded.
        """
        if self._has(name):
            log.info("Stage %s is already done", name)
            return files.read_json(self._spark, self._note(name))
        log.info("Stage %s starts", name)
        result = func()
        files.create_json(self._spark, self._note(name), result)
        return result

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            files.create_json(self._spark, self._note("finished"), None)

    def _note(self, name: str) -> str:
        return f"{self._folder}/{name}.json"

    def _has(self, name: str) -> bool:
        return files.exists(self._spark, self._note(name))
