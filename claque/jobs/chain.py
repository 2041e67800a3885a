"""Run the detection, join and load stages as a single job."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from claque import schemas
from claque.functions.fernet import Key
from claque.jobs.detect import DetectionPipeline
from claque.jobs.join import join_reports
from claque.jobs.load import LOADED, LoadOutcome, load_files, output_files
from claque.operators.accounts import BUZZER_FACTOR
from claque.plans.parallel import parallel_map
from claque.plans.runs import Run
from claque.sources.warehouse import KNOWN_KEY, Warehouse


def run_raw_to_warehouse(
    spark: SparkSession,
    source: str,
    output_dir: str,
    warehouse: Warehouse,
    key: Key,
    factor: float = BUZZER_FACTOR,
    time_formats: Sequence[str] = (),
) -> list[LoadOutcome]:
    """Process raw exports into CSV files in ``output_dir`` and load the four warehouse tables.

    Rerunning after an interruption resumes the unfinished stages, unless the source has changed.
    Loads are idempotent: completed loads are skipped, and a load that committed just before the
    interruption counts as loaded if its keys exist and the table grew by exactly its row count.
    """
    pipeline = DetectionPipeline(
        spark,
        source,
        output_dir,
        key,
        factor,
        key_every_tweet=True,
        time_formats=time_formats,
    )
    paths = output_files(output_dir)

    def run_join() -> None:
        report_paths = paths[schemas.POTENTIAL_BUZZERS], paths[schemas.USER_ACTIVITY]
        join_reports(spark, *report_paths, paths[schemas.BUZZERS_USER_ACTIVITY])

    def append_batch(spec: schemas.TableSpec, rows_before: int) -> list[LoadOutcome]:
        def is_already_committed(load: LoadOutcome) -> bool:
            return (
                load.outcome == KNOWN_KEY
                and load.table_rows == rows_before + load.batch_rows
            )

        loads = load_files(spark, warehouse, {spec: paths[spec]})
        return [
            load._replace(outcome=LOADED) if is_already_committed(load) else load
            for load in loads
        ]

    def load_table(spec: schemas.TableSpec) -> list[LoadOutcome]:
        warehouse.create(spec)
        rows_before = run.stage(f"count_{spec.name}", lambda: warehouse.size(spec))
        return run.stage(f"load_{spec.name}", lambda: append_batch(spec, rows_before))

    with Run(
        spark, f"{output_dir}/_runs", {"job": "chain", **pipeline.parameters}
    ) as run:
        pipeline.run_stages(run)
        run.stage("join", run_join)
        loads = parallel_map(spark, load_table, paths)
    return [LoadOutcome(*outcome) for outcomes in loads for outcome in outcomes]
