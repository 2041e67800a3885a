"""Validate each run's output files before they are joined and loaded."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claque.functions.numbers import mean_cutoff, total
from claque.jobs.load import misfits
from claque.operators.accounts import BUZZER_FACTOR, TOTAL_COLUMNS
from claque.operators.columns import alias_columns, union_all
from claque.operators.posts import filter_not_null
from claque.operators.skew import join_lookup
from claque.schemas import TableSpec


class LoadInput(NamedTuple):
    """Input rows for one target table, from multiple runs identified by ``run_at``."""

    name: str
    rows: DataFrame
    spec: TableSpec


def build_inventory(inputs: Sequence[LoadInput]) -> DataFrame:
    """Report each input's presence, row count and key count per run, and the first missing input."""

    def build_input_stats(name: str) -> Column:
        is_input = F.col("input_name") == name
        row_count = total(F.when(is_input, F.col("row_count")))
        key_count = F.count(F.when(is_input, F.col("key_value")))
        return F.struct(
            *alias_columns(
                input_name=F.lit(name),
                is_present=row_count > 0,
                row_count=row_count,
                distinct_keys=key_count,
            )
        )

    input_stats = F.array(*(build_input_stats(source.name) for source in inputs))
    runs = _key_counts(inputs).groupBy("run_at").agg(input_stats.alias("inputs"))
    first_missing = F.get(
        F.filter("inputs", lambda stats: ~stats.is_present), 0
    ).input_name
    return runs.select(
        "run_at", F.inline("inputs"), first_missing.alias("first_missing")
    )


def find_key_violations(inputs: Sequence[LoadInput]) -> DataFrame:
    """Return keys that are null, duplicated within a run, or already delivered by an earlier run."""
    first_run = F.min("run_at").over(Window.partitionBy("input_name", "key_value"))
    has_key = F.col("key_value").isNotNull()
    reasons = F.array(
        F.when(~has_key, "null_key"),
        F.when(has_key & (F.col("row_count") > 1), "repeated_key"),
        F.when(has_key & (F.col("run_at") > F.col("first_run")), "earlier_run"),
    )
    return (
        _key_counts(inputs)
        .withColumn("first_run", first_run)
        .withColumn("reason", F.explode(reasons))
        .filter(F.col("reason").isNotNull())
        .select("input_name", "run_at", "key_value", "reason", "row_count")
    )


def find_type_violations(inputs: Sequence[LoadInput]) -> DataFrame:
    """Return one row per value incompatible with its warehouse column type, without a shuffle."""

    def find_violations(source: LoadInput) -> DataFrame:
        violations = (
            F.when(
                condition,
                F.struct(
                    *alias_columns(column_name=F.lit(column), reason=F.lit(reason))
                ),
            )
            for column, reason, condition in misfits(source.rows, source.spec)
        )
        return source.rows.select(
            *_lineage_columns(source), F.inline(F.array_compact(F.array(*violations)))
        )

    return union_all(map(find_violations, inputs))


def reconcile(
    activity: DataFrame, buzzers: DataFrame, factor: float = BUZZER_FACTOR
) -> DataFrame:
    """Reconcile each run's activity and buzzer reports, returning the first mismatch per account.

    In priority order, the findings are ``repeated`` (duplicated in either report), ``no_activity``
    (buzzer with no activity row), ``unlisted`` (above the run's threshold but not listed),
    ``not_high`` (listed but not above the threshold) and ``differs`` (metrics do not match).
    """
    activity = filter_not_null(activity, "username")
    buzzers = filter_not_null(buzzers, "username")
    cutoffs = activity.groupBy("run_at").agg(
        mean_cutoff("engagement", factor).alias("cutoff")
    )
    joined_df = _aggregate_by_account(activity, "activity").join(
        _aggregate_by_account(buzzers, "buzzer"), ["run_at", "username"], "full"
    )
    exceeds_cutoff = F.coalesce(
        F.col("activity_engagement") > F.col("cutoff"), F.lit(False)
    )
    finding = (
        F.when(F.greatest("activity_rows", "buzzer_rows") > 1, "repeated")
        .when(F.col("activity_rows").isNull(), "no_activity")
        .when(F.col("buzzer_rows").isNull(), F.when(exceeds_cutoff, "unlisted"))
        .when(~exceeds_cutoff, "not_high")
        .when(F.col("activity_figures") != F.col("buzzer_figures"), "differs")
    )
    return (
        join_lookup(joined_df, cutoffs, "run_at", "left")
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .select(
            "run_at", "username", "finding", "activity_engagement", "buzzer_engagement"
        )
    )


def _lineage_columns(source: LoadInput) -> list[Column]:
    key = F.col(source.spec.key)
    return alias_columns(
        input_name=F.lit(source.name), run_at=F.col("run_at"), key_value=key
    )


def _key_counts(inputs: Sequence[LoadInput]) -> DataFrame:
    keys_df = union_all(
        source.rows.select(*_lineage_columns(source)) for source in inputs
    )
    return keys_df.groupBy("input_name", "run_at", "key_value").agg(
        F.count("*").alias("row_count")
    )


def _aggregate_by_account(report: DataFrame, prefix: str) -> DataFrame:
    metrics = F.array(*(F.max(name) for name in (*TOTAL_COLUMNS, "engagement")))
    return report.groupBy("run_at", "username").agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.max("engagement").alias(f"{prefix}_engagement"),
        metrics.alias(f"{prefix}_figures"),
    )
