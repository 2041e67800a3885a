"""Global row numbers and running totals, without moving all rows to a single partition.

The rows are range-partitioned and sorted once. Each partition is then processed independently and
offset by the total of the preceding partitions, which takes only one value per partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claque.functions.numbers import total
from claque.plans.workspace import checkpoint

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row's index within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def with_row_numbers(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Sort the rows and add a 1-based row number. The sort order is preserved on write."""
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK) + 1
    sorted_df = checkpoint(
        _range_partition(df, order_by).withColumn(output_col, local_row_number)
    )
    offsets = _partition_offsets(sorted_df, {output_col: F.lit(1)})
    return sorted_df.withColumn(
        output_col, F.col(output_col) + offsets[output_col]
    ).drop("_range")


def with_running_totals(
    df: DataFrame, order_by: Order, **int_cols: Column
) -> DataFrame:
    """Add inclusive running totals of integer columns. ``order_by`` must have no ties."""
    sorted_df = checkpoint(_range_partition(df, order_by))
    offsets = _partition_offsets(sorted_df, int_cols)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(column).over(window) + offsets[name]
        for name, column in int_cols.items()
    }
    return sorted_df.withColumns(sums).drop("_range")


def top_n_per_group(
    df: DataFrame, keys: Order, order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies a small row-number limit before the shuffle, so each task emits at most
    ``n`` rows per group, regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def max_row_per_key(df: DataFrame, keys: Order, order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_by``. Nulls rank lowest."""
    descending = [F.desc_nulls_last(column) for column in order_by]
    return top_n_per_group(df, keys, descending, 1, "_rank").drop("_rank")


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    return df.orderBy(*order_by).withColumn("_range", F.spark_partition_id())


def _partition_offsets(
    sorted_df: DataFrame, int_cols: dict[str, Column]
) -> dict[str, Column]:
    sums = (total(column).alias(name) for name, column in int_cols.items())
    totals = {
        row["_range"]: row for row in sorted_df.groupBy("_range").agg(*sums).collect()
    }
    partition_ids = range(max(totals, default=0))

    def build_offset(name: str) -> Column:
        subtotals = (totals[pid][name] if pid in totals else 0 for pid in partition_ids)
        return F.lit(list(accumulate(subtotals, initial=0)))[F.col("_range")]

    return {name: build_offset(name) for name in int_cols}
