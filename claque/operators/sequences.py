"""Time-ordered windows per key, without moving a key's entire history to a single task."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claque.functions.times import to_epoch_micros
from claque.plans.sizing import shuffle_partitions

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000


class TimeSlicedWindow:
    """Skew-resistant window functions, partitioned by ``key`` and ordered by ``time_col``.

    Time is bucketed at quantiles of ``source`` into slices with roughly equal row counts, so a
    burst gets narrower slices. Windows are evaluated per key and slice, and only the first and
    last row of each slice take part in the window over the whole key.

    DataFrames passed to the methods must derive from ``source`` and be unique per key and time.
    """

    def __init__(self, source: DataFrame, key: str, time_col: str):
        num_slices = min(
            _SLICES_PER_PARTITION * shuffle_partitions(source.sparkSession), _MAX_SLICES
        )
        probabilities = [i / num_slices for i in range(1, num_slices)]
        quantiles = source.select(to_epoch_micros(time_col).alias("at")).approxQuantile(
            "at", probabilities, 0.25 / num_slices
        )
        splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
        self._slicer = Bucketizer(splits=splits, inputCol="_at", outputCol="_slice")
        self._time = time_col
        self._in_slice = Window.partitionBy(key, "_slice").orderBy(time_col)
        self._over_edges = Window.partitionBy(key, "_interior").orderBy(time_col)

    def with_previous(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Add ``previous``: the time and ``value_cols`` of the key's previous row, or null."""
        previous_row = F.lag(F.struct(self._time, *value_cols))
        return (
            self._sliced(df)
            .withColumn("previous", previous_row.over(self._in_slice))
            .withColumn(
                "previous", F.coalesce("previous", previous_row.over(self._over_edges))
            )
            .drop("_slice", "_interior")
        )

    def with_succession(self, df: DataFrame) -> DataFrame:
        """Add ``position`` (1-based row number per key) and ``next_time`` (the next row's time)."""
        next_time = F.lead(self._time)
        slice_size = F.when(F.col("next_time").isNull(), F.col("position"))
        preceding_boundaries = self._over_edges.rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            self._sliced(df)
            .withColumn("position", F.row_number().over(self._in_slice))
            .withColumn("next_time", next_time.over(self._in_slice))
            .withColumn(
                "_before", F.zeroifnull(F.sum(slice_size).over(preceding_boundaries))
            )
            .withColumn(
                "next_time", F.coalesce("next_time", next_time.over(self._over_edges))
            )
            .withColumn(
                "position", F.col("position") + F.first("_before").over(self._in_slice)
            )
            .drop("_slice", "_interior", "_before")
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` and ``_interior``: null for a slice's boundary rows, else the slice ID."""
        prev_time, next_time = (
            fn(self._time).over(self._in_slice) for fn in (F.lag, F.lead)
        )
        is_interior = prev_time.isNotNull() & next_time.isNotNull()
        return (
            self._slicer.transform(df.withColumn("_at", to_epoch_micros(self._time)))
            .withColumn("_slice", F.col("_slice").cast("int"))
            .withColumn("_interior", F.when(is_interior, F.col("_slice")))
            .drop("_at")
        )
