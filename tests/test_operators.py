"""Test that the skew-resistant operators match their standard Spark equivalents."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claque.operators import ordering
from claque.operators.sequences import TimeSlicedWindow
from claque.operators.skew import deduplicate_within_batches, find_hot_keys, join_lookup
from claque.sources.dataset import create_local_df
from tests.support.compare import LARGE_DATA_CONFIG, assert_rows_equal, settings
from tests.support.datasets import START


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": "12"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: a third with key 0, a third with a null key and a third with unique keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return spark.range(3_000, numPartitions=12).select(key.alias("key"), "id")


@pytest.fixture
def histories(spark):
    rng = random.Random(0)
    minutes_by_key = {
        "dense": range(0, 600, 7),
        "sparse": rng.sample(range(9_000), 40),
        "single": [5],
    }
    rows = [
        (key, START + timedelta(minutes=m), m)
        for key, minutes in minutes_by_key.items()
        for m in minutes
    ]
    return create_local_df(spark, rows, "key string, time timestamp_ntz, value int")


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_null_can_be_a_hot_key(skewed):
    assert set(find_hot_keys(skewed, "key")) == {0, None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join_without_partition_skew(spark, skewed, how):
    lookup = spark.range(0, 3_000, 2).select(
        F.col("id").alias("key"), F.lit("x").alias("value")
    )
    actual = join_lookup(skewed, lookup, "key", how)
    expected = skewed.join(lookup, "key", how)
    assert_rows_equal(actual, expected.collect())
    assert (
        get_max_partition_size(actual) < 200 < 1_000 <= get_max_partition_size(expected)
    )


def test_batch_deduplication_reduces_duplicates_and_preserves_all_keys(skewed):
    keys = [
        row.key for row in deduplicate_within_batches(skewed.select("key")).collect()
    ]
    assert set(keys) == {row.key for row in skewed.collect()}
    assert keys.count(0) == keys.count(None) == 12


def test_row_numbers_follow_global_sort_order(skewed):
    numbered = ordering.with_row_numbers(skewed, [F.desc("key"), "id"], "row")
    expected = skewed.orderBy(F.desc("key"), "id").collect()
    assert numbered.collect() == [
        (*row, row_number) for row_number, row in enumerate(expected, 1)
    ]
    assert get_max_partition_size(numbered) < 600


def test_running_totals_accumulate_across_partitions(spark):
    totals = ordering.with_running_totals(
        spark.range(500), [F.desc("id")], so_far=F.col("id")
    )
    assert_rows_equal(totals, [(n, sum(range(n, 500))) for n in range(500)])


def test_with_previous_matches_lag_across_time_slices(histories):
    window = Window.partitionBy("key").orderBy("time")
    expected = histories.withColumn(
        "previous", F.lag(F.struct("time", "value")).over(window)
    )
    actual = TimeSlicedWindow(histories, "key", "time").with_previous(
        histories, "value"
    )
    assert_rows_equal(actual, expected.collect())


def test_with_succession_matches_row_number_and_lead_across_time_slices(histories):
    window = Window.partitionBy("key").orderBy("time")
    expected = histories.select(
        "*", F.row_number().over(window), F.lead("time").over(window)
    )
    assert_rows_equal(
        TimeSlicedWindow(histories, "key", "time").with_succession(histories),
        expected.collect(),
    )


def test_subsecond_burst_on_one_key_is_distributed_across_partitions(spark):
    time_expr = f"TIMESTAMP_NTZ '{START}' + id * INTERVAL 1 MICROSECOND AS time"
    burst = spark.range(6_000).selectExpr("'relay' AS key", time_expr)
    lagged = (
        TimeSlicedWindow(burst, "key", "time")
        .with_previous(burst)
        .filter("previous IS NOT NULL")
    )
    assert lagged.count() == 5_999
    assert get_max_partition_size(lagged) < 1_500
