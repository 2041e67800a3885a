"""Test the physical plans of performance-critical queries."""

import re

import pytest

from claque.analytics import moderation
from claque.operators.accounts import flag_accounts, user_activity
from claque.operators.records import parse_records
from claque.operators.skew import join_lookup
from claque.plans.parallel import run_concurrently
from claque.plans.sizing import ensure_parallelism
from claque.plans.workspace import keeps_only_its_result, save
from claque.privacy.protection import protect
from claque.privacy.sample_keys import CURRENT_KEY
from claque.sources import files
from claque.sources.dataset import read_table, read_tweets
from tests.support.compare import LARGE_DATA_CONFIG, settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_activity_prunes_columns_and_shuffles_partial_aggregates_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(user_activity(read_tweets(spark, sample_dir)))
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == ["full_text", "reply_count", "retweet_count", "username"]
    assert "PushedFilters: [IsNotNull(username)]" in plan
    assert "partial_sum" in plan
    assert plan.count("Exchange") == 1


def test_mean_reuses_account_aggregation_exchange(spark, sample_dir, plan_of):
    buzzers = flag_accounts(read_tweets(spark, sample_dir)).filter("is_buzzer")
    buzzers.collect()
    assert "ReusedExchange" in plan_of(buzzers)


def test_records_are_parsed_and_encrypted_once_without_shuffle_or_python_udf(
    spark, sample_dir, plan_of
):
    parsed = parse_records(read_table(spark, sample_dir, "raw_tweets"))
    plan = plan_of(protect(parsed.filter("rejection IS NULL"), CURRENT_KEY))
    assert not re.search("Exchange|Python", plan)
    assert (plan.count("regexp_extract_all"), plan.count("aesEncrypt")) == (1, 3)


def test_top_tweets_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(moderation.get_top_tweets(read_tweets(spark, sample_dir)))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


def test_only_small_lookups_are_broadcast(spark, plan_of):
    df = spark.range(3_000_000)
    large_lookup = spark.range(1_000_000).selectExpr(
        "id", "sha2(string(id), 256) AS value"
    )
    assert "BroadcastHashJoin" in plan_of(join_lookup(df, spark.range(10), "id"))
    assert "Broadcast" not in plan_of(join_lookup(df, large_lookup, "id"))


def test_salted_join_scans_input_once_without_broadcast(spark, sample_dir, plan_of):
    lookup = (
        read_table(spark, sample_dir, "activity_reports").groupBy("username").count()
    )
    with settings(spark, LARGE_DATA_CONFIG):
        plan = plan_of(join_lookup(read_tweets(spark, sample_dir), lookup, "username"))
    assert "_salt" in plan and "Broadcast" not in plan
    assert (plan.count("tweets.parquet"), plan.count("Exchange")) == (1, 2)


def test_scope_deletes_intermediates_from_threads_and_keeps_result(spark):
    @keeps_only_its_result
    def build_union():
        intermediates.extend(
            run_concurrently(
                spark, lambda: save(spark.range(2)), lambda: save(spark.range(2))
            )
        )
        return intermediates[0].rows.union(intermediates[1].rows)

    intermediates = []
    assert build_union().count() == 4
    assert not any(
        files.exists(spark, intermediate.folder.path) for intermediate in intermediates
    )


def test_ensure_parallelism_does_not_repartition_large_input(spark):
    large_df = spark.range(10**12)
    assert ensure_parallelism(large_df) is large_df
