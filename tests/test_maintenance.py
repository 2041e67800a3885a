"""Test that merges are idempotent, order-independent and safe to interrupt."""

from datetime import timedelta
from pathlib import Path

from claque.jobs.reports import Reports
from claque.maintenance import queries, sql, upserts
from claque.maintenance.totals import RunningTotals, refresh
from claque.operators.sql import FETCHES_CTE, activity_of, buzzers_of
from claque.sources.dataset import read_table
from claque.sources.tables import Table
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.datasets import RUN_TIMES, START, make_tweets_df, write_dataset
from tests.support.faults import stopped_before


def test_tweet_upsert_is_order_independent_and_atomic(spark, awkward_dir, tmp_path):
    def upsert(source_name):
        table = upserts.tweet_table(spark, str(tmp_path))
        upserts.merge_tweets(table, read_table(spark, awkward_dir, source_name))
        return table.read()

    rows_before_failure = upsert("tweet_updates").collect()
    with stopped_before("_commits"):
        upsert("tweets")
    assert_rows_equal(Table(spark, str(tmp_path)).read(), rows_before_failure)
    upsert("tweets")
    assert_matches_sql(upsert("tweet_updates"), awkward_dir, sql.UPSERT_TWEETS_SQL)


def test_activity_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    reports = read_table(spark, awkward_dir, "activity_reports")
    table = Table(spark, str(tmp_path))
    is_later_run = f"run_at > TIMESTAMP_NTZ '{RUN_TIMES[3]}'"
    for predicate in (is_later_run, f"NOT {is_later_run}", is_later_run):
        upserts.merge_activity(table, reports.filter(predicate))
    assert_matches_sql(table.read(), awkward_dir, sql.UPSERT_USER_ACTIVITY_SQL)


def test_large_backlog_is_upserted_in_one_commit(spark, tmp_path):
    run_times = [START + timedelta(minutes=5 * n) for n in range(1_000)]
    history = [
        {"username": str(n % 2), "engagement": n, "run_at": ts}
        for n, ts in enumerate(run_times)
    ]
    data_dir = write_dataset(tmp_path, {"activity_reports": history})
    merged = queries.upsert_user_activity(spark, data_dir)
    expected = [
        ("0", 998, run_times[0], run_times[998]),
        ("1", 999, run_times[1], run_times[999]),
    ]
    assert_rows_equal(
        merged.select("username", "engagement", "first_run_at", "last_run_at"), expected
    )
    assert all("/00000002-" in file for file in merged.inputFiles())


def test_backfill_rewrites_only_affected_partitions(spark, tmp_path):
    def make_tweet(tweet_id, day, retweets):
        return {
            "id_str": tweet_id,
            "created_at": START + timedelta(day),
            "retweet_count": retweets,
        }

    def get_first_day_mtimes():
        (partition_dir,) = table.folders(["2024-03-04"])
        return {path: path.stat().st_mtime_ns for path in Path(partition_dir).iterdir()}

    table = upserts.daily_table(spark, str(tmp_path))
    upserts.backfill(
        table, make_tweets_df(spark, [make_tweet("a", 0, 1), make_tweet("b", 1, 1)])
    )
    mtimes_before = get_first_day_mtimes()
    for _ in range(2):
        partitions = upserts.backfill(
            table, make_tweets_df(spark, [make_tweet("b", 1, 5), make_tweet("c", 2, 2)])
        )
    assert sorted(partitions) == ["2024-03-05", "2024-03-06"]
    assert get_first_day_mtimes() == mtimes_before
    assert_rows_equal(
        table.read().select("id_str", "engagement"), [("a", 1), ("b", 5), ("c", 2)]
    )


def test_incremental_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    for name in ("tweets", "tweet_updates", "tweet_updates"):
        totals = RunningTotals(spark, f"{tmp_path}/totals")
        reports = Reports(spark, str(tmp_path))
        refresh(totals, reports, read_table(spark, awkward_dir, name), name)
    assert_matches_sql(totals.flags(), awkward_dir, sql.INCREMENTAL_REFRESH_SQL)
    for table, build_sql in [
        (reports.activity, activity_of),
        (reports.buzzers, buzzers_of),
    ]:
        assert_matches_sql(
            table.read(), awkward_dir, f"WITH {FETCHES_CTE} {build_sql('fetches')}"
        )
