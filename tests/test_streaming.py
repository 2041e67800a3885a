"""Test that streaming jobs match batch results regardless of arrival order or failures."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from claque import schemas
from claque.operators.sql import RECORDS_CTE, activity_of
from claque.privacy.sample_keys import CURRENT_KEY
from claque.quality.sql import REJECTED_RECORDS_SQL
from claque.sources.dataset import read_table
from claque.streaming import alerts, queries, sql
from claque.streaming.alerts import BurstAlertJob, FlagChangeAlertJob, WatchlistJob
from claque.streaming.csv_feed import CsvFeed
from claque.streaming.ingest import EncryptedIngestJob
from claque.streaming.reports import (
    DeduplicatedActivityJob,
    ReportRefreshJob,
    WindowTotalsJob,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_tweets_encrypted,
    assert_rows_equal,
    run_sql,
    settings,
)
from tests.support.datasets import START, make_df, read_rows, write_rows
from tests.support.faults import stopped_before, unreadable


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_roughly(awkward_dir, tmp_path):
    """Return a runner that randomises row order, fails the second micro-batch and replays the third.

    The failure is injected just before the commit named by ``fail_before``, or during the
    batch read if ``fail_before`` is None.
    """

    def run(make_job, fail_before, table_names=("tweets",)):
        rows = [row for name in table_names for row in read_rows(awkward_dir, name)]
        random.Random(5).shuffle(rows)
        job_dir = str(tmp_path / "job")
        landing_dir = str(tmp_path / "landing")
        for batch_id in range(3):
            write_rows(
                f"{landing_dir}/{batch_id}.parquet",
                make_job(job_dir).schema,
                rows[batch_id::3],
            )
            if batch_id == 1:
                with (
                    stopped_before(fail_before)
                    if fail_before
                    else unreadable(Path(landing_dir, "1.parquet"))
                ):
                    make_job(job_dir).catch_up(landing_dir)
            make_job(job_dir).catch_up(landing_dir)
        last_batch_commits = list(Path(job_dir).glob("_checkpoints/*/commits/*2*"))
        assert last_batch_commits
        for commit_file in last_batch_commits:
            commit_file.unlink()
        make_job(job_dir).catch_up(landing_dir)
        return make_job(job_dir)

    return run


def read_valid_records(data_dir):
    result = run_sql(
        data_dir, f"WITH {RECORDS_CTE} SELECT * EXCLUDE (image_url) FROM readable"
    )
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def write_landing_file(landing_dir, name, engagement_by_user):
    rows = [
        {"username": u, "reply_count": n, "fetched_at": START}
        for u, n in engagement_by_user.items()
    ]
    staging_path = landing_dir / f".{name}"
    write_rows(staging_path, ReportRefreshJob.schema, rows)
    staging_path.rename(landing_dir / f"{name}.parquet")


def test_reports(spark, awkward_dir, run_roughly):
    job = run_roughly(
        lambda job_dir: ReportRefreshJob(spark, job_dir), "potential_buzzers/_commits"
    )
    assert_matches_sql(job.result(), awkward_dir, sql.STREAM_REFRESH_REPORTS_SQL)
    assert_matches_sql(job.reports.activity.read(), awkward_dir, activity_of("tweets"))


@pytest.mark.parametrize("stop", ["totals/_commits", "readings/_commits"])
def test_deduplicated_activity(spark, awkward_dir, run_roughly, stop):
    table_names = ("tweets", "tweet_updates")
    job = run_roughly(
        lambda job_dir: DeduplicatedActivityJob(spark, job_dir), stop, table_names
    )
    assert_matches_sql(
        job.result(), awkward_dir, sql.STREAM_ACTIVITY_WITHOUT_REPEATS_SQL
    )


def test_window_totals_and_late_rows(spark, awkward_dir, run_roughly):
    job = run_roughly(
        lambda job_dir: WindowTotalsJob(spark, job_dir), "totals/_commits"
    )
    assert_matches_sql(job.result(), awkward_dir, sql.STREAM_WINDOW_TOTALS_SQL)
    late_rows_sql = (
        "SELECT * FROM tweets WHERE fetched_at > created_at + INTERVAL 1 HOUR"
    )
    assert_matches_sql(job.late_rows(), awkward_dir, late_rows_sql)


def test_watchlist(spark, awkward_dir, run_roughly):
    reports = read_table(spark, awkward_dir, "buzzer_reports")
    job = run_roughly(
        lambda job_dir: WatchlistJob(spark, job_dir, reports), "matches/_commits"
    )
    assert_matches_sql(job.result(), awkward_dir, sql.STREAM_WATCHLIST_SQL)


def test_burst_alerts(spark, awkward_dir, run_roughly):
    job = run_roughly(lambda job_dir: BurstAlertJob(spark, job_dir), "alerts/_commits")
    assert_matches_sql(job.result(), awkward_dir, sql.STREAM_BURST_ALERTS_SQL)


def test_flag_alerts_alternate_and_final_state_matches_current_buzzers(
    spark, awkward_dir, run_roughly
):
    job = run_roughly(
        lambda job_dir: FlagChangeAlertJob(spark, job_dir), "alerts/_commits"
    )
    buzzers_sql = f"SELECT username FROM ({sql.STREAM_REFRESH_REPORTS_SQL})"
    assert_matches_sql(job.holders(), awkward_dir, buzzers_sql)
    last_change_by_user = {}
    for alert in job.result().orderBy("refresh").collect():
        assert alert.change != last_change_by_user.get(alert.username, "lost")
        last_change_by_user[alert.username] = alert.change


def test_encrypted_ingest_job(spark, awkward_dir, run_roughly):
    def make_job(job_dir):
        return EncryptedIngestJob(spark, job_dir, CURRENT_KEY)

    job = run_roughly(make_job, None, ["raw_tweets"])
    assert_tweets_encrypted(job.result(), read_valid_records(awkward_dir))
    assert_matches_sql(job.quarantine(), awkward_dir, REJECTED_RECORDS_SQL)


def test_encrypted_ingest_query(spark, data_dir):
    assert_tweets_encrypted(
        queries.stream_ingest_protect(spark, data_dir), read_valid_records(data_dir)
    )


def test_running_streams_unflag_idle_account_when_threshold_rises(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "first", {"early": 10, "a": 1, "b": 1, "c": 1})
    report_job = ReportRefreshJob(spark, f"{tmp_path}/r")
    alert_job = FlagChangeAlertJob(spark, f"{tmp_path}/a")
    trigger = {"processingTime": "100 milliseconds"}
    active_queries = [
        *report_job.start(str(landing_dir), trigger),
        *alert_job.start(str(landing_dir), trigger),
    ]
    try:
        for query in active_queries:
            query.processAllAvailable()
        write_landing_file(landing_dir, "second", {"giant": 1_000})
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert_rows_equal(report_job.result().select("username"), [["giant"]])
    assert_rows_equal(
        alert_job.result().select("refresh", "username", "change", "threshold"),
        [
            (1, "early", "gained", 9.75),
            (2, "early", "lost", 607.8),
            (2, "giant", "gained", 607.8),
        ],
    )


def test_watchlist_lookup_holds_at_most_one_hour_of_listings_per_row(
    spark, tmp_path, monkeypatch
):
    def at_minute(minutes):
        return START + timedelta(minutes=minutes)

    def lookup_spy(*dfs):
        lookup = build_lookup(*dfs)
        listing_counts.extend(len(row.listings) for row in lookup.collect())
        return lookup

    listing_counts = []
    build_lookup = alerts.listings_in_force
    monkeypatch.setattr(alerts, "listings_in_force", lookup_spy)
    history = [
        {"username": "ann", "engagement": n, "run_at": at_minute(5 * n)}
        for n in range(1_000)
    ]
    tweets = [
        {"username": "ann", "fetched_at": at_minute(minutes)}
        for minutes in (-1, 0, 64, 65, 9_000)
    ]
    write_rows(tmp_path / "landing/0.parquet", schemas.FETCHED_TWEET, tweets)
    reports = make_df(spark, schemas.DATASET["buzzer_reports"], history)
    job = WatchlistJob(spark, str(tmp_path / "job"), reports)
    job.catch_up(str(tmp_path / "landing"))
    expected = [
        (at_minute(0), 0),
        (at_minute(64), 12),
        (at_minute(65), 13),
        (at_minute(9_000), 999),
    ]
    assert_rows_equal(job.result().select("fetched_at", "listed_engagement"), expected)
    assert max(listing_counts) == 13


def test_csv_files_refresh_both_reports_across_a_restart(spark, tmp_path):
    def ingest_csv(name, content):
        (tmp_path / "landing" / name).write_text(content)
        job = ReportRefreshJob(spark, str(tmp_path / "job"))
        CsvFeed(job).catch_up(str(tmp_path / "landing"))
        return job

    (tmp_path / "landing").mkdir()
    first_job = ingest_csv(
        "day [1].csv", 'username,reply_count,full_text\nann,9,"a\nb"\nbo,,\ncy,,\ndi,,'
    )
    assert [row.username for row in first_job.result().collect()] == ["ann"]
    restarted_job = ingest_csv("day 2.csv", "RETWEET_COUNT,username\n90,bo\nmany,cy\n")
    assert [row.username for row in restarted_job.result().collect()] == ["bo"]
    activity = restarted_job.reports.activity.read().select("username", "engagement")
    assert_rows_equal(activity, [("bo", 90), ("ann", 9), ("cy", 0), ("di", 0)])
    assert_rows_equal(
        CsvFeed(restarted_job).rejected().select("csv_record"), [["many,cy"]]
    )
