"""Query tests on small datasets with hand-computed expected rows. All accounts are synthetic."""

from datetime import timedelta

import pytest

from claque.catalog import QUERIES
from tests.support.compare import assert_rows_equal
from tests.support.datasets import START, write_dataset


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_dataset(tmp_path, tables)
    )


def after(**offset):
    return START + timedelta(**offset)


def make_tweets_with_engagement(**engagement):
    return [
        {"username": username, "retweet_count": count}
        for username, count in engagement.items()
    ]


def test_session_continues_after_gap_of_exactly_thirty_minutes(run):
    def make_tweet(id_str, created_at, retweets):
        return {
            "username": "ann",
            "id_str": id_str,
            "created_at": created_at,
            "retweet_count": retweets,
        }

    first_start = after(minutes=-10)
    first_end = after(minutes=20)
    second_start = after(minutes=50, microseconds=1)
    tweets = [
        make_tweet("1", first_start, 2),
        make_tweet("1", first_start, 5),
        make_tweet("2", first_end, None),
    ]
    tweets += [
        make_tweet("3", second_start, 1),
        make_tweet("4", second_start, 1),
        make_tweet(None, after(minutes=35), 9),
    ]
    expected = [
        ("ann", first_start, first_end, 2, 5),
        ("ann", second_start, second_start, 2, 2),
    ]
    assert_rows_equal(run("posting_sessions", tweets=tweets), expected)


def test_cadence_uses_lower_median_and_smallest_mode_of_gaps(run):
    # The gaps, rounded down and sorted, are 0, 5, 5, 5, 7, 9, 60, 60, 60 and 100.
    offsets = [0, 0, 60, 65.9, 125.9, 131, 191, 196, 203, 212, 312]
    tweets = [
        {
            "username": username,
            "id_str": str(tweet_id),
            "created_at": after(seconds=offset),
        }
        for username, tweet_count in [("ann", 11), ("bob", 9)]
        for tweet_id, offset in enumerate(offsets[:tweet_count])
    ]
    assert_rows_equal(
        run("posting_cadence", tweets=tweets * 2), [("ann", 11, 7, 5, 0.3, 100)]
    )


def test_tiers_detect_account_masked_by_larger_outlier(run):
    # The thresholds are 3 x 1,020 / 6, then 3 x 20 / 5, then 3 x 4 / 4, which "c" equals but does not exceed.
    tweets = make_tweets_with_engagement(a=1000, b=16, c=3, d=1, e=0, f=None)
    assert_rows_equal(
        run("buzzer_tiers", tweets=tweets), [("a", 1000, 1, 510.0), ("b", 16, 2, 12.0)]
    )


def test_reflagged_account_starts_new_flag_interval(run):
    # With four accounts, an account is flagged while its share of total engagement exceeds 75%.
    tweets_by_day = {
        0: make_tweets_with_engagement(a=10, b=0, c=0, d=0),
        1: make_tweets_with_engagement(b=3),
        4: make_tweets_with_engagement(c=1),
        5: make_tweets_with_engagement(a=3),
    }
    tweets = [
        row | {"fetched_at": after(days=day)}
        for day, rows in tweets_by_day.items()
        for row in rows
    ]
    day_0, day_1, day_5 = (after(days=day).date() for day in (0, 1, 5))
    expected = [("a", day_0, day_1, 2, False), ("a", day_5, day_5, 1, True)]
    assert_rows_equal(run("buzzer_flag_spells", tweets=tweets), expected)


def test_outlier_threshold_uses_exact_quartiles(run):
    # The quartiles (ranks 4 and 10 of 13) are 2 and 5, so the upper IQR fence is 14. Three times the mean is 78.
    counts = [0, 1, 1, 2, 2, 2, 3, 3, 4, 5, 14, 15, 286]
    tweets = make_tweets_with_engagement(
        **dict(zip("abcdefghijklm", counts, strict=True))
    )
    assert_rows_equal(
        run("robust_buzzers", tweets=tweets),
        [("l", 15, 14, False), ("m", 286, 14, True)],
    )


def test_trending_hashtag_must_exceed_three_times_prior_week_average(run):
    def make_tweets(text, day, account_count):
        base_tweet = {"full_text": text, "created_at": after(days=day)}
        return [base_tweet | {"username": str(i)} for i in range(account_count)]

    tweets = (
        make_tweets("#flat", 0, 14)
        + make_tweets("#flat", 7, 6)
        + make_tweets("#few", 7, 4)
    )
    tweets += (
        make_tweets("#up", 6, 13)
        + make_tweets("so #Up! #UP", 7, 6) * 2
        + make_tweets("#flat", 8, 5)
    )
    expected = [
        ("up", after(days=7).date(), 6, 13 / 7),
        ("flat", after(days=8).date(), 5, 6 / 7),
    ]
    assert_rows_equal(run("trending_hashtags", tweets=tweets), expected)


def test_reconciliation_assigns_first_matching_finding_to_each_discrepancy(run):
    def make_report(*rows):
        return [
            {"username": username, "engagement": count, "run_at": START}
            for username, count in rows
        ]

    # Engagement totals 360 across 20 rows, so the threshold is 54.
    nonzero_rows = [
        ("fine", 100),
        ("gone", 100),
        ("moved", 100),
        ("edge", 54),
        ("twice", 2),
        ("twice", 4),
    ]
    activity = make_report(*nonzero_rows, *((str(i), 0) for i in range(14)))
    buzzers = make_report(
        ("fine", 100), ("moved", 101), ("edge", 54), ("twice", 4), ("new", 7)
    )
    assert_rows_equal(
        run(
            "reconcile_reports", activity_reports=activity, buzzer_reports=buzzers
        ).drop("run_at"),
        [
            ("twice", "repeated", 4, 4),
            ("new", "no_activity", None, 7),
            ("gone", "unlisted", 100, None),
            ("edge", "not_high", 54, 54),
            ("moved", "differs", 100, 101),
        ],
    )
