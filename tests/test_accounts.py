"""Tests for account aggregates and buzzer detection against hand-computed results."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claque import schemas
from claque.operators.accounts import (
    is_above_mean,
    activity_order,
    find_buzzers,
    join_activity,
    user_activity,
)
from claque.sources.dataset import create_local_df
from tests.support.compare import assert_rows_equal
from tests.support.datasets import make_df

TWEET_SCHEMA = (
    "username string, full_text string, retweet_count bigint, reply_count bigint"
)
TWEETS = [
    ("amp", "a", 60, 10),
    ("amp", "b", 20, 10),
    ("amp", None, 15, 5),
    ("bea", "c", 4, 2),
    ("bea", "d", 3, 1),
    ("cal", "e", 7, 3),
    ("dee", "f", 5, 5),
    ("eli", "g", None, None),
    ("fay", None, 8, 2),
    ("gus", None, 0, 0),
    ("hal", "h", 0, 0),
    (None, "i", 900, 100),
]


def get_flagged_engagements(spark, engagements, factor=3):
    accounts = create_local_df(spark, zip(engagements), "engagement bigint")
    flagged = accounts.filter(is_above_mean(accounts, factor=factor))
    return sorted(row.engagement for row in flagged.collect())


def test_activity_report_totals_and_sort_order(spark):
    report = user_activity(create_local_df(spark, TWEETS, TWEET_SCHEMA)).orderBy(
        *activity_order()
    )
    assert report.columns == schemas.ACTIVITY_REPORT.names
    assert report.collect() == [
        ("amp", 2, 95, 25, 120, 60.0),
        ("bea", 2, 7, 3, 10, 5.0),
        ("cal", 1, 7, 3, 10, 10.0),
        ("dee", 1, 5, 5, 10, 10.0),
        ("fay", 0, 8, 2, 10, None),
        ("eli", 1, 0, 0, 0, 0.0),
        ("hal", 1, 0, 0, 0, 0.0),
        ("gus", 0, 0, 0, 0, None),
    ]


def test_null_usernames_are_excluded_from_threshold(spark):
    buzzers = find_buzzers(user_activity(create_local_df(spark, TWEETS, TWEET_SCHEMA)))
    assert buzzers.columns == schemas.BUZZER_REPORT.names
    assert_rows_equal(buzzers, [("amp", 2, 95, 25, 120, 60.0, 47.5, 12.5)])


@pytest.mark.parametrize(
    ("engagements", "expected"),
    [
        ([9, 1, 1, 1], []),
        ([10, 1, 1, 1], [10]),
        ([1000, 0, 0], []),
        ([0, 0, 0, 0], []),
        ([], []),
        ([-1, 0, 0, 0], [0, 0, 0]),
        ([9 * 10**18, *[10**18] * 3], []),
        ([9 * 10**18 + 1, *[10**18] * 3], [9 * 10**18 + 1]),
    ],
)
def test_threshold_is_exclusive_and_exact(spark, engagements, expected):
    assert get_flagged_engagements(spark, engagements) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.integers(-20, 60), min_size=1, max_size=9),
    st.sampled_from([0.1, 1, 2.5, 3]),
)
def test_threshold_matches_rational_arithmetic(spark, engagements, factor):
    threshold = Fraction(str(factor)) * sum(engagements) / len(engagements)
    assert get_flagged_engagements(spark, engagements, factor) == sorted(
        e for e in engagements if e > threshold
    )


def test_join_fans_out_duplicate_keys_and_drops_null_keys(spark):
    left = [
        {"username": n, "retweet_count": 1, "engagement_rate": float("inf")}
        for n in "ab"
    ]
    right = [{"username": name, "retweet_count": 2} for name in "bbc"]
    joined = join_activity(
        make_df(spark, schemas.BUZZER_REPORT, [*left, {}]),
        make_df(spark, schemas.ACTIVITY_REPORT, [*right, {}]),
    )
    assert joined.columns == schemas.JOINED_REPORT.names
    columns = (
        "username",
        "retweet_count_buzzers",
        "retweet_count",
        "engagement_rate_buzzers",
    )
    assert_rows_equal(joined.select(*columns), [("b", 1, 2, None)] * 2)
