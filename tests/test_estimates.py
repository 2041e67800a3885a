"""Test that estimates and samples stay within their documented error bounds of exact results."""

import math
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest
from pyspark.sql import functions as F

from claque.analytics import moderation, queries, sketches
from claque.analytics.sql import EXACT_HASHTAG_REACH_SQL, EXACT_MENTIONS_SQL
from claque.operators.sql import ACCOUNTS_CTE
from claque.sources.dataset import read_table, read_tweets
from tests.support.compare import assert_rows_equal, run_sql

CANDIDATES_SQL = f"""
    WITH {ACCOUNTS_CTE}
    SELECT username, is_buzzer, engagement
    FROM accounts ANTI JOIN (FROM account_reviews WHERE is_buzzer IS NOT NULL) USING (username)"""


def assert_quantiles(result, values):
    rows, values, size = sorted(result.collect()), sorted(values), len(values)
    assert [row.permille for row in rows] == list(sketches.PERMILLES if values else [])
    for permille, account_count, estimate in rows:
        assert account_count == size
        assert estimate in values
        assert bisect_left(values, estimate) <= (permille / 1000 + 0.0005) * size + 1
        assert bisect_right(values, estimate) >= (permille / 1000 - 0.0005) * size - 1


def assert_top_mentions(result, exact):
    rows = result.collect()
    exact_total = sum(exact.values())
    assert len({row.handle for row in rows}) == len(rows)
    assert {row.handle for row in rows} >= {
        h for h, n in exact.items() if n >= 0.002 * exact_total
    }
    for handle, mentions, total_mentions in rows:
        assert total_mentions == exact_total
        assert abs(mentions - exact[handle]) <= 0.001 * exact_total <= exact[handle]


def test_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir, f"WITH {ACCOUNTS_CTE} SELECT engagement FROM accounts"
    ).fetchall()
    assert_quantiles(
        queries.approx_engagement_quantiles(spark, data_dir), [e for (e,) in exact]
    )


def test_quantiles_when_accounts_exceed_sketch_capacity(spark):
    tweets = spark.range(300_000).selectExpr(
        "id username", "id retweet_count", "0 reply_count"
    )
    assert_quantiles(sketches.estimate_engagement_quantiles(tweets), range(300_000))


def test_top_mentions(spark, data_dir):
    exact = dict(run_sql(data_dir, EXACT_MENTIONS_SQL).fetchall())
    assert_top_mentions(queries.approx_top_mentions(spark, data_dir), exact)


def test_top_mentions_when_handles_exceed_sketch_capacity(spark):
    exact = {f"big{n}": 20 * n for n in range(1, 60)} | {
        str(n): 1 for n in range(300_000)
    }
    heavy_hitters = spark.range(1, 60).selectExpr(
        "repeat('@Big' || id, 20 * int(id)) AS full_text"
    )
    tweets = (
        spark.range(300_000).selectExpr("'@' || id AS full_text").union(heavy_hitters)
    )
    assert_top_mentions(sketches.estimate_top_mentions(tweets), exact)


def test_hashtag_reach(spark, data_dir):
    exact = sorted(run_sql(data_dir, EXACT_HASHTAG_REACH_SQL).fetchall())
    estimates = sorted(queries.approx_hashtag_reach(spark, data_dir).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for row, (*_, account_count) in zip(estimates, exact):
        assert row.accounts == pytest.approx(account_count, rel=0.05, abs=1)


def test_sketch_size_is_bounded_for_high_cardinality_hashtag(spark):
    tweets = spark.range(400_000).selectExpr(
        "string(id % 150001) AS username",
        "'#all' AS full_text",
        "make_timestamp_ntz(2024, 3, 4 + int(id % 2), 0, 0, 0) AS created_at",
    )
    daily_sketches = sketches.build_daily_reach_sketches(tweets)
    assert daily_sketches.agg(F.max(F.length("summary"))).first()[0] < 17_000
    for row in sketches.estimate_hashtag_reach(daily_sketches).collect():
        assert row.accounts == pytest.approx(150_001, rel=0.05)


def test_review_sample_is_representative_of_candidates(spark, data_dir):
    candidates = run_sql(data_dir, CANDIDATES_SQL).fetchall()
    sample = queries.review_sample(spark, data_dir).collect()
    assert len({row[:3] for row in sample} & set(candidates)) == len(sample)
    for is_flagged in {row[1] for row in candidates}:
        values = sorted(row[2] for row in candidates if row[1] == is_flagged)
        stratum_sample = [row for row in sample if row.is_flagged == is_flagged]
        assert len(stratum_sample) == min(100, len(values))
        assert math.fsum(row.weight for row in stratum_sample) == pytest.approx(
            len(values)
        )
        ranks = (
            bisect_fn(values, r.engagement)
            for r in stratum_sample
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert mean(ranks) / len(values) == pytest.approx(0.5, abs=0.15)


def test_review_sample_depends_on_seed_not_row_order(spark, sample_dir):
    tweets = read_tweets(spark, sample_dir)
    reviews = read_table(spark, sample_dir, "account_reviews")
    baseline = moderation.sample_accounts_for_review(tweets, reviews).collect()
    assert_rows_equal(
        moderation.sample_accounts_for_review(tweets.repartition(5), reviews), baseline
    )
    assert set(
        moderation.sample_accounts_for_review(tweets, reviews, seed=1).collect()
    ) != set(baseline)
