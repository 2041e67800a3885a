"""Evaluate the models on held-out data. The injected accounts and texts are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from claque.learning import anomalies, classifier, expectation, queries, segments
from claque.learning.features import build_account_features, build_post_features
from claque.operators.sql import ACCOUNTS_CTE, POSTS_CTE
from claque.schemas import COUNTER_COLUMNS
from claque.sources.dataset import read_table, read_tweets
from claque.sources.tables import Table
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.datasets import START, make_tweets_df

REVIEW_CUTOFF = datetime(2024, 4, 15)
POST_CUTOFF = datetime(2024, 3, 25)

LABELS_SQL = f"""
    WITH {ACCOUNTS_CTE}, verdicts AS (
        SELECT username, arg_max(is_buzzer, review_id) AS latest,
               arg_max(is_buzzer, review_id) FILTER (reviewed_at < '{REVIEW_CUTOFF}') AS early
        FROM account_reviews WHERE is_buzzer IS NOT NULL GROUP BY username)
    SELECT username, if(early IS NOT NULL, 'train', if(latest IS NULL, 'unlabelled', 'test')),
           coalesce(early, latest)
    FROM accounts LEFT JOIN verdicts USING (username)"""
ACTUALS_SQL = f"""
    WITH {POSTS_CTE} SELECT * REPLACE (ln(1 + greatest(engagement, 0)) AS engagement) FROM posts"""
POINTS_SQL = f"""
    WITH {ACCOUNTS_CTE} SELECT username, ln(1 + greatest(COLUMNS('.*_count'), 0)) FROM accounts"""


def area_under_roc(rows):
    positives, negatives = (
        np.array([r.score for r in rows if r.label is label]) for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def compute_inertia(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)


def compute_best_inertia(points):
    """Return the lowest inertia across 100 randomly initialised k-means runs."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    best_inertia = math.inf
    for _ in range(100):
        centroids = rng.choice(unique_points, 5, replace=False)
        for _ in range(25):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, labels))
    return best_inertia


def test_classifier_returns_split_label_and_probability_per_account(spark, data_dir):
    rows = queries.buzzer_classifier(spark, data_dir).collect()
    assert_rows_equal(
        (row[:3] for row in rows), run_sql(data_dir, LABELS_SQL).fetchall()
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_classifier_generalises_without_label_leakage(spark, sample_dir, tmp_path):
    tweets = read_tweets(spark, sample_dir)
    reviews = read_table(spark, sample_dir, "account_reviews")
    rows = classifier.train_and_score(
        tweets, reviews, REVIEW_CUTOFF, f"{tmp_path}/all"
    ).collect()
    auc = area_under_roc([row for row in rows if row.split == "test"])
    reported_auc = json.loads((tmp_path / "all/quality.json").read_text())[
        "test_area_under_roc"
    ]
    assert reported_auc == pytest.approx(auc)
    assert auc >= 0.85

    train_reviews = reviews.filter(f"reviewed_at < TIMESTAMP_NTZ '{REVIEW_CUTOFF}'")
    classifier.train_and_score(
        tweets, train_reviews, REVIEW_CUTOFF, f"{tmp_path}/earlier"
    )
    rescored = classifier.score_accounts(
        build_account_features(tweets), f"{tmp_path}/earlier"
    ).collect()
    scores = {row.username: row.score for row in rows}
    assert {row.username: row.score for row in rescored} == pytest.approx(scores)


def test_single_class_training_data_gives_constant_scores(spark, awkward_dir, tmp_path):
    reviews = read_table(spark, awkward_dir, "account_reviews").filter("is_buzzer")
    tweets = read_tweets(spark, awkward_dir)
    scored = classifier.train_and_score(tweets, reviews, REVIEW_CUTOFF, str(tmp_path))
    assert scored.select("score").distinct().count() == 1


def test_every_held_out_post_has_finite_prediction(spark, data_dir):
    rows = queries.expected_engagement(spark, data_dir).collect()
    held_out_rows = [
        row
        for row in run_sql(data_dir, ACTUALS_SQL).fetchall()
        if row[2] >= POST_CUTOFF
    ]
    assert_rows_equal((row[:4] for row in rows), held_out_rows)
    assert all(math.isfinite(row.expected) for row in rows)


def test_predictions_beat_mean_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    tweets = read_tweets(spark, sample_dir)
    rows = expectation.predict_engagement(
        tweets, POST_CUTOFF, f"{tmp_path}/true"
    ).collect()
    posts = run_sql(sample_dir, ACTUALS_SQL).fetchall()
    train_mean = fmean(post[3] for post in posts if post[2] < POST_CUTOFF)
    mse = fmean((row.actual - row.expected) ** 2 for row in rows)
    assert mse <= 0.75 * fmean((row.actual - train_mean) ** 2 for row in rows)
    metrics = json.loads((tmp_path / "true/quality.json").read_text())
    assert metrics["squared_error"] == pytest.approx(mse)

    is_held_out = F.expr(f"created_at >= TIMESTAMP_NTZ '{POST_CUTOFF}'")
    inflated = tweets.withColumns(
        {n: F.when(is_held_out, 999).otherwise(F.col(n)) for n in COUNTER_COLUMNS}
    )
    expectation.predict_engagement(inflated, POST_CUTOFF, f"{tmp_path}/boosted")
    model = expectation.EngagementModel.load(spark, f"{tmp_path}/boosted")
    rescored = model.predict(
        build_post_features(inflated).dropna().filter(is_held_out)
    ).collect()
    predictions = {row[:3]: row.expected for row in rows}
    assert {row[:3]: row.expected for row in rescored} == pytest.approx(predictions)


def test_predictions_are_zero_without_training_data(spark, awkward_dir, tmp_path):
    result = expectation.predict_engagement(
        read_tweets(spark, awkward_dir), START, str(tmp_path)
    )
    assert_rows_equal(result.select("expected").distinct(), [[0.0]])


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_segments_are_ordered_saved_and_nearly_optimal(
    spark, request, tmp_path, dataset
):
    data_dir = request.getfixturevalue(dataset)
    centroid_table = Table(spark, str(tmp_path))
    rows = segments.segment_accounts(
        read_tweets(spark, data_dir), centroid_table
    ).collect()
    assert_rows_equal(
        (row[:4] for row in rows), run_sql(data_dir, POINTS_SQL).fetchall()
    )
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = [
        (n, *points[labels == n].mean(axis=0), int((labels == n).sum()))
        for n in range(1, 6)
    ]
    assert_rows_equal(centroid_table.read(), centroids)
    assert centroids == sorted(centroids, key=lambda centroid: centroid[2])
    assert compute_inertia(points, labels) <= 1.25 * compute_best_inertia(points)


def test_segments_prioritise_dense_clusters_over_outliers(spark, tmp_path):
    retweets = [
        *[0] * 300,
        *[1] * 300,
        *[3] * 300,
        *(10**power for power in (3, 4, 7, 8)),
    ]
    accounts = (
        {"username": str(i), "retweet_count": n} for i, n in enumerate(retweets)
    )
    result = segments.segment_accounts(
        make_tweets_df(spark, accounts), Table(spark, str(tmp_path))
    )
    assert_rows_equal(
        result.groupBy("segment").count(), enumerate([300, 300, 300, 2, 2], 1)
    )


def test_fewer_than_k_distinct_points_get_one_segment_each(spark, tmp_path):
    retweets = {"a": 50, "b": 0, "c": -3, "d": 7}
    tweets = make_tweets_df(
        spark, ({"username": u, "retweet_count": n} for u, n in retweets.items())
    )
    result = segments.segment_accounts(tweets, Table(spark, str(tmp_path)))
    assert_rows_equal(
        result.select("username", "segment"), [("a", 3), ("b", 1), ("c", 1), ("d", 2)]
    )


def test_every_account_has_finite_anomaly_score(spark, data_dir):
    rows = queries.account_anomaly_scores(spark, data_dir).collect()
    flags = run_sql(
        data_dir, f"WITH {ACCOUNTS_CTE} SELECT username, is_buzzer FROM accounts"
    )
    assert_rows_equal(((row.username, row.is_buzzer) for row in rows), flags.fetchall())
    assert all(0 <= row.anomaly_score < math.inf for row in rows)


def test_scheduled_poster_with_typical_engagement_is_top_anomaly(spark):
    rng = random.Random(0)
    rows = [
        {
            "username": name,
            "id_str": str(i),
            "created_at": START
            + timedelta(minutes=rng.randrange(9_000), seconds=second),
            "full_text": "x" * rng.randrange(20, 90),
            "retweet_count": rng.randrange(5),
        }
        for name in ["timer", *map(str, range(80))]
        for i, second in enumerate(
            rng.choices([0] if name == "timer" else range(60), k=25)
        )
    ]
    scores = anomalies.compute_anomaly_scores(make_tweets_df(spark, rows))
    top = scores.orderBy(F.desc("anomaly_score")).first()
    assert (top.username, top.oddest_trait, top.is_buzzer) == (
        "timer",
        "second_focus",
        False,
    )


@pytest.mark.parametrize("query", [queries.account_segments])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
