"""The models, trained on a dataset folder and saved below ``spark.checkpoint.dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claque.learning import anomalies, classifier, expectation, segments
from claque.plans.workspace import new_scratch_path
from claque.sources.dataset import read_table, read_tweets
from claque.sources.tables import Table


def buzzer_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 15)
) -> DataFrame:
    """Predict each account's buzzer probability, training on reviews from before the cutoff."""
    tweets = read_tweets(spark, data_dir)
    reviews = read_table(spark, data_dir, "account_reviews")
    return classifier.train_and_score(
        tweets, reviews, cutoff, new_scratch_path(spark, "classifier")
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by tweets posted and retweets and replies received."""
    centroids_table = Table(spark, new_scratch_path(spark, "segment-centres"))
    return segments.segment_accounts(read_tweets(spark, data_dir), centroids_table)


def expected_engagement(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 25)
) -> DataFrame:
    """Train on posts before the cutoff and return actual and predicted engagement for the rest."""
    model_path = new_scratch_path(spark, "engagement-model")
    return expectation.predict_engagement(
        read_tweets(spark, data_dir), cutoff, model_path
    )


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's anomaly score from its timing, text and engagement features."""
    return anomalies.compute_anomaly_scores(read_tweets(spark, data_dir))
