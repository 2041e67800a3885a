"""Predict each post's expected engagement to help identify boosted posts."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claque.functions.times import time_literal
from claque.learning.features import (
    CONTENT_FEATURES,
    to_cyclic_angle,
    log_count,
    build_post_features,
)
from claque.operators.columns import alias_columns
from claque.operators.posts import POST_KEY, filter_not_null
from claque.operators.skew import join_lookup
from claque.plans.workspace import save
from claque.sources import files

log = logging.getLogger(__name__)

_TRACKED_METRICS = ("engagement", "likes")
_PREDICTORS = (
    *CONTENT_FEATURES,
    "hour_sin",
    "hour_cos",
    "experience",
    "usual_engagement",
    "usual_likes",
)
_REGULARIZATION = 0.001


@dataclass(frozen=True)
class EngagementModel:
    """A linear model that predicts log engagement from post content and author history."""

    track_records: DataFrame
    means: dict[str, float]
    intercept: float
    weights: dict[str, float]

    @classmethod
    def train(cls, posts_df: DataFrame, model_dir: str) -> "EngagementModel":
        """Fit the model on the output of ``build_post_features`` and save it to a new directory."""
        spark = posts_df.sparkSession
        sums = (F.sum(name).alias(f"past_{name}") for name in _TRACKED_METRICS)
        history_df = posts_df.groupBy("username").agg(
            F.count("*").alias("past_posts"), *sums
        )
        history_df.write.parquet(f"{model_dir}/track_records")
        history_df = spark.read.schema(history_df.schema).parquet(
            f"{model_dir}/track_records"
        )

        has_variance = F.min("engagement") < F.max("engagement")
        summary = posts_df.agg(
            has_variance.alias("varies"), *(F.avg(n).alias(n) for n in _TRACKED_METRICS)
        ).first()
        means = {name: summary[name] or 0.0 for name in _TRACKED_METRICS}
        params = {"means": means, "intercept": means["engagement"], "weights": {}}
        if summary.varies:
            assembler = VectorAssembler(
                inputCols=list(_PREDICTORS), outputCol="features"
            )
            train_df = assembler.transform(
                _with_predictors(posts_df, history_df, means, own_posts=1)
            )
            model = LinearRegression(
                labelCol="engagement", regParam=_REGULARIZATION
            ).fit(train_df)
            params["intercept"] = model.intercept
            params["weights"] = dict(
                zip(_PREDICTORS, model.coefficients.tolist(), strict=True)
            )
        files.create_json(spark, f"{model_dir}/formula.json", params)
        return cls(history_df, **params)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "EngagementModel":
        """Load a model saved by ``train``."""
        params = files.read_json(spark, f"{model_dir}/formula.json")
        return cls(spark.read.parquet(f"{model_dir}/track_records"), **params)

    def predict(self, posts_df: DataFrame) -> DataFrame:
        """Add an ``expected`` column to unseen posts, without using their own engagement counts."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        features_df = _with_predictors(
            posts_df, self.track_records, self.means, own_posts=0
        )
        return features_df.select(
            *posts_df.columns, sum(terms, F.lit(self.intercept)).alias("expected")
        )


def predict_engagement(
    tweets_df: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on posts before the cutoff and return actual and expected engagement for the rest.

    Both are ``ln(1 + engagement)``. Writes the model and ``quality.json`` (mean squared error of
    the model and of a training-mean baseline) to the new directory ``model_dir``.
    """
    posts_df = save(build_post_features(filter_not_null(tweets_df, *POST_KEY))).rows
    is_before_cutoff = F.col("created_at") < time_literal(cutoff)
    model = EngagementModel.train(posts_df.filter(is_before_cutoff), model_dir)
    predictions_df = model.predict(posts_df.filter(~is_before_cutoff))
    evaluation = save(
        predictions_df.select(
            *POST_KEY, *alias_columns(actual=F.col("engagement")), "expected"
        ),
        posts=F.count("*"),
        squared_error=F.avg((F.col("actual") - F.col("expected")) ** 2),
        squared_error_of_mean=F.avg((F.col("actual") - model.means["engagement"]) ** 2),
    )
    files.create_json(
        tweets_df.sparkSession, f"{model_dir}/quality.json", evaluation.figures
    )
    log.info("Engagement model: %s", evaluation.figures)
    return evaluation.rows


def _with_predictors(
    posts_df: DataFrame, history_df: DataFrame, means: dict[str, float], own_posts: int
) -> DataFrame:
    """Add the predictor columns, using leave-one-out author history during training.

    The ``usual_*`` columns hold the author's deviation from the global mean, smoothed with a prior
    of one average post. Unseen authors therefore default to the mean.
    """
    other_post_count = F.zeroifnull("past_posts") - own_posts
    hour_angle = to_cyclic_angle(F.hour("created_at"), 24)
    predictors = {
        "hour_sin": F.sin(hour_angle),
        "hour_cos": F.cos(hour_angle),
        "experience": log_count(other_post_count),
    }
    for name, mean in means.items():
        other_post_sum = F.zeroifnull(f"past_{name}") - (
            F.col(name) if own_posts else 0
        )
        predictors[f"usual_{name}"] = (other_post_sum - other_post_count * mean) / (
            other_post_count + 1
        )
    return join_lookup(posts_df, history_df, "username", "left").withColumns(predictors)
