"""Train a buzzer classifier on moderator reviews and score every account."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claque.functions.times import time_literal
from claque.learning.features import BEHAVIOUR_FEATURES, build_account_features
from claque.operators.columns import alias_columns
from claque.operators.posts import filter_not_null
from claque.plans.workspace import save
from claque.sources import files

log = logging.getLogger(__name__)

_REGULARIZATION = 0.03


def split_labels(reviews_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``split`` and ``label`` for each reviewed username.

    Accounts labelled before the cutoff are assigned to ``train``, and their later reviews are
    ignored. The rest are assigned to ``test``.
    """
    is_before_cutoff = F.col("reviewed_at") < time_literal(cutoff)
    train_label = F.max_by("is_buzzer", F.when(is_before_cutoff, F.col("review_id")))
    split = F.when(train_label.isNotNull(), "train").otherwise("test")
    label = F.coalesce(train_label, F.max_by("is_buzzer", "review_id"))
    labelled_df = filter_not_null(reviews_df, "username", "is_buzzer")
    return labelled_df.groupBy("username").agg(*alias_columns(split=split, label=label))


def score_accounts(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's buzzer probability to the output of ``build_account_features``."""
    scored_df = PipelineModel.load(f"{model_dir}/model").transform(features_df)
    return scored_df.select(
        *features_df.columns, vector_to_array("probability")[1].alias("score")
    )


def train_and_score(
    tweets_df: DataFrame, reviews_df: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on reviews before the cutoff and return every account's split, label and score.

    Writes ``model`` and ``quality.json`` (test set ROC AUC) to the new directory ``model_dir``.
    If the training set lacks either class, no model is trained and all scores are equal.
    """
    label = F.col("label")
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    accounts = save(
        build_account_features(tweets_df)
        .join(split_labels(reviews_df, cutoff), "username", "left")
        .fillna("unlabelled", ["split"]),
        train_buzzers=F.count_if(is_train & label),
        train_others=F.count_if(is_train & ~label),
        test_buzzers=F.count_if(is_test & label),
        test_others=F.count_if(is_test & ~label),
    )
    metrics = {**accounts.figures, "test_area_under_roc": None}
    positives = metrics["train_buzzers"]
    negatives = metrics["train_others"]
    if positives and negatives:
        _fit_model(accounts.rows.filter(is_train)).save(f"{model_dir}/model")
        scored_df = score_accounts(accounts.rows, model_dir)
    else:
        scored_df = accounts.rows.withColumn(
            "score", F.lit((positives + 1) / (positives + negatives + 2))
        )
    if metrics["test_buzzers"] and metrics["test_others"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="target"
        )
        metrics["test_area_under_roc"] = evaluator.evaluate(
            _with_target(scored_df.filter(is_test))
        )
    files.create_json(tweets_df.sparkSession, f"{model_dir}/quality.json", metrics)
    log.info("Buzzer classifier: %s", metrics)
    return scored_df.select("username", "split", "label", "score")


def _fit_model(train_df: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(
        inputCols=list(BEHAVIOUR_FEATURES), outputCol="features"
    )
    regression = LogisticRegression(
        labelCol="target", regParam=_REGULARIZATION, tol=1e-4
    )
    return Pipeline(stages=[assembler, regression]).fit(_with_target(train_df))


def _with_target(accounts_df: DataFrame) -> DataFrame:
    return accounts_df.withColumn("target", F.col("label").cast("double"))
