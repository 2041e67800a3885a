"""Unsupervised anomaly detection for account behaviour."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.learning.features import BEHAVIOUR_FEATURES, build_account_features
from claque.operators.accounts import flag_accounts
from claque.operators.columns import evaluate_once, alias_columns
from claque.plans.workspace import save

_PRIOR_POSTS = 3
_RIDGE = 0.05
_ZERO_VARIANCE_TOLERANCE = 1e-9


def compute_anomaly_scores(tweets_df: DataFrame) -> DataFrame:
    """Return each account's ``anomaly_score``, ``oddest_trait`` and rule-based buzzer flag.

    The score is the Mahalanobis distance of the account's features from the mean, scaled so that
    about 1 is typical. It also rises for unusual combinations of typical values, such as many
    retweets with few likes. Accounts with few posts are noisy, so their features are first shrunk
    towards the mean. Unflagged accounts with high scores may be new kinds of buzzers.
    """
    features = {name: F.col(name) for name in BEHAVIOUR_FEATURES}
    # Zero length means the text was never collected, so treat it as missing data.
    features["text_length"] = F.nullifzero("text_length")
    means = {name: F.avg(feature) for name, feature in features.items()}
    accounts = save(build_account_features(tweets_df), size=F.count("*"), **means)
    shrinkage_weight = F.col("posts") / (F.col("posts") + _PRIOR_POSTS)
    centred = (
        F.zeroifnull(feature - accounts.figures[name])
        for name, feature in features.items()
    )
    offsets = F.array(*(shrinkage_weight * offset for offset in centred))
    scales = np.zeros(len(BEHAVIOUR_FEATURES))
    precision = np.eye(len(BEHAVIOUR_FEATURES))
    if accounts.figures["size"] > 1:
        scales, precision = _compute_scale_and_precision(
            accounts.rows.select(array_to_vector(offsets).alias("offsets"))
        )

    z_scores = F.col("deviations")
    weighted_z_scores = F.transform(
        F.lit(precision.tolist()), lambda row: _dot(row, z_scores)
    )
    abs_z_scores = F.transform(z_scores, lambda z: F.abs(z))
    max_z_index = (F.array_position(abs_z_scores, F.array_max(abs_z_scores)) - 1).cast(
        "int"
    )
    scaled_df = evaluate_once(
        accounts.rows, deviations=_multiply_elementwise(offsets, F.lit(scales.tolist()))
    )
    scored_df = scaled_df.select(
        "username",
        "posts",
        *alias_columns(
            anomaly_score=F.sqrt(
                _dot(weighted_z_scores, z_scores) / len(BEHAVIOUR_FEATURES)
            ),
            oddest_trait=F.get(F.lit(list(BEHAVIOUR_FEATURES)), max_z_index),
            trait_deviation=F.get(z_scores, max_z_index),
        ),
    )
    return scored_df.join(flag_accounts(tweets_df).drop("engagement"), "username")


def _compute_scale_and_precision(
    vectors_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return 1 / stddev per feature (0 if constant) and the regularised inverse correlation."""
    stddev = vectors_df.agg(Summarizer.std(F.col("offsets"))).first()[0].toArray()
    has_variance = stddev > _ZERO_VARIANCE_TOLERANCE
    correlation = Correlation.corr(vectors_df, "offsets").first()[0].toArray()
    correlation = np.where(np.outer(has_variance, has_variance), correlation, 0.0)
    scales = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=has_variance)
    return scales, np.linalg.inv(
        np.nan_to_num(correlation) + _RIDGE * np.eye(len(stddev))
    )


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        _multiply_elementwise(left, right), F.lit(0.0), lambda acc, x: acc + x
    )
