"""Entry points that run the network analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from claque.network import coordination, replies
from claque.sources.dataset import read_tweets


def buzzer_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handles that buzzers reply to, with the share of replies received from buzzers."""
    return replies.buzzer_targets(read_tweets(spark, data_dir))


def mutual_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that reply to each other, inflating each other's engagement."""
    return replies.mutual_pairs(read_tweets(spark, data_dir))


def reply_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each handle's triangle count and local clustering coefficient in the reply graph."""
    return replies.clustering(read_tweets(spark, data_dir))


def reply_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each handle's PageRank in the reply graph, to within 1%."""
    return replies.influence(read_tweets(spark, data_dir))


def reply_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the reply graph, in which every handle has at least five neighbours."""
    return replies.reply_k_core(read_tweets(spark, data_dir))


def buzzer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance, in reply hops, from each account to a buzzer."""
    return replies.buzzer_distance(read_tweets(spark, data_dir))


def reply_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handle's community in the reply graph and that community's share of buzzers."""
    return replies.detect_communities(read_tweets(spark, data_dir))


def co_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that replied within a minute of each other in two or more threads."""
    return coordination.co_repliers(read_tweets(spark, data_dir))


def coordination_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordination rings: the connected components of the co-reply graph."""
    return coordination.rings(read_tweets(spark, data_dir))


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely sock puppets: pairs whose reply threads have a Jaccard similarity of at least 0.5."""
    return coordination.similar_accounts(read_tweets(spark, data_dir))
