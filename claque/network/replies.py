"""Analyses of the reply graph, whose edges run from an author to the handle it replied to.

Engagement counts can be bought, so the graph provides an independent signal. Handles that never
posted are included; self-replies are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claque.operators import graph
from claque.operators.accounts import (
    BUZZER_FACTOR,
    flag_accounts,
    sum_for_buzzers,
    with_buzzer_flag,
)
from claque.operators.columns import alias_columns
from claque.operators.posts import replies
from claque.operators.skew import join_lookup
from claque.plans.workspace import checkpoint, save


def reply_edges(tweets: DataFrame) -> DataFrame:
    """Return the ``source`` and ``target`` of every reply, including duplicates."""
    return replies(tweets).select(F.col("username").alias("source"), "target")


def buzzer_targets(tweets: DataFrame, factor: float = BUZZER_FACTOR) -> DataFrame:
    """Return the handles that buzzers reply to, with total and buzzer counts of repliers and replies."""
    distinct_replies = replies(tweets).select("target", "username", "id_str").distinct()
    return (
        with_buzzer_flag(
            distinct_replies.groupBy("target", "username").count(), tweets, factor
        )
        .groupBy("target")
        .agg(
            *alias_columns(
                repliers=F.count("*"),
                buzzer_repliers=F.count_if("is_buzzer"),
                replies=F.sum("count"),
                buzzer_replies=sum_for_buzzers("count"),
                buzzer_share=sum_for_buzzers("count") / F.sum("count"),
            )
        )
        .filter(F.col("buzzer_repliers") > 0)
    )


def mutual_pairs(tweets: DataFrame) -> DataFrame:
    """Find reciprocal reply pairs, counting tweets per direction and threads with replies both ways.

    Each reply is exploded into a tweet row and a thread row so one aggregation covers both.
    """
    handles = ("username", "target")
    pair_columns = alias_columns(
        username_a=F.least(*handles), username_b=F.greatest(*handles)
    )
    ids_by_kind = F.create_map(
        F.lit("tweet"), "id_str", F.lit("thread"), "conversation_id_str"
    )
    is_forward = F.col("username") < F.col("target")
    is_tweet = F.col("kind") == "tweet"
    has_forward = F.col("forth")
    has_reverse = F.col("back")
    return (
        replies(tweets)
        .select("username", "target", F.explode(ids_by_kind).alias("kind", "item"))
        .groupBy(*pair_columns, "kind", "item")
        .agg(*alias_columns(forth=F.bool_or(is_forward), back=F.bool_or(~is_forward)))
        .groupBy("username_a", "username_b")
        .agg(
            *alias_columns(
                a_to_b=F.count_if(is_tweet & has_forward),
                b_to_a=F.count_if(is_tweet & has_reverse),
                shared_threads=F.count(
                    F.when(~is_tweet & has_forward & has_reverse, F.col("item"))
                ),
            )
        )
        .filter("a_to_b > 0 AND b_to_a > 0")
    )


def clustering(tweets: DataFrame) -> DataFrame:
    """Compute each handle's degree, triangle count and local clustering coefficient."""
    nodes = graph.triangles(_undirected_reply_edges(tweets))
    possible_triangles = F.col("degree") * (F.col("degree") - 1.0) / 2
    return nodes.select(
        *alias_columns(username=F.col("node"), neighbours=F.col("degree")),
        "triangles",
        F.try_divide("triangles", possible_triangles).alias("clustering"),
    )


def influence(
    tweets: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each handle's in-degree and PageRank, scaled to mean 1, within a relative tolerance."""
    ranks = graph.page_rank(
        save(reply_edges(tweets).distinct()).rows, damping, tolerance
    )
    return ranks.toDF("username", "repliers", "influence")


def reply_k_core(tweets: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the k-core: the largest subgraph where every handle has at least ``min_degree`` neighbours."""
    edges = _undirected_reply_edges(tweets)
    core = graph.k_core(edges, min_degree).toDF("username", "core_neighbours")
    return core.join(graph.degrees(edges).toDF("username", "neighbours"), "username")


def buzzer_distance(tweets: DataFrame, factor: float = BUZZER_FACTOR) -> DataFrame:
    """Return each account's nearest buzzer and its distance in hops, or nulls if none is reachable."""
    accounts = checkpoint(flag_accounts(tweets, factor))
    buzzers = accounts.filter("is_buzzer").select(F.col("username").alias("node"))
    reversed_edges = save(reply_edges(tweets).toDF("target", "source").distinct()).rows
    distances = graph.shortest_distances(reversed_edges, buzzers).toDF(
        "username", "hops", "nearest_buzzer"
    )
    return accounts.select("username").join(distances, "username", "left")


def detect_communities(
    tweets: DataFrame,
    factor: float = BUZZER_FACTOR,
    tolerance: float = 1e-3,
    max_iterations: int = 500,
) -> DataFrame:
    """Assign handles to communities by label propagation, naming each after its highest-degree member.

    ``buzzer_share`` is the fraction of the community that is flagged. ``buzzer_lift`` is its ratio
    to the graph-wide share; values well above 1 indicate a concentration of buzzers.
    """
    labels = graph.label_propagation(
        _undirected_reply_edges(tweets), tolerance, max_iterations
    )
    members = save(
        with_buzzer_flag(labels.toDF("username", "degree", "label"), tweets, factor),
        buzzer_share=F.avg(F.col("is_buzzer").cast("double")),
    )
    share = F.count_if("is_buzzer") / F.count("*")
    communities = members.rows.groupBy("label").agg(
        *alias_columns(
            community=F.min_by("username", F.struct(-F.col("degree"), "username")),
            community_size=F.count("*"),
            community_buzzers=F.count_if("is_buzzer"),
            buzzer_share=share,
            buzzer_lift=F.try_divide(share, F.lit(members.figures["buzzer_share"])),
        )
    )
    return join_lookup(members.rows, communities, "label").drop("label", "degree")


def _undirected_reply_edges(tweets: DataFrame) -> DataFrame:
    return save(graph.to_undirected(reply_edges(tweets))).rows
