"""Tests for graph algorithms against reference solutions, including worst-case topologies."""

import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from claque.network import coordination, queries, replies, sql
from claque.operators import graph
from claque.operators.sql import ACCOUNTS_CTE
from claque.sources.dataset import create_local_df
from tests.support.compare import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    settings,
)
from tests.support.datasets import START, make_tweets_df, write_dataset

EDGES_SQL = """SELECT DISTINCT username, in_reply_to_screen_name_1 FROM tweets
               WHERE username <> in_reply_to_screen_name_1"""


def make_edges_df(spark, edges):
    return create_local_df(spark, edges, "source int, target int")


def solve_page_rank(edges):
    nodes = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes[target], nodes[source]] = 1
    in_degrees = adjacency.sum(axis=1)
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    ranks = np.linalg.solve(coefficients, np.full(len(nodes), 0.15))
    return {
        node: (in_degrees[n], pytest.approx(ranks[n], rel=0.01))
        for node, n in nodes.items()
    }


def test_influence_is_within_one_percent_of_exact_solution(spark, data_dir):
    actual = {
        row[0]: row[1:] for row in queries.reply_influence(spark, data_dir).collect()
    }
    assert actual == solve_page_rank(run_sql(data_dir, EDGES_SQL).fetchall())


def test_page_rank_with_hub_and_cycle(spark):
    edges = [
        *((0, n) for n in range(1, 30)),
        *((n, 30) for n in range(1, 5)),
        (30, 31),
        (31, 30),
    ]
    with settings(spark, LARGE_DATA_CONFIG):
        ranks = graph.page_rank(make_edges_df(spark, edges), 0.85, 0.01).collect()
    assert {row[0]: row[1:] for row in ranks} == solve_page_rank(edges)


def test_long_path_is_single_connected_component(spark):
    edges = [
        *pairwise(range(1_000)),
        (2_000, 2_001),
        *combinations(range(3_000, 3_005), 2),
    ]
    component_sizes = (
        graph.connected_components(make_edges_df(spark, edges))
        .groupBy("component")
        .count()
    )
    assert sorted(row["count"] for row in component_sizes.collect()) == [2, 5, 1_000]


def test_k_core_prunes_entire_dangling_path(spark):
    edges = [(0, 2), *pairwise(range(25))]
    assert_rows_equal(
        graph.k_core(make_edges_df(spark, edges), 2), [(0, 2), (1, 2), (2, 2)]
    )


def test_shortest_distances_are_directed_and_break_ties_by_lowest_source(spark):
    edges = [*pairwise(range(1, 15)), (0, 2), (14, 1), (20, 0)]
    distances = graph.shortest_distances(
        make_edges_df(spark, edges), create_local_df(spark, [[0], [1]], "node int")
    )
    assert_rows_equal(
        distances, [(0, 0, 0), (1, 0, 1), *((n, n - 1, 0) for n in range(2, 15))]
    )


def test_two_cliques_joined_by_bridge_form_two_communities(spark):
    cliques = [[f"{letter}{number}" for number in range(8)] for letter in "ab"]
    edges = [*combinations(cliques[0], 2), *combinations(cliques[1], 2), ("a3", "b5")]
    rows = [{"username": a, "in_reply_to_screen_name_1": b} for a, b in edges]
    actual = replies.detect_communities(
        make_tweets_df(spark, [*rows, {"username": "a0", "reply_count": 9}])
    )
    assert_rows_equal(
        actual,
        [
            *((name, name == "a0", "a3", 8, 1, 1 / 8, 2.0) for name in cliques[0]),
            *((name, False, "b5", 8, 0, 0.0, 0.0) for name in cliques[1]),
        ],
    )


def test_communities_cover_all_nodes_with_high_modularity(spark, sample_dir):
    edges = {frozenset(edge) for edge in run_sql(sample_dir, EDGES_SQL).fetchall()}
    rows = queries.reply_communities(spark, sample_dir).collect()
    assert sorted(row.username for row in rows) == sorted(set().union(*edges))
    buzzers = run_sql(
        sample_dir, f"WITH {ACCOUNTS_CTE} SELECT username FROM accounts WHERE is_buzzer"
    )
    community_by_user = {row.username: row.community for row in rows}
    expected = {name for (name,) in buzzers.fetchall()} & set(community_by_user)
    assert {row.username for row in rows if row.is_buzzer} == expected

    endpoint_labels = np.array(
        [[community_by_user[name] for name in edge] for edge in edges]
    )
    volumes = np.unique(endpoint_labels, return_counts=True)[1] / endpoint_labels.size
    assert (endpoint_labels[:, 0] == endpoint_labels[:, 1]).mean() - (
        volumes**2
    ).sum() > 0.45


def test_label_propagation_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="after 2 passes"):
        graph.label_propagation(
            make_edges_df(spark, pairwise(range(100))), 1e-3, most_passes=2
        )


def test_communities_are_empty_without_replies(spark, empty_dir):
    assert queries.reply_communities(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (coordination.co_repliers, ("0", "1", 3, 0)),
        (coordination.similar_accounts, ("0", "1", 3, 1.0)),
    ],
)
def test_viral_thread_does_not_cause_join_explosion(spark, search, expected):
    """Self-joining the 60,000 accounts that reply in one second would produce 1.8 billion pairs."""
    threads = "array('viral', 'x' || greatest(id, 1), 'y' || greatest(id, 1))"
    tweets = spark.range(60_000).selectExpr(
        "string(id) AS username",
        f"explode({threads}) AS conversation_id_str",
        f"TIMESTAMP_NTZ '{START}' AS created_at",
        "'star' AS in_reply_to_screen_name_1",
    )
    assert_rows_equal(search(tweets), [expected])


def crowd(spark, accounts, **seconds):
    """Generate one reply per account and thread, at a seconds offset derived from its ``id``."""
    map_entries = ", ".join(
        f"'{thread}', bigint({offset_expr})" for thread, offset_expr in seconds.items()
    )
    return (
        spark.range(accounts)
        .selectExpr(
            "string(id) AS username",
            f"explode(map({map_entries})) AS (conversation_id_str, at)",
        )
        .selectExpr(
            "*",
            f"TIMESTAMP_NTZ '{START}' + at * INTERVAL 1 SECOND AS created_at",
            "'star' AS in_reply_to_screen_name_1",
        )
    )


def make_reply(account, thread, offset_seconds=0):
    return {
        "username": str(account),
        "conversation_id_str": str(thread),
        "created_at": START + timedelta(seconds=offset_seconds),
        "in_reply_to_screen_name_1": "star",
    }


@pytest.mark.parametrize(
    "seconds",
    [
        {"burst": "0", "scattered": "id * 200"},
        {"rows": "id div 250 * 300", "columns": "id % 250 * 300"},
    ],
)
def test_accounts_that_co_reply_only_once_are_not_paired(spark, seconds):
    assert coordination.co_repliers(crowd(spark, 60_000, **seconds)).isEmpty()


def test_large_ring_is_connected_with_linear_edge_count(spark):
    edges = coordination.ring_links(crowd(spark, 60_000, a="id % 100", b="id % 77"), 60)
    endpoints = np.array(edges.collect(), int)
    assert len(endpoints) < 60_010
    visited = np.arange(60_000) == 0
    for _ in range(4):
        visited[endpoints[visited[endpoints].any(axis=1)]] = True
    assert visited.all()


@pytest.mark.parametrize(
    "name", ["co_reply_pairs", "coordination_rings", "similar_accounts"]
)
def test_coordination_queries_are_exact_on_large_threads(spark, tmp_path, name):
    """Single-reply accounts inflate the threads, while few account pairs co-occur twice."""
    rng = random.Random(1)
    seconds = [15 * step + fraction for step in range(60) for fraction in (0, 0, 0.5)]
    rows = [
        make_reply(f"stranger{n}", n % 5, rng.choice(seconds)) for n in range(1_000)
    ]
    for account in range(110):
        threads = rng.choices(range(7), k=rng.choice([2, 2, 2, 3, 3, 4, 8]))
        rows += [make_reply(account, thread, rng.choice(seconds)) for thread in threads]
    data_dir = write_dataset(tmp_path, {"tweets": rows})
    with settings(spark, LARGE_DATA_CONFIG):
        result = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(result, data_dir, getattr(sql, f"{name.upper()}_SQL"))


def test_uniform_thread_sizes_produce_few_candidate_pairs(spark):
    rng = random.Random(1)
    rows = [
        make_reply(n, thread)
        for n in range(1_000)
        for thread in rng.sample(range(100), 10)
    ]
    ranked_threads = coordination.rank_threads(make_tweets_df(spark, rows), 3)
    assert (
        coordination.find_candidate_pairs(ranked_threads, Fraction(1, 2)).count()
        < 30_000
    )
