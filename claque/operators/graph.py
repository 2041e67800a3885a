"""Graph algorithms as joins and aggregations over an edge table with ``source`` and ``target``.

Iterative algorithms materialize their state to shared storage, which truncates the lineage and
survives executor loss.
"""

from collections.abc import Callable, Iterator
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.operators.columns import evaluate_once, alias_columns, union_all
from claque.operators.skew import find_hot_keys, null_safe_isin, join_lookup
from claque.plans.sizing import choose_partition_count, shuffle_partitions
from claque.plans.workspace import MaterializedFrame, save


class Edges:
    """Edges partitioned and cached once, so that each iteration shuffles only the messages.

    Most edges are partitioned by source. Edges of hubs (the few sources with a very high
    out-degree) stay spread across the cluster and get their source's state by broadcast, which is
    one row for each of a bounded number of hubs. ``size_reference`` is a materialized DataFrame of
    about the same size as the edges, used to choose the partition count.
    """

    def __init__(self, edges: DataFrame, size_reference: DataFrame):
        hubs = find_hot_keys(edges, "source")
        self._is_hub = null_safe_isin("source", hubs)
        self._partitions = choose_partition_count(size_reference)
        by_source = edges.filter(~self._is_hub).repartition(self._partitions, "source")
        self._regular = by_source.sortWithinPartitions("source").persist()
        self._regular.count()
        self._of_hubs = edges.filter(self._is_hub).persist() if hubs else None

    def send(self, states: DataFrame, how: str = "inner") -> DataFrame:
        """Send each ``node``'s state along its outgoing edges; the receiver becomes ``node``."""
        senders = states.withColumnRenamed("node", "source")
        if self._partitions != shuffle_partitions(states.sparkSession):
            senders = senders.repartition(self._partitions, "source")
        messages = self._regular.join(senders.hint("merge"), "source", how)
        if self._of_hubs is not None:
            hub_states = F.broadcast(senders.filter(self._is_hub))
            messages = messages.unionByName(
                self._of_hubs.join(hub_states, "source", how)
            )
        return messages.drop("source").withColumnRenamed("target", "node")

    def steps_per_save(self, requested: int) -> int:
        """Return how many steps to chain per job: one with hubs, as a step reads state twice."""
        return requested if self._of_hubs is None else 1

    def __enter__(self) -> "Edges":
        return self

    def __exit__(self, *_: object) -> None:
        self._regular.unpersist()
        if self._of_hubs is not None:
            self._of_hubs.unpersist()


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    save_interval: int,
    **metrics: Column,
) -> Iterator[MaterializedFrame]:
    """Apply ``step`` indefinitely, saving and yielding the state every ``save_interval`` steps."""
    previous = None
    while True:
        for _ in range(save_interval):
            state = step(state)
        saved = save(state, **metrics)
        if previous:
            previous.folder.remove()
        yield saved
        state, previous = saved.rows, saved


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    forward = F.struct("source", "target")
    backward = F.struct(*alias_columns(source=F.col("target"), target=F.col("source")))
    return edges.select(F.inline(F.array(forward, backward)))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, with the smaller node as ``source``."""
    cols = ("source", "target")
    return edges.select(
        *alias_columns(source=F.least(*cols), target=F.greatest(*cols))
    ).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``node`` in an undirected graph."""
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("node"))
    return endpoints.groupBy("node").agg(F.count("*").alias("degree"))


def with_endpoint_values(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of ``nodes`` to both endpoints: ``source_<column>`` and ``target_<column>``."""
    joined = edges
    for side in ("source", "target"):
        lookup = nodes.select(
            F.col("node").alias(side), F.col(column).alias(f"{side}_{column}")
        )
        joined = join_lookup(joined, lookup, side, counted_in=edges)
    return joined


def triangles(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` and exact ``triangles`` count of each ``node`` in an undirected graph.

    Edges are oriented towards the higher-degree endpoint. With m edges, this bounds the out-degree
    by sqrt(2m), so the neighbours of a hub are never collected or paired.
    """
    nodes = save(degrees(edges)).rows
    endpoints = [
        F.struct(*alias_columns(degree=F.col(f"{c}_degree"), node=F.col(c)))
        for c in edges.columns
    ]
    oriented = save(
        with_endpoint_values(edges, nodes, "degree").select(
            *alias_columns(
                source=F.least(*endpoints).node, target=F.greatest(*endpoints).node
            )
        )
    ).rows
    adjacency = oriented.groupBy("source").agg(F.collect_list("target").alias("above"))
    candidates = adjacency.withColumn("target", F.explode("above")).filter(
        F.size("above") > 1
    )
    common_neighbours = evaluate_once(
        join_lookup(
            candidates,
            adjacency.toDF("target", "beyond"),
            "target",
            counted_in=oriented,
        ),
        tops=F.array_intersect("above", "beyond"),
    )
    triangle_counts = (
        common_neighbours.select("source", "target", F.explode("tops").alias("top"))
        .select(F.explode(F.array("source", "target", "top")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("triangles"))
    )
    return nodes.join(triangle_counts, "node", "left").fillna(0, ["triangles"])


def k_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the nodes of the k-core for k = ``min_degree``, with their ``degree`` in the core."""

    def prune(nodes: DataFrame) -> DataFrame:
        messages_by_node = graph.send(nodes.select("node")).groupBy("node")
        return messages_by_node.agg(F.count("*").alias("degree")).filter(has_min_degree)

    has_min_degree = F.col("degree") >= min_degree
    with Edges(with_reverse_edges(edges), edges) as graph:
        initial, previous_size = degrees(edges).filter(has_min_degree), None
        for state in iterate(
            initial, prune, graph.steps_per_save(3), size=F.count("*")
        ):
            if state.figures["size"] in (previous_size, 0):
                return state.rows
            previous_size = state.figures["size"]


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and PageRank (``rank``), scaled to a mean of 1.

    Every node starts with unit mass, and each iteration propagates the previous iteration's damped
    residual (``wave``) along the edges. Ranks are proportional to a node's accumulated mass, so
    dangling nodes need no redistribution. Once no residual exceeds e, no total can grow by more
    than a fraction e, which bounds the relative error of every rank by ``tolerance``.
    """
    endpoints = F.array(
        F.struct(*alias_columns(node=F.col("source"), is_target=F.lit(False))),
        F.struct(*alias_columns(node=F.col("target"), is_target=F.lit(True))),
    )
    degree_aggs = alias_columns(
        in_degree=F.count_if("is_target"), out_degree=F.count_if(~F.col("is_target"))
    )
    nodes = save(
        edges.select(F.inline(endpoints)).groupBy("node").agg(*degree_aggs)
    ).rows
    weight = F.try_divide(F.lit(damping), "out_degree")
    weights = nodes.select(*alias_columns(source=F.col("node"), share=weight))
    message_aggs = alias_columns(
        received=F.sum(F.col("share") * (1 + F.zeroifnull("received"))),
        wave=F.sum(F.col("share") * F.zeroifnull("wave")),
    )

    def step(state: DataFrame) -> DataFrame:
        return graph.send(state, "left").groupBy("node").agg(*message_aggs)

    with Edges(join_lookup(edges, weights, "source"), edges) as graph:
        initial = nodes.select(
            "node", *alias_columns(received=F.lit(0.0), wave=F.lit(1.0))
        )
        states = iterate(
            initial, step, graph.steps_per_save(6), wave=F.zeroifnull(F.max("wave"))
        )
        converged = next(
            s for s in states if s.figures["wave"] <= tolerance / (1 + tolerance)
        )
    scores = nodes.join(converged.rows, "node", "left").withColumn(
        "held", 1 + F.zeroifnull("received")
    )
    rank = F.col("held") / scores.agg(F.avg("held")).scalar()
    return scores.select("node", "in_degree", rank.alias("rank"))


def shortest_distances(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and the distance in ``hops``.

    Ties go to the smallest origin. The search is breadth-first, so each edge is traversed at most
    once.
    """
    initial = origins.select(
        "node", *alias_columns(hops=F.lit(0), origin=F.col("node"))
    )
    frontiers = [save(initial, size=F.count("*"))]

    def read_visited() -> DataFrame:
        paths = (frontier.folder.path for frontier in frontiers)
        return edges.sparkSession.read.schema(initial.schema).parquet(*paths)

    with Edges(edges, edges) as graph:
        while frontiers[-1].figures["size"]:
            distance_aggs = alias_columns(
                hops=F.min("hops") + 1, origin=F.min("origin")
            )
            candidates = (
                graph.send(frontiers[-1].rows).groupBy("node").agg(*distance_aggs)
            )
            frontiers.append(
                save(
                    candidates.join(read_visited(), "node", "left_anti"),
                    size=F.count("*"),
                )
            )
    return read_visited()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge table with its connected ``component``.

    Every iteration contracts each node into the one with the lowest hash among itself and its
    neighbours. Rehashing each time shrinks even a path graph by a constant factor, so the number
    of iterations grows with the logarithm of the component's size, not with its diameter.
    """
    mappings = []
    while True:
        symmetric = with_reverse_edges(edges)
        candidates = symmetric.select(
            "source", F.explode(F.array("source", "target")).alias("option")
        )
        leader = F.min_by(
            "option", F.struct(F.xxhash64(F.lit(len(mappings)), "option"), "option")
        )
        mappings.append(
            save(
                candidates.groupBy("source").agg(leader).toDF("node", "component")
            ).rows
        )
        contracted = with_endpoint_values(edges, mappings[-1], "component")
        contracted = contracted.select("source_component", "target_component").toDF(
            "source", "target"
        )
        remaining = save(
            to_undirected(contracted.filter("source != target")), size=F.count("*")
        )
        if not remaining.figures["size"]:
            break
        edges = remaining.rows

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = join_lookup(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def label_propagation(
    edges: DataFrame, tolerance: float, most_passes: int
) -> DataFrame:
    """Return each ``node``'s ``degree`` and ``community`` using modularity-based label propagation.

    A node joins the community with the highest modularity gain (actual minus expected edges),
    which keeps hubs from absorbing the whole graph. Gains are rounded to whole edges and ties go
    to the larger community, so that small communities merge quickly. Each iteration skips a fifth
    of the nodes; otherwise neighbours would swap labels indefinitely.

    Stops when no node prefers another community, or when modularity fails to improve by more than
    ``tolerance`` twice in a row. Raises ``RuntimeError`` if it does not converge within
    ``most_passes`` iterations.
    """
    nodes = save(degrees(edges), link_ends=F.sum("degree"))
    self_loops = nodes.rows.select(
        *alias_columns(source=F.col("node"), target=F.col("node"))
    )
    message_edges = join_lookup(
        union_all([with_reverse_edges(edges), self_loops]),
        nodes.rows.toDF("target", "degree"),
        "target",
    ).withColumn("is_own", F.col("source") == F.col("target"))
    iterations = count(1)

    def step(labels: DataFrame) -> DataFrame:
        volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        senders = join_lookup(labels.select("node", "community"), volumes, "community")
        candidates = (
            graph.send(senders)
            .groupBy("node", "degree", "community", "volume")
            .agg(
                *alias_columns(
                    links=F.count_if(~F.col("is_own")), is_own=F.bool_or("is_own")
                )
            )
        )
        peer_volume = F.col("volume") - F.when(
            F.col("is_own"), F.col("degree")
        ).otherwise(0)
        gain = F.rint(
            F.col("links")
            - F.col("degree") * (peer_volume / nodes.figures["link_ends"])
        )
        best = F.max_by("community", F.struct(gain, "volume", "community"))
        current = F.max(F.when(F.col("is_own"), F.col("community")))
        skip_update = F.pmod(F.xxhash64(F.lit(str(next(iterations))), "node"), 5) == 0
        expected_edges = F.col("degree") * (
            F.col("volume") / nodes.figures["link_ends"]
        )
        excess_edges = F.max(F.when(F.col("is_own"), F.col("links") - expected_edges))
        return candidates.groupBy("node", "degree").agg(
            F.when(skip_update, current).otherwise(best).alias("community"),
            *alias_columns(
                measured=current, surplus=excess_edges, is_restless=best != current
            ),
        )

    modularity = F.sum("surplus") / F.sum("degree")
    metrics = {"restless": F.count_if("is_restless"), "modularity": modularity}
    with Edges(message_edges, edges) as graph:
        initial = nodes.rows.withColumn("community", F.col("node"))
        best_score, stalls = -1.0, 0
        for state in islice(iterate(initial, step, 1, **metrics), most_passes):
            if state.figures["restless"]:
                stalls = (
                    0
                    if state.figures["modularity"] > best_score + tolerance
                    else stalls + 1
                )
                best_score = max(best_score, state.figures["modularity"])
            if stalls == 2 or not state.figures["restless"]:
                return state.rows.select(
                    "node", "degree", F.col("measured").alias("community")
                )
    raise RuntimeError(f"The communities still improved after {most_passes} passes")
