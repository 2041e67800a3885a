"""Find connected components without materializing all the edges of a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claque.operators.graph import connected_components
from claque.operators.skew import join_lookup
from claque.plans.workspace import save


class UnionFind:
    """Reduces the edges within one task to a spanning forest with at most one edge per node."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the nodes at indices ``left`` and ``right`` pairwise."""
        roots = self._roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents

    def links(self, node_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the spanning forest's edges as arrays of non-root node IDs and their root IDs."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(node_ids)))
        return node_ids[non_roots], node_ids[self._roots[non_roots]]


def compute_component_min(
    nodes: DataFrame, edges: DataFrame, value_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` with ``least``, its component's minimum ``value_col``."""
    members = save(
        connected_components(edges).join(nodes.select("node", value_col), "node")
    ).rows
    component_mins = members.groupBy("component").agg(F.min(value_col).alias("least"))
    return join_lookup(members, component_mins, "component").select("node", "least")
