"""Find near-duplicate embeddings by cosine similarity, using an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum Euclidean distance. Each
vector's primary cell is the Voronoi cell of its nearest pivot. By the triangle inequality, a vector
from another cell can only match it if it lies within that distance of the hyperplane bisecting the
two pivots, so only those boundary vectors are replicated. Replication between any two cells is
one-way, so no pair is compared twice. Cells are joined independently, and large ones are split into
tiles of bounded size. Tasks return counts and spanning forests rather than the matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.llm import arrays
from claque.llm.classes import UnionFind, compute_component_min
from claque.llm.tasks import with_computed_columns
from claque.operators.columns import alias_columns
from claque.operators.skew import join_lookup
from claque.plans.tasks import Columns
from claque.plans.workspace import keeps_only_its_result, save

# Cell boundary tolerance, set well above any floating-point rounding error.
_EPSILON = 1e-6
_DOT_PRODUCTS_PER_BATCH = 1 << 21
_GROUP_COLUMNS = ["label", "dimensions"]


@keeps_only_its_result
def near_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.93,
    pivot_density: float = 0.1,
    most_pivots: int = 1024,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two ``embedding`` values match if they have the same ``label`` and dimension and a cosine
    similarity of at least ``cosine``, in double precision. ``component_id`` is the minimum ID in
    the connected component, and that vector is kept. A label with n vectors uses
    ``pivot_density * sqrt(n)`` pivots, capped at ``most_pivots``, and a block holds about
    ``block_values`` floats. These three tuning parameters do not affect the result.

    A row has no matches if its ID or label is null, or its vector is null, empty, all zeros or has
    a null or non-finite element. Duplicate rows count as separate vectors that match each other.
    """
    if not -1 <= cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    df = embeddings.select("vec_id", "label", "embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & _is_finite_nonzero("embedding")
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    df = df.withColumn("digest", F.when(is_valid, digest))
    grouped = df.filter(is_valid).groupBy("digest", "label", "embedding")
    nodes = save(
        grouped.agg(
            *alias_columns(first=F.min("vec_id"), copies=F.count("*"))
        ).withColumns(
            {"node": F.monotonically_increasing_id(), "dimensions": F.size("embedding")}
        )
    ).rows

    tiles = _replicate_to_tiles(
        _assign_cells(nodes, cosine, pivot_density, most_pivots), block_values
    )
    tile_results = save(
        tiles.groupBy(*_GROUP_COLUMNS, "cell", "row", "column").applyInArrow(
            lambda tile: _join_tile(cosine, tile),
            "source long, links long, target long",
        )
    ).rows
    match_counts = tile_results.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    edges = save(
        tile_results.filter("target IS NOT NULL").select("source", "target").distinct()
    ).rows
    results = (
        nodes.join(match_counts, "node", "left")
        .join(compute_component_min(nodes, edges, "first"), "node", "left")
        .select(
            "digest",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("least", "first").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(df.select("vec_id", "digest"), results, "digest", "left").select(
        "vec_id",
        *alias_columns(
            n_links=F.zeroifnull("n_links"),
            component_id=component_id,
            kept=F.col("vec_id").eqNullSafe(component_id),
        ),
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def _assign_cells(
    nodes: DataFrame, cosine: float, density: float, most_pivots: int
) -> DataFrame:
    """Add ``cells``: each vector's primary cell, followed by the cells it is replicated to."""
    num_pivots = F.least(F.ceil(density * F.sqrt(F.count("*"))), F.lit(most_pivots))
    groups = save(
        nodes.groupBy(*_GROUP_COLUMNS).agg(num_pivots.alias("pivots")),
        most=F.zeroifnull(F.max("pivots")),
    )
    sample = nodes.orderBy("digest").select("embedding").take(groups.figures["most"])
    pivots = [np.array(row.embedding, np.float64) for row in sample]
    assignments = with_computed_columns(
        join_lookup(nodes.drop("digest", "first"), groups.rows, _GROUP_COLUMNS),
        partial(cells_of, pivots, math.sqrt(2 - 2 * cosine)),
        "cells array<int>",
        F.col("embedding"),
        F.col("pivots"),
    )
    return save(assignments).rows


def cells_of(
    pivots: list[np.ndarray], radius: float, vectors: pa.Array, pivot_counts: pa.Array
) -> Columns:
    """Return each vector's primary cell, followed by its replica cells within ``radius``.

    Vector ``i`` only considers the first ``pivot_counts[i]`` pivots.
    """
    shapes = np.column_stack([arrays.list_lengths(vectors), pivot_counts])
    cells = [None] * len(vectors)
    for dimensions, num_pivots in np.unique(shapes, axis=0):
        rows = np.flatnonzero((shapes == (dimensions, num_pivots)).all(axis=1))
        # Any point is a valid pivot, so one of another dimension is truncated or repeated to fit.
        unit_pivots = _normalize_rows(
            np.array([np.resize(pivot, dimensions) for pivot in pivots[:num_pivots]])
        )
        gram = unit_pivots @ unit_pivots.T
        squared_norms = np.diag(gram)
        pivot_distances = np.sqrt(
            np.maximum(squared_norms[:, None] + squared_norms - 2 * gram, 0)
        )
        distance_scores = (
            squared_norms - 2 * _to_unit_vectors(vectors.take(rows)) @ unit_pivots.T
        )
        primary_cells = distance_scores.argmin(axis=1)
        margins = distance_scores - distance_scores.min(axis=1, keepdims=True)
        is_near_boundary = (
            margins <= 2 * radius * pivot_distances[primary_cells] + _EPSILON
        )
        offsets = np.arange(num_pivots) - primary_cells[:, None]
        replica_masks = (
            is_near_boundary & (offsets != 0) & ((offsets > 0) == (offsets % 2 == 1))
        )
        for row, primary_cell, replica_mask in zip(rows, primary_cells, replica_masks):
            cells[row] = np.append(primary_cell, np.flatnonzero(replica_mask))
    return [cells]


def _replicate_to_tiles(assignments: DataFrame, block_values: int) -> DataFrame:
    """Hash-partition each cell's vectors into blocks and replicate each block to its tiles.

    Primary blocks are numbered before replica blocks. A tile pairs a primary block (``row``) with
    the same or a later block (``column``).
    """
    members = assignments.select("*", F.posexplode("cells").alias("visit", "cell"))
    is_primary = F.col("visit") == 0
    cell_keys = [*_GROUP_COLUMNS, "cell"]
    block_size = F.ceil(block_values / F.col("dimensions"))
    block_counts = members.groupBy(*cell_keys).agg(
        *alias_columns(
            homes=F.ceil(F.count_if(is_primary) / block_size),
            guests=F.ceil(F.count_if(~is_primary) / block_size),
        )
    )
    primary_blocks = F.col("homes")
    replica_blocks = F.col("guests")
    node_hash = F.xxhash64("node")
    block = F.when(is_primary, F.pmod(node_hash, primary_blocks)).otherwise(
        primary_blocks + F.pmod(node_hash, replica_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_primary, primary_blocks + replica_blocks).otherwise(primary_blocks)
        - 1,
    )
    return (
        join_lookup(members, block_counts.filter(primary_blocks > 0), cell_keys)
        .select("*", *alias_columns(block=block, partner=F.explode(paired_blocks)))
        .select(
            *cell_keys,
            *alias_columns(
                row=F.least("block", "partner"), column=F.greatest("block", "partner")
            ),
            *("block", "node", "copies", "embedding"),
        )
    )


def _join_tile(cosine: float, tile: pa.Table) -> pa.Table:
    """Return each matched node with its match count and union-find root (null for root nodes)."""
    rows, columns = (
        np.flatnonzero(np.equal(tile["block"], tile[n])) for n in ("row", "column")
    )
    unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks())
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    forest = UnionFind(len(tile))
    match_counts = np.zeros(len(tile), np.int64)
    for left, right in _find_similar_pairs(unit_vectors, rows, columns, cosine):
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        forest.link(left, right)
    members, roots = forest.links(np.arange(len(tile)))
    targets = np.ma.masked_all(len(tile), np.int64)
    targets[members] = nodes[roots]
    return pa.table({"source": nodes, "links": match_counts, "target": targets}).filter(
        match_counts > 0
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    is_self_join = np.array_equal(rows, columns)
    column_vectors = unit_vectors[columns].T
    batch_size = _DOT_PRODUCTS_PER_BATCH // (len(columns) + 1) + 1
    for start in range(0, len(rows), batch_size):
        batch = rows[start : start + batch_size]
        left, right = np.nonzero(unit_vectors[batch] @ column_vectors >= cosine)
        left, right = batch[left], columns[right]
        yield (
            (left[left < right], right[left < right]) if is_self_join else (left, right)
        )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return _normalize_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows, prescaling to avoid overflow and underflow. Zero rows stay zero."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)
