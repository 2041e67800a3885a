"""Test that the range join matches an all-pairs comparison regardless of spatial partitioning."""

import math

import numpy as np
import pyarrow as pa

from claque.llm import embedding_dedup, queries
from claque.llm.embedding_dedup import near_duplicates
from claque.llm.sql import EMBEDDING_CLASSES_SQL
from claque.sources.dataset import create_local_df
from tests.llm.corpus import TABLE_SCHEMAS, brute_force_components
from tests.support.compare import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    assert_rows_equal,
    settings,
)


def are_linked(a: tuple, b: tuple) -> bool:
    (x, x_label), (y, y_label) = a, b
    comparable = x_label == y_label and len(x) == len(y)
    return comparable and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.93


def test_matches_brute_force_with_many_cells_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    scattered = [*rng.normal(size=(300, 4)), *rng.normal(size=(40, 3))]
    dense_cluster = list(np.ones(4) + rng.normal(size=(150, 4)) / 100)
    vectors = [
        v.astype(np.float32).astype(float)
        for v in scattered + dense_cluster + scattered[:3] * 10
    ]
    items = {n: (vector, int(n % 7 == 0)) for n, vector in enumerate(vectors)}
    degrees, component_ids = brute_force_components(items, are_linked)
    df = create_local_df(
        spark, [(n, *item) for n, item in items.items()], TABLE_SCHEMAS["embeddings"]
    )
    with settings(spark, LARGE_DATA_CONFIG):
        result = near_duplicates(df, pivot_density=1, most_pivots=12, block_values=80)
    assert_rows_equal(
        result,
        [(n, degrees[n], component_ids[n], component_ids[n] == n) for n in items],
    )


def test_replicates_only_vectors_near_cell_boundary():
    angles = np.radians([0, 40, 80, 100, 180])
    vectors = pa.array(np.column_stack([np.cos(angles), np.sin(angles)]).tolist())
    pivots = [np.array([1.0, 0]), np.array([-1.0, 0])]
    [cells] = embedding_dedup.cells_of(
        pivots, 0.3, vectors, pa.array([2] * len(vectors))
    )
    assert [list(cell_ids) for cell_ids in cells] == [[0], [0], [0, 1], [1], [1]]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1, "x") for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None, "x"),
        (21, [1.0, 1.0], None, "x"),
        (None, [1.0, 1.0], 1, "x"),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e300, 1e300], 1, "x"), (31, [1e-300, 1e-300], 1, "x")]
    rows += [(32, [1.0, 1.0], 1, "x")] * 2
    expected_cluster = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
        (32, 3, 30, False),
    ]
    df = create_local_df(
        spark, rows, "vec_id long, embedding array<double>, label int, kept string"
    )
    assert_rows_equal(near_duplicates(df), expected_singletons + expected_cluster)


def test_sample_data_matches_sql(spark, sample_dir):
    result = queries.embedding_classes(spark, sample_dir)
    assert_matches_sql(result, sample_dir, EMBEDDING_CLASSES_SQL)
