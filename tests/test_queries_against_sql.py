"""Test that every query with reference SQL matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module
from importlib.util import find_spec

import pytest

from claque.catalog import PACKAGES, QUERIES, discover_queries
from tests.support.compare import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    run_sql,
    settings,
)

REFERENCE_SQL = {
    name: sql
    for package in PACKAGES
    if find_spec(f"claque.{package}.sql")
    for name in discover_queries(package)
    if (
        sql := getattr(
            import_module(f"claque.{package}.sql"), f"{name.upper()}_SQL", None
        )
    )
}
SPARK_CONFIG_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_CONFIG,
    "empty_dir": {},
}
CASES = [
    (name, dataset) for dataset in SPARK_CONFIG_BY_DATASET for name in REFERENCE_SQL
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a function that runs a dataset's selected comparisons concurrently in separate Spark sessions."""

    def compare(name, dataset, data_dir):
        session = spark.newSession()
        with settings(session, SPARK_CONFIG_BY_DATASET[dataset]):
            assert_matches_sql(
                QUERIES[name](session, data_dir), data_dir, REFERENCE_SQL[name]
            )

    @cache
    def submit_comparisons(dataset, data_dir):
        names = (
            name for name, case_dataset in selected_cases if case_dataset == dataset
        )
        return {name: pool.submit(compare, name, dataset, data_dir) for name in names}

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(5)
    yield submit_comparisons
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(request, comparisons, case):
    name, dataset = case
    comparisons(dataset, request.getfixturevalue(dataset))[name].result()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_reference_sql_returns_rows_on_edge_case_dataset(awkward_dir, name):
    assert run_sql(awkward_dir, REFERENCE_SQL[name]).fetchall()
