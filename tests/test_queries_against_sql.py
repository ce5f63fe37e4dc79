"""Check that every exact query returns the same rows as its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from levelcast.queries.catalog import all_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()

# These use sketches or fitted models and are covered by the estimation and streaming tests.
APPROXIMATE_QUERIES = ("stream_hourly_drift", "stream_model_swap")

STATEMENTS = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper())
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql") and name not in APPROXIMATE_QUERIES
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected case. Cases run concurrently because one small query underutilizes Spark."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for case in cases:
        pool = stream_pool if case["name"].startswith("stream_") else batch_pool
        futures[case["name"], case["folder"]] = pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, request, name, folder):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(folder))
    assert expected.num_rows > 0
    assert_same_rows(results[name, folder].result(), expected)
