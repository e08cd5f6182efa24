"""Compare each query that has reference SQL with DuckDB, on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stafflake.queries.index import all_queries
from stafflake.queries.portable_sql import has_sql, get_sql
from tests.support import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
# These queries publish to a table name shared by all sessions, so they must run serially.
PUBLISHERS = {
    "gold_quality_gate",
    "merge_fact_changes",
    "publish_gold",
    "publish_movement_mart",
    "publish_table",
    "purge_former_employees",
    "query",
    "refresh_all",
    "write_jdbc",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, small_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"odd": odd_dir, "sample": small_dir}

    def compare(name, tables):
        result_df = QUERIES[name](spark.newSession(), data_dirs[tables])
        return assert_matches_sql(result_df, get_sql(name), data_dirs[tables])

    serial_pool = ThreadPoolExecutor(1)
    parallel_pool = ThreadPoolExecutor(4)
    futures = {}
    for test in request.session.items:
        if "comparisons" in test.fixturenames:
            params = test.callspec.params
            pool = serial_pool if params["name"] in PUBLISHERS else parallel_pool
            futures[params["name"], params["tables"]] = pool.submit(compare, **params)
    yield futures
    for pool in (serial_pool, parallel_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    rows = comparisons[name, tables].result()
    assert (
        rows or tables != "odd"
    ), "the odd tables should give every query something to return"
