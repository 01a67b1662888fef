"""Tests that compare each exact-result query with reference SQL on realistic, edge-case and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from erario.queries import catalog, expected
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because small tables leave Spark mostly idle."""

    def compare_with_sql(query: str, data_dir: str) -> int:
        return assert_matches_sql(catalog()[query](spark, data_dir), query, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare_with_sql, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
        if case["tables"] != "realistic" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("query", expected.names())
def test_query_matches_sql(request, comparisons, query, tables):
    request.getfixturevalue(tables)
    matched_row_count = comparisons[query, tables].result()
    assert matched_row_count or tables == "empty"
