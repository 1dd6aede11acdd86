"""Check query rows and types against DuckDB reference SQL on typical and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.conditions import NO_BROADCAST_CONF, PARIS_TIMEZONE_CONF, configured
from tests.queries import EXPECTED_SQL

SPARK_CONF_BY_FIXTURE = {
    "small_school": {},
    "empty_school": {},
    "odd_school": PARIS_TIMEZONE_CONF,
    "crowded_school": NO_BROADCAST_CONF,
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_FIXTURE)
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since each uses only one core."""
    source_dir = request.getfixturevalue(request.param)
    items = (item for item in request.session.items if item.module is request.module)
    cases = (item.callspec.params for item in items)
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(query):
        assert_matches_sql(query(spark, source_dir), source_dir, EXPECTED_SQL[query])

    with configured(spark, SPARK_CONF_BY_FIXTURE[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
