"""Check every query that has an exact expected result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quaywork.queries import all_queries
from quaywork.queries.plain_sql import plain_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in all_queries().items() if plain_sql(query)
}
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "2k",
}


@pytest.fixture(scope="module")
def started(request, spark):
    """Yield futures for the selected queries, run concurrently since one leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES_WITH_REFERENCE_SQL[name](
            spark.newSession(), str(data_dir)
        ).toArrow()

    test_items = request.session.items
    cases = [
        item.callspec.params for item in test_items if "started" in item.fixturenames
    ]
    selected_cases = [
        (case["name"], request.getfixturevalue(case["data_dir"])) for case in cases
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(started, data_dir, name):
    assert_matches_sql(
        started[name, data_dir].result(),
        data_dir,
        plain_sql(QUERIES_WITH_REFERENCE_SQL[name]),
    )
