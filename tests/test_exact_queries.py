"""Compare every exact query with its reference SQL on the supplied, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.cli import QUERIES
from tallyhouse.queries.plain_sql import statement, list_statement_names
from tests.support import assert_matches_sql, run_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_folders):
    """Yield a future per selected comparison. They run concurrently, as planning dominates runtime on small tables."""

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, data_folders[tables]),
            statement(name),
            data_folders[tables],
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", list_statement_names())
def test_reference_sql_returns_rows_on_edge_case_data(data_folders, name):
    assert run_sql(statement(name), data_folders["awkward"]).num_rows > 0
