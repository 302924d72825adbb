"""Test built-in queries against their reference SQL, on sample data and on edge-case data at scale."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from quotemill.queries.catalog import QUERIES
from quotemill.session import derived_session
from tests.comparing import assert_same_rows, run_duckdb_query


def _get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark, at_scale):
    """Yield a future per selected test case. Queries run concurrently because each mostly waits on tiny Spark jobs."""

    def run_query(query_name: str, session, data_dir: str):
        return QUERIES[query_name](session, data_dir).toArrow()

    sessions = {
        "sample_dir": spark,
        "awkward_dir": at_scale,
        "empty_dir": derived_session(spark, {}),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query,
            case["name"],
            sessions[case["data"]],
            request.getfixturevalue(case["data"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_duckdb_query(request.getfixturevalue(data), _get_reference_sql(name))
    assert len(expected) > 0
    assert_same_rows(results[name, data].result(), expected)
