"""Tests that queries match their reference SQL, where it exists, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airshed.plans import plain_sql
from airshed.plans.registry import all_queries
from tests.helpers import assert_results_equal, run_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.exists(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Run the selected cases four at a time, since one small query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in selected_tests:
        name, data_fixture = (
            item.callspec.params["name"],
            item.callspec.params["tables"],
        )
        futures[name, data_fixture] = pool.submit(
            run_query, name, request.getfixturevalue(data_fixture)
        )
    yield lambda name, data_fixture: futures[name, data_fixture].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, result_of, name, tables):
    expected = run_reference_sql(request.getfixturevalue(tables), name)
    assert expected.num_rows > 0
    assert_results_equal(result_of(name, tables), expected)


@pytest.mark.parametrize("tables", ["hostile_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_runs_on_edge_case_data(result_of, name, tables):
    assert result_of(name, tables).num_columns > 0
