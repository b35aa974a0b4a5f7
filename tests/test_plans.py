"""Compare named queries with their reference SQL on sample, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_data_dir
from tests.compare import assert_matches_sql, connect_duckdb
from tests.settings import LARGE_SCALE_CONF, changed_settings
from wingbeat.plans.catalogue import get_named_queries, get_reference_sql

QUERIES = get_named_queries()
SQL = get_reference_sql()


def run_selected_queries(request, spark, data_dir):
    """Run the queries for the selected tests that use the requesting fixture.

    Queries run concurrently because a single query leaves most cores idle.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in dependent_tests]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    with changed_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"}
    ):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_data(sample_runs, sample_dir, name):
    assert (
        assert_matches_sql(
            sample_runs[name].result(), connect_duckdb(sample_dir), SQL[name]
        )
        > 0
    )


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_data(awkward_runs, awkward_dir, name):
    assert (
        assert_matches_sql(
            awkward_runs[name].result(), connect_duckdb(awkward_dir), SQL[name]
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_runs, empty_dir, name):
    result = empty_runs[name].result()
    if name in SQL:
        assert_matches_sql(result, connect_duckdb(empty_dir), SQL[name])
    else:
        assert result.num_rows == 0
