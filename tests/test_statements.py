"""Check that every query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coldcount.operators.lookups import BROADCAST_SETTING
from coldcount.queries.catalogue import QUERIES
from coldcount.queries.statements import has_statement
from tests.support.compare import assert_matches_sql, connect

parametrize_queries = pytest.mark.parametrize(
    "name", list(filter(has_statement, QUERIES))
)


def compare_selected_queries(request, spark, data_dir):
    """Run the SQL comparisons for selected tests using the calling fixture; return futures by name.

    Comparisons run concurrently because queries this small leave most cores idle.
    """

    def compare(name):
        return len(
            assert_matches_sql(QUERIES[name](spark, data_dir), connect(data_dir), name)
        )

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    return compare_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    """Compare on edge-case data with broadcast joins disabled to simulate large lookup tables."""
    session = spark.newSession()
    for conf_key in (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(conf_key, "-1")
    return compare_selected_queries(request, session, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return compare_selected_queries(request, spark, empty_dir)


@parametrize_queries
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    assert on_sample_tables[name].result() > 0


@parametrize_queries
def test_matches_sql_on_edge_cases_with_shuffle_joins(on_odd_rows, name):
    assert on_odd_rows[name].result() > 0


@parametrize_queries
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].exception() is None
