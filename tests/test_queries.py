"""Test each catalog query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.conftest import SMALL_TASK_CONFIG
from touchcredit.queries.catalog import QUERIES, SQL_FOLDER, sql_statement

QUERIES_WITH_SQL = sorted(name for name in QUERIES if sql_statement(name))
CASES = [(data, name) for data in ("small", "awkward") for name in QUERIES_WITH_SQL] + [
    ("empty", name) for name in QUERIES
]


def check(spark, folder, name):
    result = QUERIES[name](spark, folder)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, folder, sql_statement(name))
    else:
        assert result.collect() == (
            [(0, None, None, None, None, None)] if name == "fit_phase_weights" else []
        )


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in selected_cases:
        spark_session = spark.newSession()
        if case["data"] == "awkward":
            for setting in SMALL_TASK_CONFIG.items():
                spark_session.conf.set(*setting)
        folder = request.getfixturevalue(case["data"])
        futures[case["data"], case["name"]] = pool.submit(
            check, spark_session, folder, case["name"]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query(checks, data, name):
    """Check query results on sample shop data, edge-case data with skewed keys split, and empty tables."""
    checks[data, name].result()


def test_every_sql_file_has_a_registered_query():
    assert (
        sorted(
            path.name.removesuffix(".sql")
            for path in SQL_FOLDER.iterdir()
            if path.is_file()
        )
        == QUERIES_WITH_SQL
    )
