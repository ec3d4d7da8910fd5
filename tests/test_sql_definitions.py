"""Test that each query matches its reference SQL, if it has any, and that every query handles empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from demandloom.queries.catalog import all_queries, get_reference_sql
from tests.support import assert_same_rows, run_sql

WITH_SQL = [name for name, query in all_queries().items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in all_queries() if name not in WITH_SQL]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected tests' queries, run concurrently because one small query leaves most cores idle."""

    def run_query(name, data_dir):
        return all_queries()[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], data_dirs[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_query_matches_reference_sql(results, request, name, tables):
    expected = run_sql(
        get_reference_sql(all_queries()[name]), request.getfixturevalue(tables)
    )
    actual = results[name, tables].result()
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_tables(results, name, tables):
    expected_row_count = (
        6 if name == "tune_model_settings" else 0
    )  # Tuning returns one row per candidate.
    assert len(results[name, tables].result()) == expected_row_count
