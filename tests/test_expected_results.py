"""Tests that every query with reference SQL in an ``expected_sql`` module returns exactly the same result as that SQL."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright import plans, streaming
from tests.support import to_multiset, get_physical_plan, run_sql


def _discover_queries_with_sql():
    packages = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    module_names = {module.name for modules in packages for module in modules}
    for module_name in sorted(module_names):
        sql_module_name = f"{module_name.rpartition('.')[0]}.expected_sql"
        if sql_module_name not in module_names:
            continue
        statements = vars(importlib.import_module(sql_module_name))
        for query_name, query in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        ):
            if (
                query.__module__ == module_name
                and query_name[0] != "_"
                and query_name.upper() in statements
            ):
                yield pytest.param(query, statements[query_name.upper()], id=query_name)


QUERIES = list(_discover_queries_with_sql())

# Together, these queries cover every operator and sink with empty input.
EMPTY_INPUT_QUERIES = {
    "audit_not_null",
    "candidate_key_discovery",
    "catalog_round_trip_losses",
    "column_profile",
    "composite_dependency_discovery",
    "dependency_discovery",
    "detect_list_columns",
    "distinct_key_count",
    "head_rows_trial",
    "hospital_load",
    "near_duplicate_titles",
    "normalize_all_sources",
    "normalize_by_dependencies",
    "product_code_families",
    "rename_chain_resolution",
    "stream_order_parent_check",
    "stream_sales_staging",
}


def _run(spark, query, folder):
    result_df = query(spark, folder)
    return result_df.columns, to_multiset(result_df), get_physical_plan(result_df)


@pytest.fixture(scope="module")
def outcomes(request, spark, dirty_dir, empty_dir):
    """Map each selected test to a future for its query. Queries run concurrently because one alone leaves cores idle."""
    input_dirs = {
        "test_on_sample_and_odd_rows": dirty_dir,
        "test_on_empty_tables": empty_dir,
    }
    pool = ThreadPoolExecutor(4)
    yield {
        test.nodeid: pool.submit(
            _run, spark, test.callspec.params["query"], input_dirs[test.originalname]
        )
        for test in request.session.items
        if test.module is request.module
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, outcomes):
    return outcomes[request.node.nodeid]


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_on_sample_and_odd_rows(dirty_dir, outcome, query, sql):
    expected_columns, expected_rows = run_sql(dirty_dir, sql)
    columns, rows, plan = outcome.result()

    assert expected_rows, "an empty result would prove little"
    assert columns == expected_columns
    assert rows == to_multiset(expected_rows)
    assert not [
        operator
        for operator in ("EvalPython", "CartesianProduct", "NestedLoop")
        if operator in plan
    ]


@pytest.mark.parametrize(
    ("query", "sql"), [case for case in QUERIES if case.id in EMPTY_INPUT_QUERIES]
)
def test_on_empty_tables(empty_dir, outcome, query, sql):
    _, rows, _ = outcome.result()

    assert rows == to_multiset(run_sql(empty_dir, sql)[1])
