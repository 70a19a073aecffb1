"""Tests that each query with a reference SQL statement matches its DuckDB result."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import reloadable.queries
from tests.support import bag, run_duckdb_query


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        reloadable.queries.__path__, "reloadable.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module_info.name and hasattr(
                module, f"{name.upper()}_SQL"
            ):
                yield pytest.param(
                    query, getattr(module, f"{name.upper()}_SQL"), id=name
                )


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query, run concurrently because planning dominates runtime."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected = dict.fromkeys(item.callspec.params["query"] for item in module_tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
        for query in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(results, data_dir, query, statement):
    result = results[query].result()
    expected = run_duckdb_query(data_dir, statement)
    assert result.column_names == expected.column_names
    assert bag(result) == bag(expected)
