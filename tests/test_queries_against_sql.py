"""Test that every query with a reference SQL statement returns the same rows as that SQL."""

import importlib
import pkgutil

import pytest

import obsgrid.queries
from tests.compare import assert_matches_sql

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(
        obsgrid.queries.__path__, "obsgrid.queries."
    )
]
QUERY_SQL_CASES = [
    pytest.param(getattr(module, name), getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in MODULES
    for name in dir(module)
    if name.islower() and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
