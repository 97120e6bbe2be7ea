"""Check that each query with a reference SQL statement matches DuckDB's result for that statement."""

import importlib
import pkgutil

import pytest

from tests.support.compare import assert_matches_sql
from tilevitals import queries
from tilevitals.queries.sql import load_statement, list_statement_names

QUERY_MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(queries.__path__, "tilevitals.queries.")
]


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(spark, data_dir, name):
    (query,) = [
        getattr(module, name) for module in QUERY_MODULES if hasattr(module, name)
    ]
    assert_matches_sql(query(spark, data_dir), load_statement(name), data_dir)
