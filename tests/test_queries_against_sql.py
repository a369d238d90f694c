"""Test queries against their reference SQL on sample, edge-case and empty tables."""

import importlib

import pytest

from moodwire.plans import QUERY_MODULES
from tests.compare import assert_matches_sql


def queries_with_sql():
    for module_name in QUERY_MODULES:
        statements = vars(importlib.import_module(f"moodwire.plans.{module_name}_sql"))
        query_module = importlib.import_module(f"moodwire.plans.{module_name}")
        for name, sql in statements.items():
            if name.isupper() and not name.startswith("_"):
                yield pytest.param(
                    getattr(query_module, name.lower()), sql, id=name.lower()
                )


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
