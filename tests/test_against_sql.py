"""Check that every query with reference SQL returns the same columns, types and rows as DuckDB."""

from importlib import import_module

import pytest

from gatetake import examples
from gatetake.warehouse.dimensions import dim_date
from gatetake.warehouse.sql import DIM_DATE_SQL
from tests.support.compare import assert_matches_sql

PACKAGES = ("sources", "staging", "warehouse", "reports", "audits", "forecast", "plans")

SQL_CASES = [
    pytest.param(getattr(examples, name, query), sql, id=name)
    for package in PACKAGES
    for name, query in vars(import_module(f"gatetake.{package}.queries")).items()
    if (
        sql := getattr(
            import_module(f"gatetake.{package}.sql"), f"{name.upper()}_SQL", None
        )
    )
]


@pytest.mark.parametrize("folder", ["sample", "hostile", "empty"])
@pytest.mark.parametrize(("query", "sql"), SQL_CASES)
def test_query_matches_sql(spark, folders, folder, query, sql):
    assert_matches_sql(query(spark, folders[folder]), folders[folder], sql)


def test_dim_date_matches_sql(spark, sample):
    assert_matches_sql(dim_date(spark), sample, DIM_DATE_SQL)
