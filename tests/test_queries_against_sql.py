"""Check every query that has equivalent SQL against the DuckDB result."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from latecast.plans.catalog import get_named_queries
from tests.support import assert_same_rows, run_duckdb_query


def get_equivalent_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    statements = vars(import_module(module_name)) if find_spec(module_name) else {}
    return statements.get(query.__name__.upper())


QUERIES_WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("tables", ["generated_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    query = QUERIES_WITH_SQL[name]
    result_df = query(spark, data_dir)
    expected = run_duckdb_query(data_dir, get_equivalent_sql(query))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df.collect(), expected.fetchall())
