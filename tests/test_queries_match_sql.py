"""Check that each query with reference SQL returns the same columns, types and rows as that SQL."""

import pytest

from medsift.plans import all_queries, sql_statements
from tests.support import assert_rows, run_sql, to_tuples

QUERIES = all_queries()
STATEMENTS = sql_statements()


@pytest.mark.parametrize("tables", ["sf0.001", "odd", "blank", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & STATEMENTS.keys()))
def test_query_matches_reference_sql(spark, data_dirs, name, tables):
    expected = run_sql(STATEMENTS[name], data_dirs[tables])
    actual = QUERIES[name](spark, data_dirs[tables]).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_tuples(expected))
