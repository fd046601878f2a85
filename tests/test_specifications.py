"""Check each query that has an exact result against its SQL specification on DuckDB."""

import pytest

from hazelake.catalog import QUERIES
from hazelake.specs import load_query_spec
from tests.comparison import assert_matches_sql

QUERIES_WITH_SPECS = [name for name, query in QUERIES.items() if load_query_spec(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_spec(spark, data_dir, database, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), database, load_query_spec(query))
