import pytest

from coldlake.plain_sql import sql_for
from coldlake.query_index import QUERIES
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_for(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, QUERIES[name], data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_empty_input(spark, empty_export, name):
    assert_matches_sql(spark, QUERIES[name], empty_export)
