"""Every catalog query that has a plain SQL equivalent must return the same results as that statement."""

import pytest

from tests.comparison import assert_matches_sql
from tillwatch.catalog import discover_queries
from tillwatch.plain_sql import statement, statement_files

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in statement_files()
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_dirty_and_skewed_data(
    spark, tiny_slices, awkward_data, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), statement(name), awkward_data
    )
