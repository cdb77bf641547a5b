"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from gelsieve.queries.catalog import all_queries, get_reference_sql
from tests.comparing import assert_tables_equal, run_sql


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize(
    "query", [query for query in all_queries().values() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(query, result, data_dir):
    assert_tables_equal(result, run_sql(get_reference_sql(query), data_dir))
