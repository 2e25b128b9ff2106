"""Test the corpus queries that have a SQL equivalent against their DuckDB reference queries."""

import duckdb
import pytest

from nightledger.duckdb_sql import load_statement
from nightledger.llm import queries
from tests.support import assert_same_rows

QUERIES_WITH_REFERENCE_SQL = [
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql_on_sample(spark, sample_dir, query):
    connection = duckdb.connect(config={"threads": 2})
    for name in ("documents", "pages", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    expected = connection.execute(load_statement(query.__name__))
    result = query(spark, sample_dir)
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())
