"""Check that corpus queries with a SQL definition return the same rows in Spark and DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.sql_definitions import build_sql_definition
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_components]
)
def test_query_matches_sql_definition(corpus, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{corpus.folder}/{table}.parquet')"
            )
        expected = pa.table(connection.sql(build_sql_definition(query.__name__)))
    actual = query(corpus.spark, corpus.folder).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
    assert set(expected.columns[-1].to_pylist()) == {True, False}
