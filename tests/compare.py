"""Helpers for comparing results as multisets of rows, tolerating only floating-point error."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.sql_definitions import build_sql_definition
from tests.feeds import FEED_SCHEMAS


def run_sql_definition(name: str, feed_dir: str) -> pa.Table:
    """Run the named SQL definition against a feed folder in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in FEED_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{feed_dir}/{table}.parquet')"
            )
        return pa.table(connection.sql(build_sql_definition(name)))


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:5]} vs {expected[:5]}"
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected, strict=True)
        if not _close(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[:3]}"


def _sort_key(row: tuple) -> tuple:
    non_numeric = [
        repr(value) for value in row if not isinstance(value, int | float | None)
    ]
    numeric = [
        -math.inf if v is None else float(f"{v:.7g}")
        for v in row
        if isinstance(v, int | float | None)
    ]
    return non_numeric, numeric


def _close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-11)
    return got == wanted
