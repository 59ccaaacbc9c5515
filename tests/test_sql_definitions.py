"""Check that each query with a SQL definition returns the same rows as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.named_queries import named_queries
from quotemill.sql_definitions import definition_files
from tests.compare import assert_same_rows, collect_rows, run_sql_definition

QUERIES_WITH_SQL = [name for name in named_queries() if name in definition_files()]
QUERIES_WITHOUT_SQL = [name for name in named_queries() if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def feed_dirs(sample_feed, awkward_feed, empty_feed) -> dict[str, str]:
    return {
        "sample": sample_feed.folder,
        "awkward": awkward_feed.folder,
        "empty": empty_feed.folder,
    }


@pytest.fixture(scope="module")
def pending_results(request, spark, feed_dirs):
    """Run the selected queries concurrently in separate sessions, since no single query saturates the cores."""

    def run_query(name: str, feed: str):
        return named_queries()[name](spark.newSession(), feed_dirs[feed]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "pending_results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["feed"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feed", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(pending_results, feed_dirs, name, feed):
    result = pending_results[name, feed].result()
    expected = run_sql_definition(name, feed_dirs[feed])
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    assert expected.num_rows > 0 or feed == "empty"


def test_script_returns_column_stats_for_empty_feed(empty_feed):
    stats = collect_rows(
        named_queries()["sql_script_run"](empty_feed.spark, empty_feed.folder)
    )
    assert {row[0] for row in stats} == set(range(1, 11)) and {
        row[3:] for row in stats
    } == {(0, 0, None, None)}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITHOUT_SQL if name != "sql_script_run"]
)
def test_estimates_and_models_return_no_rows_for_empty_feed(empty_feed, name):
    assert named_queries()[name](empty_feed.spark, empty_feed.folder).isEmpty()
