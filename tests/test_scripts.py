"""Tests for splitting SQL scripts into statements, running them and writing their results."""

import pytest

from quotemill.plans import publish
from quotemill.plans.scripts import StatementFailed, run_script
from quotemill.sources.sql_text import (
    read_packaged_script,
    quote_literal,
    split_statements,
)
from quotemill.sources.tables import ForeignFolder
from tests.compare import assert_same_rows, collect_rows, run_sql_definition
from tests.feeds import day


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 'a;b', \"c;d\", 1 AS `e;f`",
        r"SELECT 'it''s;', 'it\'s;', '\\'",
        r"SELECT r'\', R'x;\'",
        r"SELECT 1 WHERE false or'\';' = ''",
        "SELECT 1 -- not; the end, isn't it\n + 1",
        "SELECT /* a; /* nested; */ 'b; */ 1",
        "SELECT '--', '/*'",
        "-- a heading;\nSELECT 1",
    ],
)
def test_split_ignores_semicolons_in_quotes_and_comments(statement):
    script = f"﻿;{statement};\n -- only; a comment\n ; /* and; this */ ;{statement}\n"
    assert split_statements(script) == [statement, statement]


def test_split_preserves_unterminated_quotes_and_comments():
    assert split_statements("SELECT 1; SELECT 'a; b") == ["SELECT 1", "SELECT 'a; b"]
    assert split_statements("SELECT 1; /* SELECT 2;") == ["SELECT 1", "/* SELECT 2;"]
    assert split_statements(" -- nothing") == split_statements("") == []


def test_quote_literal_escapes_special_characters(spark):
    text = r"it's \n \' 100%"
    assert spark.sql(f"SELECT {quote_literal(text)}").first()[0] == text


def read_statement_result(spark, output_dir, statement_no: int):
    return spark.read.parquet(
        f"{output_dir}/statements/statement_no={statement_no}/result"
    )


def test_catalogue_script_produces_all_standard_reports(
    loaded_once, awkward_feed, tmp_path
):
    summary_df = run_script(
        loaded_once, read_packaged_script("catalogue"), str(tmp_path)
    )
    expected_summary = []
    for statement_no, report in enumerate(publish.CATALOGUE, 1):
        expected_table = run_sql_definition(report.__name__, awkward_feed.folder)
        result_df = read_statement_result(loaded_once.spark, tmp_path, statement_no)
        assert result_df.dtypes == report(awkward_feed.market()).dtypes
        assert_same_rows(result_df, expected_table)
        for position, name in enumerate(expected_table.column_names, 1):
            values = expected_table[name].to_pylist()
            numbers = [value for value in values if isinstance(value, int | float)] or [
                None
            ]
            expected_summary.append(
                (
                    statement_no,
                    position,
                    name,
                    len(values),
                    values.count(None),
                    min(numbers),
                    max(numbers),
                )
            )
    assert_same_rows(summary_df, expected_summary)


def test_statements_share_temp_views_and_preserve_column_aliases(loaded_once, tmp_path):
    script = """
        CREATE TEMPORARY VIEW pegged AS SELECT * FROM price_history WHERE crypto_id = 'pegged' AND date >= as_of;
        SELECT price_usd AS `prix; en $ 🪙.`, 1 AS n, 2 AS N, NULL AS void, date FROM pegged;
        SELECT 1.5 AS nothing WHERE false;
    """
    assert collect_rows(
        run_script(loaded_once, script, str(tmp_path), as_of=day(128))
    ) == [
        (2, 1, "prix; en $ 🪙.", 2, 0, 0.1, 0.1),
        (2, 2, "n", 2, 0, 1.0, 1.0),
        (2, 3, "N", 2, 0, 2.0, 2.0),
        (2, 4, "void", 2, 2, None, None),
        (2, 5, "date", 2, 0, None, None),
        (3, 1, "nothing", 0, 0, None, None),
    ]
    assert read_statement_result(loaded_once.spark, tmp_path, 2).columns == [
        "prix; en $ 🪙.",
        "n",
        "N_3",
        "void",
        "date",
    ]
    assert not loaded_once.spark.catalog.tableExists("pegged")


def test_failed_script_reports_statement_number_and_leaves_no_stale_output(
    loaded_once, tmp_path
):
    run_script(loaded_once, "SELECT 1; SELECT 2; SELECT 3; SHOW TABLES", str(tmp_path))
    with pytest.raises(
        StatementFailed, match="Statement 2 failed.*nowhere"
    ) as exc_info:
        run_script(
            loaded_once, "SELECT 10; SELECT * FROM nowhere; SELECT 30", str(tmp_path)
        )
    assert exc_info.value.statement_no == 2
    assert collect_rows(read_statement_result(loaded_once.spark, tmp_path, 1)) == [
        (10,)
    ]
    assert {path.parts[-3] for path in tmp_path.rglob("*.parquet")} == {
        "statement_no=1"
    }
    with pytest.raises(ForeignFolder):
        run_script(loaded_once, "SELECT 1", loaded_once.folder)
