"""Tests for parsing and file round trips. All documents and malformed inputs are synthetic."""

import csv
import random
import struct

import pytest

from quotemill.operators.cleaning import daily_prices
from quotemill.schemas import (
    API_RESPONSES_SCHEMA,
    ASSET_DESCRIPTION_SCHEMA,
    LONG,
    QUOTE_SCHEMA,
    schema,
)
from quotemill.sources import responses
from quotemill.sources.landing_files import LandingFolder
from quotemill.sources.landing_lines import (
    ASSET_FILE,
    QUOTE_FILE,
    filter_malformed_lines,
    read_lines,
    scan_folders,
)
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import (
    ASSET_HEADER,
    QUOTE_HEADER,
    make_chart_body,
    day,
    make_df,
    make_info_body,
    moment,
)

SEQUENCED_ASSETS = schema(ASSET_DESCRIPTION_SCHEMA, seq=LONG)
SEQUENCED_QUOTES = schema(QUOTE_SCHEMA, seq=LONG)


def judged(spark, *api_responses):
    rows = [
        (i, 1, "alpha", endpoint, status, moment(), body)
        for i, (endpoint, status, body) in enumerate(api_responses)
    ]
    return responses.validate_responses(make_df(spark, API_RESPONSES_SCHEMA, rows))


def test_validation_assigns_first_matching_rejection_reason(spark):
    bad_json_bodies = [
        None,
        "",
        "null",
        f"[{make_info_body()}]",
        make_info_body() + " x",
        make_info_body() * 2,
        "{'id': 1}",
    ]
    bad_json_bodies += [
        make_info_body() + ',"seal":0}',
        '{"a": NaN}',
        '{"a": 1,}',
        '{"prices": 5, "cut": ',
    ]
    bad_info_bodies = [
        make_info_body(id=7),
        make_info_body(name=None),
        make_info_body(usd="1"),
        make_info_body(usd=True),
        make_chart_body([1]),
    ]
    bad_info_bodies += [
        make_info_body().replace("usd", "USD"),
        make_info_body(market_data=[]),
        make_info_body().replace('"id"', '"Id"'),
    ]
    bad_points = [
        None,
        {},
        [None],
        [[1]],
        [[1, 2, 3]],
        [[None, 2]],
        [[1, "NaN"]],
        [[1e30, 2]],
        [[1], [2]],
    ]
    cases = [
        ("info", 200, f"\n {make_info_body(usd=None, extra={'deep': [1]})}\t", None),
        (
            "info",
            304,
            make_info_body(market_cap_rank="n/a").replace('"eur": 1', '"eur": "n/a"'),
            None,
        ),
        ("market_chart", 200, make_chart_body([]), None),
        ("market_chart", 200, make_chart_body([1, None]), None),
        ("info", None, make_info_body(), "request_failed"),
        ("info", 400, "<html>", "request_failed"),
        *(
            (endpoint, 200, body, "bad_json")
            for body in bad_json_bodies
            for endpoint in responses.ENDPOINTS
        ),
        *(("info", 200, body, "bad_shape") for body in bad_info_bodies),
        *(
            ("market_chart", 200, make_chart_body([1], prices=points), "bad_shape")
            for points in bad_points
        ),
        ("Info", 200, make_info_body(), "bad_shape"),
        ("market_chart", 200, make_chart_body([1], total_volumes=[]), "unequal_arrays"),
    ]
    validated_df = judged(spark, *(case[:3] for case in cases)).orderBy("response_id")
    assert (
        collect_rows(validated_df.select("endpoint", "status", "body", "reason"))
        == cases
    )


def test_asset_rows_decodes_json_and_uppercases_symbol(spark):
    body = make_info_body(
        usd=0.1 + 0.2, symbol=" maß.ж", name='"Coin" 🪙 ', market_cap_rank=12
    )
    row = responses.asset_rows(judged(spark, ("info", 200, body))).first()
    assert (row.symbol, row.name, row.market_cap_rank, row.current_price) == (
        " MASS.Ж",
        '"Coin" 🪙 ',
        12,
        0.1 + 0.2,
    )


def test_market_cap_rank_is_null_unless_valid_integer(spark):
    api_responses = [
        ("info", 200, make_info_body(market_cap_rank=rank))
        for rank in (12, 12.0, 12.7, True, "12", 2**40, [1])
    ]
    ranks_df = (
        responses.asset_rows(judged(spark, *api_responses))
        .orderBy("response_id")
        .select("market_cap_rank")
    )
    assert [rank for (rank,) in collect_rows(ranks_df)] == [
        12,
        12,
        None,
        None,
        None,
        None,
        None,
    ]


def test_chart_arrays_are_matched_by_position_not_timestamp(spark):
    body = make_chart_body([1, None], market_caps=[[1700000000000000, 20], [-1e30, 10]])
    quotes_df = responses.extract_quotes(judged(spark, ("market_chart", 200, body)))
    expected = [(0, day(0), 1.0, 20.0), (1, day(1), None, 10.0)]
    assert (
        collect_rows(quotes_df.select("position", "date", "price", "market_cap"))
        == expected
    )


def test_split_responses_preserves_each_row_exactly_once(awkward_feed, tmp_path):
    valid_df, rejected_df = responses.split_responses(
        awkward_feed.api_responses(), str(tmp_path)
    )
    assert_same_rows(
        valid_df.unionByName(rejected_df.drop("reason")), awkward_feed.api_responses()
    )


def test_landing_files_round_trip_random_strings_and_floats(spark, tmp_path):
    rng = random.Random(4)

    def random_text() -> str:
        tokens = [
            "a",
            ",",
            '"',
            "\\",
            "\n",
            "\r",
            "\r\n",
            " ",
            "\t",
            "#",
            "\0",
            "﻿",
            "é",
            "🪙",
            "NULL",
            "NaN",
        ]
        return "".join(rng.choices(tokens, k=rng.randint(1, 4)))

    def random_float() -> float | None:
        finite_value = struct.unpack(
            "d", struct.pack("Q", rng.getrandbits(64) & ~(1 << 52))
        )[0]
        return rng.choice([None, -0.0, 5e-324, finite_value, finite_value])

    rows = [
        (
            random_text(),
            random_text(),
            random_text(),
            rng.choice([None, 2**31 - 1]),
            *(random_float() for _ in "abc"),
            seq,
        )
        for seq in range(3000)
    ]
    landing = LandingFolder(spark, str(tmp_path))
    landing.write(ASSET_FILE, make_df(spark, SEQUENCED_ASSETS, rows))
    assert list(
        map(repr, collect_rows(landing.read(ASSET_FILE).orderBy("seq")))
    ) == list(map(repr, rows))


def test_landing_files_are_readable_by_standard_csv_reader(spark, tmp_path):
    assets_df = make_df(
        spark, SEQUENCED_ASSETS, [("a", "", ' "x",\n\\ ', None, 1.5, None, None, 1)]
    )
    LandingFolder(spark, str(tmp_path)).write(ASSET_FILE, assets_df.coalesce(1))
    with next(tmp_path.glob("crypto_info.csv/*.csv")).open(
        newline="", encoding="utf-8"
    ) as csv_file:
        assert list(csv.reader(csv_file)) == [
            SEQUENCED_ASSETS.names,
            ["a", "", ' "x",\n\\ ', "", "1.5", "", "", "1"],
        ]


def test_writing_empty_dataframe_removes_existing_landing_file(spark, tmp_path):
    landing = LandingFolder(spark, str(tmp_path))
    landing.write(
        QUOTE_FILE,
        make_df(spark, SEQUENCED_QUOTES, [("a", day(0), 1.0, None, None, 1)]),
    )
    landing.write(QUOTE_FILE, make_df(spark, SEQUENCED_QUOTES, []))
    assert not list(tmp_path.glob("price_history.csv/**/*.csv"))
    assert landing.read(QUOTE_FILE).isEmpty()


def test_plain_csv_is_read_by_header_name_in_line_order(spark, tmp_path):
    lines = [
        "price,note,date,crypto_id,volume,market_cap",
        "9,x,2024-10-01,a,1,1",
        "2,y,2024-10-01 17:45:09,a,NaN,",
    ]
    (tmp_path / "price_history.csv").write_text("\r\n".join(lines))
    (tmp_path / "crypto_info.csv").write_text(f"{ASSET_HEADER}\na,A,Alpha,12.0,1,2,3\n")
    landing = LandingFolder(spark, str(tmp_path))
    assert collect_rows(daily_prices(landing.read(QUOTE_FILE))) == [
        ("a", day(0), 2.0, None, None)
    ]
    assert landing.read(ASSET_FILE).first().market_cap_rank == 12


@pytest.mark.parametrize("promised", [False, True])
def test_single_line_records_are_split_across_partitions_in_line_order(
    spark, tmp_path, session_settings, promised
):
    session_settings({"spark.sql.files.maxPartitionBytes": "700"})
    lines = [
        QUOTE_HEADER,
        *(f'"a,""b""",2025-01-01,{price},1,1' for price in range(300)),
    ]
    lines.append('5" disk,2025-01-01,300,1,1')
    (tmp_path / "price_history.csv").write_text("\n".join(lines))
    quotes_df = LandingFolder(spark, str(tmp_path), one_line_records=promised).read(
        QUOTE_FILE
    )
    assert quotes_df.rdd.getNumPartitions() > 1
    assert [row.price for row in quotes_df.orderBy("seq").collect()] == list(range(301))


def test_multiline_records_are_read_intact_or_rejected_in_single_line_mode(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "100"})
    (tmp_path / "crypto_info.csv").write_text(
        ASSET_HEADER + '\na,A,"Alpha\nCoin",1,1,2,3' * 50
    )
    assets_df = LandingFolder(spark, str(tmp_path)).read(ASSET_FILE)
    assert (
        collect_rows(assets_df.select("id", "symbol", "name"))
        == [("a", "A", "Alpha\nCoin")] * 50
    )
    with pytest.raises(ValueError, match="several lines"):
        LandingFolder(spark, str(tmp_path), one_line_records=True).read(ASSET_FILE)


def test_landing_read_raises_on_missing_columns_or_file(spark, tmp_path):
    (tmp_path / "price_history.csv").write_text("crypto_id,date,price\n")
    with pytest.raises(ValueError, match="market_cap, volume"):
        LandingFolder(spark, str(tmp_path)).read(QUOTE_FILE)
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, str(tmp_path)).read(ASSET_FILE)


def test_scan_preserves_line_order_across_file_splits(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "700"})
    lines = [
        QUOTE_HEADER,
        *(f"a,2025-01-01,{price},1,1" for price in range(300)),
        "a,never,1,1,1",
    ]
    (tmp_path / "monday").mkdir()
    (tmp_path / "monday" / "price_history.csv").write_text("\n".join(lines))
    (tmp_path / "monday" / "notes.txt").write_text("not a landing file")
    lines_df = scan_folders(spark, str(tmp_path))
    assert [row.line for row in lines_df.orderBy("line_id").collect()] == lines
    assert collect_rows(
        filter_malformed_lines(read_lines(lines_df, QUOTE_FILE)).select(
            "problem", "line"
        )
    ) == [("date", lines[-1])]
