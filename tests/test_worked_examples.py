"""Test reports and audits against hand-calculated results on small market datasets."""

from datetime import timedelta
from math import sqrt

import pytest

from quotemill import Market
from quotemill.correlation.watchlists import Watchlists
from quotemill.indicators.rolling import trend_signal_backtest
from quotemill.operators.versions import price_versions, get_prices_as_of
from quotemill.plans.collect import build_retry_list
from quotemill.quality import audits
from quotemill.reports import catalogue, charts, history, summaries
from quotemill.schemas import (
    API_RESPONSES_SCHEMA,
    ASSETS_SCHEMA,
    COLLECTION_RUNS_SCHEMA,
    METRICS_SCHEMA,
    PRICES_SCHEMA,
    RAW_ASSETS_SCHEMA,
    RAW_QUOTES_SCHEMA,
)
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import (
    prices_from_returns,
    day,
    make_df,
    make_info_body,
    make_market,
    moment,
    prices_of,
)


def make_market_from_rows(spark, prices=(), metrics=()) -> Market:
    assets = make_df(
        spark, ASSETS_SCHEMA, [(name, name.upper(), name.title()) for name in "abc"]
    )
    return Market(
        assets,
        make_df(spark, PRICES_SCHEMA, prices),
        make_df(spark, METRICS_SCHEMA, metrics),
    )


def test_coverage_and_gaps(spark):
    assets = [("a", "A", "A"), ("unquoted", "U", "U")]
    market = make_market(
        spark, assets, a=[1, None, None, 1, None, 1], stray=[None] * 7 + [1]
    )
    columns = "crypto_id is_known price_rows first_date last_date missing_days longest_gap_days stale_days".split()
    expected = [
        ("a", True, 3, day(0), day(5), 3, 2, 2),
        ("stray", False, 1, day(7), day(7), 0, 0, 0),
        ("unquoted", True, 0, None, None, None, None, None),
    ]
    assert_same_rows(audits.compute_date_coverage(market).select(*columns), expected)
    interior_gaps = [("a", day(1), day(2), 2, 6), ("a", day(4), day(4), 1, 3)]
    assert_same_rows(audits.find_price_gaps(market), interior_gaps)
    assert_same_rows(
        audits.find_price_gaps(market, to_latest_date=True),
        [*interior_gaps, ("a", day(6), day(7), 2, 1)],
    )


def test_frozen_prices_require_five_rows_and_exclude_constant_series(spark):
    prices = prices_of(spark, a=[1, 2, 2, None, 2, 2, 2, 3, 3, 3, 3], pegged=[1] * 9)
    assert collect_rows(audits.find_frozen_prices(prices)) == [
        ("a", day(1), day(6), 5, 2.0)
    ]


def test_former_names_exclude_restored_name(spark):
    names = ["Now", "Then", "Then", "Now", None]
    rows = [
        {"id": "a", "symbol": "A", "name": name, "seq": n, "fetched_at": moment(n)}
        for n, name in enumerate(names)
    ]
    assert collect_rows(
        audits.find_former_names(make_df(spark, RAW_ASSETS_SCHEMA, rows))
    ) == [("a", "A", "Then", moment(1), moment(2))]


def test_quote_revisions_compare_first_and_last_non_null_prices(spark):
    quotes = [
        ("a", day(0), price, None, None, n, moment(n))
        for n, price in enumerate([None, 8.0, 8.0, 10.0, None])
    ]
    raw_quotes = make_df(
        spark,
        RAW_QUOTES_SCHEMA,
        [*quotes, ("a", day(1), 1.0, None, None, 9, moment(1))],
    )
    assert collect_rows(audits.find_quote_revisions(raw_quotes)) == [
        ("a", day(0), 5, 2, 8.0, 10.0, 25.0, 3)
    ]
    assert [
        seq
        for seq, *_ in collect_rows(summaries.latest_raw_quotes(raw_quotes, limit=3))
    ] == [3, 4, 9]


def test_snapshots_reconcile_against_price_as_of_fetch_time(spark):
    snapshot_prices = {"near": 105.0, "far": 150.0, "blank": None, "early": 1.0}
    rows = [
        {"id": crypto_id, "current_price": price, "fetched_at": moment(1, hours=23)}
        for crypto_id, price in snapshot_prices.items()
    ]
    snapshots = make_df(spark, RAW_ASSETS_SCHEMA, rows).withColumnRenamed(
        "id", "crypto_id"
    )
    prices = prices_of(
        spark, near=[100, None, 7], far=[7, 100], blank=[1], early=[None, None, 1]
    )
    expected = [
        ("near", 105.0, day(0), 100.0, 5.0, "match"),
        ("far", 150.0, day(1), 100.0, 50.0, "mismatch"),
        ("blank", None, day(0), 1.0, None, "not_comparable"),
        ("early", 1.0, None, None, None, "no_history"),
    ]
    assert_same_rows(audits.reconcile_snapshots(snapshots, prices), expected)


def test_market_caps_rank_before_rounding_and_returns_after_rounding(spark):
    missing_days = [None] * 29
    market = make_market(
        spark,
        a=[1, *missing_days, 2.00001],
        b=[1, *missing_days, 2.00002],
        c=[4, *missing_days, 1],
        new=[None, *missing_days, 3],
    )
    assert collect_rows(summaries.top_market_caps(market, limit=2)) == [
        ("NEW", "New", 3.0, 3.0),
        ("B", "B", 2.0, 2.0),
    ]
    expected = [("A", "A", 100.0, 2.0), ("B", "B", 100.0, 2.0), ("C", "C", -75.0, 1.0)]
    assert collect_rows(summaries.performers_summary(market)) == expected


def test_largest_raw_assets_breaks_ties_by_lowest_seq(spark):
    rows = [
        {"id": "a", "market_cap": cap, "seq": seq}
        for seq, cap in [(4, 9.0), (3, None), (2, 9.0), (1, 5.0)]
    ]
    assert [
        seq
        for seq, *_ in collect_rows(
            summaries.largest_raw_assets(make_df(spark, RAW_ASSETS_SCHEMA, rows))
        )
    ] == [2, 4, 1]


def test_return_histogram_rounds_to_nearest_bin_and_clamps_outliers(spark):
    market = make_market_from_rows(
        spark,
        metrics=[
            ("a", day(n), daily_return)
            for n, daily_return in enumerate([0.49, 0.5, 1.2, -0.5, 300.0])
        ],
    )
    expected = [
        ("a", "A", 0, 1, 20.0),
        ("a", "A", 1, 2, 40.0),
        ("a", "A", -1, 1, 20.0),
        ("a", "A", 20, 1, 20.0),
    ]
    assert_same_rows(charts.return_histogram(market), expected)


def test_market_totals_exclude_unknown_assets_and_nulls(spark):
    prices = [
        ("a", day(0), 1.0, 2e9, 1e9),
        ("b", day(0), 5.0, 2e9, None),
        ("stray", day(1), 9.0, 9e9, 9e9),
    ]
    market = make_market_from_rows(
        spark,
        [*prices, ("a", day(1), 2.0, 5e9, 1.5e9), ("b", day(1), 4.5, None, 0.256e9)],
    )
    expected_totals = [
        (day(0), 2, 4.0, 1.0, None, 0, 0),
        (day(1), 2, 5.0, 1.756, 25.0, 1, 1),
    ]
    assert_same_rows(history.market_cap_history(market), expected_totals)
    assert collect_rows(catalogue.market_overview(market)) == [
        (2, 5.0, 1.76, 3.25, day(1))
    ]
    expected_volumes = [
        ("A", day(0), 1.0),
        ("B", day(0), None),
        ("A", day(1), 1.5),
        ("B", day(1), 0.256),
    ]
    assert collect_rows(charts.volume_series(market)) == expected_volumes


def test_beta_is_two_when_other_equally_weighted_asset_is_flat(spark):
    volatile_prices = [
        ("a", day(n), price, 1e9, None)
        for n, price in enumerate(prices_from_returns([0.1, -0.2, 0.3]))
    ]
    market = make_market_from_rows(
        spark, volatile_prices + [("b", day(n), 1.0, 1e9, None) for n in range(4)]
    )
    betas = history.market_beta(market, min_observations=3)
    assert_same_rows(betas, [("a", 3, 2.0, 0.0, 1.0), ("b", 3, 0.0, 0.0, None)])


def test_scorecard_returns_require_price_on_exact_lookback_date(spark):
    quotes_by_day = {
        0: (1.0, 50.0),
        60: (4.0, 3.0),
        84: (9.0, None),
        89: (10.0, 6.0),
        90: (5.0, 9.0),
    }
    prices = [
        ("a", day(n), price, 3e9, volume)
        for n, (price, volume) in quotes_by_day.items()
    ] + [("b", day(90), 1.0, 1e9)]
    metrics = [("a", day(60), 1.0, None, 2.0), ("a", day(90), 1.0, None, 5.0)]
    expected = [
        ("a", "A", "A", 5.0, -50.0, None, 25.0, 400.0, 75.0, 6.0, 3.5),
        ("b", "B", "B", 1.0, None, None, None, None, 25.0, None, None),
    ]
    assert_same_rows(
        history.asset_scorecard(make_market_from_rows(spark, prices, metrics)), expected
    )


def test_risk_class_transitions_require_consecutive_months(spark):
    volatility_by_asset = {
        "a": {0: 6.0, 31: 4.0},
        "b": {0: 5.0, 1: 7.0, 31: 9.0},
        "c": {0: 6.0, 61: 1.0},
    }
    metrics = [
        (crypto_id, day(n), 1.0, None, value)
        for crypto_id, values in volatility_by_asset.items()
        for n, value in values.items()
    ]
    expected = [
        ("2024-11", "Très volatile", to_class, 1, 50.0)
        for to_class in ("Volatile", "Très volatile")
    ]
    assert_same_rows(
        history.risk_class_transitions(make_df(spark, METRICS_SCHEMA, metrics)),
        expected,
    )


def test_backtest_scores_signals_by_forward_return(spark):
    scores = trend_signal_backtest(prices_of(spark, a=[10, 20, 1, 30, 40, 2]), ahead=1)
    assert_same_rows(
        scores,
        [
            ("2024-10", "Bullish", 2, 2, 50.0, 50.0),
            ("2024-10", "Bearish", 2, 1, 100.0, 0.0),
        ],
    )


def test_week_ends_on_sunday(spark):
    weeks = catalogue.weekly_trends(
        make_market(spark, a=[None, None, None, 3, 4, 4, 9]), "latest"
    )
    assert collect_rows(weeks) == [
        ("A", "2024-W41", 9.0, 9.0, 9.0, 0.0),
        ("A", "2024-W40", 3.0, 4.0, 3.67, 33.33),
    ]


def test_mean_return_and_mean_volatility_ignore_nulls_independently(spark):
    metrics = [
        ("a", day(0), 3.0, None, None),
        ("a", day(1), -1.0, None, 3.0),
        ("b", day(1), 1.0, None, 0.0),
    ]
    ratings = catalogue.risk_return(
        make_market_from_rows(spark, metrics=[*metrics, ("c", day(1), 1.0, None, 2.0)]),
        day(1),
    )
    assert collect_rows(ratings) == [
        ("C", "C", 1.0, 2.0, 0.5, "Bon"),
        ("A", "A", 1.0, 3.0, 0.333, "Bon"),
    ]


def test_retry_list_contains_requests_without_valid_response(spark):
    runs = make_df(spark, COLLECTION_RUNS_SCHEMA, [(1, moment(), 90, ["a", "b", "a"])])
    responses = [
        ("a", "info", 200, 1, make_info_body()),
        ("a", "info", 500, 2, None),
        ("b", "info", 200, 1, "<html>"),
    ]
    responses += [
        ("a", "market_chart", 429, 9, None),
        ("a", "market_chart", 503, 3, None),
    ]
    rows = [
        (n, 1, *response[:3], moment(response[3]), response[4])
        for n, response in enumerate(responses)
    ]
    expected = [
        (1, "a", "market_chart", 90, 2, 429, "request_failed"),
        (1, "b", "info", 90, 1, 200, "bad_json"),
        (1, "b", "market_chart", 90, 0, None, "not_attempted"),
    ]
    assert_same_rows(
        build_retry_list(make_df(spark, API_RESPONSES_SCHEMA, rows), runs), expected
    )


def test_hedge_has_negative_portfolio_risk_contribution(spark):
    hedged_risk = Watchlists(
        make_market(
            spark,
            a=prices_from_returns([0.3, -0.3]),
            b=prices_from_returns([-0.1, 0.1]),
        )
    ).portfolio_risk()
    portfolio_volatility = 10 * sqrt(2)
    assert_same_rows(
        hedged_risk,
        [
            (0, "a", 2, 3 * portfolio_volatility, 0.0, portfolio_volatility, 150.0),
            (0, "b", 2, portfolio_volatility, 0.0, portfolio_volatility, -50.0),
        ],
    )
    assert collect_rows(
        Watchlists(make_market(spark, a=[1, 2, 4])).portfolio_risk()
    ) == [(0, "a", 2, 0.0, 100.0, 0.0, None)]


@pytest.mark.parametrize("slot_hours", [1, 2, 24])
def test_new_version_starts_when_higher_seq_quote_changes_values(spark, slot_hours):
    quotes = [
        (0, 1, 7.0),
        (0, 2, 1.0),
        (1, 3, 1.0),
        (2, 6, 2.0),
        (3, 4, 9.0),
        (4, 7, None),
        (5, 8, 1.0),
    ]
    rows = [
        ("a", day(0), price, None, None, seq, moment(hours=hour))
        for hour, seq, price in quotes
    ]
    versions = price_versions(
        make_df(spark, RAW_QUOTES_SCHEMA, rows), timedelta(hours=slot_hours)
    )
    version_bounds = [moment(hours=0), moment(hours=2), moment(hours=5), None]
    expected = [
        ("a", day(0), n + 1, price, None, None, *version_bounds[n : n + 2])
        for n, price in enumerate([1, 2, 1])
    ]
    assert_same_rows(versions, expected)
    assert collect_rows(get_prices_as_of(versions, moment(hours=2))) == [
        ("a", day(0), 2.0, None, None)
    ]
