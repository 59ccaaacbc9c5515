"""Edge-case tests for the reports, with hand-calculated expected values."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from quotemill import Market
from quotemill.operators import skew
from quotemill.quality import audits
from quotemill.reports import catalogue, charts, history, summaries, views
from quotemill.schemas import ASSETS_SCHEMA, METRICS_SCHEMA, PRICES_SCHEMA
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import day, make_df, make_market


def test_trailing_window_bounds_are_inclusive(spark):
    market = make_market(spark, a=range(1, 41))
    assert catalogue.volume_ranking(market, "latest").first().days_tracked == 31
    signal_df = catalogue.moving_average_signal(market, "latest")
    assert collect_rows(signal_df) == [
        ("A", "A", 40.0, 36.5, 25.0, 9.59, 60.0, "Bullish")
    ]


def test_reporting_date_defaults_to_today(spark):
    market = make_market(spark, a=range(1, 41))
    assert market.resolve("today") == datetime.now(UTC).date()
    assert catalogue.volume_ranking(market).isEmpty()


def test_trailing_reports_are_empty_for_stale_prices(spark):
    market = make_market(spark, a=range(1, 41))
    as_of = day(240)
    reports = (
        catalogue.volatility_ranking,
        catalogue.return_distribution,
        catalogue.weekly_trends,
    )
    assert all(
        report(market, as_of).isEmpty() for report in (*reports, catalogue.risk_return)
    )
    signal_df = catalogue.moving_average_signal(market, as_of)
    assert collect_rows(signal_df) == [
        ("A", "A", 40.0, None, None, None, None, "Neutre")
    ]


def test_missing_date_does_not_fall_back_to_nearest_date(spark):
    market = make_market(spark, a=[2.0] * 2 + [3.0] * 30, b=[1.0, None] + [1.0] * 30)
    assert collect_rows(catalogue.top_performers(market)) == [
        ("A", "A", 50.0, 2.0, 3.0, 3.0)
    ]
    assert collect_rows(catalogue.market_dominance(market)) == [
        ("A", "A", 3.0, 75.0),
        ("B", "B", 1.0, 25.0),
    ]


def test_percent_change_from_zero_is_null_and_sorts_last(spark):
    assert collect_rows(
        catalogue.top_movers(
            make_market(spark, a=[10, 0, 5], b=[9, 100, 95], c=[1, 1, 2])
        )
    ) == [
        ("C", "C", 1.0, 2.0, 100.0, "🚀 Strong Up"),
        ("B", "B", 100.0, 95.0, -5.0, "📉 Down"),
        ("A", "A", 0.0, 5.0, None, "💥 Strong Down"),
    ]


def test_constant_price_has_zero_volatility_and_neutral_trend(spark):
    market = make_market(spark, a=[0.1] * 40)
    assert collect_rows(charts.volatility_comparison(market)) == [("A", "A", 0.0)]
    assert catalogue.risk_return(market, "latest").isEmpty()
    assert (
        catalogue.moving_average_signal(market, "latest").first().trend_signal
        == "Neutre"
    )


def test_volatility_is_null_with_insufficient_history(spark):
    market = make_market(spark, a=range(1, 11))
    assert collect_rows(catalogue.volatility_ranking(market, "latest")) == [
        ("A", "A", None, None, None, "Peu volatile")
    ]
    assert summaries.most_volatile(market).isEmpty()


def test_volatility_label_uses_unrounded_value(spark):
    base_market = make_market(spark, a=[1, 2])
    market = Market(
        base_market.assets,
        base_market.prices,
        make_df(spark, METRICS_SCHEMA, [("a", day(1), 1.0, None, 5.004)]),
    )
    assert collect_rows(summaries.volatility_summary(market)) == [
        ("A", 5.0, "Très volatile")
    ]


def test_gain_flag_uses_rounded_value(spark):
    market = make_market(
        spark,
        a=[100.0] * 30 + [100.004],
        b=[0.0] * 30 + [1.0],
        c=[100.0] * 30 + [100.006],
    )
    assert collect_rows(charts.performance_comparison(market)) == [
        ("C", 0.01, True),
        ("A", 0.0, False),
        ("B", None, False),
    ]


def test_assets_with_shared_symbol_are_combined_only_when_grouped_by_symbol(spark):
    market = make_market(
        spark, [("a", "S", "One"), ("b", "S", "Two")], a=[2, 4], b=[8, 4]
    )
    assert catalogue.volatility_ranking(market, "latest").count() == 2
    assert collect_rows(catalogue.return_distribution(market, "latest")) == [
        ("S", 2, 25.0, -50.0, 100.0, 50.0)
    ]
    assert [
        row.price_normalized for row in charts.price_evolution(market).collect()
    ] == [100, 400, 200, 200]
    assert collect_rows(audits.find_shared_symbols(market)) == [("S", 2, 2, "a, b", 2)]


def test_top_n_breaks_ties_by_symbol(spark):
    market = make_market(spark, **{letter: [1.0] * 31 for letter in "kjihgfedcba"})
    assert (
        "".join(row.symbol for row in catalogue.top_performers(market).collect())
        == "ABCDEFGHIJ"
    )
    assert (
        "".join(row.symbol for row in summaries.dominance_summary(market).collect())
        == "ABCDE"
    )


def test_latest_date_includes_orphan_prices(spark):
    market = make_market(spark, [("a", "A", "A")], a=[1, 2], stray=[None, None, 3])
    assert catalogue.market_dominance(market).isEmpty()
    assert catalogue.market_overview(market).isEmpty()
    assert collect_rows(audits.orphan_facts(market)) == [("price_history", "stray", 1)]


def test_small_pie_slices_have_no_share_label(spark):
    shares_df = charts.dominance_shares(
        make_market(spark, a=[95.75], b=[2.25], c=[2.0])
    )
    assert collect_rows(shares_df.select("share_label", "legend_label")) == [
        ("95.8%", "A: A\n($95.8B)"),
        ("2.3%", "B: B\n($2.3B)"),
        ("", "C: C\n($2.0B)"),
    ]


def test_listings_and_delistings_do_not_affect_index(spark):
    market = make_market(spark, steady=[100, 110, 110, 110], brief=[None, 5000, 5000])
    expected = [
        (day(0), 0, 0.0, 100.0),
        (day(1), 1, 10.0, 110.0),
        (day(2), 2, 0.0, 110.0),
        (day(3), 1, 0.0, 110.0),
    ]
    assert_same_rows(history.cap_weighted_index(market), expected)


def test_select_series_requires_exact_id_or_symbol_match(spark):
    market = make_market(
        spark,
        [("a", "X", "One"), ("b", "X", "Two"), ("c", "x", "Three")],
        a=[1],
        b=[2],
        c=[3],
    )
    matches = {
        key: [row.crypto_id for row in views.select_series(market, key).collect()]
        for key in ("X", "c", "X ")
    }
    assert matches == {"X": ["a", "b"], "c": ["c"], "X ": []}


def test_select_series_returns_same_rows_above_broadcast_limit(
    awkward_feed, monkeypatch
):
    expected = collect_rows(views.select_series(awkward_feed.market(), "ZRVN"))
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    assert collect_rows(views.select_series(awkward_feed.market(), "ZRVN")) == expected


def test_shares_are_null_when_market_caps_sum_to_zero(spark):
    assets_df = make_df(spark, ASSETS_SCHEMA, [("a", "A", "A"), ("b", "B", "B")])
    market = Market(
        assets_df,
        make_df(
            spark, PRICES_SCHEMA, [("a", day(0), 1.0, 1e9), ("b", day(0), 1.0, -1e9)]
        ),
    )
    assert collect_rows(catalogue.market_dominance(market)) == [
        ("A", "A", 1.0, None),
        ("B", "B", -1.0, None),
    ]


def test_shares_sum_to_100_per_date(sample_feed):
    totals_df = (
        history.dominance_history(sample_feed.market())
        .groupBy("date")
        .agg(F.sum("dominance_pct"))
    )
    assert all(total == pytest.approx(100) for _, total in totals_df.collect())


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (
            lambda market: catalogue.volatility_ranking(market, "latest"),
            "avg_volatility_30d",
            True,
        ),
        (
            lambda market: catalogue.return_distribution(market, "latest"),
            "avg_daily_return_pct",
            True,
        ),
        (lambda market: catalogue.weekly_trends(market, "latest"), "week", True),
        (
            lambda market: catalogue.risk_return(market, "latest"),
            "risk_return_ratio",
            True,
        ),
        (
            lambda market: catalogue.moving_average_signal(market, "latest"),
            "symbol",
            False,
        ),
        (charts.volatility_comparison, "avg_volatility", True),
        (charts.dominance_shares, "market_cap_billions", True),
        (charts.volume_series, "date", False),
        (views.price_analysis, "date", True),
        (views.monthly_performance, "month", True),
    ],
)
def test_reports_are_sorted_with_nulls_last(awkward_feed, report, column, descending):
    values = [row[column] for row in report(awkward_feed.market()).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values[: len(sorted_non_null)] == sorted_non_null
