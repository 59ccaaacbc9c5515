import pandas as pd
import pytest

from quotemill.indicators import momentum, rolling
from quotemill.schemas import PRICES_SCHEMA
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import day, make_df, prices_of


def test_macd_matches_pandas_over_long_history(spark):
    prices = pd.Series([100 + (n * 37) % 23 + n / 10 for n in range(5000)])
    fast_ema, slow_ema = (
        prices.ewm(span=span, adjust=False).mean() for span in (12, 26)
    )
    signal = (fast_ema - slow_ema).ewm(span=9, adjust=False).mean()
    result = (
        momentum.macd_signal(prices_of(spark, a=list(prices))).orderBy("date").collect()
    )
    assert [row.ema_26 for row in result] == pytest.approx(list(slow_ema))
    assert [row.signal_line for row in result] == pytest.approx(list(signal))


def test_constant_price_has_no_momentum(spark):
    prices_df = prices_of(spark, a=[0.1] * 21)
    assert set(collect_rows(momentum.macd_signal(prices_df).drop("date"))) == {
        ("a", 0.1, 0.1, 0.0, 0.0)
    }
    assert (
        collect_rows(momentum.relative_strength_index(prices_df).select("rsi"))
        == [(None,)] * 7
    )
    assert (
        collect_rows(rolling.bollinger_bands(prices_df).drop("date"))
        == [("a", 0.1, 0.1, 0.1, 0.1, "inside")] * 2
    )


def test_rsi_is_seeded_with_simple_averages_then_smoothed(spark):
    prices_df = prices_of(
        spark, a=[10, 11] * 7 + [10, 17], rising=range(15), short=range(14)
    )
    expected = [
        ("a", day(14), 50.0),
        ("a", day(15), 100 * 13.5 / 20),
        ("rising", day(14), 100.0),
    ]
    assert_same_rows(momentum.relative_strength_index(prices_df), expected)


def test_band_position_is_consistent_with_narrow_bollinger_bands(spark):
    prices_df = prices_of(
        spark, step=[0.7] * 17 + [0.1] * 4, tiny=[1.0] * 19 + [1.000000000001]
    )
    rows = rolling.bollinger_bands(prices_df).orderBy("crypto_id", "date").collect()
    assert (rows[0].band_position, rows[2].band_position) == ("below", "above")
    for row in rows:
        is_outside = {
            "above": row.price_usd > row.upper_band,
            "below": row.price_usd < row.lower_band,
        }
        assert is_outside.get(row.band_position, not any(is_outside.values()))


def test_price_exactly_on_band_is_inside(spark):
    (row,) = rolling.bollinger_bands(
        prices_of(spark, a=[1, 3]), rows=2, deviations=1
    ).collect()
    assert (row.upper_band, row.band_position) == (3.0, "inside")


def test_max_drawdown_starts_at_first_occurrence_of_peak(spark):
    prices_df = prices_of(
        spark, a=[8, 10, 9, 10, 5, 0, 5, 10, 20, 15], rising=[1, 2], sunk=[4, 1]
    )
    expected = [
        ("a", -50.0, day(1), day(4), day(7), -25.0),
        ("rising", 0.0, None, None, None, 0.0),
        ("sunk", -75.0, day(0), day(1), None, -75.0),
    ]
    assert_same_rows(rolling.max_drawdown(prices_df), expected)


def test_volume_spike_requires_twenty_prior_volumes_and_more_than_triple_their_median(
    spark,
):
    volumes = {
        "a": [1, 3] * 10 + [7],
        "equal": [1, 3] * 10 + [6],
        "young": [None] + [1] * 19 + [99],
    }
    rows = [
        (name, day(n), 1.0, None, volume)
        for name, series in volumes.items()
        for n, volume in enumerate(series)
    ]
    assert collect_rows(rolling.volume_spikes(make_df(spark, PRICES_SCHEMA, rows))) == [
        ("a", day(20), 7.0, 2.0, 3.5, 0.0)
    ]


def test_signal_change_forward_return_spans_exactly_seven_days(spark):
    changes_df = rolling.trend_signal_changes(
        prices_of(spark, a=[2, 4, *[None] * 6, 1])
    )
    expected = [
        ("a", day(1), "Neutre", "Bullish", 4.0, 3.0, 3.0, -75.0),
        ("a", day(8), "Bullish", "Bearish", 1.0, 2.5, 7 / 3, None),
    ]
    assert_same_rows(changes_df, expected)
