"""Momentum indicators that apply exponential smoothing to an asset's full, untruncated history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import ColumnOrName, percent_of
from quotemill.functions.smoothing import exponential_moving_average
from quotemill.operators.metrics import collect_price_histories

# Relative tolerance below which a difference between two averages is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-8


def macd_signal(
    prices: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, their difference (MACD) and its signal line for every price."""

    def compute_ema(series: ColumnOrName, span: int) -> Column:
        return exponential_moving_average(series, 2 / (span + 1))

    ema_fast_col = f"ema_{fast_span}"
    ema_slow_col = f"ema_{slow_span}"
    series_df = (
        collect_price_histories(prices)
        .withColumns(
            {
                ema_fast_col: compute_ema("prices", fast_span),
                ema_slow_col: compute_ema("prices", slow_span),
            }
        )
        .withColumn("macd", F.zip_with(ema_fast_col, ema_slow_col, lambda a, b: a - b))
        .withColumn("signal_line", compute_ema("macd", signal_span))
    )
    daily_values = F.arrays_zip(
        F.col("dates").alias("date"), ema_fast_col, ema_slow_col, "macd", "signal_line"
    )
    denoised = {
        name: F.when(
            F.abs(name) < _NOISE_TOLERANCE * F.abs(ema_slow_col), 0.0
        ).otherwise(F.col(name))
        for name in ("macd", "signal_line")
    }
    return series_df.select("crypto_id", F.inline(daily_values)).withColumns(denoised)


def relative_strength_index(prices: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI once an asset has `period` price deltas. The RSI is null until the price first moves."""

    def wilder_average(values: ColumnOrName) -> Column:
        seed = (
            F.aggregate(F.slice(values, 1, period), F.lit(0.0), lambda acc, x: acc + x)
            / period
        )
        return exponential_moving_average(
            F.array_prepend(F.slice(values, period + 1, F.size(values)), seed),
            1 / period,
        )

    delta_count = F.size("prices") - 1
    previous_prices = F.slice("prices", 1, delta_count)
    current_prices = F.slice("prices", 2, delta_count)
    deltas_df = (
        collect_price_histories(prices)
        .filter(delta_count >= period)
        .select(
            "crypto_id",
            F.slice("dates", period + 1, delta_count).alias("date"),
            F.zip_with(
                previous_prices,
                current_prices,
                lambda old, new: F.greatest(new - old, F.lit(0.0)),
            ).alias("gain"),
            F.zip_with(
                previous_prices,
                current_prices,
                lambda old, new: F.greatest(old - new, F.lit(0.0)),
            ).alias("loss"),
        )
    )
    averages_df = deltas_df.withColumns(
        {"gain": wilder_average("gain"), "loss": wilder_average("loss")}
    )
    daily_df = averages_df.select(
        "crypto_id", F.inline(F.arrays_zip("date", "gain", "loss"))
    )
    return daily_df.select(
        "crypto_id",
        "date",
        percent_of("gain", F.col("gain") + F.col("loss")).alias("rsi"),
    )
