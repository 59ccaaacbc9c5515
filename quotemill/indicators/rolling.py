"""Indicators computed over rolling or expanding windows per asset. Results are not rounded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.arrays import array_median
from quotemill.functions.dates import month_label
from quotemill.functions.labels import trend_signal
from quotemill.functions.numeric import percent_difference, percent_of, relative_change
from quotemill.operators.metrics import history, with_returns
from quotemill.schemas import PRICE_KEY

# Relative tolerance within which a price is treated as equal to a moving average.
_TOLERANCE = 1e-12


def bollinger_bands(
    prices: DataFrame, rows: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger bands and the price's position relative to them, once a full window of `rows` rows exists."""
    window = history().rowsBetween(1 - rows, 0)
    price = F.col("price_usd")
    middle = F.col("middle_band")
    width = F.col("width")
    stats_df = (
        prices.withColumns(
            {
                "row": F.row_number().over(history()),
                "mean": F.avg(price).over(window),
                "width": deviations * F.stddev_pop(price).over(window),
            }
        )
        .filter(F.col("row") >= rows)
        .withColumn("middle_band", F.when(width == 0, price).otherwise(F.col("mean")))
    )
    upper, lower = middle + width, middle - width
    position = (
        F.when(price > upper, "above").when(price < lower, "below").otherwise("inside")
    )
    return stats_df.select(
        *PRICE_KEY,
        price,
        middle,
        upper.alias("upper_band"),
        lower.alias("lower_band"),
        position.alias("band_position"),
    )


def trend_signal_changes(
    prices: DataFrame, short_days: int = 7, long_days: int = 30, ahead: int = 7
) -> DataFrame:
    """Find each date on which the moving-average signal changed, with the forward return over `ahead` days.

    The averages span calendar days, inclusive of both ends, as in the `moving_average_signal` report.
    """
    day_window = Window.partitionBy("crypto_id").orderBy("day")
    short_ma_col = f"ma_{short_days}_days"
    long_ma_col = f"ma_{long_days}_days"
    fwd_return_col = f"next_{ahead}d_pct"
    future_price = F.max("price_usd").over(day_window.rangeBetween(ahead, ahead))
    return (
        prices.withColumn("day", F.unix_date("date"))
        .withColumns(
            {
                short_ma_col: F.avg("price_usd").over(
                    day_window.rangeBetween(-short_days, 0)
                ),
                long_ma_col: F.avg("price_usd").over(
                    day_window.rangeBetween(-long_days, 0)
                ),
                fwd_return_col: percent_difference(future_price, "price_usd"),
            }
        )
        .withColumn(
            "trend_signal",
            trend_signal("price_usd", short_ma_col, long_ma_col, _TOLERANCE),
        )
        .withColumn("previous_signal", F.lag("trend_signal").over(day_window))
        .filter(F.col("trend_signal") != F.col("previous_signal"))
        .select(
            *PRICE_KEY,
            "previous_signal",
            "trend_signal",
            "price_usd",
            short_ma_col,
            long_ma_col,
            fwd_return_col,
        )
    )


def trend_signal_backtest(prices: DataFrame, ahead: int = 7) -> DataFrame:
    """Measure how often the price rose or fell after a signal change, grouped by month and new signal."""
    fwd_return = F.col(f"next_{ahead}d_pct")
    return (
        trend_signal_changes(prices, ahead=ahead)
        .groupBy(month_label("date").alias("month"), "trend_signal")
        .agg(
            F.count("*").alias("signals"),
            F.count(fwd_return).alias("outcomes"),
            percent_of(F.count_if(fwd_return > 0), F.count(fwd_return)).alias(
                "rose_pct"
            ),
            percent_of(F.count_if(fwd_return < 0), F.count(fwd_return)).alias(
                "fell_pct"
            ),
        )
    )


def volume_spikes(
    prices: DataFrame, factor: float = 3.0, rows: int = 30, min_periods: int = 20
) -> DataFrame:
    """Find days with more than `factor` times the median volume of the preceding `rows` rows."""
    trailing_volumes = F.collect_list("total_volume").over(
        history().rowsBetween(-rows, -1)
    )
    volume = F.col("total_volume")
    median_volume = F.col("usual_volume")
    return (
        with_returns(prices)
        .withColumn("earlier", trailing_volumes)
        # Pre-filter on the minimum volume to eliminate most days before sorting for the median.
        .filter(
            (F.size("earlier") >= min_periods)
            & (volume > factor * F.array_min("earlier"))
        )
        .withColumn("usual_volume", array_median("earlier"))
        .filter((median_volume > 0) & (volume > factor * median_volume))
        .select(
            *PRICE_KEY,
            volume,
            median_volume,
            (volume / median_volume).alias("volume_ratio"),
            "daily_return",
        )
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown, its peak, trough and recovery dates, and the current drawdown.

    Only positive prices are used, so a zero in the feed is not mistaken for a total loss.
    """
    price = F.col("price_usd")
    date = F.col("date")
    trough = F.col("worst")
    drawdowns_df = (
        prices.filter(price > 0)
        .withColumn(
            "peak",
            F.max(price).over(history().rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn("drawdown", relative_change(price, "peak") * 100)
        .withColumn(
            "worst",
            F.min(F.struct("drawdown", "date", "peak")).over(
                Window.partitionBy("crypto_id")
            ),
        )
    )
    has_drawdown = trough["drawdown"] < 0
    return drawdowns_df.groupBy("crypto_id").agg(
        F.min("drawdown").alias("max_drawdown_pct"),
        F.min(F.when(has_drawdown & (price == trough["peak"]), date)).alias(
            "peak_date"
        ),
        F.min(F.when(has_drawdown, trough["date"])).alias("trough_date"),
        F.min(
            F.when(
                has_drawdown & (date > trough["date"]) & (price >= trough["peak"]), date
            )
        ).alias("recovery_date"),
        F.max_by("drawdown", date).alias("current_drawdown_pct"),
    )
