"""Returns and rolling volatility over each asset's daily prices.

An asset has at most one price per day, so its window partition is bounded by the date range regardless
of quote frequency. All windows in this module share the same partitioning and sort order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numeric import ColumnOrName, finite_or_null, relative_change
from quotemill.schemas import METRICS_SCHEMA, PRICE_KEY

ASSET_KEY = ("crypto_id",)
METRIC_VALUE_COLUMNS = [name for name in METRICS_SCHEMA.names if name not in PRICE_KEY]


def history(series_key: Sequence[str] = ASSET_KEY) -> WindowSpec:
    """Return a window partitioned by `series_key` and ordered by date. Row-based frames ignore calendar gaps."""
    return Window.partitionBy(*series_key).orderBy("date")


def rolling_volatility(returns: ColumnOrName, window: WindowSpec) -> Column:
    """Return the sample standard deviation of `returns` over `window`, or null if any return is missing.

    Nulls are replaced with NaN, which propagates to the result and avoids a second pass to count the frame.
    The first row of a series has no return, so frames that extend before it also yield null.
    """
    return F.nanvl(
        F.stddev_samp(F.coalesce(returns, F.lit(math.nan))).over(window), F.lit(None)
    )


def with_returns(prices: DataFrame, series_key: Sequence[str] = ASSET_KEY) -> DataFrame:
    """Add `daily_return`, the percent change from the previous price. Null on the first row and after a zero."""
    previous_price = F.lag("price_usd").over(history(series_key))
    return _with_finite_columns(
        prices, {"daily_return": relative_change("price_usd", previous_price) * 100}
    )


def with_metrics(
    prices: DataFrame, series_key: Sequence[str] = ASSET_KEY, fill_volume: bool = True
) -> DataFrame:
    """Add all metric table columns to each price row.

    With `fill_volume`, null volumes are forward-filled and count as no change. Otherwise, the volume
    change is null for that row and the next. `market_cap_rank` is reserved and always null;
    `reports.history.dominance_history` provides ranks.
    """
    window = history(series_key)
    volume = F.col("total_volume")
    if fill_volume:
        previous_volume = F.last(volume, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        volume = F.coalesce(volume, previous_volume)
    else:
        previous_volume = F.lag(volume).over(window)
    metric_cols = {
        "volatility_7d": rolling_volatility("daily_return", window.rowsBetween(-6, 0)),
        "volatility_30d": rolling_volatility(
            "daily_return", window.rowsBetween(-29, 0)
        ),
        "volume_change_24h": relative_change(volume, previous_volume) * 100,
    }
    return _with_finite_columns(
        with_returns(prices, series_key), metric_cols
    ).withColumn("market_cap_rank", F.lit(None).cast("int"))


def daily_metrics(
    prices: DataFrame, series_key: Sequence[str] = ASSET_KEY, fill_volume: bool = True
) -> DataFrame:
    """Build the metric table, with one row per price that has a non-null return."""
    metrics = with_metrics(prices, series_key, fill_volume)
    return metrics.filter(F.col("daily_return").isNotNull()).select(
        *series_key, "date", *METRIC_VALUE_COLUMNS
    )


def previous_day_value(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return `value` for the previous calendar day in the date-ordered `window`, or null after a gap."""
    return F.when(
        F.datediff("date", F.lag("date").over(window)) == 1, F.lag(value).over(window)
    )


def collect_price_histories(prices: DataFrame) -> DataFrame:
    """Return one row per asset, with parallel `dates` and `prices` arrays in ascending date order."""
    sorted_prices = F.sort_array(F.collect_list(F.struct("date", "price_usd")))
    histories = prices.groupBy("crypto_id").agg(sorted_prices.alias("days"))
    return histories.select(
        "crypto_id",
        F.col("days.date").alias("dates"),
        F.col("days.price_usd").alias("prices"),
    )


def _with_finite_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add `columns`, then null out non-finite values in a separate step so each window is evaluated once."""
    return df.withColumns(columns).withColumns(
        {name: finite_or_null(name) for name in columns}
    )
