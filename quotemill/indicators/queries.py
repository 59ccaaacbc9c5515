"""Entry points that compute the indicators from a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.indicators import momentum, rolling
from quotemill.sources.feed import Feed


def bollinger_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute 20-row Bollinger bands for every asset and date."""
    return rolling.bollinger_bands(Feed(spark, feed_dir).prices())


def trend_signal_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find every change in the moving-average signal, with its 7-day forward return."""
    return rolling.trend_signal_changes(Feed(spark, feed_dir).prices())


def trend_signal_backtest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Measure how often the price rose or fell after each moving-average signal."""
    return rolling.trend_signal_backtest(Feed(spark, feed_dir).prices())


def volume_spikes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find days on which an asset's volume exceeded three times its trailing median."""
    return rolling.volume_spikes(Feed(spark, feed_dir).prices())


def max_drawdown(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown and recovery date."""
    return rolling.max_drawdown(Feed(spark, feed_dir).prices())


def relative_strength_index(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the 14-row relative strength index for every asset and date."""
    return momentum.relative_strength_index(Feed(spark, feed_dir).prices())


def macd_signal(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the MACD and its signal line for every asset and date."""
    return momentum.macd_signal(Feed(spark, feed_dir).prices())
