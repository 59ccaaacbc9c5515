"""Queries that build the asset, price and metric tables from a feed directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import cleaning, metrics
from quotemill.sources.feed import Feed

# A fixed load timestamp keeps `asset_dimension` reproducible. The load job uses the actual time.
NOMINAL_LOAD_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def asset_dimension(
    spark: SparkSession, feed_dir: str, created_at: datetime = NOMINAL_LOAD_TIME
) -> DataFrame:
    """Return the asset table: one row per asset with its id, symbol, name and load timestamp."""
    return cleaning.with_created_at(Feed(spark, feed_dir).assets(), created_at)


def dedup_keep_last(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the price table: the last-arriving quote with a non-null price per asset and date."""
    return Feed(spark, feed_dir).prices()


def daily_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the metric table: daily return, 7-row and 30-row volatility, and volume change."""
    return metrics.daily_metrics(Feed(spark, feed_dir).prices())
