"""Entry points that run data quality audits and monitors on a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.cleaning import get_latest_descriptions
from quotemill.operators.metrics import daily_metrics
from quotemill.quality import audits, sketches
from quotemill.sources.feed import Feed


def orphan_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count price and metric rows with no matching asset."""
    return audits.orphan_facts(Feed(spark, feed_dir).market())


def date_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each asset's date range, gaps and staleness."""
    return audits.compute_date_coverage(Feed(spark, feed_dir).market())


def price_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the missing date ranges to backfill."""
    return audits.find_price_gaps(Feed(spark, feed_dir).market())


def frozen_prices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find runs of unchanged prices, which may indicate a stalled feed."""
    return audits.find_frozen_prices(Feed(spark, feed_dir).prices())


def former_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each asset's previous symbols and names with their first and last seen timestamps."""
    return audits.find_former_names(Feed(spark, feed_dir).raw_assets())


def shared_symbols(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find symbols shared by multiple assets."""
    return audits.find_shared_symbols(Feed(spark, feed_dir).market())


def quote_revisions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return daily prices that were quoted more than once, with their percentage revision."""
    return audits.find_quote_revisions(Feed(spark, feed_dir).raw_quotes())


def snapshot_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconcile the price in each asset's latest description against the daily price history."""
    feed = Feed(spark, feed_dir)
    return audits.reconcile_snapshots(
        get_latest_descriptions(feed.raw_assets()), feed.prices()
    )


def approx_active_assets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the number of distinct assets quoted per day, per month and overall."""
    return sketches.estimate_active_assets(Feed(spark, feed_dir).raw_quotes())


def approx_most_quoted_assets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the most frequently quoted assets in the raw feed for each month."""
    return sketches.estimate_most_quoted_assets(Feed(spark, feed_dir).raw_quotes())


def approx_return_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate monthly percentiles of daily returns across all assets."""
    return sketches.estimate_return_quantiles(
        daily_metrics(Feed(spark, feed_dir).prices())
    )
