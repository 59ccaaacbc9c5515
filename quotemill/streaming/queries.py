"""Queries that replay a feed folder through the streaming jobs in chunks, restarting between chunks."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.publish import publish_catalogue
from quotemill.runtime import create_scratch_folder
from quotemill.sources.feed import Feed
from quotemill.sources.tables import has_enough_buckets, bucket_count
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import quotes, responses


def stream_daily_prices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the daily price table incrementally from the quote stream."""
    job = quotes.DailyPriceStream(spark, create_scratch_folder(spark, "stream"))
    return job.replay(Feed(spark, feed_dir).raw_quotes())


def stream_daily_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute returns and volatilities, updating them as late and corrected quotes arrive."""
    raw_quotes = Feed(spark, feed_dir).raw_quotes()
    folder = create_scratch_folder(spark, "stream")
    if has_enough_buckets(spark, buckets := bucket_count(raw_quotes.count())):
        Warehouse(spark, folder).reserve_buckets(buckets)
    return quotes.DailyMetricStream(spark, folder).replay(raw_quotes)


def stream_market_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute daily market totals, with corrected quotes superseding earlier ones."""
    feed = Feed(spark, feed_dir)
    job = quotes.MarketTotalStream(
        spark, create_scratch_folder(spark, "stream"), feed.assets
    )
    return job.replay(feed.raw_quotes())


def stream_top_movers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Track each asset's latest day-over-day price change."""
    feed = Feed(spark, feed_dir)
    job = quotes.TopMoverStream(
        spark, create_scratch_folder(spark, "stream"), feed.assets
    )
    return job.replay(feed.raw_quotes())


def stream_weekly_candles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the running weekly open, high, low and close per asset."""
    job = quotes.WeeklyCandleStream(spark, create_scratch_folder(spark, "stream"))
    return job.replay(Feed(spark, feed_dir).raw_quotes())


def stream_response_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the daily price table incrementally from the stream of chart responses."""
    job = responses.ChartIngestStream(spark, create_scratch_folder(spark, "stream"))
    return job.replay(Feed(spark, feed_dir).api_responses())


def stream_responses_to_reports(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream responses into all three market tables, publish the report catalogue and return its summary."""
    job = responses.MarketIngestStream(spark, create_scratch_folder(spark, "stream"))
    job.replay(Feed(spark, feed_dir).api_responses())
    return publish_catalogue(
        Warehouse(spark, job.folder), create_scratch_folder(spark, "reports"), "latest"
    )


def stream_collection_health(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count successful, rate-limited, timed-out and otherwise failed requests per hour."""
    job = responses.CollectionHealthStream(
        spark, create_scratch_folder(spark, "stream")
    )
    return job.replay(Feed(spark, feed_dir).api_responses())


def stream_endpoint_pairing(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Join successful info responses to successful chart responses for the same asset."""
    job = responses.EndpointPairingStream(spark, create_scratch_folder(spark, "stream"))
    return job.replay(Feed(spark, feed_dir).api_responses())
