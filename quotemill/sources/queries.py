"""Parsing and file round-trip queries over a feed folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.runtime import checkpoint, run_concurrently, create_scratch_folder
from quotemill.sources import responses
from quotemill.sources.feed import Feed
from quotemill.sources.landing_files import LandingFolder
from quotemill.sources.landing_lines import (
    ASSET_FILE,
    QUOTE_FILE,
    LandingFile,
    filter_malformed_lines,
    read_lines,
)
from quotemill.sources.tables import write_dataset


def parse_asset_info(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Extract the ID, symbol, name, rank and USD values from each valid asset response."""
    return responses.asset_rows(
        responses.validate_responses(Feed(spark, feed_dir).api_responses())
    ).drop("run_id")


def parse_market_chart(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Extract one quote per data point from each valid market chart response."""
    return responses.extract_quotes(
        responses.validate_responses(Feed(spark, feed_dir).api_responses())
    ).drop("run_id")


def split_failed_payloads(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write valid and rejected responses separately, and return each response with its rejection reason, if any."""
    valid, rejected = responses.split_responses(
        Feed(spark, feed_dir).api_responses(), create_scratch_folder(spark, "split")
    )
    return rejected.unionByName(valid, allowMissingColumns=True).select(
        "response_id", "crypto_id", "endpoint", "reason"
    )


def read_asset_csv(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse all asset landing files into typed rows, flagging and quarantining malformed lines."""
    return _read_and_quarantine(Feed(spark, feed_dir), ASSET_FILE)


def read_price_csv(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse all quote landing files into typed rows, flagging and quarantining malformed lines."""
    return _read_and_quarantine(Feed(spark, feed_dir), QUOTE_FILE)


def write_raw_csv(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Export the raw assets and quotes as CSV landing files, then read them back and return their union."""
    feed = Feed(spark, feed_dir)
    landing = LandingFolder(spark, create_scratch_folder(spark, "landing"))

    def round_trip(spec: LandingFile, df: DataFrame, label: str) -> DataFrame:
        landing.write(spec, df.drop("fetched_at"))
        return landing.read(spec).withColumn("kind", F.lit(label))

    assets, quotes = run_concurrently(
        spark,
        lambda: round_trip(ASSET_FILE, feed.raw_assets(), "asset"),
        lambda: round_trip(QUOTE_FILE, feed.raw_quotes(), "quote"),
    )
    assets = assets.withColumnsRenamed(
        {"id": "crypto_id", "current_price": "price", "total_volume": "volume"}
    )
    return assets.unionByName(quotes, allowMissingColumns=True).select(
        "kind",
        "seq",
        "crypto_id",
        "symbol",
        "name",
        "market_cap_rank",
        "date",
        "price",
        "market_cap",
        "volume",
    )


def _read_and_quarantine(feed: Feed, spec: LandingFile) -> DataFrame:
    parsed = checkpoint(read_lines(feed.landing_lines(), spec))
    write_dataset(
        filter_malformed_lines(parsed),
        create_scratch_folder(feed.spark, "quarantine"),
        "rejected_lines",
    )
    return parsed.drop("file_name", "line")
