"""Queries that train models on a feed directory. Artifacts are saved to a scratch directory on shared storage."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import anomalies, direction, regression, segments, volatility
from quotemill.runtime import create_scratch_folder
from quotemill.sources.feed import Feed


def price_trend_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fit each asset's 90-day growth trend and forecast its price one week ahead."""
    return regression.price_trend_forecast(Feed(spark, feed_dir).market())


def walk_forward_return_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Retrain a return regression every month and evaluate it on the following month."""
    return regression.walk_forward_return_model(Feed(spark, feed_dir).prices())


def next_day_direction(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predict the probability of a price increase on each of the last 30 days, training on earlier dates."""
    return direction.predict_direction(
        Feed(spark, feed_dir).market(), create_scratch_folder(spark, "direction")
    )


def volatility_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return predicted and actual volatility over the next seven rows for the holdout dates."""
    return volatility.forecast_volatility(
        Feed(spark, feed_dir).market(), create_scratch_folder(spark, "volatility")
    )


def volatility_outlook(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Forecast each asset's volatility and risk class for the week after the latest date."""
    return volatility.volatility_outlook(
        Feed(spark, feed_dir).market(), create_scratch_folder(spark, "volatility")
    )


def asset_risk_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster assets into four risk and return segments."""
    profiles = segments.compute_risk_profiles(Feed(spark, feed_dir).market())
    return segments.segment_assets(profiles, create_scratch_folder(spark, "segments"))


def quote_anomaly_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute an anomaly score for every daily quote to flag likely feed errors."""
    return anomalies.score_quotes(
        Feed(spark, feed_dir).prices(), create_scratch_folder(spark, "anomalies")
    )
