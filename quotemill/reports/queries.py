"""Entry points that run each report directly on a feed folder, as of its latest price date."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.metrics import daily_metrics
from quotemill.reports import (
    catalogue,
    charts,
    history,
    summaries,
    tracked_lists,
    views,
)
from quotemill.runtime import create_scratch_folder
from quotemill.sources.feed import Feed


def top_performers(
    spark: SparkSession, feed_dir: str, days: int = 30, limit: int = 10
) -> DataFrame:
    """Return the top `limit` assets by percent price change over `days`."""
    return catalogue.top_performers(Feed(spark, feed_dir).market(), days, limit)


def volatility_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank assets by mean volatility over 90 days and assign each a risk class."""
    return catalogue.volatility_ranking(Feed(spark, feed_dir).market(), "latest")


def volume_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top 15 assets by mean daily volume over 30 days."""
    return catalogue.volume_ranking(Feed(spark, feed_dir).market(), "latest")


def market_dominance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each asset's share of the total market cap."""
    return catalogue.market_dominance(Feed(spark, feed_dir).market())


def return_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the mean, min and max daily return and the percentage of positive days per symbol over 90 days."""
    return catalogue.return_distribution(Feed(spark, feed_dir).market(), "latest")


def weekly_trends(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the weekly price low, high, mean and range per symbol over 60 days."""
    return catalogue.weekly_trends(Feed(spark, feed_dir).market(), "latest")


def risk_return(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rate assets by return per unit of volatility over 90 days."""
    return catalogue.risk_return(Feed(spark, feed_dir).market(), "latest")


def moving_average_signal(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each asset's latest price with its 7-day and 30-day moving averages."""
    return catalogue.moving_average_signal(Feed(spark, feed_dir).market(), "latest")


def market_overview(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the asset count, total market cap, total volume and mean price in one row."""
    return catalogue.market_overview(Feed(spark, feed_dir).market())


def top_movers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each asset's day-over-day price change with a movement label."""
    return catalogue.top_movers(Feed(spark, feed_dir).market())


def top_market_caps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top five assets by market cap."""
    return summaries.top_market_caps(Feed(spark, feed_dir).market())


def most_volatile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top three symbols by all-time mean volatility."""
    return summaries.most_volatile(Feed(spark, feed_dir).market())


def performers_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return a summary of the top five 30-day performers."""
    return summaries.performers_summary(Feed(spark, feed_dir).market())


def volatility_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the five most volatile symbols, each assigned one of three risk classes."""
    return summaries.volatility_summary(Feed(spark, feed_dir).market())


def dominance_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top five assets by market share."""
    return summaries.dominance_summary(Feed(spark, feed_dir).market())


def largest_raw_assets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Preview the top five raw asset records by market cap."""
    return summaries.largest_raw_assets(Feed(spark, feed_dir).raw_assets())


def latest_raw_quotes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Preview the ten most recently ingested raw quotes."""
    return summaries.latest_raw_quotes(Feed(spark, feed_dir).raw_quotes())


def price_evolution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return chart data for each price series, rebased to 100."""
    return charts.price_evolution(Feed(spark, feed_dir).market())


def volatility_comparison(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return chart data for each asset's all-time mean volatility."""
    return charts.volatility_comparison(Feed(spark, feed_dir).market())


def dominance_shares(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return chart data for market cap shares, with labels and legend text."""
    return charts.dominance_shares(Feed(spark, feed_dir).market())


def performance_comparison(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return chart data for each asset's 30-day price change, with an `is_gain` flag."""
    return charts.performance_comparison(Feed(spark, feed_dir).market())


def volume_series(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return chart data for each asset's daily volume in billions."""
    return charts.volume_series(Feed(spark, feed_dir).market())


def return_histogram(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return chart data for each asset's daily returns in one-percent bins."""
    return charts.return_histogram(Feed(spark, feed_dir).market())


def vw_price_analysis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Register and return the temp view of prices with asset names, returns and volatility."""
    return views.register_view(Feed(spark, feed_dir).market(), "vw_price_analysis")


def vw_monthly_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Register and return the temp view of monthly price ranges and volumes."""
    return views.register_view(Feed(spark, feed_dir).market(), "vw_monthly_performance")


def select_series(
    spark: SparkSession, feed_dir: str, id_or_symbol: str = "ZRVN"
) -> DataFrame:
    """Look up daily price history by asset id or symbol."""
    return views.select_series(Feed(spark, feed_dir).market(), id_or_symbol)


def market_cap_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return total market cap, total volume and advancer and decliner counts per date."""
    return history.market_cap_history(Feed(spark, feed_dir).market())


def dominance_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return market cap rank and market share per asset and date."""
    return history.dominance_history(Feed(spark, feed_dir).market())


def cap_weighted_index(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted price index with base 100."""
    return history.cap_weighted_index(Feed(spark, feed_dir).market())


def market_beta(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each asset's beta, alpha and correlation against the cap-weighted market."""
    return history.market_beta(Feed(spark, feed_dir).market())


def asset_scorecard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return performance, market share, volume and volatility in one row per asset."""
    return history.asset_scorecard(Feed(spark, feed_dir).market())


def risk_class_transitions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count month-over-month transitions between risk classes."""
    return history.risk_class_transitions(daily_metrics(Feed(spark, feed_dir).prices()))


def tracked_list_review(
    spark: SparkSession, feed_dir: str, size: int = 50
) -> DataFrame:
    """Return monthly top assets by market cap with membership changes, and write the latest list's ids as text."""
    review = tracked_lists.tracked_list_review(Feed(spark, feed_dir).market(), size)
    tracked_lists.write_latest_list(review, create_scratch_folder(spark, "tracked"))
    return review
