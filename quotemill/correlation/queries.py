"""Price panel and correlation queries that run on a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.correlation import market_wide
from quotemill.correlation.watchlists import Watchlists
from quotemill.runtime import create_scratch_folder
from quotemill.sources.feed import Feed
from quotemill.sources.tables import write_dataset


def pivot_prices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each run's price panel. Runs rejected for symbol collisions are written to a separate report."""
    watchlists = _load_watchlists(spark, feed_dir)
    collisions = write_dataset(
        watchlists.symbol_clashes(),
        create_scratch_folder(spark, "panels"),
        "refused_runs",
    )
    return watchlists.panels(collisions)


def refused_panels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the runs whose price panel cannot be built, with their colliding symbols."""
    return _load_watchlists(spark, feed_dir).symbol_clashes()


def aligned_returns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Align the returns of each run's assets to a common calendar."""
    return _load_watchlists(spark, feed_dir).aligned_returns()


def return_correlation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the correlation matrix of each run's assets for charting."""
    return _load_watchlists(spark, feed_dir).return_correlation()


def portfolio_risk(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each asset's risk contribution to an equally weighted portfolio of its run's assets."""
    return _load_watchlists(spark, feed_dir).portfolio_risk()


def correlated_peers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each asset's five most correlated peers over the last 90 days."""
    return market_wide.correlated_peers(_load_recent_returns(spark, feed_dir))


def correlation_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find clusters of highly correlated assets, such as wrapped versions of a coin."""
    return market_wide.correlation_clusters(_load_recent_returns(spark, feed_dir))


def approx_correlated_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find asset pairs with a correlation of at least 0.9 using LSH, which may miss a few."""
    return market_wide.find_correlated_pairs(_load_recent_returns(spark, feed_dir))


def market_factor_loadings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each asset's exposure to the market's dominant common factor."""
    return market_wide.factor_loadings(_load_recent_returns(spark, feed_dir))


def _load_watchlists(spark: SparkSession, feed_dir: str) -> Watchlists:
    feed = Feed(spark, feed_dir)
    return Watchlists(feed.market(), feed.collection_runs())


def _load_recent_returns(spark: SparkSession, feed_dir: str) -> DataFrame:
    return market_wide.recent_returns(Feed(spark, feed_dir).market())
