"""Top-N summaries and previews of newly ingested raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.labels import SUMMARY_RISK_CLASSES
from quotemill.functions.numeric import billions, round_half_away
from quotemill.market import Market
from quotemill.reports import catalogue
from quotemill.schemas import QUOTE_SCHEMA


def mean_volatility(market: Market, *group_by: str) -> DataFrame:
    """Return the unrounded all-time `mean_volatility` per group, omitting groups with no volatility values."""
    non_null_metrics = market.metrics.filter(F.col("volatility_30d").isNotNull())
    return (
        market.named(non_null_metrics)
        .groupBy(*group_by)
        .agg(F.avg("volatility_30d").alias("mean_volatility"))
    )


def top_market_caps(market: Market, limit: int = 5) -> DataFrame:
    """Return the top assets on the latest date, ranked by unrounded market cap."""
    top_assets = (
        market.snapshot()
        .orderBy(F.desc("market_cap"), "symbol", "crypto_id")
        .limit(limit)
    )
    return top_assets.select(
        "symbol",
        "name",
        round_half_away(billions("market_cap")).alias("market_cap_billions"),
        round_half_away("price_usd").alias("price"),
    )


def volatility_summary(market: Market, limit: int = 5) -> DataFrame:
    """Return the top symbols by all-time mean volatility, each assigned one of three risk classes."""
    classified = mean_volatility(market, "symbol").select(
        "symbol",
        round_half_away("mean_volatility").alias("volatilite_moy"),
        SUMMARY_RISK_CLASSES.classify("mean_volatility").alias("categorie_risque"),
    )
    return classified.orderBy(F.desc("volatilite_moy"), "symbol").limit(limit)


def most_volatile(market: Market, limit: int = 3) -> DataFrame:
    """Return the top symbols by all-time mean volatility."""
    return volatility_summary(market, limit).select(
        "symbol", F.col("volatilite_moy").alias("avg_volatility")
    )


def performers_summary(market: Market, limit: int = 5) -> DataFrame:
    """Return the first `limit` rows of `top_performers`, projected to four columns."""
    return catalogue.top_performers(market, limit=limit).select(
        "symbol",
        "name",
        F.col("performance_30d_pct").alias("perf_30d"),
        F.col("current_price").alias("prix_actuel"),
    )


def dominance_summary(market: Market, limit: int = 5) -> DataFrame:
    """Return the first `limit` rows of `market_dominance`. Shares remain relative to the whole market."""
    top_assets = catalogue.market_dominance(market).limit(limit)
    return top_assets.select(
        "symbol", F.col("market_cap_billions").alias("cap_milliards"), "dominance_pct"
    )


def largest_raw_assets(raw_assets: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top raw asset records by market cap without deduplicating, breaking ties by earliest arrival."""
    top_assets = (
        raw_assets.dropna(subset=["market_cap"])
        .orderBy(F.desc("market_cap"), "seq")
        .limit(limit)
    )
    return top_assets.select("seq", "name", "symbol", "current_price", "market_cap")


def latest_raw_quotes(raw_quotes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently ingested raw quotes, in arrival order."""
    return (
        raw_quotes.select("seq", *QUOTE_SCHEMA.names)
        .orderBy(F.desc("seq"))
        .limit(limit)
        .orderBy("seq")
    )
