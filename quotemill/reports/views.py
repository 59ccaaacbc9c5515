"""The two standard market views, plus asset lookups. `views.sql` defines the same views over stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import month_label
from quotemill.functions.numeric import percent_difference
from quotemill.market import Market
from quotemill.schemas import ASSETS_SCHEMA, PRICE_KEY, PRICE_VALUE_COLUMNS


def price_analysis(market: Market) -> DataFrame:
    """Return all prices of known assets with symbol, name, daily return and volatility, newest first."""
    return (
        market.named(market.prices_with_metrics)
        .orderBy(F.desc("date"), "symbol", "crypto_id")
        .select(
            "symbol",
            "name",
            "date",
            *PRICE_VALUE_COLUMNS,
            "daily_return",
            "volatility_30d",
            "market_cap_rank"
        )
    )


def monthly_performance(market: Market) -> DataFrame:
    """Return the price low, high, mean, range and total volume per symbol, name and calendar month, newest first."""
    low, high = F.min("price_usd"), F.max("price_usd")
    return (
        market.named(market.prices)
        .groupBy("symbol", "name", month_label("date").alias("month"))
        .agg(
            low.alias("min_price"),
            high.alias("max_price"),
            F.avg("price_usd").alias("avg_price"),
            percent_difference(high, low).alias("monthly_range_pct"),
            F.sum("total_volume").alias("total_volume_month"),
        )
        .orderBy(F.desc("month"), "symbol", "name")
    )


VIEWS = {
    "vw_price_analysis": price_analysis,
    "vw_monthly_performance": monthly_performance,
}


def register_view(market: Market, name: str) -> DataFrame:
    """Register the named entry of `VIEWS` as a temp view and return its DataFrame."""
    view = VIEWS[name](market)
    view.createOrReplaceTempView(name)
    return view


def select_series(market: Market, id_or_symbol: str) -> DataFrame:
    """Return the full daily history of every asset whose id or current symbol equals `id_or_symbol`.

    For stored prices, only the buckets containing the matching assets are scanned.
    """
    is_match = (F.col("crypto_id") == id_or_symbol) | (F.col("symbol") == id_or_symbol)
    series = market.prices_of(
        market.assets.filter(is_match).select(*ASSETS_SCHEMA.names)
    )
    # Repartition first so that the sort's sampling pass does not cause a second scan of the prices.
    repartitioned = series.select(
        "crypto_id", "symbol", "name", "date", *PRICE_VALUE_COLUMNS
    ).repartition(*PRICE_KEY)
    return repartitioned.orderBy(*PRICE_KEY)
