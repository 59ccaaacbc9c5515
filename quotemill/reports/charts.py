"""Chart datasets, ready for use with any plotting tool."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numeric import billions, clamp, percent_of, round_half_away
from quotemill.market import Market
from quotemill.operators.skew import salted_join
from quotemill.reports.summaries import mean_volatility

# Labels for the market share pie chart. Slices at or below the threshold (in percent) are too thin to label.
SHARE_LABEL_FORMAT = "%.1f%%"
LEGEND_LABEL_FORMAT = "%s: %s\n($%.1fB)"
SHARE_LABEL_THRESHOLD = 2

PRICE_EVOLUTION_COLUMNS = ("symbol", "date", "price_usd", "price_normalized")
VOLUME_SERIES_COLUMNS = ("symbol", "date", "volume_billions")


def daily_series(market: Market) -> DataFrame:
    """Return the columns of both `price_evolution` and `volume_series`, sharing the join and sort.

    Base prices are pre-aggregated per asset, so no single task holds all prices of a skewed symbol.
    """
    prices = market.prices.select(
        "crypto_id",
        "date",
        "price_usd",
        billions("total_volume").alias("volume_billions"),
    )
    assets = market.assets.select("crypto_id", "symbol")
    first_prices = prices.groupBy("crypto_id").agg(
        F.min("date").alias("date"), F.min_by("price_usd", "date").alias("price")
    )
    base_prices = (
        first_prices.join(assets, "crypto_id")
        .groupBy("symbol")
        .agg(F.min_by("price", F.struct("date", "crypto_id")).alias("base"))
    )
    return (
        prices.join(
            salted_join(assets, base_prices, ["symbol"], spread_by="crypto_id"),
            "crypto_id",
        )
        .orderBy("date", "symbol", "crypto_id")
        .withColumn("price_normalized", percent_of("price_usd", "base"))
        .select(*PRICE_EVOLUTION_COLUMNS, "volume_billions")
    )


def price_evolution(market: Market) -> DataFrame:
    """Rebase prices to 100 at each symbol's first price. Assets with the same symbol share a base price."""
    return daily_series(market).select(*PRICE_EVOLUTION_COLUMNS)


def volatility_comparison(market: Market) -> DataFrame:
    """Return the all-time mean 30-row volatility per symbol and name, highest first."""
    means = mean_volatility(market, "symbol", "name")
    rounded = means.select(
        "symbol", "name", round_half_away("mean_volatility").alias("avg_volatility")
    )
    return rounded.orderBy(F.desc("avg_volatility"), "symbol", "name")


def dominance_shares(market: Market) -> DataFrame:
    """Return each asset's unrounded market share on the latest date, with its label and legend text."""
    cap_billions = billions("market_cap")
    share = F.col("share_pct")
    label = F.format_string(SHARE_LABEL_FORMAT, round_half_away(share, 1))
    legend = F.format_string(
        LEGEND_LABEL_FORMAT, "symbol", "name", round_half_away(cap_billions, 1)
    )
    return (
        market.snapshot()
        .withColumn("share_pct", market.market_share())
        .orderBy(F.desc("market_cap"), "symbol", "crypto_id")
        .select(
            "symbol",
            "name",
            cap_billions.alias("market_cap_billions"),
            share,
            F.when(share > SHARE_LABEL_THRESHOLD, label)
            .otherwise("")
            .alias("share_label"),
            F.when(cap_billions.isNotNull(), legend).alias("legend_label"),
        )
    )


def performance_comparison(market: Market) -> DataFrame:
    """Return each asset's 30-day price change. `is_gain` is true only if the rounded change is positive."""
    performance = round_half_away("change_pct")
    return (
        market.price_changes(30)
        .orderBy(performance.desc(), "symbol", "crypto_id")
        .select(
            "symbol",
            performance.alias("performance_30d"),
            (performance > 0).eqNullSafe(True).alias("is_gain"),
        )
    )


def volume_series(market: Market) -> DataFrame:
    """Return each asset's daily trading volume in billions."""
    sorted_prices = market.named(market.prices).orderBy("date", "symbol", "crypto_id")
    return sorted_prices.select(
        "symbol", "date", billions("total_volume").alias("volume_billions")
    )


def return_histogram(market: Market, max_bin_pct: int = 20) -> DataFrame:
    """Count each asset's daily returns in one-percent bins, clamping outliers to the outermost bins."""
    bin_pct = round_half_away(clamp("daily_return", -max_bin_pct, max_bin_pct), 0).cast(
        "int"
    )
    bins = market.metrics.groupBy("crypto_id", bin_pct.alias("bin_pct")).agg(
        F.count("*").alias("day_count")
    )
    share = percent_of(
        "day_count", F.sum("day_count").over(Window.partitionBy("crypto_id"))
    )
    return market.named(bins.withColumn("share_pct", share)).select(
        "crypto_id", "symbol", "bin_pct", "day_count", "share_pct"
    )
