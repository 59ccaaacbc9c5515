"""The ten standard market reports.

Output values are rounded for display, but labels are always derived from the unrounded values. Rankings
sort by the rounded value and break ties by symbol, so limits are deterministic. Symbols are not unique:
reports that group by symbol aggregate all assets that share it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import week_label, week_start
from quotemill.functions.labels import (
    MOVEMENTS,
    RISK_CLASSES,
    RISK_RETURN_RATINGS,
    ThresholdLabels,
    trend_signal,
)
from quotemill.functions.numeric import (
    billions,
    percent_difference,
    round_half_away,
    stable_mean,
)
from quotemill.market import AsOf, Market


def top_performers(market: Market, days: int = 30, limit: int = 10) -> DataFrame:
    """Return the assets with the highest percent price change over the `days` ending on the latest date."""
    performance = round_half_away("change_pct")
    top_assets = (
        market.price_changes(days)
        .orderBy(performance.desc(), "symbol", "crypto_id")
        .limit(limit)
    )
    return top_assets.select(
        "symbol",
        "name",
        performance.alias(f"performance_{days}d_pct"),
        round_half_away("old_price").alias(f"price_{days}d_ago"),
        round_half_away("new_price").alias("current_price"),
        round_half_away(billions("market_cap")).alias("market_cap_billions"),
    )


def volatility_ranking(
    market: Market,
    as_of: AsOf = "today",
    days: int = 90,
    classes: ThresholdLabels = RISK_CLASSES,
) -> DataFrame:
    """Return mean, min and max 30-row volatility with a risk class. Insufficient history maps to the last class."""
    mean_volatility = _mean("volatility_30d")
    return (
        market.named(
            market.metrics_from(market.day(days, as_of))
            .groupBy("crypto_id")
            .agg(*_partial_aggregates("volatility_30d"))
        )
        .groupBy("symbol", "name")
        .agg(
            round_half_away(mean_volatility).alias("avg_volatility_30d"),
            round_half_away(F.min("min_volatility_30d")).alias("min_volatility"),
            round_half_away(F.max("max_volatility_30d")).alias("max_volatility"),
            classes.classify(mean_volatility).alias("risk_category"),
        )
        .orderBy(F.desc("avg_volatility_30d"), "symbol", "name")
    )


def volume_ranking(
    market: Market, as_of: AsOf = "today", days: int = 30, limit: int = 15
) -> DataFrame:
    """Return the top assets by mean daily trading volume."""
    avg_volume_column = f"avg_volume_{days}d_billions"
    return (
        market.named(
            market.prices_from(market.day(days, as_of))
            .groupBy("crypto_id")
            .agg(*_partial_aggregates("total_volume"))
        )
        .groupBy("symbol", "name")
        .agg(
            round_half_away(billions(_mean("total_volume"))).alias(avg_volume_column),
            round_half_away(billions(F.max("max_total_volume"))).alias(
                "max_volume_billions"
            ),
            round_half_away(billions(F.min("min_total_volume"))).alias(
                "min_volume_billions"
            ),
            F.sum("rows").alias("days_tracked"),
        )
        .orderBy(F.desc(avg_volume_column), "symbol", "name")
        .limit(limit)
    )


def market_dominance(market: Market) -> DataFrame:
    """Return each asset's share of the total tracked market cap on the latest date."""
    return (
        market.snapshot()
        .withColumn("market_cap_billions", round_half_away(billions("market_cap")))
        .withColumn("share", market.market_share())
        .withColumn("dominance_pct", round_half_away("share"))
        .orderBy(F.desc("dominance_pct"), "symbol", "crypto_id")
        .select("symbol", "name", "market_cap_billions", "dominance_pct")
    )


def return_distribution(
    market: Market, as_of: AsOf = "today", days: int = 90
) -> DataFrame:
    """Compute the mean, min and max daily return and the percentage of positive days per symbol."""
    positive_days = F.count_if(F.col("daily_return") > 0).alias("rising_days")
    metrics_by_asset = market.metrics_from(market.day(days, as_of)).groupBy("crypto_id")
    return (
        market.named(
            metrics_by_asset.agg(*_partial_aggregates("daily_return"), positive_days)
        )
        .groupBy("symbol")
        .agg(
            F.sum("rows").alias("days_tracked"),
            round_half_away(_mean("daily_return")).alias("avg_daily_return_pct"),
            round_half_away(F.min("min_daily_return")).alias("worst_day_pct"),
            round_half_away(F.max("max_daily_return")).alias("best_day_pct"),
            round_half_away(F.sum("rising_days") * 100.0 / F.sum("rows"), 1).alias(
                "positive_days_pct"
            ),
        )
        .orderBy(F.desc("avg_daily_return_pct"), "symbol")
    )


def weekly_trends(market: Market, as_of: AsOf = "today", days: int = 60) -> DataFrame:
    """Return the price low, high, mean and range per symbol and week. The first and last weeks may be partial."""
    low = F.min("min_price_usd")
    high = F.max("max_price_usd")
    by_week = market.prices_from(market.day(days, as_of)).groupBy(
        "crypto_id", week_start("date").alias("first_day")
    )
    return (
        market.named(by_week.agg(*_partial_aggregates("price_usd")))
        .groupBy("symbol", week_label("first_day").alias("week"))
        .agg(
            round_half_away(low).alias("week_low"),
            round_half_away(high).alias("week_high"),
            round_half_away(_mean("price_usd")).alias("week_avg"),
            round_half_away(percent_difference(high, low)).alias("weekly_range_pct"),
        )
        .orderBy(F.desc("week"), "symbol")
    )


def risk_return(
    market: Market,
    as_of: AsOf = "today",
    days: int = 90,
    ratings: ThresholdLabels = RISK_RETURN_RATINGS,
) -> DataFrame:
    """Rate assets by the ratio of mean daily return to mean volatility. No risk-free rate is deducted."""
    ratio = F.try_divide("mean_return", "mean_volatility")
    metrics_by_asset = market.metrics_from(market.day(days, as_of)).groupBy("crypto_id")
    return (
        market.named(
            metrics_by_asset.agg(*_partial_aggregates("daily_return", "volatility_30d"))
        )
        .groupBy("symbol", "name")
        .agg(
            _mean("daily_return").alias("mean_return"),
            _mean("volatility_30d").alias("mean_volatility"),
        )
        .filter(F.col("mean_volatility") > 0)
        .select(
            "symbol",
            "name",
            round_half_away("mean_return").alias("avg_daily_return_pct"),
            round_half_away("mean_volatility").alias("avg_volatility_pct"),
            round_half_away(ratio, 3).alias("risk_return_ratio"),
            ratings.classify(ratio).alias("risk_adjusted_rating"),
        )
        .orderBy(F.desc("risk_return_ratio"), "symbol", "name")
    )


def moving_average_signal(
    market: Market, as_of: AsOf = "today", short: int = 7, long: int = 30
) -> DataFrame:
    """Compare each asset's price on the latest date with its short and long moving averages."""
    price, date = F.col("price_usd"), F.col("date")
    short_start = market.day(short, as_of)
    long_start = market.day(long, as_of)
    moving_averages = (
        market.prices_from(F.least(market.day(), short_start, long_start))
        .groupBy("crypto_id")
        .agg(
            F.max(F.when(date == market.day(), price)).alias("latest"),
            stable_mean(F.when(date >= short_start, price)).alias("short_mean"),
            stable_mean(F.when(date >= long_start, price)).alias("long_mean"),
        )
        .filter(F.col("latest").isNotNull())
    )
    return (
        market.named(moving_averages)
        .orderBy("symbol", "crypto_id")
        .select(
            "symbol",
            "name",
            round_half_away("latest").alias("current_price"),
            round_half_away("short_mean").alias(f"ma_{short}_days"),
            round_half_away("long_mean").alias(f"ma_{long}_days"),
            round_half_away(percent_difference("latest", "short_mean")).alias(
                f"vs_ma{short}_pct"
            ),
            round_half_away(percent_difference("latest", "long_mean")).alias(
                f"vs_ma{long}_pct"
            ),
            trend_signal("latest", "short_mean", "long_mean").alias("trend_signal"),
        )
    )


def compute_daily_totals(prices: DataFrame) -> DataFrame:
    """Compute the asset count, total market cap, total volume and unweighted mean price per date, unrounded."""
    return prices.groupBy("date").agg(
        F.count("*").alias("total_cryptos_tracked"),
        billions(F.sum("market_cap")).alias("total_market_cap_billions"),
        billions(F.sum("total_volume")).alias("total_volume_24h_billions"),
        F.avg("price_usd").alias("avg_price"),
    )


def market_overview(market: Market) -> DataFrame:
    """Return a one-row market summary for the latest date, or no rows if no known asset has a price on it."""
    metric_columns = (
        "total_market_cap_billions",
        "total_volume_24h_billions",
        "avg_price",
    )
    return compute_daily_totals(market.snapshot()).select(
        "total_cryptos_tracked",
        *(round_half_away(name).alias(name) for name in metric_columns),
        F.col("date").alias("snapshot_date"),
    )


def top_movers(market: Market, movements: ThresholdLabels = MOVEMENTS) -> DataFrame:
    """Return each asset's day-over-day price change on the latest date, in descending order."""
    change = round_half_away("change_pct")
    return (
        market.price_changes(1)
        .orderBy(change.desc(), "symbol", "crypto_id")
        .select(
            "symbol",
            "name",
            round_half_away("old_price").alias("price_24h_ago"),
            round_half_away("new_price").alias("current_price"),
            change.alias("change_24h_pct"),
            movements.classify("change_pct").alias("movement_indicator"),
        )
    )


def _partial_aggregates(*columns: str) -> list[Column]:
    """Build mergeable partial aggregates, so names are joined to one row per asset instead of one per day."""
    agg_funcs = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.count}
    aggregates = (
        func(name).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, func in agg_funcs.items()
    )
    return [F.count("*").alias("rows"), *aggregates]


def _mean(column: str) -> Column:
    """Return an aggregate expression that merges a group's `_partial_aggregates` into the overall mean of `column`."""
    return F.try_divide(F.sum(f"sum_{column}"), F.sum(f"count_{column}"))
