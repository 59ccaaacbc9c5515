"""Market-wide time series and per-asset metrics relative to the market.

Only aggregates with one row per date are broadcast or used in unpartitioned windows. Their size is
bounded by the number of dates, regardless of the number of assets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import month_label
from quotemill.functions.labels import RISK_CLASSES, ThresholdLabels
from quotemill.functions.numeric import (
    billions,
    clamp,
    percent_difference,
    percent_of,
    has_multiple_values,
)
from quotemill.market import Market
from quotemill.operators.metrics import history, previous_day_value
from quotemill.operators.ranking import with_descending_rank
from quotemill.runtime import checkpoint

SCORECARD_HORIZONS = (1, 7, 30, 90)


def market_cap_history(market: Market) -> DataFrame:
    """Return total market cap, total volume and day-over-day advancer and decliner counts per date."""
    lagged_prices = market.prices.withColumn(
        "old_price", previous_day_value("price_usd", history())
    )
    totals = (
        market.known(lagged_prices)
        .groupBy("date")
        .agg(
            F.count("*").alias("asset_count"),
            F.sum("market_cap").alias("cap"),
            F.sum("total_volume").alias("volume"),
            F.count_if(F.col("price_usd") > F.col("old_price")).alias("advancers"),
            F.count_if(F.col("price_usd") < F.col("old_price")).alias("decliners"),
        )
    )
    return totals.select(
        "date",
        "asset_count",
        billions("cap").alias("total_market_cap_billions"),
        billions("volume").alias("total_volume_billions"),
        percent_difference(
            "cap", previous_day_value("cap", Window.orderBy("date"))
        ).alias("cap_change_pct"),
        "advancers",
        "decliners",
    )


def dominance_history(market: Market) -> DataFrame:
    """Return market cap rank, market share and day-over-day rank improvement per asset and date."""
    caps = checkpoint(
        market.known(market.prices.select("crypto_id", "date", "market_cap").dropna())
    )
    totals = caps.groupBy("date").agg(F.sum("market_cap").alias("total_cap"))
    ranked = with_descending_rank(
        caps, "date", "market_cap", spread_by="crypto_id", output="rank"
    )
    shares = ranked.join(F.broadcast(totals), "date").withColumn(
        "share", percent_of("market_cap", "total_cap")
    )
    return shares.select(
        "crypto_id",
        "date",
        F.col("rank").cast("int").alias("market_cap_rank"),
        F.col("share").alias("dominance_pct"),
        (previous_day_value("rank", history()) - F.col("rank"))
        .cast("int")
        .alias("rank_change"),
    )


def cap_weighted_index(market: Market, base_level: float = 100.0) -> DataFrame:
    """Compute a chain-linked index of daily returns weighted by the previous day's market caps.

    An asset is included only on dates when it also has a previous-day price, so listings and delistings do
    not affect the index level.
    """
    index_return = F.zeroifnull(_market_return())
    returns = (
        _compute_weighted_changes(market)
        .groupBy("date")
        .agg(
            F.count("weight").alias("member_count"),
            index_return.alias("index_return_pct"),
        )
    )
    cumulative_growth = F.product(1 + F.col("index_return_pct") / 100).over(
        Window.orderBy("date")
    )
    return returns.withColumn("index_level", cumulative_growth * base_level)


def market_beta(market: Market, min_observations: int = 30) -> DataFrame:
    """Fit a least-squares regression of each asset's daily returns on the cap-weighted market return."""
    changes = _compute_weighted_changes(market).filter(F.col("weight").isNotNull())
    market_returns = changes.groupBy("date").agg(
        _market_return().alias("market_change")
    )
    y, x = F.col("change"), F.col("market_change")
    correlation = F.try_divide(F.covar_pop(y, x), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        changes.join(F.broadcast(market_returns), "date")
        .groupBy("crypto_id")
        .agg(
            F.count("*").alias("observations"),
            F.when(has_multiple_values(x), F.regr_slope(y, x)).alias("beta"),
            F.when(has_multiple_values(x), F.regr_intercept(y, x)).alias("alpha"),
            F.when(
                has_multiple_values(x) & has_multiple_values(y),
                clamp(correlation, -1.0, 1.0),
            ).alias("correlation"),
        )
        .filter(F.col("observations") >= min_observations)
    )


def asset_scorecard(market: Market) -> DataFrame:
    """Return performance, market share, volume and volatility for each asset with a price on the latest date."""

    def get_value_at(days_back: int, column: str) -> Column:
        return F.max(F.when(F.col("date") == market.day(days_back), F.col(column)))

    price = get_value_at(0, "price_usd")
    performance_columns = {
        f"performance_{days}d_pct": percent_difference(
            price, get_value_at(days, "price_usd")
        )
        for days in SCORECARD_HORIZONS
    }
    scorecard = (
        market.prices_with_metrics.filter(F.col("date") >= market.day(90))
        .groupBy("crypto_id")
        .agg(
            price.alias("current_price"),
            *(change.alias(name) for name, change in performance_columns.items()),
            get_value_at(0, "market_cap").alias("market_cap"),
            F.avg(F.when(F.col("date") >= market.day(30), F.col("total_volume"))).alias(
                "avg_volume_30d"
            ),
            F.avg("volatility_30d").alias("avg_volatility_30d"),
        )
        .filter(F.col("current_price").isNotNull())
    )
    return market.named(scorecard).select(
        "crypto_id",
        "symbol",
        "name",
        "current_price",
        *performance_columns,
        market.market_share().alias("dominance_pct"),
        "avg_volume_30d",
        "avg_volatility_30d",
    )


def risk_class_transitions(
    metrics: DataFrame, classes: ThresholdLabels = RISK_CLASSES
) -> DataFrame:
    """Count the assets in each risk class transition between consecutive calendar months."""
    monthly_classes = (
        metrics.filter(F.col("volatility_30d").isNotNull())
        .groupBy("crypto_id", F.trunc("date", "month").alias("date"))
        .agg(classes.classify(F.avg("volatility_30d")).alias("to_class"))
    )
    is_consecutive_month = F.lag("date").over(history()) == F.add_months("date", -1)
    counts = (
        monthly_classes.withColumn(
            "from_class",
            F.when(is_consecutive_month, F.lag("to_class").over(history())),
        )
        .filter(F.col("from_class").isNotNull())
        .groupBy(month_label("date").alias("month"), "from_class", "to_class")
        .agg(F.count("*").alias("asset_count"))
    )
    from_class_total = F.sum("asset_count").over(
        Window.partitionBy("month", "from_class")
    )
    return counts.withColumn("share_pct", percent_of("asset_count", from_class_total))


def _compute_weighted_changes(market: Market) -> DataFrame:
    """Compute each known asset's daily percent price `change`, with the previous day's market cap as `weight`.

    The weight is null unless the previous day's price and market cap are both positive.
    """
    prev_price = previous_day_value("price_usd", history())
    prev_cap = F.lag("market_cap").over(history())
    changes = market.prices.select(
        "crypto_id",
        "date",
        percent_difference("price_usd", prev_price).alias("change"),
        F.when((prev_price > 0) & (prev_cap > 0), prev_cap).alias("weight"),
    )
    return market.known(changes)


def _market_return() -> Column:
    return F.try_divide(F.sum(F.col("change") * F.col("weight")), F.sum("weight"))
