"""The three summary reports, computed for many small markets at once and keyed by `folder_id`.

Each matches its single-market version in `summaries`, plus a `place` rank column. Folder sizes may be skewed, so
per-folder aggregates are joined back with a salted join, and each task keeps only its top N rows before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.labels import SUMMARY_RISK_CLASSES
from quotemill.functions.numeric import (
    billions,
    percent_difference,
    percent_of,
    round_half_away,
)
from quotemill.operators.skew import salted_join
from quotemill.runtime import checkpoint

_ASSET_KEY = ["folder_id", "crypto_id"]


def get_latest_snapshots(
    assets: DataFrame, prices: DataFrame, days: int = 30
) -> DataFrame:
    """Return known assets with a price on their folder's latest date, plus `old_price` from exactly `days` earlier."""
    age_days = F.datediff(F.max("date").over(Window.partitionBy(*_ASSET_KEY)), "date")
    latest_prices = checkpoint(
        prices.withColumn("old_price", F.when(age_days == days, F.col("price_usd")))
        .groupBy(*_ASSET_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("date", "old_price")),
            *(
                F.max_by(name, "date").alias(name)
                for name in ("price_usd", "market_cap")
            ),
        )
    )
    latest_dates = latest_prices.groupBy("folder_id").agg(F.max("date").alias("date"))
    return checkpoint(
        salted_join(
            latest_prices, latest_dates, ["folder_id", "date"], spread_by="crypto_id"
        ).join(assets, _ASSET_KEY)
    )


def performers_summary(snapshots: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top 30-day performers per folder."""
    performance = round_half_away(percent_difference("price_usd", "old_price"))
    top_n = _top_n_per_folder(
        snapshots.dropna(subset="old_price"),
        limit,
        performance.desc(),
        "symbol",
        "crypto_id",
    )
    metric_columns = performance.alias("perf_30d"), round_half_away("price_usd").alias(
        "prix_actuel"
    )
    return top_n.select("folder_id", "place", "symbol", "name", *metric_columns)


def volatility_summary(
    assets: DataFrame, metrics: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top symbols per folder by all-time mean volatility, each assigned one of three risk classes."""
    mean_volatility = F.avg("volatility_30d")
    classified = (
        metrics.dropna(subset="volatility_30d")
        .join(assets, _ASSET_KEY)
        .groupBy("folder_id", "symbol")
        .agg(
            round_half_away(mean_volatility).alias("volatilite_moy"),
            SUMMARY_RISK_CLASSES.classify(mean_volatility).alias("categorie_risque"),
        )
    )
    top_n = _top_n_per_folder(classified, limit, F.desc("volatilite_moy"), "symbol")
    return top_n.select(
        "folder_id", "place", "symbol", "volatilite_moy", "categorie_risque"
    )


def dominance_summary(snapshots: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top assets per folder by share of that folder's total market cap."""
    totals = snapshots.groupBy("folder_id").agg(F.sum("market_cap").alias("total_cap"))
    share = round_half_away(percent_of("market_cap", "total_cap"))
    with_totals = salted_join(snapshots, totals, ["folder_id"], spread_by="crypto_id")
    metric_columns = round_half_away(billions("market_cap")).alias(
        "cap_milliards"
    ), share.alias("dominance_pct")
    top_n = _top_n_per_folder(with_totals, limit, share.desc(), "symbol", "crypto_id")
    return top_n.select("folder_id", "place", "symbol", *metric_columns)


def _top_n_per_folder(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("folder_id").orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
