"""Audits for issues that do not fail a load, such as orphans, gaps, frozen prices, shared symbols and revisions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import utc_date
from quotemill.functions.numeric import percent_difference
from quotemill.market import Market
from quotemill.operators.cleaning import (
    has_symbol_and_name,
    has_price,
    get_latest_descriptions,
)
from quotemill.operators.metrics import history
from quotemill.operators.skew import salted_join
from quotemill.schemas import DATE, PRICE_KEY


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct asset count and date range, even if it is empty or has no dates."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        id_column = "crypto_id" if "crypto_id" in df.columns else "id"
        date_column = F.col("date") if "date" in df.columns else F.lit(None).cast(DATE)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(id_column).alias("id_count"),
            F.min(date_column).alias("min_date"),
            F.max(date_column).alias("max_date"),
        )

    return reduce(
        DataFrame.unionByName, (profile_table(name, df) for name, df in tables.items())
    )


def orphan_facts(market: Market) -> DataFrame:
    """Count price and metric rows for each id missing from the asset table. Reports exclude these rows."""
    prices = market.prices.select(
        F.lit("price_history").alias("table_name"), "crypto_id"
    )
    metrics = market.metrics.select(F.lit("metrics").alias("table_name"), "crypto_id")
    counts = (
        prices.unionByName(metrics)
        .groupBy("table_name", "crypto_id")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.join(market.assets, "crypto_id", "left_anti").select(
        "table_name", "crypto_id", "row_count"
    )


def compute_date_coverage(market: Market) -> DataFrame:
    """Return the date range, missing days and staleness for every id in the asset or price table."""
    gap_days = F.zeroifnull(F.datediff("date", F.lag("date").over(history())) - 1)
    coverage = (
        market.prices.select(*PRICE_KEY, gap_days.alias("gap"))
        .groupBy("crypto_id")
        .agg(
            F.count("*").alias("price_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("gap").cast("int").alias("missing_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    known_assets = market.assets.select("crypto_id", F.lit(True).alias("is_known"))
    return (
        known_assets.join(coverage, "crypto_id", "full")
        .fillna({"is_known": False, "price_rows": 0})
        .withColumn("stale_days", F.datediff(market.day(), "last_date"))
    )


def find_price_gaps(market: Market, to_latest_date: bool = False) -> DataFrame:
    """Return the ranges of consecutive missing dates in each asset's price history, for backfilling.

    With `to_latest_date`, also include the trailing gap from an asset's last price to the market's latest date.
    `days_to_request` is the lookback needed for a fetch on the latest date to cover the gap.
    """
    gap_end = F.date_sub(F.lead("date").over(history()), 1)
    gaps = market.prices.select(
        "crypto_id",
        F.date_add("date", 1).alias("first_missing"),
        (F.coalesce(gap_end, market.day()) if to_latest_date else gap_end).alias(
            "last_missing"
        ),
    )
    return gaps.filter(F.col("first_missing") <= F.col("last_missing")).withColumns(
        {
            "missing_days": F.datediff("last_missing", "first_missing") + 1,
            "days_to_request": F.datediff(market.day(), "first_missing"),
        }
    )


def find_frozen_prices(prices: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least `min_rows` consecutive equal prices, excluding assets whose price never changes.

    A stalled feed understates an asset's volatility and therefore its risk class.
    """
    price, window = F.col("price_usd"), history()
    numbered_prices = prices.select(
        *PRICE_KEY,
        price,
        F.row_number().over(window).cast("long").alias("number"),
        (price != F.lag(price).over(window)).alias("has_moved"),
        (price != F.lead(price).over(window)).alias("will_move"),
    )
    is_run_start, is_run_end = (
        F.coalesce(name, F.lit(True)) for name in ("has_moved", "will_move")
    )
    # Identify runs by their boundary rows. Grouping would hold every run in memory, and most runs are a single row.
    boundaries = numbered_prices.filter(
        is_run_start != is_run_end if min_rows > 1 else is_run_start | is_run_end
    )

    def get_start_value(name: str) -> Column:
        return F.when(is_run_start, F.col(name)).otherwise(F.lag(name).over(window))

    runs = boundaries.withColumns(
        {
            "first_date": get_start_value("date"),
            "price_rows": F.col("number") - get_start_value("number") + 1,
        }
    )
    has_other_runs = (F.col("number") > F.col("price_rows")) | F.col("will_move")
    frozen_runs = runs.filter(
        is_run_end & (F.col("price_rows") >= min_rows) & has_other_runs
    )
    return frozen_runs.select(
        "crypto_id",
        "first_date",
        F.col("date").alias("last_date"),
        "price_rows",
        "price_usd",
    )


def find_former_names(raw_assets: DataFrame) -> DataFrame:
    """Return each asset's previous symbols and names, so it can be traced in older reports."""
    key_columns = ["crypto_id", "symbol", "name"]
    name_history = (
        raw_assets.filter(has_symbol_and_name())
        .withColumnRenamed("id", "crypto_id")
        .groupBy(*key_columns)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return name_history.join(
        get_latest_descriptions(raw_assets), key_columns, "left_anti"
    )


def find_shared_symbols(market: Market) -> DataFrame:
    """Find symbols shared by multiple assets and count the dates on which at least two of those assets have a price."""
    shared_symbols = (
        market.assets.groupBy("symbol")
        .agg(
            F.count("*").alias("asset_count"),
            F.count_distinct("name").alias("name_count"),
            F.array_join(F.sort_array(F.collect_list("crypto_id")), ", ").alias(
                "crypto_ids"
            ),
        )
        .filter(F.col("asset_count") > 1)
    )
    asset_symbols = market.assets.select("crypto_id", "symbol")
    colliding_assets = salted_join(
        asset_symbols,
        shared_symbols.select("symbol"),
        ["symbol"],
        spread_by="crypto_id",
    )
    collision_counts = (
        market.prices_of(colliding_assets)
        .groupBy("symbol", "date")
        .count()
        .groupBy("symbol")
        .agg(F.count_if(F.col("count") > 1).alias("clashing_dates"))
    )
    return shared_symbols.join(collision_counts, "symbol", "left").fillna(
        {"clashing_dates": 0}
    )


def find_quote_revisions(raw_quotes: DataFrame) -> DataFrame:
    """Compare the first price with the one kept by deduplication for each asset and date with multiple quotes."""
    priced_seq = F.when(has_price(), F.col("seq"))
    first_price = F.min_by("price", priced_seq)
    latest_price = F.max_by("price", priced_seq)
    return (
        raw_quotes.groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("quote_count"),
            F.count_distinct("price").alias("distinct_prices"),
            first_price.alias("first_price"),
            latest_price.alias("kept_price"),
            percent_difference(latest_price, first_price).alias("revision_pct"),
            F.datediff(utc_date(F.max_by("fetched_at", priced_seq)), "date").alias(
                "days_late"
            ),
        )
        .filter(F.col("quote_count") > 1)
    )


def reconcile_snapshots(
    descriptions: DataFrame, prices: DataFrame, tolerance_pct: float = 10
) -> DataFrame:
    """Compare the price in each asset's description with its latest daily price on or before the fetch date."""
    snapshots = descriptions.select(
        "crypto_id",
        F.col("current_price").alias("snapshot_price"),
        utc_date("fetched_at").alias("fetched_on"),
    )
    eligible_date = F.when(F.col("date") <= F.col("fetched_on"), F.col("date"))
    comparison_df = (
        snapshots.join(prices, "crypto_id", "left")
        .groupBy("crypto_id", "snapshot_price")
        .agg(
            F.max(eligible_date).alias("history_date"),
            F.max_by("price_usd", eligible_date).alias("history_price"),
        )
        .withColumn(
            "difference_pct", percent_difference("snapshot_price", "history_price")
        )
    )
    status = (
        F.when(F.col("history_date").isNull(), "no_history")
        .when(F.col("difference_pct").isNull(), "not_comparable")
        .when(F.abs("difference_pct") > tolerance_pct, "mismatch")
        .otherwise("match")
    )
    return comparison_df.withColumn("status", status)
