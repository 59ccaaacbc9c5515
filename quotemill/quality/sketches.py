"""Low-cost feed monitors based on approximate aggregations, which shuffle fixed-size sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import month_label
from quotemill.operators.cleaning import has_price

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_active_assets(raw_quotes: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Count priced quotes and estimate distinct assets per day, per month and overall.

    Monthly and overall estimates union the daily theta sketches, so the quotes are read once. Counts up
    to `2 ** log2_entries` are exact; beyond that the standard error is 0.8 percent by default.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("crypto_id"), log2_entries)
    daily_sketches = (
        raw_quotes.filter(has_price())
        .groupBy("date")
        .agg(F.count("*").alias("quotes"), sketch.alias("assets"))
    )
    periods = F.create_map(
        *(F.lit("day"), F.col("date").cast("string")),
        *(F.lit("month"), month_label("date")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        daily_sketches.select(
            "quotes", "assets", F.explode(periods).alias("grain", "period")
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("quotes").alias("quote_count"),
            F.theta_sketch_estimate(F.theta_union_agg("assets", log2_entries)).alias(
                "approx_assets"
            ),
        )
    )


def estimate_most_quoted_assets(
    raw_quotes: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find assets with at least `min_share` of each month's raw quotes, using a frequent-items sketch.

    The count error is at most `max_error` times the month's quote count. Assets within that margin of
    `min_share` may also be included.
    """
    # A sketch of m items has error at most 3.5 n / m. Split the error budget evenly between the sketch and the cutoff.
    max_items_tracked = math.ceil(3.5 / (max_error / 2))
    cutoff = min_share - max_error / 2
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("crypto_id"),
        F.lit(math.ceil(2 / cutoff)),
        F.lit(max_items_tracked),
    )
    return (
        raw_quotes.groupBy(F.trunc("date", "month").alias("date"))
        .agg(F.count("*").alias("month_quotes"), frequent_items.alias("frequent"))
        .select(
            "date",
            "month_quotes",
            F.inline("frequent").alias("crypto_id", "approx_quotes"),
        )
        .filter(F.col("approx_quotes") >= F.col("month_quotes") * cutoff)
        .select(
            month_label("date").alias("month"),
            "crypto_id",
            "month_quotes",
            "approx_quotes",
        )
    )


def estimate_return_quantiles(
    metrics: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate monthly quantiles of all assets' daily returns, each within `rank_error` of its true rank."""
    quantiles = F.percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), round(1 / rank_error)
    )
    monthly_quantiles = metrics.groupBy(F.trunc("date", "month").alias("date")).agg(
        F.count("*").alias("return_count"), quantiles.alias("quantiles")
    )
    return monthly_quantiles.select(
        month_label("date").alias("month"),
        "return_count",
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(RETURN_QUANTILES)
        ),
    )
