"""Closed-form least-squares regression, fitting any number of models in a single aggregation."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import month_label
from quotemill.functions.numeric import clamp, has_multiple_values
from quotemill.market import Market
from quotemill.models.features import compute_lagged_returns

# A determinant this small relative to its input sums is floating-point error, so the system is singular.
_SINGULARITY_TOLERANCE = 1e-12


def price_trend_forecast(
    market: Market, days: int = 90, horizon: int = 7, min_observations: int = 30
) -> DataFrame:
    """Fit a log-linear trend to each asset's recent positive prices and extrapolate it `horizon` days."""
    log_price = F.log("price_usd")
    day_offset = F.datediff("date", market.day())
    fits = (
        market.prices_from(market.day(days))
        .filter(F.col("price_usd") > 0)
        .groupBy("crypto_id")
        .agg(
            F.count("*").alias("observations"),
            has_multiple_values("price_usd").alias("moves"),
            F.min("price_usd").alias("level"),
            F.regr_intercept(log_price, day_offset).alias("intercept"),
            F.regr_slope(log_price, day_offset).alias("slope"),
            F.try_divide(F.var_pop(day_offset), F.var_pop(log_price)).alias(
                "variance_ratio"
            ),
        )
        .filter(F.col("observations") >= min_observations)
    )
    price_varies = F.col("moves")
    slope = F.col("slope")
    return fits.select(
        "crypto_id",
        "observations",
        F.when(price_varies, F.expm1(slope) * 100)
        .otherwise(0.0)
        .alias("daily_growth_pct"),
        F.when(
            price_varies, clamp(slope * slope * F.col("variance_ratio"), 0.0, 1.0)
        ).alias("r_squared"),
        F.date_add(market.day(), horizon).alias("forecast_date"),
        F.when(price_varies, F.exp(F.col("intercept") + horizon * slope))
        .otherwise(F.col("level"))
        .alias("forecast_price"),
    )


def walk_forward_return_model(
    prices: DataFrame, min_train_rows: int = 100
) -> DataFrame:
    """For each month, regress returns on their two lags over all earlier months, and test on that month.

    The coefficients and error depend only on sums of products. These are aggregated by month and then
    accumulated over the monthly table, whose size is bounded by the date range, so each example is read once.
    """
    terms = {
        "one": F.lit(1.0),
        "lag1": F.col("lag1"),
        "lag2": F.col("lag2"),
        "target": F.col("daily_return"),
    }
    pairs = combinations_with_replacement(sorted(terms), 2)
    product_sums = (F.sum(terms[a] * terms[b]).alias(f"{a}_{b}") for a, b in pairs)
    monthly = (
        compute_lagged_returns(prices, 2)
        .groupBy(F.trunc("date", "month").alias("date"))
        .agg(*product_sums)
    )

    train_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sums = monthly.select(
        "*",
        *(
            F.sum(name).over(train_window).alias(f"train_{name}")
            for name in monthly.columns[1:]
        ),
    )

    def test_sum(a: str, b: str) -> Column:
        return F.col("_".join(sorted((a, b))))

    def train_sum(a: str, b: str = "one") -> Column:
        return F.col("_".join(("train", *sorted((a, b)))))

    def centred_sum(a: str, b: str) -> Column:
        return train_sum(a, b) - train_sum(a) * train_sum(b) / train_sum("one")

    s11 = centred_sum("lag1", "lag1")
    s12 = centred_sum("lag1", "lag2")
    s22 = centred_sum("lag2", "lag2")
    s1y = centred_sum("lag1", "target")
    s2y = centred_sum("lag2", "target")
    determinant = s11 * s22 - s12 * s12
    is_invertible = determinant > _SINGULARITY_TOLERANCE * train_sum(
        "lag1", "lag1"
    ) * train_sum("lag2", "lag2")
    weight1 = F.col("weight_lag1")
    weight2 = F.col("weight_lag2")
    fits = (
        sums.filter((train_sum("one") >= min_train_rows) & is_invertible)
        .withColumn("weight_lag1", (s22 * s1y - s12 * s2y) / determinant)
        .withColumn("weight_lag2", (s11 * s2y - s12 * s1y) / determinant)
        .withColumn(
            "intercept",
            (
                train_sum("target")
                - weight1 * train_sum("lag1")
                - weight2 * train_sum("lag2")
            )
            / train_sum("one"),
        )
    )

    residual_weights = {
        "one": F.col("intercept"),
        "lag1": weight1,
        "lag2": weight2,
        "target": F.lit(-1.0),
    }
    squared_error = sum(
        residual_weights[a] * residual_weights[b] * test_sum(a, b)
        for a in terms
        for b in terms
    )
    return fits.select(
        month_label("date").alias("month"),
        train_sum("one").cast("bigint").alias("train_rows"),
        test_sum("one", "one").cast("bigint").alias("test_rows"),
        "intercept",
        weight1,
        weight2,
        F.sqrt(F.greatest(squared_error, F.lit(0.0)) / test_sum("one", "one")).alias(
            "rmse"
        ),
        F.sqrt(test_sum("target", "target") / test_sum("one", "one")).alias(
            "baseline_rmse"
        ),
    )
