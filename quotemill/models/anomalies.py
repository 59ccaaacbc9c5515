"""Anomaly scoring for detecting feed errors in daily quotes.

A real price move persists, and market cap moves with it. A feed error is a spike relative to the preceding
and following days, and usually distorts the implied coin supply (market cap / price). The features are
therefore the deviations of price, implied supply and volume from neighbouring rows, normalised per asset.
A single Gaussian is fitted to the inliers, and each quote is scored by its Mahalanobis distance.
"""

from collections.abc import Callable
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.metrics import history
from quotemill.runtime import checkpoint
from quotemill.schemas import PRICE_KEY, PRICE_VALUE_COLUMNS
from quotemill.sources.tables import write_dataset

JUMPS = ("price_jump", "supply_jump", "volume_jump")

# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_PER_STDDEV = 0.6745
# Floor the scale so that jumps below about 1% are insignificant, even for a pegged price or a fixed supply.
_MIN_JUMP_SCALE = 0.01
# Fit only on quotes whose absolute jumps are all below this, so outliers do not inflate the covariance.
_INLIER_JUMP_THRESHOLD = 4.0
# Added to the diagonal to keep the covariance matrix invertible when a feature has near-zero variance.
_RIDGE = 0.25


def score_quotes(
    prices: DataFrame, output_dir: str, distance_threshold: float = 15.0
) -> DataFrame:
    """Return each daily quote with its three jump features, an `anomaly_score` in [0, 1] and `is_anomaly`.

    The score is for ranking and is not a calibrated probability. It crosses 0.5 at `distance_threshold`
    standard deviations, and is 1 for a non-positive price. A missing market cap or volume gives a jump
    of 0. The fitted covariance is written to `model` under `output_dir`.
    """
    quotes = checkpoint(_with_jumps(prices))
    jumps = [F.col(name) for name in JUMPS]
    index_pairs = list(product(range(len(JUMPS)), repeat=2))

    inliers = quotes.filter(F.greatest(*map(F.abs, jumps)) < _INLIER_JUMP_THRESHOLD)
    moments = F.array(
        *(F.zeroifnull(F.avg(jumps[i] * jumps[j])) for i, j in index_pairs)
    )
    model = write_dataset(
        inliers.agg(F.count("*").alias("quotes"), moments.alias("covariance")),
        output_dir,
        "model",
    )
    covariance = np.reshape(model.first().covariance, (len(JUMPS), len(JUMPS)))
    precision = np.linalg.inv(covariance + _RIDGE * np.eye(len(JUMPS)))

    squared_distance = sum(
        float(precision[i, j]) * jumps[i] * jumps[j] for i, j in index_pairs
    )
    score = F.when(
        F.col("price_usd") > 0,
        squared_distance / (squared_distance + distance_threshold**2),
    ).otherwise(1.0)
    return quotes.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", F.col("anomaly_score") > 0.5
    )


def _with_jumps(prices: DataFrame) -> DataFrame:
    """Add each log value's two-sided deviation, scaled by a robust estimate of the asset's daily deviation."""
    log_price, log_cap, log_volume = map(F.log, PRICE_VALUE_COLUMNS)
    log_values = dict(
        zip(JUMPS, (log_price, log_cap - log_price, log_volume), strict=True)
    )

    def neighbour_deviations(column: str) -> Column:
        medians = {
            "before": _neighbour_median(column, F.lag),
            "after": _neighbour_median(column, F.lead),
        }
        return F.struct(
            *((F.col(column) - median).alias(side) for side, median in medians.items())
        )

    def normalised_jump(column: str) -> Column:
        before = F.col(column)["before"]
        after = F.col(column)["after"]
        # Take the deviation closer to zero, or 0 if the value lies between the two medians.
        jump = _median_of_three(before, after, F.lit(0.0))
        robust_stddev = (
            F.median(F.abs(before)).over(Window.partitionBy("crypto_id"))
            / _MAD_PER_STDDEV
        )
        return jump / F.greatest(robust_stddev, F.lit(_MIN_JUMP_SCALE))

    return (
        prices.select(*PRICE_KEY, *PRICE_VALUE_COLUMNS)
        .withColumns(log_values)
        .withColumns({name: neighbour_deviations(name) for name in JUMPS})
        .withColumns({name: normalised_jump(name) for name in JUMPS})
    )


def _neighbour_median(column: str, shift: Callable[[str, int], Column]) -> Column:
    """Return the median of the three preceding or following rows, which is robust to a single outlier."""
    return _median_of_three(
        *(shift(column, offset).over(history()) for offset in (1, 2, 3))
    )


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Return the median of three values, or one of the non-null values if some are null."""
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
