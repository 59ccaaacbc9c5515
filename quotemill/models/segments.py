"""Risk and return segments learned by k-means, in place of fixed class thresholds."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import has_multiple_values
from quotemill.market import Market
from quotemill.models.features import compute_clipped_returns
from quotemill.runtime import checkpoint
from quotemill.sources.tables import write_dataset

FEATURES = ("mean_return", "volatility")

_ASSETS_PER_TASK = 100_000
_MIN_TASKS = 4
_MAX_STARTS = 8
# A start is good enough once it leaves no more than this share of the variance within segments.
_GOOD_FIT_THRESHOLD = 0.45
# With no more than this left, there are too few distinct points to fill further segments.
_VARIANCE_EPSILON = 1e-18


def compute_risk_profiles(
    market: Market, days: int = 90, min_returns: int = 30
) -> DataFrame:
    """Mean and standard deviation of the recent limited returns of each asset that has enough of them."""
    return (
        compute_clipped_returns(market.prices)
        .filter(F.col("date") >= market.day(days))
        .groupBy("crypto_id")
        .agg(
            F.count("daily_return").alias("returns"),
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("volatility"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )


def segment_assets(profiles: DataFrame, output: str, segments: int = 4) -> DataFrame:
    """Add each profile's `segment`, numbered from 1 by ascending mean volatility.

    The `scaling` that standardises the features and the `centres` in that scale are written under
    `output`: a new asset belongs to the nearest centre. The same input gives the same segments.
    """
    profiles = checkpoint(profiles)
    scaling = write_dataset(_compute_scaling_stats(profiles), output, "scaling").first()
    if scaling.assets == 0:
        return profiles.withColumn("segment", F.lit(None).cast("int"))

    scaled = {
        name: F.zeroifnull(
            F.try_divide(
                F.col(name) - scaling[f"{name}_mean"],
                F.lit(scaling[f"{name}_deviation"]),
            )
        )
        for name in FEATURES
    }
    # Starting centres are drawn per task, so the layout must depend on the data alone, not on the cluster.
    tasks = max(math.ceil(scaling.assets / _ASSETS_PER_TASK), _MIN_TASKS)
    points = profiles.repartition(tasks, "crypto_id").sortWithinPartitions("crypto_id")
    points = checkpoint(
        points.withColumn("features", array_to_vector(F.array(*scaled.values())))
    )

    total_variance = (scaling.assets - 1) * sum(
        scaling[f"{name}_deviation"] > 0 for name in FEATURES
    )
    if total_variance > 0:
        clustered = _fit_best_kmeans(points, segments, total_variance).transform(points)
    else:
        clustered = points.withColumn("prediction", F.lit(0))

    calmest_first = (
        clustered.groupBy("prediction").avg("volatility", "mean_return").collect()
    )
    order = [row.prediction for row in sorted(calmest_first, key=lambda row: row[1:])]
    segmented = clustered.withColumn(
        "segment", F.array_position(F.lit(order), F.col("prediction")).cast("int")
    )
    centres = segmented.groupBy("segment").agg(
        *(F.avg(value).alias(name) for name, value in scaled.items())
    )
    write_dataset(centres, output, "centres")
    return segmented.select("crypto_id", *FEATURES, "segment")


def _compute_scaling_stats(profiles: DataFrame) -> DataFrame:
    return profiles.agg(
        F.count("*").alias("assets"),
        *(F.avg(name).alias(f"{name}_mean") for name in FEATURES),
        *(
            F.when(has_multiple_values(name), F.stddev_samp(name))
            .otherwise(0.0)
            .alias(f"{name}_deviation")
            for name in FEATURES
        ),
    )


def _fit_best_kmeans(
    points: DataFrame, segments: int, total_variance: float
) -> KMeansModel:
    """K-means can settle with centres spent on a few outliers, so a poor fit is retried from another seed."""
    fits = []
    for seed in range(_MAX_STARTS):
        fit = KMeans(k=segments, seed=seed, maxIter=200, tol=1e-3).fit(points)
        cost = fit.summary.trainingCost
        filled = sum(size > 0 for size in fit.summary.clusterSizes)
        if cost <= _VARIANCE_EPSILON or (
            filled == segments and cost <= _GOOD_FIT_THRESHOLD * total_variance
        ):
            return fit
        fits.append((-filled, cost, seed, fit))
    return min(fits)[-1]
