"""Locality-sensitive hashing (LSH) for finding strongly correlated series without an all-pairs comparison.

A series' bucket encodes which side of each random hyperplane it lies on (Charikar, 2002). The more correlated
two series are, the more likely they are to collide in at least one of several independent bands.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.correlation import kernels
from quotemill.correlation.tiles import Kernel, apply_to_tiles
from quotemill.operators.skew import salted_join
from quotemill.runtime import checkpoint


@dataclass(frozen=True)
class LshConfig:
    """Configuration for random-hyperplane LSH.

    `miss_rate` is the false negative rate for pairs exactly at the threshold; more correlated pairs are missed
    less often. The number of hyperplanes grows with the number of series to keep the mean bucket size below
    `bucket_size`. Results are deterministic for a given `seed` and input.
    """

    miss_rate: float = 0.005
    bucket_size: int = 1024
    seed: int = 20_250_214

    def apply_to_buckets(
        self,
        series: DataFrame,
        threshold: float,
        kernel: Kernel,
        schema: str,
        block_size: int,
    ) -> DataFrame:
        """Run `kernel` on every bucket of every band. Oversized buckets are split into tiles, never truncated."""
        num_planes = max(
            math.ceil(math.log2(max(series.count(), 1) / self.bucket_size)), 2
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
        num_bands = (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

        hashed_df = checkpoint(
            series.withColumn("buckets", _lsh_buckets(num_bands, num_planes, self.seed))
        )
        exploded_df = hashed_df.select(
            "*", F.posexplode("buckets").alias("band", "bucket")
        )
        bucket_sizes = exploded_df.groupBy("band", "bucket").agg(
            F.count("*").alias("members")
        )
        with_sizes_df = salted_join(
            exploded_df, bucket_sizes, ["band", "bucket"], spread_by="crypto_id"
        )
        members = with_sizes_df.withColumn(
            "earlier_buckets", F.slice("buckets", 1, F.col("band"))
        ).drop("buckets")
        return apply_to_tiles(
            members,
            F.ceil(F.col("members") / block_size),
            kernel,
            schema,
            ["band", "bucket"],
        )


def _lsh_buckets(num_bands: int, num_planes: int, seed: int) -> Column:
    """Return an array with one bucket id per band, each with one bit per hyperplane."""

    @F.arrow_udf("array<bigint>")
    def compute_buckets(returns: pa.Array) -> pa.Array:
        unit_vectors = kernels.standardize_rows(returns)
        normals = np.random.RandomState(seed).standard_normal(
            (unit_vectors.shape[1], num_bands * num_planes)
        )
        bucket_ids = (unit_vectors @ normals > 0).reshape(-1, num_planes) @ (
            1 << np.arange(num_planes)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(bucket_ids) + 1, num_bands), bucket_ids
        )

    return compute_buckets("returns")
