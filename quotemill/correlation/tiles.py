"""Tiled pairwise correlation that materializes only the result pairs as rows.

The series in a group are hash-partitioned into blocks of bounded size, and a tile is a pair of blocks.
Spark shuffles each tile's series to one task, which runs a matrix multiplication and returns only the
requested output: the top k per series, a spanning forest, or the pairs above a threshold. Every pair
belongs to exactly one tile, regardless of group size.
"""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.correlation import kernels
from quotemill.runtime import get_shuffle_partitions

Kernel = Callable[[kernels.Tile], Iterator[dict]]

# Two blocks of this size take 24 MB at 90 returns per series.
BLOCK_SIZE = 16_384

# Pickle the kernels by value so executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(kernels)


def choose_block_count(series: DataFrame, block_size: int = BLOCK_SIZE) -> Column:
    """Choose a block count that bounds block size and saturates the cluster, treating `series` as one group.

    Each series is replicated to one tile per block, so fewer blocks mean less shuffle.
    """
    series_count = series.count()
    blocks_for_parallelism = min(
        math.isqrt(2 * get_shuffle_partitions(series.sparkSession)),
        math.isqrt(series_count),
    )
    return F.lit(max(math.ceil(series_count / block_size), blocks_for_parallelism, 1))


def apply_to_tiles(
    series: DataFrame,
    blocks: Column,
    kernel: Kernel,
    schema: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Run `kernel` on every tile of every `group` and return the columns it yields.

    `series` must have `crypto_id` and `returns`, an array whose length is constant within a group.
    `blocks` is the number of blocks in the row's group.
    """
    blocks = blocks.cast("int")
    replicated_df = series.withColumn(
        "block", F.pmod(F.xxhash64("crypto_id"), blocks)
    ).withColumn("partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
    coords = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    tile_keys = [*group, *coords]
    # Tiles are small but compute-heavy, so repartition explicitly to keep AQE from coalescing them.
    tiles_df = (
        replicated_df.withColumns(coords)
        .drop("partner")
        .repartition(get_shuffle_partitions(series.sparkSession), *tile_keys)
    )
    return tiles_df.groupBy(*tile_keys).applyInArrow(
        kernels.wrap_arrow_kernel(kernel), schema
    )
