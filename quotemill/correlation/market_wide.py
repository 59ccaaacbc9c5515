"""Market-wide correlation analysis, where the full matrix is too large to materialise.

Peers and clusters are exact. Most assets' top peers are barely more correlated than the rest, so no index could
guarantee full recall; the computation is quadratic in the number of assets and is split into evenly sized
tiles. Pair search, and optionally clustering, use LSH to trade a bounded false negative rate for far less work.
Factor loadings scale linearly.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.correlation import kernels
from quotemill.correlation.hashing import LshConfig
from quotemill.correlation.tiles import BLOCK_SIZE, apply_to_tiles, choose_block_count
from quotemill.functions.arrays import daily_changes
from quotemill.functions.numeric import clamp
from quotemill.market import Market
from quotemill.operators.components import find_connected_components
from quotemill.operators.metrics import collect_price_histories
from quotemill.operators.skew import salted_join
from quotemill.runtime import checkpoint

DEFAULT_LSH_CONFIG = LshConfig()

_CANDIDATE_SCHEMA = "crypto_id STRING, peer_id STRING, correlation DOUBLE"


def recent_returns(market: Market, days: int = 90) -> DataFrame:
    """Return `(crypto_id, returns)` with each asset's last `days` daily returns, forward-filling missing prices.

    Only positive prices are used. An asset needs a price on the latest date and one at or before the start of
    the window, and its returns must not be constant. The result is checkpointed for reuse.
    """
    # Collapse prices on or before the window start to the latest one, which seeds the forward fill.
    window_prices = (
        market.prices.filter(F.col("price_usd") > 0)
        .repartition("crypto_id")
        .groupBy("crypto_id", F.greatest("date", market.day(days)).alias("date"))
        .agg(F.max_by("price_usd", "date").alias("price_usd"))
    )
    series = collect_price_histories(window_prices).select(
        "crypto_id", daily_changes("dates", "prices").alias("returns")
    )
    # A series that starts late or ends early has fewer than `days` returns.
    return checkpoint(series).filter((F.size("returns") == days) & _is_non_constant())


def correlated_peers(
    series: DataFrame, count: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each series' `count` most correlated peers. Ties at nine decimal places go to the smaller id.

    Inputs larger than one block are pruned first, which does not affect the result. Among identical series, only
    the `count + 1` smallest ids can be selected as peers, and the rest have the same peers as the last of those.
    """
    if series.count() <= block_size:
        return _select_top_peers(find_peer_candidates(series, count, block_size), count)

    series = series.withColumn("shape", _returns_hash())
    duplicate_rank = F.row_number().over(
        Window.partitionBy("shape").orderBy("crypto_id")
    )
    pruned_df = checkpoint(
        series.withColumn("place", duplicate_rank).filter(F.col("place") <= count + 1)
    )
    with_bounds_df = with_correlation_lower_bound(
        pruned_df.select("crypto_id", "returns"), count, block_size
    )
    peers = checkpoint(
        _select_top_peers(
            find_peer_candidates(with_bounds_df, count, block_size), count
        )
    )

    peer_list = F.collect_list(F.struct("peer_rank", "peer_id", "correlation")).alias(
        "peers"
    )
    representatives = pruned_df.filter(F.col("place") == count + 1).join(
        peers, "crypto_id"
    )
    peers_by_hash = representatives.groupBy(
        "shape", F.col("crypto_id").alias("lender")
    ).agg(peer_list)
    duplicates = salted_join(
        series.drop("returns"), peers_by_hash, ["shape"], spread_by="crypto_id"
    )
    return peers.unionByName(
        duplicates.filter(F.col("crypto_id") > F.col("lender")).select(
            "crypto_id", F.inline("peers")
        )
    )


def find_peer_candidates(
    series: DataFrame, count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each series' top peers per tile, a superset of its global top peers."""
    kernel = partial(kernels.best_peers, count=count)
    return apply_to_tiles(
        series, choose_block_count(series, block_size), kernel, _CANDIDATE_SCHEMA
    )


def with_correlation_lower_bound(
    series: DataFrame, count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add `floor`, a lower bound on each series' top `count` correlations, so tiles can prune weaker candidates.

    The bound comes from a single LSH band, since a bucket is more likely than a block to contain strong peers.
    """
    kernel = partial(kernels.best_peers, count=count)
    hashing = LshConfig(bucket_size=block_size)
    bucket_peers = _select_top_peers(
        hashing.apply_to_buckets(series, 1.0, kernel, _CANDIDATE_SCHEMA, block_size),
        count,
    )
    lower_bounds = bucket_peers.filter(F.col("peer_rank") == count).select(
        "crypto_id", F.col("correlation").alias("floor")
    )
    return checkpoint(series.join(lower_bounds, "crypto_id", "left"))


def correlation_clusters(
    series: DataFrame,
    threshold: float = 0.9,
    hashing: LshConfig | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster series into connected components, with an edge for each correlation of at least `threshold`.

    Each cluster is labelled with its smallest id. The result is exact unless `hashing` is passed, for markets too large
    for an all-pairs comparison. Identical series are linked to each other and have the same neighbours, so only one
    representative is compared.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"{threshold} is no correlation")
    # Give each constant series a unique key, since it is not correlated even with its duplicates.
    hashed_df = series.withColumn(
        "shape",
        F.concat_ws(
            " ", _returns_hash(), F.when(~_is_non_constant(), F.col("crypto_id"))
        ),
    )
    deduped_df = checkpoint(
        hashed_df.groupBy("shape").agg(
            F.min("crypto_id").alias("crypto_id"),
            F.any_value("returns").alias("returns"),
            F.count("*").alias("copies"),
        )
    )
    forests = checkpoint(
        _build_spanning_forests(
            deduped_df.drop("shape"), threshold, hashing, block_size
        )
    )
    roots = find_connected_components(
        forests.select("crypto_id", "linked_id")
    ).withColumnRenamed("node", "crypto_id")
    members = checkpoint(
        deduped_df.drop("returns")
        .unionByName(forests.drop("linked_id"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("crypto_id")
        .agg(
            F.max("shape").alias("shape"),
            F.max("copies").alias("copies"),
            F.coalesce(F.min("root"), "crypto_id").alias("cluster_id"),
            (F.zeroifnull(F.sum("links")) + F.max("copies") - 1).alias("link_count"),
        )
        .drop("crypto_id")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.sum("copies").alias("cluster_size")
    )
    with_sizes_df = salted_join(
        members, cluster_sizes, ["cluster_id"], spread_by="shape"
    )
    clustered_df = salted_join(
        hashed_df.select("crypto_id", "shape"),
        with_sizes_df,
        ["shape"],
        spread_by="crypto_id",
    )
    return clustered_df.select("crypto_id", "cluster_id", "cluster_size", "link_count")


def find_correlated_pairs(
    series: DataFrame,
    threshold: float = 0.9,
    hashing: LshConfig = DEFAULT_LSH_CONFIG,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return distinct pairs at or above `threshold` with their exact correlations. LSH may miss a few pairs."""
    kernel = partial(kernels.strong_pairs, threshold=threshold)
    schema = "crypto_id_a STRING, crypto_id_b STRING, correlation DOUBLE"
    return hashing.apply_to_buckets(series, threshold, kernel, schema, block_size)


def factor_loadings(series: DataFrame) -> DataFrame:
    """Compute each series' loading on the first principal component of the market's correlation matrix.

    With the standardised series as rows of Z, that matrix is Z Z'. It shares its nonzero eigenvalues with the
    days-by-days Gram matrix Z' Z, which can be summed across tasks and whose size is independent of the asset count.
    """
    num_series = series.count()
    if num_series == 0:
        return series.select(
            "crypto_id",
            F.lit(0.0).alias("loading"),
            F.lit(0.0).alias("explained_share"),
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = kernels.standardize_rows(batch["returns"])
            cells = np.vstack(
                [unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)]
            ).ravel()
            yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    cells = (
        series.select("returns")
        .mapInArrow(compute_partial_sums, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(cells.collect())])
    *gram_matrix, column_sums = sums.reshape(-1, math.isqrt(len(sums)))
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    factor = (
        eigenvectors[:, -1]
        if column_sums @ eigenvectors[:, -1] >= 0
        else -eigenvectors[:, -1]
    )

    @F.arrow_udf("double")
    def compute_loading(returns: pa.Array) -> pa.Array:
        return pa.array(kernels.standardize_rows(returns) @ factor)

    return series.select(
        "crypto_id",
        clamp(compute_loading("returns"), -1.0, 1.0).alias("loading"),
        F.lit(float(eigenvalues[-1]) / num_series).alias("explained_share"),
    )


def _returns_hash() -> Column:
    return F.sha2(F.col("returns").cast("string"), 256)


def _is_non_constant() -> Column:
    return F.array_min("returns") < F.array_max("returns")


def _build_spanning_forests(
    series: DataFrame, threshold: float, hashing: LshConfig | None, block_size: int
) -> DataFrame:
    kernel = partial(kernels.spanning_links, threshold=threshold)
    schema = "crypto_id STRING, linked_id STRING, links BIGINT"
    if hashing:
        return hashing.apply_to_buckets(series, threshold, kernel, schema, block_size)
    return apply_to_tiles(
        series, choose_block_count(series, block_size), kernel, schema
    )


def _select_top_peers(candidates: DataFrame, count: int) -> DataFrame:
    score = F.rint(F.col("correlation") * kernels.RANKING_SCALE)
    rank = F.row_number().over(
        Window.partitionBy("crypto_id").orderBy(score.desc(), "peer_id")
    )
    ranked_df = candidates.select(
        "crypto_id", rank.alias("peer_rank"), "peer_id", "correlation"
    )
    return ranked_df.filter(F.col("peer_rank") <= count)
