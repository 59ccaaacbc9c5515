"""Salting, broadcast and repartitioning helpers that balance joins and expensive per-row work."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import ColumnOrName
from quotemill.runtime import checkpoint, get_shuffle_partitions
from quotemill.sources import files

BROADCAST_LIMIT_BYTES = 32 << 20
PUSHED_KEYS_LIMIT = 200
_ROW_OVERHEAD_BYTES = 48


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread_by: ColumnOrName
) -> DataFrame:
    """Inner join `rows` to `lookup`, which has one row per `key` and may be too large to broadcast.

    The join key is salted with the hash of `spread_by`. Each lookup row is replicated only for the salts
    that occur with its key, so rare keys add no overhead. Adaptive query execution (AQE) cannot split
    such a skewed join when the lookup comes directly from an aggregation on the same key.

    The keys of `rows` are read twice, so they should be cheap to compute.
    """
    salt = F.pmod(
        F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows.sparkSession))
    )
    salted = rows.withColumn("salt", salt)
    salted_lookup = salted.select(*key, "salt").distinct().join(lookup, list(key))
    # If co-partitioning on a subset of the join keys is allowed, Spark would otherwise partition by `key` alone.
    return salted.join(salted_lookup.repartition(*key, "salt"), [*key, "salt"]).drop(
        "salt"
    )


def estimate_broadcast_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that conservatively estimates the broadcast size of `columns` in bytes."""
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in columns))
    return F.zeroifnull(F.sum(F.octet_length(row_text) + _ROW_OVERHEAD_BYTES))


def is_within_broadcast_limit(size: int) -> bool:
    """Return whether `size`, from `estimate_broadcast_bytes`, is small enough to broadcast."""
    return size <= BROADCAST_LIMIT_BYTES


def can_broadcast(rows: DataFrame) -> bool:
    return is_within_broadcast_limit(
        rows.agg(estimate_broadcast_bytes(rows.columns)).first()[0]
    )


def broadcast_within_limit(rows: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to `rows` if `size`, from `estimate_broadcast_bytes`, is within the limit."""
    return F.broadcast(rows) if is_within_broadcast_limit(size) else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and add a broadcast hint if the measured size allows; otherwise joins use a shuffle.

    Spark greatly overestimates the size of a derived DataFrame, and by the time AQE sees the actual
    size, the large side of the join has already been shuffled.
    """
    rows = checkpoint(rows)
    return F.broadcast(rows) if can_broadcast(rows) else rows


def build_key_filter(
    keys: DataFrame, is_small: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to rows matching the single-column DataFrame `keys`.

    Small key sets use predicate pushdown to skip files and row groups. Larger sets use a semi join, broadcast if they
    fit; set `is_small` if they are already known to. `keys` is read several times, so it should be checkpointed.
    """
    (key_col,) = keys.columns
    if len(key_rows := keys.take(PUSHED_KEYS_LIMIT + 1)) <= PUSHED_KEYS_LIMIT:
        predicate = F.col(key_col).isin([row[key_col] for row in key_rows])
        return lambda rows: rows.filter(predicate)
    lookup = F.broadcast(keys) if is_small or can_broadcast(keys) else keys
    return lambda rows: rows.join(lookup, key_col, "left_semi")


def estimate_scan_tasks(rows: DataFrame, max_tasks: int) -> int:
    """Estimate the number of scan tasks for `rows`, accounting for file splits and capped at `max_tasks`."""
    spark = rows.sparkSession
    paths = rows.inputFiles()
    if len(paths) >= max_tasks:
        return max_tasks
    return min(
        max_tasks,
        sum(
            math.ceil(files.file_size(spark, path) / files.split_bytes(spark))
            for path in paths
        ),
    )


def repartition_small_scan(rows: DataFrame, spread_by: ColumnOrName) -> DataFrame:
    """Repartition `rows` only if its scan has fewer tasks than cores. Use before expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, spread_by)
        if 0 < estimate_scan_tasks(rows, cores) < cores
        else rows
    )
