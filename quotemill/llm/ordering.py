"""Exact global ordering operations: k-th key selection and row numbering."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotemill.functions.numeric import ColumnOrName
from quotemill.llm.batches import map_partitions
from quotemill.runtime import checkpoint, get_shuffle_partitions

Key = tuple[int, ...]

# Once the remaining keys have shrunk by this factor, coalesce partitions by the same factor and checkpoint again.
_REDUCTION_FACTOR = 8
# `monotonically_increasing_id` stores the row index in this many low bits, and the partition id in the bits above.
_ROW_BITS = 33


def select_kth_key(keys: DataFrame, place: int) -> Key:
    """Return the key at 1-based position `place` in ascending order. All columns of `keys` must be non-null longs.

    Each partition reports the median and count of its remaining keys, and their weighted median becomes the pivot.
    On each side of the pivot, the partitions whose median is at or beyond it hold at least half of the keys, so each
    pass discards at least a quarter. Only the medians and counts are collected, and nothing is shuffled. Duplicate
    keys each occupy a position. Raises `IndexError` if `place` is out of range.
    """
    key = F.array(*keys.columns)
    n_partitions = get_shuffle_partitions(keys.sparkSession)
    remaining = checkpoint(
        keys.coalesce(n_partitions).sortWithinPartitions(*keys.columns)
    )
    medians = _collect_partition_medians(remaining.withColumn("side", F.lit(0)))
    if not 1 <= place <= (n_checkpointed := sum(part.size for part in medians)):
        raise IndexError(f"There is no place {place} among {n_checkpointed} keys")
    while True:
        pivot = weighted_median(medians)
        bound = F.lit(list(pivot)).cast("array<long>")
        parts = _collect_partition_medians(
            remaining.withColumn(
                "side", F.when(key < bound, -1).when(key > bound, 1).otherwise(0)
            )
        )
        n_below, n_equal = (
            sum(part.size for part in parts if part.side == side) for side in (-1, 0)
        )
        if n_below < place <= n_below + n_equal:
            return pivot
        if place <= n_below:
            remaining, medians = remaining.filter(key < bound), [
                part for part in parts if part.side < 0
            ]
        else:
            remaining, medians = remaining.filter(key > bound), [
                part for part in parts if part.side > 0
            ]
            place -= n_below + n_equal
        if (
            n_keys := sum(part.size for part in medians)
        ) * _REDUCTION_FACTOR <= n_checkpointed and len(medians) > 1:
            n_checkpointed = n_keys
            n_partitions = -(-len(medians) // _REDUCTION_FACTOR)
            remaining = checkpoint(
                remaining.coalesce(n_partitions).sortWithinPartitions(*keys.columns)
            )


def weighted_median(parts: Sequence[Row]) -> Key:
    """Return the smallest `median` at which the cumulative `size` reaches half of the total."""
    ordered = sorted((tuple(part.median), part.size) for part in parts)
    cumulative_sizes = np.cumsum([size for _, size in ordered])
    return ordered[np.searchsorted(2 * cumulative_sizes, cumulative_sizes[-1])][0]


def with_global_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based global row number, sorted by `order`. `rows` is read twice and should have few ties.

    Rows are range-partitioned and sorted within each partition. Only the partition sizes are collected.
    """
    numbered = checkpoint(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS)
    row_index = F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return numbered.withColumn(
        name,
        F.from_json(F.lit(str(list(offsets))), "array<long>")[partition_id] + row_index,
    )


def _collect_partition_medians(keys_with_side: DataFrame) -> list[Row]:
    """Collect the `size` and `median` of the keys for each `side` in each partition. Keys must already be sorted."""

    def compute_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if batches := list(batches):
            keys = pa.Table.from_batches(batches)
            sides, starts, sizes = np.unique(
                keys["side"].to_numpy(), return_index=True, return_counts=True
            )
            medians = keys.drop_columns("side").take(starts + sizes // 2).to_pylist()
            yield {
                "side": sides,
                "size": sizes,
                "median": [list(median.values()) for median in medians],
            }

    return map_partitions(
        keys_with_side, compute_medians, "side int, size long, median array<long>"
    ).collect()
