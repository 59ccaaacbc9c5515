"""Find spanning edges between similar members of arbitrarily large groups without materializing all pairs.

A task merges the members of one *tile* and emits an edge per merge, so there are fewer edges than members. Two members
are compared only if they are not yet connected. Most groups fit in one tile. A larger group is hash-partitioned into
blocks, and its most central member, the *pivot*, is replicated to each, which connects near-duplicates in linear time.
Members still disconnected from the pivot are then tiled against each other and the rest, so no similar pair is missed.
If they span several blocks, an exact filter may first split them into partitions that need no cross-comparison.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import map_partitions, iter_slices
from quotemill.llm.words import concat_ranges
from quotemill.operators.skew import broadcast_if_small
from quotemill.runtime import checkpoint, get_shuffle_partitions

# Takes two arrays of row indices and returns a mask of the similar pairs. The first array is constant within a tile.
Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a comparison from each row's content and tile index.
Matcher = Callable[[pa.Array, np.ndarray], Comparison]
# Maps `doc_id` and `content` to `doc_id` and `circle`, a partition key that any two similar members must share.
Partitioner = Callable[[DataFrame], DataFrame]


def find_spanning_edges(
    members: DataFrame,
    contents: DataFrame,
    matcher: Matcher,
    block_weight: int,
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Return id pairs that form the same connected components as all similar pairs within groups.

    `members` has `group`, `doc_id`, `weight` and `centrality`, and is read twice. `contents` has `doc_id` and the
    binary `content` that `matcher` compares. A task holds about two blocks of `block_weight` at a time.
    """
    group_stats = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.max_by("doc_id", "centrality").alias("pivot"),
    )
    rows = members.join(
        broadcast_if_small(group_stats.filter(F.col("blocks") > 1)), "group", "left"
    ).join(contents, "doc_id")
    assigned_block = _assign_block(F.coalesce("blocks", F.lit(1)))
    blocks = F.when(
        F.col("doc_id") == F.col("pivot"), _index_range(F.col("blocks"))
    ).otherwise(F.array(assigned_block))
    tiles = rows.withColumn("tile", F.explode(blocks)).withColumns(
        {"side": F.col("doc_id"), "label": F.col("doc_id")}
    )
    merged = checkpoint(_merge_in_tiles(tiles, matcher))

    split_members = merged.filter(F.col("doc_id") != F.col("pivot"))
    if not split_members.filter(_is_disconnected_from_pivot()).isEmpty():
        for tiles in _build_tilings(split_members, block_weight, partitioner):
            merged = merged.unionByName(_merge_in_tiles(tiles, matcher))
    return merged.filter(F.col("label") != F.col("root")).select("label", "root")


def _is_disconnected_from_pivot() -> Column:
    return F.col("root") != F.col("pivot")


def _build_tilings(
    split_members: DataFrame, block_weight: int, partitioner: Partitioner | None
) -> list[DataFrame]:
    """Build the tilings for members that are disconnected from their pivot.

    They are always compared with the connected members of their group. They are compared with each other within
    their group, or within their partition if `partitioner` is applied.
    """
    disconnected = split_members.filter(_is_disconnected_from_pivot())
    oversized_groups = (
        disconnected.groupBy("group")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") > block_weight)
    )
    if partitioner is None or oversized_groups.isEmpty():
        return [_tile_disconnected_members(split_members, block_weight)]
    partitioned = checkpoint(
        disconnected.join(partitioner(disconnected), "doc_id").withColumn(
            "group", F.col("circle")
        )
    )
    return [
        _tile_disconnected_members(split_members, block_weight, among_loose=False),
        _tile_disconnected_members(partitioned, block_weight),
    ]


def _tile_disconnected_members(
    split_members: DataFrame, block_weight: int, among_loose: bool = True
) -> DataFrame:
    """Pair each disconnected block with every connected block and, if `among_loose`, every disconnected block."""
    is_disconnected = _is_disconnected_from_pivot()
    block_counts = split_members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_disconnected, F.col("weight"))) / block_weight).alias(
            "loose"
        ),
        F.ceil(
            F.sum(F.when(is_disconnected, 0).otherwise(F.col("weight"))) / block_weight
        ).alias("tied"),
    )
    disconnected_blocks = F.col("loose")
    connected_blocks = F.col("tied")
    partner_start = F.when(
        is_disconnected & F.lit(not among_loose), disconnected_blocks
    ).otherwise(0)
    partner_end = F.when(
        is_disconnected, disconnected_blocks + connected_blocks
    ).otherwise(disconnected_blocks)
    paired = (
        split_members.join(
            broadcast_if_small(block_counts.filter(disconnected_blocks > 0)), "group"
        )
        .withColumn(
            "block",
            F.when(is_disconnected, _assign_block(disconnected_blocks)).otherwise(
                disconnected_blocks + _assign_block(connected_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.when(
                    partner_start < partner_end,
                    F.sequence(partner_start, partner_end - 1),
                )
            ),
        )
    )
    return paired.withColumns(
        {
            "tile": F.least("block", "partner")
            * (disconnected_blocks + connected_blocks)
            + F.greatest("block", "partner"),
            "side": F.when(
                F.col("block") == F.col("partner"), F.col("doc_id")
            ).otherwise(F.col("block")),
            "label": F.col("root"),
            "pivot": F.lit(None).cast("long"),
        }
    )


def _merge_in_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Merge similar rows per tile and add `root`, the first label in each row's component. A pivot sorts first.

    Only rows with different `side` values are compared. A row is returned if it was merged or its group has a pivot,
    and retains its content only in the latter case.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _iter_complete_tiles(batches):
            tile_sizes = np.diff(_tile_starts(batch), append=len(batch))
            labels = batch["label"].to_numpy()
            tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
            _, components = np.unique(
                tile_ids * len(batch) + np.unique(labels, return_inverse=True)[1],
                return_inverse=True,
            )
            components = _merge(
                components,
                concat_ranges(0, tile_sizes),
                batch["side"].to_numpy(),
                matcher(batch["content"], tile_ids),
            )
            _, first_indices, components = np.unique(
                components, return_index=True, return_inverse=True
            )
            roots = labels[first_indices[components]]
            has_pivot = batch["pivot"].is_valid().to_numpy(zero_copy_only=False)

            output_indices = np.flatnonzero((roots != labels) | has_pivot)
            columns = {
                name: batch[name].take(output_indices)
                for name in ("group", "doc_id", "label", "pivot", "weight")
            }
            content = batch["content"].take(
                pa.array(output_indices, mask=~has_pivot[output_indices])
            )
            yield {**columns, "root": roots[output_indices], "content": content}

    rows = tiles.select(
        "group",
        "tile",
        "side",
        "doc_id",
        "label",
        "pivot",
        F.col("weight").cast("long"),
        "content",
    )
    # Tiles can be small in bytes but CPU-intensive, so adaptive query execution must not coalesce their partitions.
    repartitioned = rows.repartition(
        get_shuffle_partitions(tiles.sparkSession), "group", "tile"
    )
    ordered = repartitioned.sortWithinPartitions(
        "group", "tile", F.col("label") != F.col("pivot"), "label"
    )
    schema = "group long, doc_id long, label long, root long, pivot long, weight long, content binary"
    return map_partitions(ordered, merge_partition, schema)


def _merge(
    components: np.ndarray,
    positions: np.ndarray,
    sides: np.ndarray,
    are_similar: Comparison,
) -> np.ndarray:
    """Merge components: iteration n unions the nth row of each tile with the later rows that are similar to it."""
    row_indices = np.arange(len(components))
    for position in range(positions.max()):
        row_indices = row_indices[positions[row_indices] > position]
        probe_indices = row_indices - positions[row_indices] + position
        is_candidate = (components[row_indices] != components[probe_indices]) & (
            sides[row_indices] != sides[probe_indices]
        )
        left = probe_indices[is_candidate]
        right = row_indices[is_candidate]
        if len(left) and (is_match := are_similar(left, right)).any():
            component_map = np.arange(len(components))
            component_map[components[right[is_match]]] = components[left[is_match]]
            components = component_map[components]
    return components


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in iter_slices(batches, "content"):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_tile_start := int(_tile_starts(buffer)[-1]):
            yield buffer[:last_tile_start]
            buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield buffer


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    groups = batch["group"].to_numpy()
    tiles = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.append(True, (groups[1:] != groups[:-1]) | (tiles[1:] != tiles[:-1]))
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _index_range(end: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), end - 1)
