"""Shard rows by weighted rendezvous hashing over a tree of regions, racks and shards, using only built-in expressions.

At each level, a row draws an exponential waiting time for every child, with the child's weight as the rate, and
selects the child with the lowest time. A draw depends only on the row's key and the child's name and weight. Rows are
therefore distributed in proportion to the weights, and a weight change only moves rows into or out of the affected
subtrees.

Adding a shard increases the weight of its rack and region, which would also move rows to its siblings. To avoid this,
a tree can contain *reserved* shards, which count towards the weights but receive no rows. Each subtree's time is
delayed by the difference between the minimum time of its open (non-reserved) shards and that of all its shards. The
exponential distribution is memoryless, so open shards still receive exactly their shares, and opening or closing a
shard only moves rows into or out of that shard.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.rows import pack_rows
from quotemill.runtime import get_shuffle_partitions

_CHILDREN_TYPE = "array<array<struct<node: int, name: string, weight: double, open: boolean, shard: int>>>"


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0
    reserved: bool = False


class ShardTree:
    """Shard topology and weights. Routing a row costs one draw per child of each node on its path."""

    def __init__(self, shards: Iterable[Shard]):
        self.shards = list(shards)
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be unique")
        if all(shard.reserved for shard in self.shards) or not all(
            shard.weight > 0 for shard in self.shards
        ):
            raise ValueError(
                "A tree needs an open shard, and weights above zero; reserve a shard to empty it"
            )

        self._below: dict[tuple, list[Shard]] = defaultdict(list)
        for shard in self.shards:
            for depth in range(4):
                self._below[(shard.region, shard.rack, shard.number)[:depth]].append(
                    shard
                )
        self._nodes = {path: node for node, path in enumerate(self._below)}

    @classmethod
    def even(
        cls, count: int, racks_per_region: int = 3, shards_per_rack: int = 4
    ) -> "ShardTree":
        """Build a tree of equally weighted shards 0 to `count - 1`, reserving the rest of the last region for growth."""
        shards_per_region = racks_per_region * shards_per_rack
        return cls(
            Shard(
                number,
                f"region-{number // shards_per_region}",
                f"rack-{number // shards_per_rack}",
                1.0,
                number >= count,
            )
            for number in range(
                math.ceil(count / shards_per_region) * shards_per_region
            )
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard for a key of any type, based on its string representation. Null is a valid key."""
        children = self._children()
        seed = F.xxhash64(key.cast("string"))

        def select_child(parent: Column, delays: dict[int, Column] | None) -> Column:
            """Return the open child with the lowest waiting time. If `delays` is None, treat all children as open."""

            def score_child(child: Column) -> Column:
                uniform = (
                    F.shiftrightunsigned(F.xxhash64(seed, child["name"]), 12) + 0.5
                ) / 2.0**52
                wait_time = -F.log(uniform) / child.weight
                if delays is not None:
                    child_delay = F.coalesce(
                        *(
                            F.when(child.node == node, delay)
                            for node, delay in delays.items()
                        ),
                        F.lit(0.0),
                    )
                    wait_time = F.when(child.open, wait_time + child_delay).otherwise(
                        math.inf
                    )
                return F.struct(
                    wait_time.alias("time"),
                    child.shard.alias("shard"),
                    child.node.alias("node"),
                )

            return F.array_min(F.transform(children[parent], score_child))

        def compute_delays(depth: int, prefix: tuple = ()) -> dict[int, Column]:
            return {
                node: select_child(F.lit(node), compute_delays(depth + 1, path)).time
                - select_child(F.lit(node), None).time
                for path, node in self._nodes.items()
                if len(path) == depth
                and path[: len(prefix)] == prefix
                and self._is_partly_reserved(path)
            }

        region = select_child(F.lit(self._nodes[()]), compute_delays(1))
        rack = select_child(region.node, compute_delays(2))
        return select_child(rack.node, {}).shard

    def _is_partly_reserved(self, path: tuple) -> bool:
        return len({shard.reserved for shard in self._below[path]}) > 1

    def _children(self) -> Column:
        """Return the tree's adjacency list as a single literal, regardless of tree size."""
        children: list[list[dict]] = [[] for _ in self._nodes]
        for path, shards in self._below.items():
            if path:
                children[self._nodes[path[:-1]]].append(
                    {
                        "node": self._nodes[path],
                        "name": json.dumps(path),
                        "weight": math.fsum(shard.weight for shard in shards),
                        "open": not all(shard.reserved for shard in shards),
                        "shard": min(shard.number for shard in shards),
                    }
                )
        return F.from_json(F.lit(json.dumps(children)), _CHILDREN_TYPE)


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Add `shard`, determined by `key`, and `slot`, the row's contiguous zero-based index within its shard.

    Slots are ordered by a hash of `id_col`, so reading a shard in slot order gives a deterministic shuffle. No task
    holds a whole shard, even with a hot key: each shard is split into hash ranges, which are numbered independently
    and then offset by the row count of the preceding ranges.

    Every row is returned exactly once, regardless of its text. Equal or null keys share a shard, and rows that tie
    on `id_col` get adjacent slots in arbitrary order. Existing `shard` and `slot` columns are replaced; empty input
    gives empty output.
    """
    range_bits = max(
        1,
        math.ceil(
            math.log2(16 * get_shuffle_partitions(df.sparkSession) / len(tree.shards))
        ),
    )
    sort_key = F.xxhash64(F.col(id_col).cast("string"), F.lit("slot"))
    sharded_df = pack_rows(
        df.drop("shard", "slot"),
        # Make the column non-nullable so that the join adds no null filter, which would traverse the tree again.
        shard=F.coalesce(tree.shard_of(F.col(key)), F.lit(-1)),
        part=F.shiftright(sort_key, 64 - range_bits),
        order=sort_key,
        row_id=F.col(id_col),
    )
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = sharded_df.groupBy("shard", "part").count()
    # Safe to broadcast: at most two rows per shard or 32 per shuffle partition, regardless of the data.
    offsets_df = counts_df.select(
        "shard",
        "part",
        F.zeroifnull(F.sum("count").over(preceding_window)).alias("offset"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("order", "row_id")
    )
    numbered_df = sharded_df.join(
        F.broadcast(offsets_df), ["shard", "part"]
    ).withColumn("slot", F.col("offset") + row_number - 1)
    return numbered_df.select("row.*", "shard", "slot")
