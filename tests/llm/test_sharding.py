import json
import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.sharding import Shard, ShardTree, assign_shards
from tests.compare import physical_plan, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    spark_hash,
    with_conflicting_columns,
)

NUM_KEYS = 12_000


def collect_shard_assignments(spark, *trees: ShardTree) -> list[tuple]:
    shard_columns = [
        tree.shard_of(F.col("id")).alias(f"tree_{i}") for i, tree in enumerate(trees)
    ]
    return list(
        zip(*collect_rows(spark.range(NUM_KEYS).select(*shard_columns)), strict=True)
    )


def assert_proportional_to_weights(
    assignments: tuple, weights: dict[int, float]
) -> None:
    counts = Counter(assignments)
    assert set(counts) == set(weights)
    for shard, weight in weights.items():
        expected = NUM_KEYS * weight / sum(weights.values())
        assert abs(counts[shard] - expected) < 4.5 * expected**0.5


def test_adding_shard_rebalances_keys_only_to_new_shard(spark):
    for shard_counts in ([1, 2], [4, 5], [23, 24, 25, 26]):
        assignments = collect_shard_assignments(
            spark, *map(ShardTree.even, shard_counts)
        )
        for num_shards, (before, after) in zip(
            shard_counts, pairwise(assignments), strict=False
        ):
            assert {
                new for old, new in zip(before, after, strict=True) if new != old
            } == {num_shards}
            assert_proportional_to_weights(
                after, dict.fromkeys(range(num_shards + 1), 1.0)
            )


def test_reweighting_moves_keys_only_to_subtrees_with_increased_weight(spark):
    shards = [
        Shard(n, f"region {n // 4}", f"rack {n // 2}", weight=1 + n % 3)
        for n in range(12)
    ]
    reweighted_shards = [replace(shards[0], weight=6), *shards[1:]]
    before, after = collect_shard_assignments(
        spark, ShardTree(shards), ShardTree(reweighted_shards)
    )
    assert_proportional_to_weights(
        before, {shard.number: shard.weight for shard in shards}
    )
    assert_proportional_to_weights(
        after, {shard.number: shard.weight for shard in reweighted_shards}
    )
    moves = {(old, new) for old, new in zip(before, after, strict=True) if old != new}
    assert moves and all(
        new < (1 if old < 2 else 2 if old < 4 else 4) for old, new in moves
    )


@pytest.mark.parametrize(
    "shards",
    [
        [],
        [Shard(0, "r", "k", weight=0)],
        [Shard(0, "r", "k", reserved=True)],
        [Shard(0, "r", "k")] * 2,
    ],
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_assigns_slots_to_all_edge_case_rows_with_single_hot_key(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (3, "one"),
        (-(2**63), "z" * 500_000),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    sharded_df = assign_shards(documents_df, ShardTree.even(5), key="source")
    assert set(sharded_df.columns) == set(documents_df.columns)
    actual = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert len({row.shard for row in actual}) == 1 and sorted(
        row.slot for row in actual
    ) == list(range(len(rows)))
    assert {
        row[name]
        for row in actual
        for name in CONFLICTING_COLUMNS
        if name not in ("shard", "slot")
    } == {"own"}
    assert assign_shards(make_documents_df(spark, []), ShardTree.even(5)).isEmpty()


def test_shards_sample_corpus_with_contiguous_slots_and_no_python_udfs(
    corpus, sample_texts
):
    sharded_df = queries.document_shards(corpus.spark, corpus.folder)
    rows = sharded_df.collect()
    expected = {
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    }
    assert {(row.doc_id, row.size, row.text_crc32) for row in rows} == expected
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in range(24) for slot in range(counts[shard])
    }
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert not any(
        node in physical_plan(sharded_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )


def test_shard_assignments_match_reference_tree_traversal(spark):
    shards = [
        Shard(n, f"region-{n // 6}", f"rack-{n // 2}", 1.0 + n % 3, n in (1, 4, 5, 13))
        for n in range(16)
    ]

    def select_shard(
        key: int, subtree_shards: list[Shard], depth: int
    ) -> tuple[int, float]:
        """Return the key's shard in this subtree and the rendezvous score penalty for skipping reserved shards."""
        children: dict[tuple, list[Shard]] = {}
        for shard in subtree_shards:
            children.setdefault(
                (shard.region, shard.rack, shard.number)[:depth], []
            ).append(shard)
        scores, candidates = [], []
        for path, child_shards in children.items():
            hash_value = (
                spark_hash(spark_hash(str(key)), json.dumps(path)) % 2**64 >> 12
            )
            scores.append(
                -math.log((hash_value + 0.5) / 2**52)
                / sum(shard.weight for shard in child_shards)
            )
            if not all(shard.reserved for shard in child_shards):
                shard_number, penalty = (
                    select_shard(key, child_shards, depth + 1)
                    if depth < 3
                    else (path[2], 0.0)
                )
                candidates.append((scores[-1] + penalty, shard_number))
        return min(candidates)[1], min(candidates)[0] - min(scores)

    assert collect_shard_assignments(spark, ShardTree(shards)) == [
        tuple(select_shard(key, shards, 1)[0] for key in range(NUM_KEYS))
    ]
