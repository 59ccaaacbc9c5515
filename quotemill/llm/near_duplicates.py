"""Near-duplicate detection using b-bit MinHash, with every match verified against the full shingle sets.

1. Sketch all texts in one pass. Documents with identical shingle sets are linked directly to one representative.
2. Documents that share an LSH band are candidates. Those with similar enough packed signatures form *clusters*.
3. Compare the full texts of clustered documents, only within each cluster. If many of them do not match the cluster's
   most central text, an exact prefix filter first prunes the pairs among those that cannot match.

Both comparisons use `find_spanning_edges`, so no bucket or cluster is capped or expanded into pairs.
"""

from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    map_slices,
)
from quotemill.llm.minhash import MinHash
from quotemill.llm.prefix_filter import circles
from quotemill.llm.rows import document_id, pack_rows, null_safe_anti_join
from quotemill.llm.spanning import Comparison, find_spanning_edges
from quotemill.llm.words import counts_to_offsets, hash_with_salt
from quotemill.operators.components import find_connected_components
from quotemill.operators.skew import broadcast_if_small
from quotemill.runtime import checkpoint

BLOCK_DOCUMENTS = 2048
# At this many shingles per document, a text block holds half of `BLOCK_DOCUMENTS`. It holds fewer longer documents.
_TYPICAL_SHINGLES = 256


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Each connected component of matches is identified by its smallest document id, and that document is kept.
    `block_documents` limits the work per task and does not affect the result.

    A text that is null or has no words matches nothing. A row with a null id cannot be linked, so it has no component
    and is kept. Rows that share an id, including duplicate rows, count as one document that can match on any of their
    texts. Very long texts are not truncated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = documents.select(
        document_id(), F.col("text").cast("binary").alias("content")
    )
    sketches = checkpoint(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    # Checkpoint lookup tables before joining them back so that adaptive query execution can split skewed keys.
    distinct = checkpoint(_deduplicate_sketches(valid_sketches))
    representatives = distinct.filter(F.col("copies") > 1).select(
        "digest", F.col("doc_id").alias("original")
    )
    exact_matches = valid_sketches.join(representatives, "digest").select(
        "doc_id", "original"
    )

    members = checkpoint(_bucket_members(distinct))
    signatures = distinct.select("doc_id", F.col("signature").alias("content"))
    candidates = find_spanning_edges(
        members,
        signatures,
        partial(_make_signature_comparator, minhash),
        block_documents,
    )
    clusters = checkpoint(
        _cluster_members(find_connected_components(candidates), members, distinct)
    )
    block_weight = block_documents * _TYPICAL_SHINGLES
    matches = find_spanning_edges(
        clusters,
        texts,
        partial(_make_shingle_comparator, minhash),
        block_weight,
        partial(circles, minhash),
    )

    components = find_connected_components(
        exact_matches.union(matches)
    ).withColumnRenamed("node", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, plus all rows with a null id, with their columns unchanged.

    If several rows share a kept id, keep one whose text sorts last.
    """
    labeled = find_near_duplicates(documents, minhash).filter(
        F.col("doc_id").isNotNull()
    )
    duplicates = checkpoint(
        labeled.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_rows = null_safe_anti_join(documents, duplicates, doc_id=document_id())
    if (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        return unique_rows
    repeated_rows = pack_rows(documents, doc_id=document_id()).join(
        broadcast_if_small(repeated_ids), "doc_id"
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        F.max_by("row", F.struct("row.text")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = minhash.shingles(batch["content"])
        minima = minhash.minima(shingles, offsets)
        bands = minhash.band_keys(minima)
        signatures = minhash.signatures(minima)
        indices = np.arange(len(batch) + 1)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [
                blake2b(shingles[start:stop], digest_size=16).digest()
                for start, stop in pairwise(offsets)
            ],
            "bands": to_list_array(bands.ravel(), indices * bands.shape[1]),
            "signature": to_binary_array(
                signatures.tobytes(), indices * signatures[0].nbytes
            ),
        }

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"
    return map_slices(texts, "content", sketch_batch, schema)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    sketch = F.struct("doc_id", "n_shingles", "bands", "signature")
    grouped = sketches.groupBy("digest").agg(
        F.min_by(sketch, "doc_id").alias("sketch"), F.count("*").alias("copies")
    )
    return grouped.select("digest", "copies", "sketch.*")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket that contains more than one document.

    A document's centrality is the total size of the shared buckets it belongs to.
    """
    band_keys = sketches.select("doc_id", F.explode("bands").alias("group"))
    shared_buckets = checkpoint(
        band_keys.groupBy("group").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("centrality")
    return band_keys.join(shared_buckets, "group").select(
        "group", "doc_id", F.lit(1).alias("weight"), centrality
    )


def _cluster_members(
    components: DataFrame, bucket_members: DataFrame, sketches: DataFrame
) -> DataFrame:
    clustered = components.select(
        F.explode(F.array("node", "root")).alias("doc_id"), F.col("root").alias("group")
    )
    weights = sketches.select(
        "doc_id", (F.col("n_shingles") + _TYPICAL_SHINGLES).alias("weight")
    )
    combined = clustered.unionByName(weights, allowMissingColumns=True).unionByName(
        bucket_members.select("doc_id", "centrality"), allowMissingColumns=True
    )
    merged = combined.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in ("group", "weight", "centrality"))
    )
    return merged.filter(F.col("group").isNotNull())


def _make_signature_comparator(
    minhash: MinHash, contents: pa.Array, _tiles: np.ndarray
) -> Comparison:
    signatures = np.frombuffer(flatten_bytes(contents)[0], np.uint64).reshape(
        len(contents), minhash.bits, -1
    )
    return (
        lambda left, right: minhash.estimates(signatures[left], signatures[right])
        >= minhash.least_estimate
    )


def _make_shingle_comparator(
    minhash: MinHash, texts: pa.Array, tiles: np.ndarray
) -> Comparison:
    shingles, offsets = minhash.shingles(texts)
    sizes = np.diff(offsets)
    # Salt by tile to get disjoint shingle ids, so a single membership mask can hold one set from every tile at once.
    vocabulary, shingle_ids = np.unique(
        hash_with_salt(shingles, np.repeat(tiles, sizes)), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, offsets[1:-1])
    left_mask = np.zeros(len(vocabulary), bool)

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        is_similar = (min_sizes > 0) & minhash.is_match(min_sizes, max_sizes)
        left, right = left[is_similar], right[is_similar]
        if len(left):
            left_ids = np.concatenate([shingle_sets[row] for row in set(left.tolist())])
            left_mask[left_ids] = True
            is_shared = left_mask[
                np.concatenate([shingle_sets[row] for row in right.tolist()])
            ]
            left_mask[left_ids] = False
            intersection = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[right])[:-1], dtype=np.int64
            )
            is_similar[is_similar] = minhash.is_match(
                intersection, sizes[left] + sizes[right] - intersection
            )
        return is_similar

    return compare
