"""Exact prefix filtering, which prunes candidate text pairs using their rarest shingles.

When all sets use the same sort order, a matching pair must share a shingle in a prefix of each set, or too few would
remain to reach the threshold (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Sorting by
ascending frequency puts each text's unique shingles first, so texts that only share a template are never compared.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import to_list_array, map_slices
from quotemill.llm.minhash import MinHash
from quotemill.operators.components import find_connected_components
from quotemill.runtime import checkpoint


def circles(minhash: MinHash, texts: DataFrame) -> DataFrame:
    """Assign `texts` (`doc_id`, `content`) to candidate groups so that any two matching texts share a group.

    Returns `(doc_id, circle)`, where `circle` is the group id. Texts with no possible match are omitted. Pairs are
    never enumerated: texts that share a prefix shingle are linked to a single representative.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = minhash.shingles(batch["content"])
        return {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "set": to_list_array(shingles.view("i8"), offsets),
        }

    hashed_texts = texts.select(
        "doc_id", F.xxhash64("content").alias("text"), "content"
    )
    shingle_sets = map_slices(
        hashed_texts,
        "content",
        shingle_batch,
        "doc_id long, text long, set array<long>",
    )
    postings = shingle_sets.withColumn("size", F.size("set").cast("long"))
    postings = postings.select(
        "doc_id", "text", "size", F.explode("set").alias("shingle")
    )
    # Checkpoint lookup tables before joining them back so that adaptive query execution can split skewed keys.
    shared_shingles = checkpoint(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    freq_window = Window.partitionBy("doc_id", "text").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = postings.join(shared_shingles, "shingle").withColumn(
        "left", F.dense_rank().over(freq_window).cast("long")
    )

    # Sets match if overlap × (1 + t) >= t × (size_a + size_b), so the remaining shingles bound the other set's size.
    numerator, denominator = minhash.exact_threshold.as_integer_ratio()
    max_match_size = F.call_function(
        "div", F.col("left") * (numerator + denominator), F.lit(numerator)
    ) - F.col("size")
    prefixes = ranked.select(
        "doc_id", "shingle", "size", max_match_size.alias("partner")
    )
    prefixes = checkpoint(
        prefixes.filter(F.col("partner") * denominator >= F.col("size") * numerator)
    )

    # The smaller set in a pair must be able to match a set of at least its own size.
    by_shingle = prefixes.filter(F.col("partner") >= F.col("size")).groupBy("shingle")
    index = by_shingle.agg(
        F.min("doc_id").alias("host"),
        F.min("size").alias("least"),
        F.max("partner").alias("reach"),
    )
    candidates = prefixes.join(checkpoint(index), "shingle").filter(
        "partner >= least AND size <= reach"
    )
    roots = find_connected_components(candidates.select("doc_id", "host"))
    return roots.select(
        F.explode(F.array("node", "root")).alias("doc_id"),
        F.col("root").alias("circle"),
    ).distinct()
