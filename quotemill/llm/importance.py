"""Sample documents that resemble a target dataset, using importance resampling on hashed n-grams.

The model follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Adding Gumbel
noise to the log weights and taking the top k scores gives a weighted sample without replacement. Logarithms are stored
as fixed-point integers (thousandths), so sums are independent of aggregation order.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import map_partitions, map_slices, iter_slices
from quotemill.llm.ordering import select_kth_key, with_global_row_number
from quotemill.llm.rows import document_id, pack_rows
from quotemill.llm.words import ALPHANUMERIC, Words, pieces
from quotemill.operators.skew import broadcast_if_small
from quotemill.runtime import checkpoint, run_with_observation

SCALE = 1000

# Lookup table for byte-wise CRC-32 register updates.
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([value]), 0xFFFFFFFF) for value in range(256)], np.uint32
)
# Words up to this many bytes are hashed in a vectorized byte-wise loop; longer ones are hashed individually with zlib.
_SHORT_WORD = 32


@dataclass(frozen=True)
class HashedFeatures:
    """Feature hashing for n-grams of up to `longest` words, joined by spaces and bucketed by CRC-32.

    A word is a run of digits, letters and non-ASCII characters. Only A to Z are lowercased.
    """

    longest: int = 2
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the features in chunks of (n-gram length, text indices, bucket indices)."""
        for text_offset, words, n_overlap, _ in pieces(
            texts, self.longest - 1, ALPHANUMERIC
        ):
            crcs = np.zeros(len(words), np.uint32)
            for length in range(1, self.longest + 1):
                crcs = _update_crcs(crcs, words)
                end_indices = n_overlap + np.flatnonzero(
                    words.positions[n_overlap:] >= length - 1
                )
                yield length, text_offset + words.owners[end_indices], crcs[
                    end_indices
                ] % self.buckets
                crcs = np.roll(~_crc_step(~crcs, ord(" ")), 1)

    def counts(self, documents: DataFrame) -> np.ndarray:
        """Count the features of the `text` column per bucket. Each task pre-aggregates to one count per bucket."""

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in iter_slices(batches, "text"):
                for _, _, buckets in self.of(batch["text"]):
                    counts += np.bincount(buckets, minlength=self.buckets)
            yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

        totals = (
            map_partitions(
                documents.select("text"), count_partition, "bucket long, n long"
            )
            .groupBy("bucket")
            .sum("n")
        )
        buckets, sums = (column.to_numpy() for column in totals.toArrow().columns)
        counts = np.zeros(self.buckets, np.int64)
        counts[buckets] = sums
        return counts


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Hashed n-gram model whose `gains` hold each bucket's log-likelihood ratio of target to corpus."""

    features: HashedFeatures
    gains: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, target: DataFrame, features: HashedFeatures
    ) -> "ImportanceModel":
        """Fit on all features of both tables with add-one smoothing, so an empty table gives a uniform distribution."""
        corpus_counts = features.counts(documents) + 1
        target_counts = features.counts(target) + 1
        ratios = (
            target_counts
            * float(corpus_counts.sum())
            / (corpus_counts * float(target_counts.sum()))
        )
        return cls(
            features,
            np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios]),
        )

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_features` and `weight` for each row.

        The weight is the mean log-likelihood ratio of the row's features, rounded down, or 0 if it has none.
        """

        def compute_batch_weights(batch: pa.RecordBatch) -> dict:
            counts = np.zeros((self.features.longest, len(batch)), np.int64)
            log_ratio_sums = np.zeros(len(batch), np.int64)
            for length, row_indices, buckets in self.features.of(batch["text"]):
                counts[length - 1] += np.bincount(row_indices, minlength=len(batch))
                np.add.at(log_ratio_sums, row_indices, self.gains[buckets])
            n_features = counts.sum(axis=0)
            weight = log_ratio_sums // np.maximum(n_features, 1)
            return {
                "doc_id": batch["doc_id"],
                "n_words": counts[0],
                "n_features": n_features,
                "weight": weight,
            }

        output_schema = "doc_id long, n_words long, n_features long, weight long"
        return map_slices(
            documents.select(document_id(), "text"),
            "text",
            compute_batch_weights,
            output_schema,
        )


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedFeatures = HashedFeatures(),
) -> DataFrame:
    """Return `doc_id`, `n_features`, `weight`, `score` and `rank` (null unless sampled) for each row of `documents`.

    Samples `percent` of the rows with at least `min_words` words, rounded down, by descending score and then ascending
    id. The cutoff is found with `select_kth_key`, so only the sampled rows are sorted.

    Null text has no words. Very long text is processed in chunks without truncation. A row with a null id gets null
    noise and a null score, and is excluded from sampling. Duplicate rows are counted and sampled separately, and get
    consecutive ranks. Empty input gives empty output, and other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"Cannot draw {percent} percent")
    weighted_df = ImportanceModel.fit(documents, target, features).weigh(documents)
    scored_df = weighted_df.withColumns(
        {
            "score": F.col("weight") + _gumbel_noise(seed),
            "row": F.monotonically_increasing_id(),
        }
    )
    is_eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    scored_df, metrics = run_with_observation(
        scored_df, checkpoint, rivals=F.count_if(is_eligible)
    )

    output_columns = ["doc_id", "n_features", "weight", "score", "rank"]
    unranked_df = scored_df.withColumn("rank", F.lit(None).cast("long"))
    if not (sample_size := percent * metrics["rivals"] // 100):
        return unranked_df.select(output_columns)
    sort_keys = [
        (-F.col("score")).alias("shortfall"),
        F.col("doc_id"),
        F.col("n_features"),
        F.col("row"),
    ]
    cutoff = select_kth_key(
        scored_df.filter(is_eligible).select(sort_keys), sample_size
    )
    is_sampled = is_eligible & (
        F.array(*sort_keys) <= F.lit(list(cutoff)).cast("array<long>")
    )
    sampled_df = with_global_row_number(scored_df.filter(is_sampled), sort_keys, "rank")
    return sampled_df.unionByName(unranked_df.filter(~is_sampled)).select(
        output_columns
    )


def filter_sampled(documents: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Filter `documents` to the ids ranked in `scored_df`, the output of `resample`, preserving all columns."""
    sampled_ids = broadcast_if_small(
        scored_df.filter(F.col("rank").isNotNull()).select("doc_id").distinct()
    )
    return (
        pack_rows(documents, doc_id=document_id())
        .join(sampled_ids, "doc_id", "left_semi")
        .select("row.*")
    )


def _gumbel_noise(seed: int) -> Column:
    """Return deterministic Gumbel noise derived only from `seed` and `doc_id`."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))


def _update_crcs(crcs: np.ndarray, words: Words) -> np.ndarray:
    """Compute `zlib.crc32(word, crc)` element-wise over `words` and `crcs`."""
    lengths = np.minimum(words.ends - words.starts, _SHORT_WORD + 1).astype(np.uint8)
    length_order = np.argsort(lengths, kind="stable")
    cumulative_counts = np.cumsum(np.bincount(lengths, minlength=_SHORT_WORD + 1))
    short_indices, long_indices = np.split(
        length_order, [cumulative_counts[_SHORT_WORD]]
    )

    data = np.frombuffer(words.data, np.uint8)
    starts = words.starts[short_indices]
    registers = ~crcs[short_indices]
    for offset, first_active in enumerate(
        cumulative_counts[cumulative_counts < len(short_indices)]
    ):
        registers[first_active:] = _crc_step(
            registers[first_active:], data[offset:].take(starts[first_active:])
        )
    result = np.empty_like(crcs)
    result[short_indices] = ~registers
    result[long_indices] = [
        zlib.crc32(words.data[words.starts[i] : words.ends[i]], crcs[i])
        for i in long_indices
    ]
    return result


def _crc_step(registers: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ values) ^ (registers >> 8)
