"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). In each epoch, several
learners start from the same state and train on their own partitions in parallel, then their states are averaged
(McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.batches import map_partitions, iter_slices, make_text_udf
from quotemill.llm.rows import document_id
from quotemill.llm.words import WordChunk, pieces, hash_with_salt
from quotemill.runtime import checkpoint

KEEP_THRESHOLD = 0.3

_NUM_STATE_CHUNKS = 128

# A word's shape is its first and last byte, with lowercase, uppercase and digits each collapsed into one class.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[0x80:] = ord("a")
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class NgramFeatures:
    """Word and word-shape n-gram features of a full text, hashed into `2 ** bits` buckets.

    Case and punctuation are preserved. Shapes, which also encode whether a word repeats the previous one, let the
    model generalize to unseen words. Values are normalized for length as sqrt(count / number of words).
    Index 0 is the intercept, which is the only feature of a text with no words.
    """

    bits: int = 18
    longest_ngram: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return features in CSR form: indices, values and row offsets. Long texts are processed in chunks."""
        intercept_keys = np.arange(len(texts)) << self.bits
        mask = (1 << self.bits) - 1
        keys = intercept_keys[:0]
        counts = intercept_keys[:0]
        n_words = np.zeros(len(texts), np.int64)
        for chunk in pieces(texts, self.longest_ngram, fold_case=False):
            n_words[chunk.first : chunk.first + len(chunk.words.counts)] += (
                chunk.words.counts - chunk.seen
            )
            new_keys, new_counts = np.unique(
                np.concatenate([intercept_keys, *self._cells(chunk)]),
                return_counts=True,
            )
            if len(keys):
                new_keys, inverse = np.unique(
                    np.append(keys, new_keys), return_inverse=True
                )
                new_counts = np.bincount(inverse, np.append(counts, new_counts))
            keys, counts = new_keys, new_counts

        row_offsets = np.append(np.searchsorted(keys, intercept_keys), len(keys))
        values = np.sqrt(
            counts / np.repeat(np.maximum(n_words, 1), np.diff(row_offsets))
        )
        values[row_offsets[:-1]] = 1.0
        return keys & mask, values, row_offsets

    def _cells(self, chunk: WordChunk) -> Iterator[np.ndarray]:
        """Yield packed (row, feature index) keys. N-grams crossing a chunk boundary are deferred to the next chunk."""
        words = chunk.words
        lookahead = self.longest_ngram - 1
        data = np.frombuffer(words.data, np.uint8)
        is_repeat = (words.hashes == np.roll(words.hashes, 1)) & (words.positions > 0)
        shapes = hash_with_salt(
            _BYTE_SHAPE_TABLE[data[words.starts]] << 8
            | _BYTE_SHAPE_TABLE[data[words.ends - 1]],
            is_repeat + 100,
        )
        emit_range = slice(
            max(chunk.seen - lookahead, 0),
            max(len(words) - lookahead * chunk.is_cut, 0),
        )
        row_prefixes = (chunk.first + words.owners[emit_range]) << self.bits
        for hashes in (words.hashes, shapes):
            for n in range(1, self.longest_ngram + 1):
                ngrams = words.ngrams(n, hashes) if n > 1 else hashes
                yield row_prefixes | np.maximum(
                    ngrams[emit_range].view(np.int64) & ((1 << self.bits) - 1), 1
                )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with learning rate `alpha`, smoothing term `beta`, and L1 and L2 regularization.

    The optimizer state has two rows: accumulated gradients and accumulated squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        grad_sums = state[0][indices]
        sq_sums = state[1][indices]
        weights = self.weights(grad_sums, sq_sums)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_sq_sums = sq_sums + gradient * gradient
        state[0][indices] = (
            grad_sums
            + gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights
        )
        state[1][indices] = new_sq_sums


@dataclass(frozen=True)
class QualityModel:
    features: NgramFeatures
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        indices, values, row_offsets = self.features.of(texts)
        return pa.array(
            _sigmoid(np.add.reduceat(self.weights[indices] * values, row_offsets[:-1]))
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, computed from the full text alone and without a shuffle.

        Every row is kept and scored independently, regardless of its id. Null and empty texts get the intercept-only
        score. An existing `score` column is replaced. Empty input produces empty output.
        """
        return documents.withColumn("score", self._score(documents.sparkSession))

    def keep(
        self, documents: DataFrame, min_score: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least `min_score`, with their columns unchanged."""
        return documents.filter(self._score(documents.sparkSession) >= min_score)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        row = {**vars(self.features), "weights": self.weights.astype("<f8").tobytes()}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        row = spark.read.parquet(folder).first()
        return cls(
            NgramFeatures(row.bits, row.longest_ngram),
            np.frombuffer(row.weights, "<f8"),
        )

    def _score(self, spark: SparkSession) -> Column:
        return make_text_udf(spark, self.probabilities, "double")("text")


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether `doc_id` is in the evaluation holdout set, a deterministic 1/`folds` sample of all ids."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: NgramFeatures = NgramFeatures(),
    optimizer: Ftrl = Ftrl(),
    epochs: int = 3,
    max_examples: int = 60_000,
    examples_per_learner: int = 5_000,
) -> QualityModel:
    """Fit a model on the documents whose `doc_id` has a `label_col` value of 0 or 1.

    At most `max_examples` labels are sampled by id hash, which bounds the broadcast size. Only the aggregated state
    is collected to the driver. The result does not depend on how the input is partitioned.

    Null labels, null ids and ids with conflicting labels are ignored; duplicate labels count once. Each labeled row of
    `documents` is one example, with null text treated as empty. If there are no examples, every score is 0.5.
    """
    valid_labels = labels.select(
        document_id(), F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels = checkpoint(
        consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    n_learners = max(1, math.ceil(sampled_labels.count() / examples_per_learner))

    examples = documents.select(document_id(), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    partitioned = examples.withColumn(
        "learner", F.pmod(F.hash("doc_id"), F.lit(n_learners))
    )
    partitioned = partitioned.repartitionById(
        n_learners, "learner"
    ).sortWithinPartitions(F.xxhash64("doc_id", "text"))
    examples = checkpoint(partitioned.drop("doc_id"))

    state = np.zeros((2, 1 << features.bits))
    for _ in range(epochs):
        state = _train_epoch(examples, state, features, optimizer)
    return QualityModel(features, optimizer.weights(*state))


def _train_epoch(
    examples: DataFrame,
    initial_state: np.ndarray,
    features: NgramFeatures,
    optimizer: Ftrl,
) -> np.ndarray:
    """Train one learner per partition, then average their states in chunks, weighted by example count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        state, n_examples = initial_state.copy(), 0
        for batch in iter_slices(batches, "text"):
            indices, values, row_offsets = features.of(batch["text"])
            for label, (start, end) in zip(
                batch["label"].to_pylist(), pairwise(row_offsets.tolist())
            ):
                optimizer.update(state, indices[start:end], values[start:end], label)
            n_examples += len(batch)
        if n_examples:
            chunks = np.array_split(state.ravel() * n_examples, _NUM_STATE_CHUNKS)
            yield {
                "stripe": np.arange(_NUM_STATE_CHUNKS),
                "examples": np.full(_NUM_STATE_CHUNKS, n_examples),
                "values": chunks,
            }

    # Sum in learner order so that floating-point rounding is deterministic.
    states = F.sort_array(F.collect_list(F.struct("learner", "values")))["values"]
    total = F.reduce(
        states,
        F.array().cast("array<double>"),
        lambda acc, x: F.zip_with(acc, x, _add_to_total),
    )
    learner_states = map_partitions(
        examples, train_partition, "stripe long, examples long, values array<double>"
    )
    by_chunk = learner_states.withColumn("learner", F.spark_partition_id()).groupBy(
        "stripe"
    )
    summed = (
        by_chunk.agg(total.alias("values"), F.sum("examples").alias("examples"))
        .toArrow()
        .sort_by("stripe")
    )
    if not len(summed):
        return initial_state
    return (
        pc.list_flatten(summed["values"]).to_numpy().reshape(initial_state.shape)
        / summed["examples"][0].as_py()
    )


def _add_to_total(total: Column, value: Column) -> Column:
    return F.coalesce(total, F.lit(0.0)) + value


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
