"""Detect benchmark passages in training documents using winnowing.

Both sides use the minimum k-gram hash of each window as its fingerprint, so identical windows always share one. Each
fingerprint is expanded to the full windows that selected it, and the join key includes both the fingerprint and those
words. The result is therefore exact, and common phrases shorter than a window produce no matches.

A bounded-size bitmap filter discards most non-matching document fingerprints before they become rows. It has no false
negatives, so the result stays exact for a benchmark of any size; a larger one only means more rows to join.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import let
from quotemill.llm.batches import to_list_array, map_partitions, iter_slices
from quotemill.llm.rows import document_id, text_hash, null_safe_anti_join
from quotemill.llm.words import (
    ALPHANUMERIC,
    Words,
    counts_to_offsets,
    pieces,
    concat_ranges,
)
from quotemill.operators.skew import can_broadcast
from quotemill.runtime import checkpoint

WINDOW_WORDS = 10
GRAM_WORDS = 6

_BITMAP_BITS_PER_FINGERPRINT = 1024
_LARGEST_SIEVE_WORDS = 1 << 22
_WINDOW_SCHEMA = "fingerprint long, span long, words binary"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = GRAM_WORDS,
) -> DataFrame:
    """Find the word spans in each document that match a window of a `benchmark` item (`item_id`, `text`).

    Words are runs of letters and digits, with A to Z lowercased. A window is `window_size` consecutive words of an
    item, or the whole item if it is shorter. Returns `doc_id`, `text_hash`, `n_words`, `n_hit`, the sorted `item_ids`,
    and `spans`: the matched ranges as zero-based word positions, `start` inclusive and `end` exclusive.

    On either side, a text that is null or has no words never matches. Items with a null id match but are not listed.
    Rows are deduplicated by id and text; every other row gets its own result, even if its id is null.
    Very long texts are processed in full, in chunks. Other columns are ignored. An empty benchmark produces no
    matches, and empty `documents` produces empty output.
    """
    benchmark_windows = checkpoint(
        _build_benchmark_windows(benchmark, window_size, ngram_size)
    )
    matches = _find_window_matches(documents, benchmark_windows, ngram_size)
    match_span = F.struct(
        F.col("position").alias("start"),
        (F.col("position") + F.col("span")).alias("end"),
    )
    per_document = matches.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("item_ids").isNotNull(), match_span)).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    merged = per_document.withColumn("spans", _merge_spans(F.col("spans")))
    return merged.select(
        "doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving duplicates and all columns."""
    contaminated = find_contamination(documents, benchmark, window_size).filter(
        F.col("n_hit") > 0
    )
    return null_safe_anti_join(
        documents, contaminated, doc_id=document_id(), text_hash=text_hash()
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return one row per distinct window, with the `item_ids` that contain it."""

    def extract_item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in iter_slices(batches, "text"):
            words = Words(batch["text"], ALPHANUMERIC)
            item_spans = np.minimum(words.counts, window_size)
            for span in np.unique(item_spans[item_spans > 0]).tolist():
                starts, columns = _extract_windows(
                    words,
                    span,
                    ngram_size,
                    lambda idx, _hashes: item_spans[words.owners[idx]] == span,
                )
                yield {
                    "item_id": batch["item_id"].take(words.owners[starts]),
                    **columns,
                }

    items = benchmark.select("item_id", "text")
    windows = map_partitions(
        items,
        extract_item_windows,
        f"item_id {items.schema[0].dataType.simpleString()}, {_WINDOW_SCHEMA}",
    )
    return windows.groupBy("fingerprint", "span", "words").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _find_window_matches(
    documents: DataFrame, benchmark_windows: DataFrame, ngram_size: int
) -> DataFrame:
    """Return one `n_words` row per document, plus one row with `item_ids` per window that passes the bitmap filter."""
    spans = sorted(
        row.span for row in benchmark_windows.select("span").distinct().collect()
    )
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(benchmark_windows)
    )

    def extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in iter_slices(batches, "text"):
            ids = batch.drop_columns("text")
            n_words = np.zeros(len(batch), np.int64)
            for first_row, words, overlap, _ in pieces(
                batch["text"], max(spans, default=1) - 1, ALPHANUMERIC
            ):
                for span in spans:
                    starts, columns = _extract_windows(
                        words,
                        span,
                        ngram_size,
                        lambda _idx, hashes: _might_contain(bitmap.value, hashes),
                    )
                    row_indices = first_row + words.owners[starts]
                    positions = (
                        n_words[row_indices]
                        - overlap
                        + starts
                        - words.bounds[words.owners[starts]]
                    )
                    yield _build_output_columns(
                        ids.take(row_indices), position=positions, **columns
                    )
                n_words[first_row : first_row + len(words.counts)] += (
                    words.counts - overlap
                )
            yield _build_output_columns(ids, n_words=n_words)

    texts = documents.select(document_id(), text_hash(), "text")
    candidates = map_partitions(
        texts,
        extract_candidates,
        f"doc_id long, text_hash long, n_words long, position long, {_WINDOW_SCHEMA}",
    )
    # The `n_words` rows have a null fingerprint. Give them a per-document join key to avoid null-key skew.
    salted = candidates.withColumn(
        "fingerprint", F.coalesce("fingerprint", F.xxhash64("doc_id", "text_hash"))
    )
    return salted.join(
        (
            F.broadcast(benchmark_windows)
            if can_broadcast(benchmark_windows)
            else benchmark_windows
        ),
        ["fingerprint", "span", "words"],
        "left",
    )


def _build_output_columns(
    ids: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> dict:
    null_defaults = dict.fromkeys(
        ("n_words", "position", "fingerprint", "span", "words"), pa.nulls(len(ids))
    )
    return {
        "doc_id": ids["doc_id"],
        "text_hash": ids["text_hash"],
        **null_defaults,
        **columns,
    }


def _extract_windows(
    words: Words, span: int, ngram_size: int, predicate: Callable
) -> tuple[np.ndarray, dict]:
    """Return the start indices and output columns of the windows selected by `predicate(starts, fingerprints)`."""
    starts, anchors, hashes = words.anchors(min(ngram_size, span), span)
    selected = np.flatnonzero(predicate(starts, hashes[anchors]))
    spans = np.full(len(selected), span)
    window_texts = pc.binary_join(
        to_list_array(
            words.strings(concat_ranges(starts[selected], spans)),
            counts_to_offsets(spans),
        ),
        b" ",
    )
    return starts[selected], {
        "fingerprint": hashes[anchors[selected]].view(np.int64),
        "span": spans,
        "words": window_texts,
    }


def _build_bitmap_filter(benchmark_windows: DataFrame) -> np.ndarray:
    """Build a bitmap of at most 32 MB with the bit for each benchmark fingerprint set."""
    target_size = max(1, benchmark_windows.count() * _BITMAP_BITS_PER_FINGERPRINT // 64)
    bitmap = np.zeros(
        min(1 << math.ceil(math.log2(target_size)), _LARGEST_SIEVE_WORDS), np.int64
    )
    word_index = (
        F.shiftright("fingerprint", 6).bitwiseAND(len(bitmap) - 1).alias("word")
    )
    bits = (
        benchmark_windows.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return bitmap


def _might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    fingerprints = hashes.view(np.int64)
    return (
        bitmap[(fingerprints >> 6) & (len(bitmap) - 1)] >> (fingerprints & 63) & 1 == 1
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them in sorted order."""

    def group_consecutive(words: Column) -> Column:
        starts = F.filter(
            words, lambda position, i: ~F.get(words, i - 1).eqNullSafe(position - 1)
        )
        inclusive_ends = F.filter(
            words, lambda position, i: ~F.get(words, i + 1).eqNullSafe(position + 1)
        )
        return F.zip_with(
            starts,
            inclusive_ends,
            lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
        )

    positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
    )
    return let(F.sort_array(F.array_distinct(positions)), group_consecutive)
