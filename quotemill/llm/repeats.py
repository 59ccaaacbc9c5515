"""Deduplicate lines and passages across a corpus, keeping the earliest occurrence.

Each text is split into *units*, which are compared ignoring ASCII case and whitespace. Spark groups the units by
64-bit digest, finds the earliest document for each digest, and removes the unit from the other documents.

Every line is a unit. A passage pasted into the middle of a line, or wrapped differently, changes the line's digest,
so every previously seen sliding *window* of `GUARANTEED_MATCH_WORDS` words is removed too. Any duplicate of at least
that length is therefore removed in full.

To reduce the shuffle, each window selects its minimum-hash n-gram as its *anchor* (a minimizer). Consecutive windows
with the same anchor are merged into one unit, an *anchor span*, keyed by the anchor's digest. Identical windows select
identical anchors, so if all spans of an anchor are identical, the later ones are removed. Only if they differ
(`is_mixed`), as at passage boundaries, does a second pass compare their windows individually.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import SLICE_BYTES, map_partitions, ship_package, iter_slices
from quotemill.llm.rows import document_id, pack_rows, text_hash
from quotemill.llm.words import (
    NON_SPACE,
    WordChunk,
    pieces,
    concat_ranges,
    hash_with_salt,
)
from quotemill.runtime import checkpoint, settings

GUARANTEED_MATCH_WORDS = 20
MIN_WORDS = 3
FREQUENT_OCCURRENCES = 3

# Affects performance only: longer anchors produce more spans, and shorter ones send more spans to the second pass.
_ANCHOR_WORDS = 7
_DOCUMENT_KEY = ["place", "text_hash"]
_MAX_ID = 2**63 - 1
# A spare bit in a packed unit: the end offset is never large enough to set it.
_FREQUENT_FLAG = 1 << 31
_UNITS_PER_BATCH = 1 << 18
_CUT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


class _Units(NamedTuple):
    """Parallel arrays holding each unit's text index, first word index in that text, word count and two hashes.

    `wordings` is a hash of all the unit's words and is only set for anchor spans.
    """

    owners: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray
    wordings: np.ndarray


def remove_repeats(
    documents_df: DataFrame,
    min_words: int = MIN_WORDS,
    within_lines: bool = True,
    rank: str | None = None,
) -> DataFrame:
    """Remove content seen earlier in the corpus from `text`, and add a `removed` column listing the deleted spans.

    Spans are zero-based, half-open [`start`, `end`) code point ranges; deleting them from the original yields the new
    text. Documents are ordered by the `rank` column, if given, and then by `doc_id`; within a document, the first
    occurrence is kept. Adjacent or overlapping duplicate units are merged into a run, which is removed if it has at
    least `min_words` words, contains a unit seen at least `FREQUENT_OCCURRENCES` times in the corpus, or covers the
    whole text. The default therefore keeps only coincidental matches of one or two words. With `min_words=1` and
    `within_lines=False`, exactly the duplicate lines are removed.

    Every row is returned. Null texts, empty texts and blank lines are unchanged. Null ranks and ids sort last, and
    rows that tie on both, such as duplicate rows, are not deduplicated against each other. An existing `removed`
    column is replaced and other columns pass through; empty input gives empty output. Very long texts are processed
    in full, chunk by chunk; the task retains only their units and word offsets.
    """
    return _deduplicate_text(
        documents_df.drop("removed"), min_words, within_lines, rank
    ).select("row.*", "removed")


def drop_repeats(
    documents_df: DataFrame,
    min_words: int = MIN_WORDS,
    within_lines: bool = True,
    rank: str | None = None,
) -> DataFrame:
    """Like `remove_repeats`, but return only the input columns and drop rows emptied by deduplication."""
    is_emptied = (F.size("removed") > 0) & (F.col("row.text") == "")
    return (
        _deduplicate_text(documents_df, min_words, within_lines, rank)
        .filter(~is_emptied)
        .select("row.*")
    )


def _deduplicate_text(
    documents_df: DataFrame, min_words: int, within_lines: bool, rank: str | None
) -> DataFrame:
    def remove_spans(texts: pa.Array, units: pa.Array) -> pa.Array:
        results = [
            (
                _remove_repeated_spans(text, doc_units, min_words)
                if doc_units.is_valid
                else None
            )
            for text, doc_units in zip(texts, units)
        ]
        return pa.array(results, _CUT_RESULT_TYPE)

    ship_package(documents_df.sparkSession)
    # Mark the UDF nondeterministic so that a downstream filter on its result does not make Spark evaluate it twice.
    remove_spans_udf = F.arrow_udf(
        remove_spans, f"struct<text: string, removed: {_SPANS_TYPE}>"
    ).asNondeterministic()
    packed_df = pack_rows(
        documents_df, place=_document_sort_key(), text_hash=text_hash()
    )
    packed_df = packed_df.join(
        _find_repeated_units(documents_df, within_lines, rank), _DOCUMENT_KEY, "left"
    )
    packed_df = packed_df.withColumn(
        "cut",
        remove_spans_udf(
            F.when(F.col("units").isNotNull(), F.col("row.text")), "units"
        ),
    )
    return packed_df.select(
        F.col("row").withField("text", F.coalesce("cut.text", "row.text")).alias("row"),
        F.coalesce("cut.removed", F.array().cast(_SPANS_TYPE)).alias("removed"),
    )


def _document_sort_key() -> Column:
    return F.coalesce(document_id(), F.lit(_MAX_ID)).alias("place")


def _find_repeated_units(
    documents_df: DataFrame, within_lines: bool, rank: str | None
) -> DataFrame:
    """Return the previously seen `units` of each document that has any, packed as `start_word * 2**32 + end_word`.

    Frequent units have the `_FREQUENT_FLAG` bit set.
    """
    rank_cols = (
        [
            F.struct(F.isnull(rank).alias("missing"), F.col(rank).alias("value")).alias(
                "rank"
            )
        ]
        if rank
        else []
    )
    texts_df = documents_df.select(
        _document_sort_key(), text_hash(), *rank_cols, "text"
    )
    passthrough_schema = texts_df.drop("text").schema
    unit_schema = f"{passthrough_schema.toDDL()}, digest long, unit long, is_echo boolean, overlap int"
    sort_key = F.struct("rank", "place") if rank else F.col("place")

    def explode_units(
        df: DataFrame,
        extract_fn: Callable[[pa.RecordBatch], Iterable[_Units]],
        output_schema: str,
    ) -> DataFrame:
        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in iter_slices(batches, "text"):
                for doc_indices, unit_columns in _batch_with_repeat_flags(
                    extract_fn(batch)
                ):
                    yield {
                        name: batch[name].take(doc_indices)
                        for name in passthrough_schema.names
                    } | unit_columns

        return map_partitions(df, process_partition, output_schema)

    # Hashing the texts a second time is cheaper than persisting their units.
    units_df = explode_units(
        texts_df,
        lambda batch: _extract_units(batch["text"], within_lines),
        f"{unit_schema}, wording long",
    )
    duplicates_df = _filter_duplicate_units(
        units_df, sort_key, (F.min("wording") != F.max("wording")).alias("is_mixed")
    )
    matches_df = duplicates_df.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.when(~F.col("is_mixed"), F.col("repeat"))).alias("units"),
        F.collect_set(F.when(F.col("is_mixed"), F.col("unit"))).alias("stretches"),
    )
    if not within_lines:
        return matches_df.filter(F.size("units") > 0).drop("stretches")

    matches_df = _checkpoint(matches_df)
    mixed_df = texts_df.join(
        matches_df.filter(F.size("stretches") > 0).drop("units"), _DOCUMENT_KEY
    )
    windows_df = _filter_duplicate_units(
        explode_units(
            mixed_df,
            lambda batch: _extract_windows(batch["text"], batch["stretches"]),
            unit_schema,
        ),
        sort_key,
    )
    repeats_df = windows_df.select(*_DOCUMENT_KEY, "repeat").union(
        matches_df.select(*_DOCUMENT_KEY, F.explode("units"))
    )
    return _checkpoint(
        repeats_df.dropna(subset="repeat")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set("repeat").alias("units"))
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` with shuffle file cleanup enabled, so that shuffle files do not accumulate across passes."""
    with settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # A DataFrame captures this setting when it is created.
        df = df.select("*")
    return checkpoint(df)


def _filter_duplicate_units(
    units_df: DataFrame, sort_key: Column, *extra_aggs: Column
) -> DataFrame:
    """Return units that share a digest, with `extra_aggs`. `repeat` is the removable span, or null for the earliest."""
    counts_df = units_df.groupBy("digest").agg(
        F.min(sort_key).alias("earliest"),
        F.count("*").alias("occurrences"),
        *extra_aggs,
    )
    # Joining to a checkpoint, rather than directly to the aggregation, lets Spark split a skewed digest across tasks.
    duplicates_df = units_df.join(
        _checkpoint(counts_df.filter(F.col("occurrences") > 1)), "digest"
    )
    frequent_flag = F.when(
        F.col("occurrences") >= FREQUENT_OCCURRENCES, _FREQUENT_FLAG
    ).otherwise(0)
    packed_span = (
        F.col("unit") + F.shiftleft(F.col("overlap").cast("long"), 32) + frequent_flag
    )
    return duplicates_df.withColumn(
        "repeat", F.when(F.col("is_echo") | (sort_key > F.col("earliest")), packed_span)
    )


def _extract_units(texts: pa.Array, within_lines: bool) -> Iterator[_Units]:
    """Yield the lines and anchor spans of `texts`. Lines continue across chunk boundaries; anchor spans do not."""
    partial_line = None
    for chunk, offset in _iter_pieces_with_offsets(texts):
        lines, partial_line = _extract_lines(chunk, partial_line)
        yield _to_document_units(chunk, offset, *lines)
        if within_lines:
            yield _to_document_units(chunk, offset, *_extract_anchor_spans(chunk))


def _iter_pieces_with_offsets(texts: pa.Array) -> Iterator[tuple[WordChunk, int]]:
    """Yield chunks that cover every window exactly once, each with the offset of its first word within its text."""
    words_consumed = 0
    for chunk in pieces(texts, GUARANTEED_MATCH_WORDS - 1):
        yield chunk, words_consumed - chunk.seen
        words_consumed = (
            words_consumed - chunk.seen + len(chunk.words) if chunk.is_cut else 0
        )


def _extract_lines(
    chunk: WordChunk, partial_line: tuple | None
) -> tuple[tuple[np.ndarray, ...], tuple | None]:
    """Return the start, size and digest of each line ending in `chunk`, and the size and digest of any partial line."""
    words, overlap = chunk.words, chunk.seen
    partial_size, partial_digest = partial_line or (0, 0)
    line_breaks = np.searchsorted(
        words.starts, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    )
    ends = np.union1d(words.bounds[1:], line_breaks)
    starts = np.append(overlap - partial_size, ends[:-1])
    positions = np.arange(overlap, len(words)) - np.repeat(
        starts, np.diff(ends, prepend=overlap)
    )
    prefix_sums = np.cumsum(
        np.insert(hash_with_salt(words.hashes[overlap:], positions), 0, partial_digest)
    )
    sizes = ends - starts
    digests = np.diff(prefix_sums[ends - overlap], prepend=np.uint64(0))
    ends_mid_line = chunk.is_cut and len(words) not in line_breaks[-1:]
    complete = np.flatnonzero(sizes[:-1] if ends_mid_line else sizes)
    return (starts[complete], sizes[complete], digests[complete]), (
        (sizes[-1], digests[-1]) if ends_mid_line else None
    )


def _extract_anchor_spans(chunk: WordChunk) -> tuple[np.ndarray, ...]:
    """Return the start word, size, anchor hash and content hash of each run of windows that share an anchor."""
    windows, anchors, ngram_hashes = chunk.words.anchors(
        _ANCHOR_WORDS, GUARANTEED_MATCH_WORDS
    )
    run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    sizes = np.diff(run_starts, append=len(windows)) + GUARANTEED_MATCH_WORDS - 1
    return (
        windows[run_starts],
        sizes,
        ngram_hashes[anchors[run_starts]],
        np.add.reduceat(
            chunk.words.ngrams(GUARANTEED_MATCH_WORDS)[windows], run_starts
        ),
    )


def _extract_windows(texts: pa.Array, anchor_spans: pa.Array) -> Iterator[_Units]:
    """Yield the individual windows within the given anchor spans of `texts`."""
    doc_indices = np.repeat(
        np.arange(len(texts)), anchor_spans.value_lengths().to_numpy()
    )
    span_starts, span_ends = np.divmod(anchor_spans.flatten().to_numpy(), 1 << 32)
    for chunk, offset in _iter_pieces_with_offsets(texts):
        words = chunk.words
        local_docs = doc_indices - chunk.first
        in_chunk = np.flatnonzero(
            (local_docs >= 0)
            & (local_docs < len(words.counts))
            & (span_ends > offset)
            & (span_starts < offset + len(words))
        )
        starts = np.maximum(span_starts[in_chunk] - offset, 0)
        ends = np.minimum(
            span_ends[in_chunk] - offset, words.counts[local_docs[in_chunk]]
        )
        windows = np.sort(
            concat_ranges(
                words.bounds[local_docs[in_chunk]] + starts,
                np.maximum(ends - starts - GUARANTEED_MATCH_WORDS + 1, 0),
            )
        )
        sizes = np.full(len(windows), GUARANTEED_MATCH_WORDS)
        yield _to_document_units(
            chunk, offset, windows, sizes, words.ngrams(GUARANTEED_MATCH_WORDS)[windows]
        )


def _to_document_units(
    chunk: WordChunk,
    offset: int,
    starts: np.ndarray,
    sizes: np.ndarray,
    digests: np.ndarray,
    content_hashes: ArrayLike = 0,
) -> _Units:
    """Convert the units ending in `chunk` from chunk-relative to document-relative word offsets."""
    local_docs = chunk.words.owners[starts + sizes - 1]
    starts = offset + starts - chunk.words.bounds[local_docs]
    position_arrays = (
        values.astype(np.int32) for values in (chunk.first + local_docs, starts, sizes)
    )
    return _Units(*position_arrays, digests, np.full_like(digests, content_hashes))


def _batch_with_repeat_flags(
    unit_chunks: Iterable[_Units],
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield batches of (document indices, unit columns). `is_echo` flags repeats of an earlier unit in the same text."""
    units = _Units(*map(np.concatenate, zip(*unit_chunks)))
    _, first_indices, group_ids = np.unique(
        hash_with_salt(units.digests, units.owners),
        return_index=True,
        return_inverse=True,
    )
    for batch_start in range(0, len(group_ids), _UNITS_PER_BATCH):
        rows = slice(batch_start, batch_start + _UNITS_PER_BATCH)
        starts = units.firsts[rows].astype(np.int64)
        original_indices = first_indices[group_ids[rows]]
        is_repeat = original_indices != batch_start + np.arange(len(starts))
        # If a repeat overlaps the window it duplicates, the original window must stay intact.
        original_ends = units.firsts[original_indices] + np.minimum(
            units.sizes[original_indices], GUARANTEED_MATCH_WORDS
        )
        columns = {
            "digest": units.digests[rows].view(np.int64),
            "unit": starts << 32 | (starts + units.sizes[rows]),
            "is_echo": is_repeat,
            "overlap": np.where(is_repeat, np.maximum(original_ends - starts, 0), 0),
            "wording": units.wordings[rows].view(np.int64),
        }
        yield units.owners[rows], columns


def _remove_repeated_spans(
    text: pa.StringScalar, units: pa.ListScalar, min_words: int
) -> dict | None:
    """Remove runs of duplicate units from one text. Return None if all of them are coincidental matches."""
    starts, ends = np.divmod(np.sort(units.values.to_numpy()), 1 << 32)
    is_frequent, ends = np.divmod(ends, _FREQUENT_FLAG)
    running_max_end = np.maximum.accumulate(ends)
    has_gap = starts[1:] > running_max_end[:-1]
    run_starts = np.flatnonzero(np.append(True, has_gap))
    starts = starts[run_starts]
    ends = running_max_end[np.append(has_gap, True)]
    whitespace = _whitespace_spans(data := memoryview(text.as_buffer()))
    should_remove = (
        ends - starts >= min(min_words, len(whitespace) - 1)
    ) | np.logical_or.reduceat(is_frequent, run_starts)
    if not should_remove.any():
        return None

    output = bytearray()
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start_word, end_word in zip(starts[should_remove], ends[should_remove]):
        start_byte, end_byte = _span_with_whitespace(
            data, whitespace, start_word, end_word
        )
        preceding_text = str(data[byte_offset:start_byte], errors="replace")
        output += preceding_text.encode()
        start_char = char_offset + len(preceding_text)
        char_offset = start_char + len(str(data[start_byte:end_byte], errors="replace"))
        byte_offset = end_byte
        removed_spans.append({"start": start_char, "end": char_offset})
    output += str(data[byte_offset:], errors="replace").encode()
    return {"text": output, "removed": removed_spans}


def _whitespace_spans(data: memoryview) -> np.ndarray:
    """Return the byte range of the whitespace before each word and after the last word. Ranges may be empty."""
    boundaries = [np.zeros(1, np.uint32)]
    prev_in_word = False
    for offset in range(0, len(data), SLICE_BYTES):
        in_word = np.frombuffer(
            bytes(data[offset : offset + SLICE_BYTES]).translate(NON_SPACE), bool
        )
        boundaries.append(
            offset
            + np.flatnonzero(np.diff(in_word, prepend=prev_in_word)).astype(np.uint32)
        )
        prev_in_word = in_word[-1]
    return np.concatenate(
        [*boundaries, np.full(1 + prev_in_word, len(data), np.uint32)]
    ).reshape(-1, 2)


def _span_with_whitespace(
    data: memoryview, whitespace: np.ndarray, start_word: int, end_word: int
) -> tuple[int, int]:
    """Return the byte range of a run of words plus whitespace on one side. The side with more newlines is preserved."""
    (padded_start, start), (end, padded_end) = (
        whitespace[start_word].tolist(),
        whitespace[end_word].tolist(),
    )
    if end_word == len(whitespace) - 1:
        return padded_start, end if start_word else padded_end
    if start_word and bytes(data[padded_start:start]).count(b"\n") < bytes(
        data[end:padded_end]
    ).count(b"\n"):
        return padded_start, end
    return start, padded_end
