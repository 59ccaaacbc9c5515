"""Group rare spellings under frequent words at edit distance one, using permuterm rotations.

Each word gets a terminator, written `$` here, and is rotated to end at each of its characters: `cat` gives `at$c`,
`t$ca` and `$cat`. Words that differ only in that character share the prefix before it, as `t$ca` and `t$cu` do, and
the word without it has that prefix as a full rotation, `t$c`. Sorting the rotations therefore groups neighbours into
ranges of at most one row per character of the alphabet, plus one. No pairs are materialized.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import to_binary_array, map_partitions
from quotemill.llm.ordering import with_global_row_number
from quotemill.runtime import checkpoint, run_with_observation

LETTERS = r"[A-Za-z\u00C0-\u00FF]"
TERMINATOR = "\0"
# The total size of a word's rotations is quadratic in its length, so longer prefixes are replaced by digests.
LONGEST_PLAIN_PREFIX = 64

# How a rotation relates to its prefix: identical, or one character longer. If that character repeats the previous one,
# deleting either gives the same word, which must be counted only once.
_WHOLE, _LONGER, _LONGER_BY_A_REPEAT = range(3)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGEST_BYTES = 16
_ROWS_PER_BATCH = 1 << 16


def word_occurrences(documents: DataFrame, min_length: int = 7) -> DataFrame:
    """Return `(doc_id, word)` for every maximal run of at least `min_length` letters, with A to Z lowercased.

    Null or empty texts produce no rows, and long texts are not truncated. Duplicate rows are counted separately.
    Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"(?<!{LETTERS}){LETTERS}{{{min_length},}}+"), 0
    )
    occurrences = documents.select("doc_id", F.explode(matches).alias("word"))
    return occurrences.withColumn(
        "word", F.translate("word", _UPPER_CASE, _UPPER_CASE.lower())
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Return one row per `word` with at least `min_length` characters and at least `min_count` occurrences.

    `n` is the word's count, and `n_near` is how many of these words are one insertion, deletion or substitution away.
    `form` is the most frequent such neighbour, provided its count `form_n` >= `ratio` * `n`; ties go to the first in
    code-point order. `root` is the end of the chain of forms, or the word itself if it has no form.

    Nulls and values containing the terminator are dropped. There is no maximum word length. Empty input produces no
    rows, and other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could run in circles"
        )
    is_word = (F.length("word") >= max(min_length, 1)) & ~F.col("word").contains(
        TERMINATOR
    )
    word_counts = (
        occurrences.filter(is_word)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    # With this ordering the best neighbour has the lowest rank, so rotations do not need to carry the word itself.
    words = with_global_row_number(
        checkpoint(word_counts), [F.desc("n"), "word"], "rank"
    )

    forms = words.select(
        F.col("rank").alias("best"),
        F.col("word").alias("form"),
        F.col("n").alias("form_n"),
    )
    # Join words without a neighbour to themselves, to avoid skew on a null join key.
    with_neighbours = words.join(_find_neighbours(words), "rank", "left").withColumn(
        "best", F.coalesce("best", "rank")
    )
    form_columns = (
        F.when(F.col("form_n") >= ratio * F.col("n"), F.col(name)).alias(name)
        for name in ("form", "form_n")
    )
    with_forms = with_neighbours.join(forms, "best").select(
        "word", "n", F.zeroifnull("n_near").alias("n_near"), *form_columns
    )
    return _with_roots(checkpoint(with_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _find_neighbours(words: DataFrame) -> DataFrame:
    """For each `rank` with neighbours, return their count `n_near` and the lowest rank `best`, including its own."""
    role = F.col("role")
    prefix_window = Window.partitionBy("prefix")
    rotation_stats = (
        _generate_rotations(words)
        .union(_generate_hashed_rotations(words))
        .select(
            "rank",
            "role",
            F.count("*").over(prefix_window).alias("members"),
            F.bool_or(role == _WHOLE).over(prefix_window).alias("has_whole"),
            F.count_if(role == _LONGER_BY_A_REPEAT)
            .over(prefix_window)
            .alias("repeats"),
            F.min("rank").over(prefix_window).alias("best"),
        )
    )
    duplicate_count = F.when(role == _WHOLE, F.col("repeats")).otherwise(
        ((role == _LONGER_BY_A_REPEAT) & F.col("has_whole")).cast("long")
    )
    neighbour_count = F.sum(F.col("members") - 1 - duplicate_count).alias("n_near")
    return (
        rotation_stats.filter(F.col("members") > 1)
        .groupBy("rank")
        .agg(neighbour_count, F.min("best").alias("best"))
    )


def _generate_rotations(words: DataFrame) -> DataFrame:
    """Return `(prefix, role, rank)` for each rotation, both in full and, if it ends in a letter, without it."""
    word = F.col("word")
    size = F.col("size")
    end = F.col("end")
    trim_length = F.col("cut")
    is_repeat = (end > 1) & (
        F.substr(word, end, F.lit(1)) == F.substr(word, end - 1, F.lit(1))
    )
    return (
        words.withColumns(
            {"size": F.length(word), "twice": F.concat(word, F.lit(TERMINATOR), word)}
        )
        .filter(size <= LONGEST_PLAIN_PREFIX + 1)
        .withColumn("cut", F.explode(F.lit([0, 1])))
        .filter(size - trim_length <= LONGEST_PLAIN_PREFIX)
        .withColumn("end", F.explode(F.sequence(trim_length, size)))
        .select(
            F.substr("twice", end + 1, size + 1 - trim_length)
            .cast("binary")
            .alias("prefix"),
            F.when(trim_length == 0, _WHOLE)
            .when(is_repeat, _LONGER_BY_A_REPEAT)
            .otherwise(_LONGER)
            .alias("role"),
            "rank",
        )
    )


def _generate_hashed_rotations(words: DataFrame) -> DataFrame:
    """Return the rows `_generate_rotations` skips, storing each prefix as a digest per side of the terminator."""

    def hash_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            word = row["word"]
            prefix_hashes = _prefix_digests(word)
            suffix_hashes = _prefix_digests(reversed(word))[::-1]
            code_points = np.frombuffer(word.encode("utf-32-le"), np.int32)
            roles = np.where(
                np.diff(code_points, prepend=-1) == 0, _LONGER_BY_A_REPEAT, _LONGER
            )
            yield from _iter_rotation_batches(
                suffix_hashes,
                prefix_hashes,
                np.full(len(prefix_hashes), _WHOLE),
                row["rank"],
            )
            if len(word) - 1 > LONGEST_PLAIN_PREFIX:
                yield from _iter_rotation_batches(
                    suffix_hashes[1:], prefix_hashes[:-1], roles, row["rank"]
                )

    long_words = words.filter(F.length("word") > LONGEST_PLAIN_PREFIX).select(
        "word", "rank"
    )
    return map_partitions(
        long_words, hash_rotations, "prefix binary, role int, rank long"
    )


def _prefix_digests(characters: Iterable[str]) -> np.ndarray:
    """Return one row of digest bytes per prefix of the text, starting with the empty prefix."""
    hasher = hashlib.blake2b(digest_size=_DIGEST_BYTES)
    digests = bytearray(hasher.digest())
    for character in characters:
        hasher.update(character.encode())
        digests += hasher.digest()
    return np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)


def _iter_rotation_batches(
    suffix_hashes: np.ndarray, prefix_hashes: np.ndarray, roles: np.ndarray, rank: int
) -> Iterator[dict]:
    for start in range(0, len(roles), _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        digests = np.hstack((suffix_hashes[batch_slice], prefix_hashes[batch_slice]))
        prefixes = to_binary_array(
            digests.tobytes(), 2 * _DIGEST_BYTES * np.arange(len(digests) + 1)
        )
        yield {
            "prefix": prefixes,
            "role": roles[batch_slice].astype(np.int32),
            "rank": np.full(len(digests), rank),
        }


def _with_roots(words: DataFrame) -> DataFrame:
    """Propagate `root` top-down, one level at a time, so no join key has more rows than a word has neighbours.

    Counts shrink by at least the ratio at each level, so the number of levels is logarithmic.
    """
    variants = words.filter(F.col("form").isNotNull())
    levels = [words.filter(F.col("form").isNull()).withColumn("root", F.col("word"))]
    unresolved_count = variants.count()
    while unresolved_count:
        children = variants.join(
            levels[-1].select(F.col("word").alias("form"), "root"), "form"
        )
        level, metrics = run_with_observation(children, checkpoint, size=F.count("*"))
        levels.append(level)
        unresolved_count -= metrics["size"]
    return reduce(DataFrame.unionByName, levels)
