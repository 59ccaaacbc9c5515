"""Compare spelling variant grouping with a brute-force search at edit distance 1. All words are synthetic test data."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pytest

from quotemill.llm.spelling import (
    LONGEST_PLAIN_PREFIX,
    group_variants,
    word_occurrences,
)
from quotemill.schemas import TEXT, schema
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import make_df
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, with_conflicting_columns


def reference_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-z\u00c0-\u00ff]+", text or "")
    ]


def reference_variants(occurrences: Iterable[str], min_length: int = 7) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= 2
    }
    letters = ["", *{letter for word in counts for letter in word}]
    neighbors = {}
    corrections = {}
    for word in counts:
        splits = [
            (word[:i], word[i + num_deleted :])
            for i in range(len(word) + 1)
            for num_deleted in (0, 1)
        ]
        neighbors[word] = {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        } & counts.keys()
        neighbors[word].discard(word)
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        if most_frequent and counts[most_frequent] >= 10 * counts[word]:
            corrections[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def make_occurrences_df(spark, words: Iterable[str | None]):
    return make_df(spark, schema(word=TEXT), zip(words))


def test_matches_reference_on_dense_vocabulary_with_doubled_letters_ties_and_chains(
    spark,
):
    rng = random.Random(5)
    counts = {
        "".join(rng.choices("abé🪙", k=rng.randint(1, 6))): rng.choice([1, 2, 2, 3, 20])
        for _ in range(900)
    }
    counts |= {
        "chained": 2000,
        "chainex": 200,
        "chainxx": 20,
        "chaixx": 2,
        "chaiex": 21,
    }
    words = list(Counter(counts).elements())
    occurrences_df = with_conflicting_columns(
        make_occurrences_df(spark, words + [None, "", "a\0"] * 2)
    )
    actual = collect_rows(
        group_variants(
            occurrences_df.withColumnsRenamed({"row": "n", "slot": "rank"}),
            min_length=0,
        )
    )
    assert_same_rows(actual, reference_variants(words, 1))
    assert ("chainxx", "chainex", "chained", 20, 2, 200) in actual


def test_finds_variants_across_prefix_length_threshold(spark):
    rng, counts = random.Random(6), {}
    word = "".join(rng.choices("abé", k=LONGEST_PLAIN_PREFIX + 4))
    while len(word) > LONGEST_PLAIN_PREFIX - 3:
        pos = rng.randrange(len(word))
        counts |= {
            word: 30,
            word[:pos] + "z" + word[pos + 1 :]: 2,
            word[:pos] + word[pos] + word[pos:]: 3,
            word + "y": 2,
        }
        word = word[:pos] + word[pos + 1 :]
    words = list(Counter(counts).elements())
    assert_same_rows(
        group_variants(make_occurrences_df(spark, words)), reference_variants(words)
    )


def test_handles_very_long_word_without_quadratic_cost(spark):
    long_word = "ab" * 60_000
    variants_df = group_variants(
        make_occurrences_df(spark, [long_word] * 20 + [long_word[1:]] * 2)
    )
    assert_same_rows(
        variants_df,
        [
            (long_word, None, long_word, 20, 1, None),
            (long_word[1:], long_word, long_word, 2, 1, 20),
        ],
    )


def test_tokenizes_edge_case_rows_into_maximal_letter_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ÉCOLIERS, short; un×divided2Numbers ĀAbcdefg"),
        *[(9, "Repeated")] * 2,
    ]
    expected = [
        (doc_id, word)
        for doc_id, text in rows
        for word in reference_words(text)
        if len(word) >= 7
    ]
    assert_same_rows(
        word_occurrences(with_conflicting_columns(make_documents_df(spark, rows))),
        expected,
    )
    assert (None, "Écoliers") in expected


def test_empty_input_returns_no_variants_and_ratio_must_exceed_one(spark):
    empty_df = word_occurrences(make_documents_df(spark, []))
    assert group_variants(empty_df).isEmpty()
    with pytest.raises(ValueError):
        group_variants(empty_df, ratio=1)
