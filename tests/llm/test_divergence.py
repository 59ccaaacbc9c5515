"""Test divergence-based quality filtering. The low-quality texts are synthetic and deliberately corrupted."""

import math
import random
import re
import unicodedata
from collections import Counter
from statistics import mean, median

import pytest

from quotemill.llm import queries
from quotemill.llm.divergence import QualityThresholds, fit_profiles, evaluate_quality
from quotemill.runtime import checkpoint
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        tokens
    ) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def distance(left: list[float], right: list[float]) -> float:
    def entropy(probabilities) -> float:
        return -sum(p * math.log2(p) for p in probabilities if p)

    left, right = (
        [count / sum(counts) for count in counts] for counts in (left, right)
    )
    return math.sqrt(
        abs(
            entropy((p + q) / 2 for p, q in zip(left, right))
            - (entropy(left) + entropy(right)) / 2
        )
    )


def class_counts(text: str) -> list[int]:
    def classify_character(character: str) -> int:
        category = unicodedata.category(character)
        class_matches = (
            category in ("Ll", "Lo", "Lm") or category[0] == "M",
            character in " \t\n\v\f\r",
            category in ("Lu", "Lt"),
            category[0] == "N",
            category in ("Pd", "Pi", "Pf") or character in ".,;:!?'\"()¡¿…。、，",
        )
        return (*class_matches, True).index(True)

    counts = [0] * 6
    for character, count in Counter(text).items():
        counts[classify_character(character)] += count
    return counts


def reference_verdicts(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, kept, character_distance, word_distance) per row, using profiles fitted on the same rows."""

    def fit_class_shares(texts: list[str]) -> list[float]:
        shares = [
            [round(1000 * (count / len(text))) for count in class_counts(text)]
            for text in texts
        ]
        medians = [median(column) for column in zip(*shares)]
        return [value / sum(medians) for value in medians]

    def fit_vocabulary(texts: list[str]) -> tuple[list[str], list[float]]:
        counts_per_doc = [Counter(text.split()) for text in texts]
        weights = Counter()
        for word_counts in counts_per_doc:
            scale = 2**24 // word_counts.total()
            weights.update(
                {word: n * scale for word, n in word_counts.items() if word.isalpha()}
            )
        doc_freq = Counter(
            word for word_counts in counts_per_doc for word in word_counts
        )
        top_words = sorted(
            weights, key=lambda word: (-doc_freq[word], -weights[word], word)
        )[:16]
        shares = [weights[word] / 2**24 / len(texts) for word in top_words]
        return top_words, [*shares, 1 - sum(shares)]

    valid_docs = [
        (text, lang)
        for doc_id, text, lang in rows
        if not reference_counts(doc_id, text)[-1]
    ]
    texts_by_lang = {
        lang: [text for text, doc_lang in valid_docs if doc_lang == lang]
        for lang in {lang for _, lang in valid_docs if lang}
    }
    pooled_shares = fit_class_shares([text for text, _ in valid_docs])
    vocabularies = {
        lang: vocab
        for lang, texts in texts_by_lang.items()
        if (vocab := fit_vocabulary(texts))[0]
    }
    smoothed_profiles = {
        lang: [
            len(texts) * share + 10 * prior
            for share, prior in zip(fit_class_shares(texts), pooled_shares)
        ]
        for lang, texts in texts_by_lang.items()
    }

    def evaluate_document(doc_id: int, text: str, lang: str | None) -> tuple:
        word_counts = Counter(text.split())
        word_distance = math.inf
        for top_words, shares in (
            [vocabularies[lang]] if lang in vocabularies else vocabularies.values()
        ):
            observed = [word_counts[word] for word in top_words]
            word_distance = min(
                word_distance,
                distance([*observed, word_counts.total() - sum(observed)], shares),
            )
        character_distance = distance(
            class_counts(text), smoothed_profiles.get(lang, pooled_shares)
        )
        sampling_noise = 1 / (4 * math.log(2) * word_counts.total())
        is_outlier = character_distance**2 > 0.18**2 + 5 * sampling_noise or (
            word_counts.total() >= 80
            and word_distance**2 > 0.17**2 + 16 * sampling_noise
        )
        return (
            doc_id,
            not (reference_counts(doc_id, text)[-1] or is_outlier),
            character_distance,
            word_distance,
        )

    return [evaluate_document(*row) for row in rows]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(n, make_prose(n, 300), "xx") for n in range(20)] + [
        (n, "#### $$$$ " * 900, "xx") for n in range(20, 24)
    ]
    return checkpoint(
        fit_profiles(
            with_conflicting_columns(
                make_documents_df(spark, [*rows, (30, "rare", "yy")])
            ),
            10,
        )
    )


def test_distances_match_jensen_shannon_distance_of_histograms(spark):
    profiles_df = fit_profiles(
        make_documents_df(spark, [(1, "ab ab Ef 1.", "xx"), (2, None, "xx")]),
        2,
        QualityThresholds(min_words=1),
    )
    vocabularies = [{"words": ["ab", "Ef"], "shares": [0.5, 0.25, 0.25]}]
    assert_same_rows(
        profiles_df.drop("class_shares"), [("xx", vocabularies), (None, vocabularies)]
    )
    row = evaluate_quality(
        make_documents_df(spark, [(1, "ab 漢 É€€")]).drop("lang"), profiles_df
    ).first()
    assert row.character_distance == pytest.approx(
        distance([3, 2, 1, 0, 0, 2], [5, 3, 1, 1, 1, 0]), abs=1e-3
    )
    assert row.word_distance == pytest.approx(distance([1, 0, 2], [2, 1, 1]))


def test_verdicts_match_reference_and_are_robust_to_spam_and_rare_languages(corpus):
    sample_rows = collect_rows(corpus.documents().select("doc_id", "text", "lang"))
    junk_text = " ".join(f"###{n}$$$" for n in range(200))
    spam_texts = [
        "buy cheap pills now " * 5000,
        *(" ".join(f"pills {prefix}{n}" for n in range(10_000)) for prefix in "abc"),
    ]
    low_quality_docs = [
        *((text, "en") for text in spam_texts),
        *((junk_text, lang) for lang in ("alone", "nine", "ten", None)),
    ]
    rare_lang_docs = [
        (make_prose(n, 200), lang)
        for lang, size in (("nine", 9), ("ten", 10))
        for n in range(size - 1)
    ]
    rows = [
        *sample_rows,
        *(
            (-i, *row)
            for i, row in enumerate(
                [*low_quality_docs, *rare_lang_docs, (make_prose(1, 300), None)], 1
            )
        ),
    ]

    documents_df = make_documents_df(corpus.spark, rows)
    results = evaluate_quality(documents_df, fit_profiles(documents_df))
    results = collect_rows(
        results.select("doc_id", "kept", "character_distance", "word_distance")
    )
    assert_same_rows(results, reference_verdicts(rows))
    kept_by_id = {doc_id: kept for doc_id, kept, *_ in results}
    assert [kept_by_id[row[0]] for row in rows[len(sample_rows) :]] == [False] * len(
        low_quality_docs
    ) + [True] * (len(rare_lang_docs) + 1)
    assert (
        mean(
            kept_by_id[doc_id] != baseline
            for doc_id, baseline, *_ in reference_verdicts(sample_rows)
        )
        < 0.01
    )


def test_rejects_divergent_texts_subject_to_length_thresholds(spark, profiles):
    keywords = [word for word in words("keywords", 600) if len(word) > 3]
    cases = {
        (make_prose("clean", 50), "xx"): True,
        (make_prose("clean", 49), "xx"): False,
        (make_prose("clean", 2000), "xx"): True,
        (make_prose("shout", 70).upper(), "xx"): False,
        (" ".join(f"{word}***" for word in words("stars", 70)), "xx"): False,
        (" ".join(keywords), "xx"): False,
        (" ".join(keywords[:70]), "xx"): True,
        (" ".join(keywords), "yy"): False,
        (" ".join(keywords), None): False,
        (make_prose("clean", 2000), None): True,
    }
    result_df = evaluate_quality(
        make_documents_df(spark, [(n, *case) for n, case in enumerate(cases)]), profiles
    )
    assert [
        kept for (kept,) in collect_rows(result_df.orderBy("doc_id").select("kept"))
    ] == list(cases.values())


def test_edge_case_counts_match_reference(spark, profiles):
    rng = random.Random(6)
    fragments = ["a", "A", "b#", "<é>", " ", " ", "\n", "\r\n", "\t", " "]
    half_repeated = " ".join(
        [
            *(f"r{n}" for n in range(15)),
            *(f"u{n}" for n in range(30)),
            *(f"r{n}" for n in range(15)),
        ]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        make_prose(1, 100_000),
        *("".join(rng.choices(fragments, k=n)) for n in range(150)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(*row, "xx") for row in rows])
    )
    result_df = evaluate_quality(documents_df, profiles).select(
        *COUNT_COLUMNS, "class_shares"
    )
    assert_same_rows(result_df, [(*reference_counts(*row), "own") for row in rows])


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert evaluate_quality(empty_df, fit_profiles(empty_df)).isEmpty()


def test_sample_verdicts_match_labels_without_python_udfs(corpus, sample_texts):
    result_df = queries.quality_verdicts(corpus.spark, corpus.folder)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    expected = [reference_counts(*document) for document in sample_texts.items()]
    assert_same_rows(
        [row[: len(COUNT_COLUMNS)] for row in rows_by_id.values()], expected
    )
    is_correct = [
        rows_by_id[n].kept == label
        for n, label, _ in collect_rows(corpus.labels())
        if not rows_by_id[n].base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 300
    assert not any(node in physical_plan(result_df) for node in ("Python", "Arrow"))
