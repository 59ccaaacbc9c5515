import random
import re

import pytest

from quotemill.llm import decontamination
from quotemill.llm.batches import SLICE_BYTES
from quotemill.llm.decontamination import drop_contaminated, find_contamination
from quotemill.operators import skew
from quotemill.runtime import checkpoint
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import make_df
from tests.llm.texts import (
    BENCHMARK,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
    words,
)


def reference_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        for start in range(
            max(len(item_tokens := tokenize(text)) - 9, min(len(item_tokens), 1))
        ):
            ngram_index.setdefault(tuple(item_tokens[start : start + 10]), set()).add(
                item_id
            )
    results = []
    for doc_id, text in dict.fromkeys(rows):
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(matched_ids - {None}),
                sorted(matched_positions),
            )
        )
    return results


def collect_contamination(documents_df, items: list[tuple]) -> list[tuple]:
    result_df = find_contamination(
        documents_df, make_df(documents_df.sparkSession, BENCHMARK, items)
    ).drop("text_hash")
    return [
        (*row, [pos for span in spans for pos in range(*span.values())])
        for *row, spans in collect_rows(result_df)
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_finds_all_ngram_matches_with_two_word_vocabulary(
    spark, monkeypatch, session_settings, is_large
):
    if is_large:
        monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(decontamination, "_LARGEST_SIEVE_WORDS", 1)
        session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    rows = [(n, make_text(rng.randint(0, 60))) for n in range(150)]
    items = [
        (n, make_text(n_words))
        for n, n_words in enumerate([5, 6, 7, 9, 10, 11, 14, 25, 30])
    ]
    expected = reference_contamination(rows, items)
    assert 20 < sum(row[2] > 0 for row in expected) < 145
    assert_same_rows(
        collect_contamination(make_documents_df(spark, rows), items), expected
    )


def test_detects_and_drops_contamination_in_edge_case_rows(spark):
    item_words = words("item", 15)
    leaked_text = " ".join(item_words[3:13])
    near_miss = " ".join(item_words[:9])
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, leaked_text),
        (2, "ONE"),
        (3, None),
        (4, "?!"),
        (None, "no name"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, leaked_text),
        (None, "clean"),
        (20, leaked_text),
        (20, leaked_text),
        (20, near_miss),
    ]
    rows += [
        (21, f"{make_prose(1, 60_000)} {leaked_text}"),
        (22, "No-name"),
        (23, "twice"),
        (23, "twice"),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert_same_rows(
        collect_contamination(documents_df, items), reference_contamination(rows, items)
    )

    clean_df = drop_contaminated(documents_df, make_df(spark, BENCHMARK, items))
    assert clean_df.columns == documents_df.columns
    expected = [
        (n, text)
        for n, text in rows
        if leaked_text not in (text or "") and text not in ("one", "No-name")
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_match_across_slice_boundary_has_correct_positions(spark):
    item_words = words("item", 30)
    rows = [
        (
            1,
            "filler " * (SLICE_BYTES // 7 - 10)
            + " ".join(item_words)
            + " padding" * 150_000
            + " short item",
        )
    ]
    items = [(1, " ".join(item_words)), (2, "Short item")]
    assert_same_rows(
        collect_contamination(make_documents_df(spark, rows), items),
        reference_contamination(rows, items),
    )


def test_shared_boilerplate_does_not_cause_join_explosion(spark):
    def make_boilerplate_rows(side: str) -> list[tuple]:
        phrase = "which of the following statements is true about the"
        return [
            (
                n,
                f"{make_prose((side, n), 12)} {side}{n} {phrase} {side}{n} {make_prose((n, side), 12)}",
            )
            for n in range(400)
        ]

    benchmark_windows_df = checkpoint(
        decontamination._build_benchmark_windows(
            make_df(spark, BENCHMARK, make_boilerplate_rows("item")), 10, 6
        )
    )
    joined_rows = collect_rows(
        decontamination._find_window_matches(
            make_documents_df(spark, make_boilerplate_rows("document")),
            benchmark_windows_df,
            6,
        ).select("item_ids")
    )
    assert 400 < len(joined_rows) <= 10 * 400 and {
        item_ids for (item_ids,) in joined_rows
    } == {None}


def test_handles_empty_benchmark_or_documents(spark):
    assert collect_contamination(make_documents_df(spark, [(1, "a b")]), []) == [
        (1, 2, 0, [], [])
    ]
    assert collect_contamination(make_documents_df(spark, []), [(1, "a b")]) == []
