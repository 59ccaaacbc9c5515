import random
from collections import Counter
from itertools import compress, groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries, repeats
from quotemill.llm.batches import SLICE_BYTES
from quotemill.llm.repeats import GUARANTEED_MATCH_WORDS, drop_repeats, remove_repeats
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
    words,
)

LINE = make_prose("line", 25)


def remove_spans(text: str, spans: list[dict]) -> str:
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


def windows(text: str, size: int) -> list[tuple]:
    tokens = text.encode().lower().split()
    return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]


def tokenize_lines(text: str) -> list[tuple]:
    return [
        tokens
        for line in text.split("\n")
        if (tokens := tuple(line.encode().lower().split()))
    ]


def test_line_deduplication_matches_sequential_reference(corpus, sample_texts):
    seen, expected = set(), {}
    for doc_id, text in sample_texts.items():
        lines = [tuple(line.encode().lower().split()) for line in text.split("\n")]
        expected[doc_id] = [
            line for line in dict.fromkeys(lines) if line and line not in seen
        ]
        seen.update(lines)
    cleaned_df = remove_repeats(
        corpus.documents(), min_words=1, within_lines=False
    ).select("doc_id", "text")
    actual = {
        doc_id: [tuple(line.encode().lower().split()) for line in text.split("\n")]
        for doc_id, text in collect_rows(cleaned_df)
    }
    assert {
        doc_id: [*filter(None, lines)] for doc_id, lines in actual.items()
    } == expected


def test_deduplicates_long_passages_and_preserves_unique_texts(corpus, sample_texts):
    rows = sorted(
        collect_rows(queries.texts_without_repeats(corpus.spark, corpus.folder))
    )
    assert [doc_id for doc_id, *_ in rows] == list(sample_texts)
    assert all(
        text == remove_spans(sample_texts[doc_id], spans)
        for doc_id, text, spans, _ in rows
    )
    assert all(
        len(sample_texts[doc_id]) - len(text) == removed_chars
        for doc_id, text, _, removed_chars in rows
    )
    counts_before, counts_after = (
        Counter(
            window
            for text in texts
            for window in windows(text, GUARANTEED_MATCH_WORDS)
            if len(set(window)) > 10
        )
        for texts in (sample_texts.values(), [text for _, text, *_ in rows])
    )
    assert (
        max(counts_before.values())
        > 1
        == max(counts_after[window] for window in counts_before)
    )

    seen, num_unique_docs = set(), 0
    for doc_id, text, *_ in rows:
        ngrams = windows(sample_texts[doc_id], 8) + [
            line for line in tokenize_lines(sample_texts[doc_id]) if len(line) < 8
        ]
        if len(set(ngrams)) == len(ngrams) and seen.isdisjoint(ngrams):
            num_unique_docs += 1
            assert text == sample_texts[doc_id]
        seen.update(ngrams)
    assert num_unique_docs > 300


def test_removes_inline_duplicate_passages_and_keeps_short_lines(spark):
    passage = words("passage", 60)
    rewrapped = (
        " ".join(passage[:30]) + "\n\t" + "  ".join(passage[30:]).replace("the", "The")
    )
    rows = [
        (
            1,
            f"Read more\n{make_prose(1, 40)} {' '.join(passage)} {make_prose(2, 40)}\n{LINE}",
        ),
        (2, f"Read more\n{make_prose(3, 40)} {rewrapped} {make_prose(4, 40)}"),
        (3, f"🪙 é\n\n{LINE}\nend"),
        (4, f"{make_prose(5, 30)}\nmiddle\n{make_prose(5, 30)}\n"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeats(make_documents_df(spark, rows)).collect()
    }
    assert (rows_by_id[1].text, rows_by_id[1].removed) == (rows[0][1], [])
    assert rows_by_id[2].text == f"Read more\n{make_prose(3, 40)} {make_prose(4, 40)}"
    assert (rows_by_id[3].text, rows_by_id[3].removed) == (
        "🪙 é\n\nend",
        [(5, 6 + len(LINE))],
    )
    assert rows_by_id[4].text == f"{make_prose(5, 30)}\nmiddle\n"


def test_removes_duplicate_short_lines_except_coincidental_matches(spark):
    first = "Share\nAll rights reserved\nNotes\nThe end"
    rows = [
        (1, first),
        (2, "two\nShare"),
        (3, "Share\nthree"),
        (4, "four\nAll rights reserved"),
        (5, "Notes\nfive"),
    ]
    cleaned_df = remove_repeats(
        make_documents_df(spark, [*rows, (6, "The end")])
    ).select("doc_id", "text")
    assert_same_rows(
        cleaned_df,
        [
            (1, first),
            (2, "two"),
            (3, "three"),
            (4, "four"),
            (5, "Notes\nfive"),
            (6, ""),
        ],
    )


def test_fully_removes_duplicate_passages_of_at_least_twenty_words(spark):
    rows, expected = [], []
    for size in range(19, 60):
        first, second = (
            f"{side}{size} {make_prose(size, size)} {size}{side}" for side in "ab"
        )
        rows += [(size, first), (100 + size, second)]
        expected += [
            (size, first),
            (100 + size, f"b{size} {size}b" if size >= 20 else second),
        ]
    assert_same_rows(
        remove_repeats(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_removes_exactly_the_words_in_duplicate_lines_and_windows(corpus, sample_texts):
    seen_lines = set()
    seen_windows = set()
    expected = {}
    for doc_id, text in sample_texts.items():
        keep_mask, first_offsets = [], {}
        for line in tokenize_lines(text):
            keep_mask += [line not in seen_lines] * len(line)
            seen_lines.add(line)
        for offset, window in enumerate(windows(text, 20)):
            first_offset = first_offsets.setdefault(window, offset)
            if window in seen_windows:
                start = (
                    offset if first_offset == offset else max(offset, first_offset + 20)
                )
                keep_mask[start : offset + 20] = [False] * (offset + 20 - start)
            seen_windows.add(window)
        expected[doc_id] = [*compress(text.encode().split(), keep_mask)]
    cleaned_df = remove_repeats(corpus.documents(), min_words=1).select(
        "doc_id", "text"
    )
    assert {
        doc_id: text.encode().split() for doc_id, text in collect_rows(cleaned_df)
    } == expected


def test_keeps_first_duplicate_by_rank_nulls_last_then_doc_id(spark):
    documents_df = make_documents_df(
        spark, [(1, LINE, None), (2, LINE, "b"), (4, LINE, "a"), (3, LINE, "a")]
    )
    assert collect_rows(drop_repeats(documents_df, rank="lang").select("doc_id")) == [
        (3,)
    ]


def test_handles_edge_case_rows(spark):
    long_text = make_prose("long", 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, LINE),
        (20, LINE),
        (None, f"x\n{LINE}"),
        (None, f"{LINE}\ny"),
    ]
    rows += [(21, long_text), (22, f"{long_text}\nnew"), (22, "other")]
    expected_texts = [text for _, text in rows[:-5]] + [
        "x",
        "y",
        long_text,
        "new",
        "other",
    ]
    expected_texts[EDGE_CASE_TEXTS.index("a " * 300)] = "a " * GUARANTEED_MATCH_WORDS
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    cleaned_df = remove_repeats(documents_df)
    assert set(cleaned_df.columns) == set(documents_df.columns)
    expected = [
        (doc_id, text, "own", text != original)
        for (doc_id, original), text in zip(rows, expected_texts, strict=True)
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "units", F.size("removed") > 0), expected
    )
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("piece_bytes", [1, 7, 90, 400])
def test_lines_and_windows_are_independent_of_slice_size(monkeypatch, piece_bytes):
    rng = random.Random(piece_bytes)
    separators = [" "] * 20 + ["\n", " \n\n\t", " " * 120]
    texts = [
        "".join(
            word + rng.choice(separators) for word in words(n % 3, rng.randint(1, 90))
        )
        for n in range(8)
    ]
    texts = [*texts, *EDGE_CASE_TEXTS, *(f"\n {text.strip()}" for text in texts[:3])]
    text_array = pa.array(texts)

    def to_sorted_rows(batches) -> list[tuple]:
        return sorted(
            row
            for batch in batches
            for row in zip(*(values.tolist() for values in batch))
        )

    def extract_lines_and_windows() -> tuple[list[tuple], list[tuple]]:
        packed_spans = [[] for _ in texts]
        for text_index, start, size, _, content_hash in to_sorted_rows(
            repeats._extract_units(text_array, within_lines=True)
        ):
            packed_spans[text_index] += [start << 32 | start + size] * (
                content_hash != 0
            )
        return to_sorted_rows(
            repeats._extract_units(text_array, within_lines=False)
        ), to_sorted_rows(repeats._extract_windows(text_array, pa.array(packed_spans)))

    expected = extract_lines_and_windows()
    assert len(expected[0]) == sum(len(tokenize_lines(text or "")) for text in texts)
    assert len(expected[1]) == sum(
        len(windows(text or "", GUARANTEED_MATCH_WORDS)) for text in texts
    )
    monkeypatch.setattr("quotemill.llm.words.SLICE_BYTES", piece_bytes)
    assert extract_lines_and_windows() == expected


def test_fully_removes_duplicate_passage_spanning_slice_boundary(spark):
    head = (
        "é "
        + make_prose("head", SLICE_BYTES // 5)
        .encode()[: SLICE_BYTES - 200]
        .rpartition(b" ")[0]
        .decode()
    )
    passage = make_prose("passage", 80)
    tail = make_prose("tail", 3000)
    long_text = f"{head} first {passage} last {tail}\n{LINE}\n{LINE}"
    rows = [(1, passage), (2, long_text), (3, f"moved along {long_text}")]
    rows_by_id = {
        row.doc_id: row.asDict(True)
        for row in remove_repeats(make_documents_df(spark, rows)).collect()
    }
    assert [rows_by_id[doc_id]["text"] for doc_id, _ in rows] == [
        passage,
        f"{head} first last {tail}\n{LINE}",
        "moved along",
    ]
    assert all(
        remove_spans(text, rows_by_id[doc_id]["removed"]) == rows_by_id[doc_id]["text"]
        for doc_id, text in rows
    )


def test_default_options_match_reference_implementation(spark):
    rng = random.Random(8)
    passages = [words(f"passage {n}", 70) for n in range(6)]

    def generate_line() -> str:
        start = rng.randrange(40)
        filler = words(rng.random(), rng.randint(1, 4))
        with_excerpt = [
            *filler,
            *rng.choice(passages)[start : start + rng.randint(15, 40)],
            *filler,
        ]
        return " ".join(
            rng.choice([filler, with_excerpt, words(n := rng.randrange(70), 1 + n % 4)])
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 7))) for _ in range(80)
    ]
    line_counts = Counter(line for text in texts for line in tokenize_lines(text))
    seen = set()
    expected = []
    num_retained_repeats = 0
    for doc_id, text in enumerate(texts):
        units = [*enumerate(windows(text, GUARANTEED_MATCH_WORDS))]
        word_count = 0
        for line in tokenize_lines(text):
            units += [(word_count, line)] * (len(line) != GUARANTEED_MATCH_WORDS)
            word_count += len(line)
        repeated_positions, frequent_starts = set(), set()
        for start, unit in units:
            if unit in seen:
                repeated_positions.update(range(start, start + len(unit)))
                frequent_starts.update([start] * (line_counts[unit] >= 3))
            seen.add(unit)
        retained_words = []
        for is_repeat, positions in groupby(
            range(word_count), repeated_positions.__contains__
        ):
            run = list(positions)
            if not is_repeat or (
                len(run) < min(3, word_count) and frequent_starts.isdisjoint(run)
            ):
                retained_words += [text.split()[i] for i in run]
                num_retained_repeats += is_repeat
        expected.append((doc_id, retained_words))
    cleaned_rows = collect_rows(
        remove_repeats(make_documents_df(spark, enumerate(texts))).select(
            "doc_id", "text"
        )
    )
    assert (
        sorted((doc_id, text.split()) for doc_id, text in cleaned_rows) == expected
        and num_retained_repeats
    )
