import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import batches
from quotemill.llm.words import Words

TEXTS = st.lists(
    st.none()
    | st.text("aAbé\0 \n\t", max_size=40)
    | st.text("ab", min_size=7, max_size=26),
    max_size=6,
)


@given(TEXTS, st.integers(1, 4))
@settings(database=None, deadline=None)
def test_ngram_hashes_match_iff_words_match(texts, n):
    tokenized = Words(pa.array(["skipped", *texts], pa.string())[1:])
    words_per_text = [
        re.findall(rb"\S+", (text or "").encode().lower()) for text in texts
    ]
    ngrams = [
        tuple(words[start : start + n])
        for words in words_per_text
        for start in range(len(words))
    ]
    assert tokenized.counts.tolist() == [*map(len, words_per_text)]
    assert tokenized.strings(np.arange(len(tokenized))).to_pylist() == [
        ngram[0] for ngram in ngrams
    ]
    hashes = tokenized.ngrams(n).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(
    st.lists(st.text("abc", max_size=30), max_size=4),
    st.integers(1, 3),
    st.integers(0, 4),
)
@settings(database=None, deadline=None)
def test_winnowing_keeps_leftmost_minimum_of_each_window(texts, n, extra_words):
    tokenized = Words(pa.array([" ".join(text) for text in texts], pa.string()))
    hashes = tokenized.ngrams(n)
    window_starts = np.flatnonzero(tokenized.remaining >= n + extra_words)
    expected = sorted(
        {
            start + int(np.argmin(hashes[start : start + extra_words + 1] >> 32))
            for start in window_starts
        }
    )
    assert tokenized.winnow(n, n + extra_words)[0].tolist() == expected


def test_slices_are_size_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abcd", None, "efgh", "x" * 35, "", "ijkl", "mnop"]
    slices = [
        batch["text"].to_pylist()
        for batch in batches.iter_slices([pa.record_batch({"text": texts})], "text")
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len(text or "") for text in slice_texts[1:]) < 10 for slice_texts in slices
    )
