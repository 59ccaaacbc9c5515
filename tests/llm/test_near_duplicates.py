import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.minhash import MinHash
from quotemill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from quotemill.llm.prefix_filter import circles
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
    words,
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def reference_clusters(texts: list[str], threshold_percent: int) -> list[tuple]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if component[a] != component[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if label == high else label for label in component]
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimates_are_unbiased(bits):
    minhash = MinHash(bits=bits)
    for shift in (0, 10, 50, 100):
        texts = [
            make_numbered_words(f"w{pair}-", start, start + 104)
            for pair in range(100)
            for start in (0, shift)
        ]
        signatures = minhash.signatures(
            minhash.minima(*minhash.shingles(pa.array(texts)))
        )
        estimates = minhash.estimates(signatures[::2], signatures[1::2])
        assert signatures[0].nbytes == 32 * bits
        assert (
            estimates.mean() == pytest.approx((100 - shift) / (100 + shift), abs=0.02)
            and estimates.std() < 0.08
        )


def test_pairs_at_threshold_share_lsh_band_and_pass_estimate_filter():
    minhash = MinHash(0.85)
    texts = [
        make_numbered_words(f"w{pair}-", 0, stop)
        for pair in range(3000)
        for stop in (21, 24)
    ]
    min_hashes = minhash.minima(*minhash.shingles(pa.array(texts)))
    bands = minhash.band_keys(min_hashes)
    signatures = minhash.signatures(min_hashes)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    assert np.mean(bands[::2] == bands[1::2]) == pytest.approx(
        0.85**minhash.band_size, abs=0.01
    )
    assert (
        minhash.estimates(signatures[::2], signatures[1::2]).min()
        >= minhash.least_estimate
        > 0.65
    )


@pytest.mark.parametrize("block_documents", [12, 2048])
def test_components_match_all_pairs_reference(spark, block_documents):
    rng = random.Random(4)
    base_words = words("crowd", 130)

    def make_variant(num_edits: int) -> str:
        edit_positions = set(rng.sample(range(len(base_words)), num_edits))
        return " ".join(
            f"edit{i}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    variants = [make_variant(rng.choice([0, 1, 1, 2, 3, 4])) for _ in range(90)]
    suffixed_variants = [f"{text} and more" for text in variants[:25]]
    chain = [
        make_numbered_words("chain", start, start + 104) for start in range(0, 120, 6)
    ]
    threshold_cases = [
        make_numbered_words("on", 0, 21),
        make_numbered_words("ON", 0, 24),
        make_numbered_words("under", 0, 88),
        make_numbered_words("under", 0, 104),
    ]
    texts = [
        *variants,
        *suffixed_variants,
        *chain,
        *threshold_cases,
        "a b",
        "A\tb ",
        "a b c",
        *(make_prose(n, 50) for n in range(20)),
    ]
    rng.shuffle(texts)
    components_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), MinHash(0.85), block_documents
    )
    assert_same_rows(components_df, reference_clusters(texts, 85))


def test_prefix_filter_prunes_documents_sharing_only_a_template(spark):
    template = make_numbered_words("common", 0, 194)
    texts = [f"{template} {make_numbered_words(f'own{n}-', 0, 30)}" for n in range(150)]
    texts += [
        f"{texts[7]} and more",
        make_numbered_words("on", 0, 21),
        make_numbered_words("ON", 0, 24),
        make_numbered_words("on", 4, 27),
    ]
    documents_df = make_documents_df(
        spark, [*enumerate(texts), (151, texts[151])]
    ).withColumnRenamed("text", "content")
    assert sorted(collect_rows(circles(MinHash(0.85), documents_df))) == [
        (7, 7),
        (150, 7),
        (151, 151),
        (152, 151),
    ]


@pytest.mark.parametrize("piece_bytes", [1, 40])
def test_shingles_are_independent_of_slice_size(monkeypatch, piece_bytes):
    padded_texts = [(" " * 50).join([*words(count, count), ""]) for count in range(8)]
    texts = pa.array([*EDGE_CASE_TEXTS, make_prose(1, 200), *padded_texts])
    expected = MinHash().shingles(texts)
    monkeypatch.setattr("quotemill.llm.words.SLICE_BYTES", piece_bytes)
    assert all(map(np.array_equal, MinHash().shingles(texts), expected))


def test_handles_edge_case_rows(spark):
    long_text = make_numbered_words("long", 0, 60_000)
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, None),
        (11, ""),
        (None, "one"),
        (None, "one"),
        (20, "twice"),
        (21, "z"),
    ]
    retained_rows += [(22, long_text)]
    dropped_rows = [
        (12, "ONE"),
        (20, "twice"),
        (21, "y"),
        (23, f"{long_text} more"),
        (24, "y"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, dropped_rows + retained_rows)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), retained_rows)


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
