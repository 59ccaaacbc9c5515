import base64
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from quotemill.llm import byte_bpe, queries, tokenizing
from quotemill.llm.byte_bpe import WORD_PATTERN, Vocabulary
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)

RANK_FILE = tokenizing.resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, RANK_FILE.read_bytes().splitlines())
}


def make_tiktoken_encoder(pattern: str = WORD_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=RANKS, special_tokens={}
    ).encode_ordinary


expected_ids = make_tiktoken_encoder()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return byte_bpe.multilingual_vocabulary()


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, bounds = vocabulary.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, bounds[1:])[:-1]]


def test_byte_alphabet_matches_huggingface():
    assert sorted(byte_bpe.byte_characters()) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )


@given(
    st.lists(
        st.text("al's1.  \n\t\r \u0085 　\x1cà🪙", max_size=30) | st.text(), max_size=5
    )
)
@settings(database=None, deadline=None, max_examples=500)
def test_token_ids_match_tiktoken_for_arbitrary_text(vocabulary, texts):
    assert encode_texts(vocabulary, texts) == [*map(expected_ids, texts)]


def test_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch, request):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 30)
    tokenizing.encoder_for.cache_clear()
    request.addfinalizer(tokenizing.encoder_for.cache_clear)
    for seed in range(3):
        assert encode_texts(vocabulary, [make_prose(seed, 200)]) == [
            expected_ids(make_prose(seed, 200))
        ]


def test_uses_custom_split_pattern():
    pattern = r"\p{L}+\s*|\p{N}|[^\p{L}\p{N}]"
    text = "one two  3456 five"
    assert encode_texts(Vocabulary.from_ranks(RANK_FILE, pattern), [text]) == [
        make_tiktoken_encoder(pattern)(text)
    ]


def test_edge_case_rows_round_trip_and_offsets_match_huggingface(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (21, make_prose(1, 20_000)),
    ]
    encoded = byte_bpe.encode(
        with_conflicting_columns(make_documents_df(spark, rows)),
        vocabulary,
        offsets=True,
    )
    hf_tokenizer = Tokenizer.from_str(vocabulary.definition)
    actual = [
        (n, ids, list(zip(starts, ends, strict=True)))
        for n, ids, starts, ends in collect_rows(encoded)
    ]
    assert actual == [
        (n, expected_ids(text or ""), hf_tokenizer.encode(text or "").offsets)
        for n, text in rows
    ]
    decoded = byte_bpe.decode(encoded, vocabulary)
    assert_same_rows(
        decoded, [(n, (text or "").encode(), text or "") for n, text in rows]
    )
    assert byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_decodes_partial_characters_and_unknown_ids(spark, vocabulary):
    emoji_ids = expected_ids("a🪙")
    rows = [(1, emoji_ids[:-1]), (2, None), (3, [None, -4, 10**6, *emoji_ids])]
    decoded = collect_rows(
        byte_bpe.decode(
            spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), vocabulary
        )
    )
    assert [text for _, _, text in decoded] == ["a�", "", "���a🪙"]
    assert len(emoji_ids) > 2 and "a🪙".encode().startswith(decoded[0][1])
    assert list(vocabulary.stream(emoji_ids)) == ["a", "🪙"] and list(
        vocabulary.stream(emoji_ids[:-1])
    ) == ["a", "�"]


def test_token_ids_match_tiktoken_for_sample_corpus(corpus, sample_texts):
    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert (
        sorted(collect_rows(queries.byte_bpe_round_trip(corpus.spark, corpus.folder)))
        == expected
    )
