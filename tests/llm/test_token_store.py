import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from quotemill.llm import grammar, queries
from quotemill.llm.grammar import Grammar, pack_integers, unpack_integers
from quotemill.llm.token_store import TokenStore
from quotemill.llm.tokenizing import Encoder, resolve_vocabulary_path
from tests.compare import collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)

WORD_BPE = resolve_vocabulary_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(str(WORD_BPE))
ENCODER = Encoder(REFERENCE_TOKENIZER.to_str())


def stored_bytes(text: str | None) -> bytes:
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2],
        "<u4",
    ).tobytes()


@given(
    st.lists(st.integers(0, 2), max_size=300),
    st.integers(2, 4),
    st.integers(-3, 310),
    st.integers(-3, 310),
)
@settings(database=None, deadline=None, max_examples=300)
def test_grammar_expands_any_range_to_original_ids(ids, min_uses, start, stop):
    compressed = Grammar.of(np.array(ids, np.int64), min_uses, min_gain=0)
    assert compressed.expand().tolist() == ids
    assert compressed.expand(start, stop).tolist() == ids[max(start, 0) : max(stop, 0)]


def test_repeated_sequences_compress_to_nested_rules():
    for ids in (
        np.full(4096, 7),
        np.tile(np.random.default_rng(1).integers(0, 50_000, 64), 64),
    ):
        compressed = Grammar.of(ids)
        assert (
            len(compressed.sequence) + 2 * len(compressed.lefts) < 200
            and compressed.lengths.max() >= 512
        )


def test_pair_grouping_is_unchanged_when_keys_are_too_wide_to_pack_with_positions():
    sequence = np.random.default_rng(2).integers(0, 4, 200)
    positions = np.arange(len(sequence) - 1)
    packed, indirect = (
        grammar._group_positions_by_pair(sequence, positions, n_symbols)
        for n_symbols in (4, 2**31 - 1)
    )
    assert all(map(np.array_equal, packed, indirect))


@given(st.lists(st.integers(0, 2**31 - 1) | st.integers(0, 300)))
@settings(database=None, deadline=None)
def test_integer_packing_round_trips(values):
    assert unpack_integers(pack_integers(np.array(values, np.int32))).tolist() == values


@given(st.lists(st.text("aB'sΣ1. \n\t  ́\x1cé🪙", max_size=30), max_size=5))
@settings(database=None, deadline=None, max_examples=300)
def test_cached_piece_encoding_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]
    assert actual == [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_full_and_range_reads_return_edge_case_documents_in_id_order(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (21, make_prose(1, 30_000)),
    ]
    rows += [(n, make_prose(n, 40)) for n in range(30, 60)]
    documents_df = with_conflicting_columns(make_documents_df(spark, reversed(rows)))
    store = TokenStore(spark, str(tmp_path)).write(
        documents_df, WORD_BPE, end_id=2, shard_tokens=500
    )

    contents = [stored_bytes(text) for _, text in rows]
    starts = accumulate((len(content) // 4 for content in contents), initial=0)
    expected = [
        (n, start, len(content) // 4, content)
        for (n, _), start, content in zip(rows, starts, contents)
    ]
    assert collect_rows(store.documents().orderBy("start")) == expected
    assert (
        collect_rows(store.documents(between=(33, 41)).orderBy("start"))
        == expected[-27:-18]
    )
    chunks = collect_rows(store.tokens(700, 5000).orderBy("start"))
    assert (
        len(chunks) > 1
        and b"".join(content for _, content in chunks)
        == b"".join(contents)[2800:20_000]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(documents_df, WORD_BPE, end_id=2)


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        TokenStore(spark, str(tmp_path))
        .write(make_documents_df(spark, []), WORD_BPE, 2)
        .documents()
        .isEmpty()
    )


def test_stored_sample_matches_reference_tokenizer(corpus, sample_texts):
    contents = [*map(stored_bytes, sample_texts.values())]
    starts = accumulate((len(content) // 4 for content in contents), initial=0)
    expected = [
        (n, start, len(ids) // 4, zlib.crc32(ids))
        for n, start, ids in zip(sample_texts, starts, contents)
    ]
    assert (
        sorted(collect_rows(queries.stored_token_ids(corpus.spark, corpus.folder)))
        == expected
    )
