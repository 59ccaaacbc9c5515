import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm.piece_memory import PieceCache, piece_keys
from quotemill.llm.tokenizing import Encoder, resolve_vocabulary_path

TEXT_FRAGMENTS = [*"aZsé1Σ.,;:!?'- \ń ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = resolve_vocabulary_path(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=5
    )
)
@settings(database=None, deadline=None, max_examples=400)
def test_splitting_at_punctuation_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    texts = [*texts, "one, two. Three! it's; e.g. x?\nend."]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_cache_hits_only_exact_pieces_within_size_limits():
    cache = PieceCache(100_000, greatest_id=70_000)
    entries = {
        "a": [70_000],
        " ": [],
        "x" * 31: [*range(15)],
        "y" * 32: [1],
        "many": [*range(16)],
    }
    offsets = np.cumsum([0, *map(len, entries.values())])
    cache.learn(
        piece_keys(pa.array([*entries])), np.array(sum(entries.values(), [])), offsets
    )
    is_hit, ids, counts = cache.recall(
        piece_keys(pa.array([*entries, "a\0", "x" * 32, "y" * 33]))
    )
    assert is_hit.tolist() == [True] * 3 + [False] * 5
    assert (ids.tolist(), counts.tolist()) == ([70_000, *range(15)], [1, 0, 15])
