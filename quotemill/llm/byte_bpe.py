"""Byte-level BPE: encode Arrow batches with the tokenizers library, and decode token ids to bytes and text.

The library operates on characters, so each byte is mapped to a printable character. A token is a byte sequence that
may contain a partial character, so decoding concatenates the bytes of all tokens before interpreting them as UTF-8.
"""

import base64
import codecs
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from quotemill.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    map_slices,
)
from quotemill.llm.rows import document_id
from quotemill.llm.tokenizing import encoder_for, resolve_vocabulary_path
from quotemill.llm.words import counts_to_offsets

# Standard byte-level pre-tokenization pattern: contractions, then runs of letters, digits, symbols or whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def byte_characters() -> list[str]:
    """Return the byte-to-character table. Visible bytes map to themselves, the rest to code points from U+0100 on."""
    substitutes = map(chr, count(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, serialized as tokenizers JSON so that it ships to executors with the tasks.

    Set `cut_at_spaces` if no token extends into the whitespace that follows it. This makes encoding much faster.
    """

    definition: str
    cut_at_spaces: bool = False

    @classmethod
    def from_ranks(cls, path: str | Path, pattern: str = WORD_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Each match of `pattern` is encoded separately."""
        byte_to_char = byte_characters()
        ranks = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in map(
                bytes.split, Path(path).read_bytes().strip().splitlines()
            )
        }
        merges = [
            pair
            for token in sorted(ranks, key=ranks.get)
            if (pair := _find_last_merge(token, ranks))
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.decoder = decoders.ByteLevel()
        is_default = pattern == WORD_PATTERN
        byte_level = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=is_default
        )
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        tokenizer.pre_tokenizer = (
            byte_level
            if is_default
            else pre_tokenizers.Sequence([splitter, byte_level])
        )
        return cls(tokenizer.to_str(), cut_at_spaces=is_default)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return encoder_for(self.definition, self.cut_at_spaces).encode(texts)

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the concatenated token bytes and the offsets that delimit each token. Unknown ids become U+FFFD."""
        table = _token_bytes(self.definition)
        unknown_id = len(table) - 1
        return flatten_bytes(
            table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Decode incrementally, yielding the text each token completes. A trailing partial character yields U+FFFD."""
        return codecs.iterdecode(
            (self.decode(np.array([token_id]))[0] for token_id in ids),
            "utf-8",
            "replace",
        )


def multilingual_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,000-token multilingual vocabulary from `folder`, which defaults to TOKENIZER_DIR."""
    return Vocabulary.from_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS, folder))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each full text, without a shuffle. Special tokens are treated as plain text.

    With `offsets`, `token_starts` and `token_ends` hold each token's span in code points; spans overlap when tokens
    share a character. With `decoded`, `decoded_bytes` holds the decoded ids for round-trip validation.

    Returns one row per input row, including duplicates and null ids; other columns are ignored. Null text is treated
    as empty and has no tokens. Invalid UTF-8 is treated as U+FFFD. Empty input produces empty output.
    """
    schema = "doc_id long, token_ids array<int>"
    schema += (
        ", token_starts array<int>, token_ends array<int>" * offsets
        + ", decoded_bytes binary" * decoded
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids, row_offsets = vocabulary.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": to_list_array(ids, row_offsets),
        }
        if offsets or decoded:
            data, token_offsets = vocabulary.decode(ids)
            columns["decoded_bytes"] = to_binary_array(data, token_offsets[row_offsets])
        if offsets:
            starts, ends = _character_spans(data, token_offsets, row_offsets)
            columns |= {
                "token_starts": to_list_array(starts, row_offsets),
                "token_ends": to_list_array(ends, row_offsets),
            }
        return columns

    return map_slices(
        documents.select(document_id(), "text"), "text", encode_batch, schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id`, `decoded_bytes` and `text`.

    The bytes are exact even if the ids start or end mid-character. In `text`, partial characters and null or unknown
    ids become U+FFFD. A null list is treated as empty. Returns one row per input row; other columns are ignored.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        id_lists = batch["token_ids"]
        data, token_offsets = vocabulary.decode(
            id_lists.flatten().fill_null(-1).to_numpy()
        )
        row_offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return {
            "doc_id": batch["doc_id"],
            "decoded_bytes": to_binary_array(data, token_offsets[row_offsets]),
        }

    ids = encoded.select(document_id(), "token_ids")
    decoded = map_slices(
        ids, "token_ids", decode_batch, "doc_id long, decoded_bytes binary"
    )
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def _find_last_merge(token: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """Return the final pair that forms `token` when merging lowest rank first, or None if there is none.

    The token's characters merge in this order wherever it is produced, so one merge rule per token is enough.
    """
    parts = list(token)
    while len(parts) > 2:
        candidates = [
            (ranks[pair], i)
            for i, pair in enumerate(map("".join, pairwise(parts)))
            if pair in ranks
        ]
        if not candidates:
            return None
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


@lru_cache(maxsize=1)
def _token_bytes(definition: str) -> pa.Array:
    """Build the id-to-bytes lookup table by inverting the byte mapping. The last entry is for unknown ids."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_characters())}
    config = json.loads(definition)
    tokens = {
        rank: token.translate(char_to_byte).encode("latin-1")
        for token, rank in config["model"]["vocab"].items()
    }
    tokens |= {
        added["id"]: added["content"].encode() for added in config["added_tokens"]
    }
    return pa.array(
        [tokens.get(rank, _REPLACEMENT) for rank in range(max(tokens) + 2)],
        pa.large_binary(),
    )


def _character_spans(
    data: bytes, token_offsets: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    char_offsets = counts_to_offsets(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    text_starts = np.repeat(
        char_offsets[token_offsets[row_offsets[:-1]]], np.diff(row_offsets)
    )
    starts = char_offsets[token_offsets[:-1] + 1] - 1 - text_starts
    ends = char_offsets[token_offsets[1:]] - text_starts
    return starts.astype(np.int32), ends.astype(np.int32)
