"""Encode batches of texts with the tokenizers library, caching results so each distinct word is tokenized once."""

import os
from functools import lru_cache
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quotemill.llm.batches import to_binary_array, flatten_bytes
from quotemill.llm.piece_memory import PieceCache, piece_keys
from quotemill.llm.words import NON_SPACE, counts_to_offsets, build_byte_mask_table

# A cache of this many pieces uses about 85 MB per worker.
_REMEMBERED_PIECES = 1 << 20
_CHUNKS_PER_BATCH = 64
_LETTER = build_byte_mask_table(rb"[A-Za-z]")
_PUNCTUATION = build_byte_mask_table(rb"[.,;:!?]")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to $TOKENIZER_DIR. Only the driver needs the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder_for(
    definition: str, cut_at_spaces: bool = True, remembered: int | None = None
) -> "Encoder":
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return Encoder(definition, cut_at_spaces, remembered)


class Encoder:
    """A caching encoder that produces the same ids as tokenizing full texts, without adding special tokens.

    Texts are split into *pieces* wherever whitespace follows non-whitespace or punctuation follows a letter, and each
    piece's ids are cached. This is exact for tokenizers that also split there, such as byte-level and word-level BPE.
    Disable `cut_at_spaces` for any other. `remembered` is the cache size in pieces, and affects only memory and speed.
    """

    def __init__(
        self, definition: str, cut_at_spaces: bool = True, remembered: int | None = None
    ):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cut_at_spaces = cut_at_spaces
        self._memory = PieceCache(
            remembered or _REMEMBERED_PIECES, max(self._tokenizer.get_vocab().values())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Nulls are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        is_split_point = (
            _find_split_points(data)
            if self._cut_at_spaces
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        token_bytes, piece_offsets = flatten_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            np.frombuffer(token_bytes, np.int32),
            piece_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        keys = piece_keys(distinct_pieces)
        is_cached, cached_ids, cached_counts = self._memory.recall(keys)
        cache_misses = distinct_pieces.filter(~is_cached).to_numpy(zero_copy_only=False)
        new_ids, new_offsets = self._ask(
            [piece.decode(errors="replace") for piece in cache_misses]
        )
        self._memory.learn(keys[~is_cached], new_ids, new_offsets)

        combined_ids = to_binary_array(
            np.append(cached_ids, new_ids),
            4 * counts_to_offsets(np.append(cached_counts, np.diff(new_offsets))),
        )
        return combined_ids.take(
            np.where(
                is_cached,
                is_cached.cumsum(),
                len(cached_counts) + (~is_cached).cumsum(),
            )
            - 1
        )

    def _ask(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `pieces` and return the concatenated token ids and the offsets that delimit each piece.

        The library's per-call overhead exceeds the cost of a word, so pieces are concatenated wherever they would
        be split again at the same boundary. The tokenizer's offsets then map each token back to its piece.
        """
        start_indices = [
            index
            for index, piece in enumerate(pieces)
            if not (self._cut_at_spaces and index % _CHUNKS_PER_BATCH)
            or piece[0] not in " \n"
            or pieces[index - 1][-1].isspace()
        ]
        joined_pieces = [
            "".join(pieces[start:end])
            for start, end in zip(start_indices, [*start_indices[1:], len(pieces)])
        ]
        encodings = self._tokenizer.encode_batch(
            joined_pieces, add_special_tokens=False
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        offsets = chain.from_iterable(encoding.offsets for encoding in encodings)

        piece_starts = counts_to_offsets([*map(len, pieces)])
        token_starts = np.fromiter(map(itemgetter(0), offsets), np.int64)
        token_starts += np.repeat(
            piece_starts[start_indices], np.fromiter(map(len, encodings), np.int64)
        )
        return token_ids, np.searchsorted(token_starts, piece_starts)


@lru_cache(maxsize=1)
def _build_unicode_space_suffix_table() -> np.ndarray:
    """Build a lookup table that marks the byte pairs ending a non-ASCII whitespace character in UTF-8."""
    is_space_suffix = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x80, 0x10000))):
        is_space_suffix[tuple(character.encode()[-2:])] = True
    return is_space_suffix


def _find_split_points(data: bytes) -> np.ndarray:
    """Return a mask of split points: ASCII whitespace after non-whitespace, and punctuation after a letter."""
    is_non_space, is_letter, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (NON_SPACE, _LETTER, _PUNCTUATION)
    )
    byte_values = np.frombuffer(data, np.uint8)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_non_space[:-1] > is_non_space[1:]
    # Split off only word-final punctuation, to keep the number of distinct pieces it starts small.
    is_split_point[1:-2] |= is_letter[:-2] & is_punctuation[1:-1] & ~is_non_space[2:]
    non_ascii_ends = np.flatnonzero(is_split_point[1:] & (byte_values >= 0x80))
    is_split_point[non_ascii_ends + 1] = ~_build_unicode_space_suffix_table()[
        byte_values[non_ascii_ends - 1], byte_values[non_ascii_ends]
    ]
    return is_split_point
