"""Compute words, word hashes, n-grams and winnowing fingerprints for a batch of texts, as flat NumPy arrays."""

import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.batches import SLICE_BYTES, to_binary_array, flatten_bytes


def build_byte_mask_table(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = build_byte_mask_table(rb"[^\x20\x09-\x0D]")
# Every non-ASCII character counts as a letter.
ALPHANUMERIC = build_byte_mask_table(rb"[0-9A-Za-z\x80-\xFF]")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LOW_32_BITS_MASK = _LOW_BYTE_MASKS[4]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_with_salt(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each value with a small integer salt, such as its position."""
    return mix64(values + salts.astype(np.uint64) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


class Words:
    """The words in a batch of texts, indexed as one flat sequence. Null texts have no words.

    A word is a run of the bytes marked in `word_mask`. With `fold_case`, A to Z are lowercased first.
    """

    def __init__(
        self, texts: pa.Array, word_mask: bytes = NON_SPACE, fold_case: bool = True
    ):
        data, self.text_bounds = flatten_bytes(texts)
        self.data = data.lower() if fold_case else data
        is_word_byte = np.frombuffer(self.data.translate(word_mask), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return -concat_ranges(-self.counts, self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word: the sum of its 8-byte block hashes, salted by the remaining length."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return hash_with_salt(
                blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)],
                remaining_bytes,
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_indices] - 1) >> 3
        word_indices = np.repeat(long_indices, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
        )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as a binary array."""
        word_and_gap_offsets = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        return (
            to_binary_array(self.data, word_and_gap_offsets)
            .take(2 * indices)
            .cast(pa.binary())
        )

    def ngrams(self, n: int, values: np.ndarray | None = None) -> np.ndarray:
        """Return the hash of the `n`-gram starting at each word, truncated at the end of its text.

        If given, `values` is used instead of the word hashes.
        """
        padded_indices = np.arange(len(self)) + self.owners * (n - 1)
        padded = np.zeros(len(self) + (len(self.counts) + 1) * (n - 1), np.uint64)
        padded[padded_indices] = self.hashes if values is None else values
        ngram_hashes = padded[: len(padded) - n + 1].copy()
        for shift in range(1, n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += padded[shift : shift + len(ngram_hashes)]
        return mix64(ngram_hashes[padded_indices])

    def winnow(self, ngram_size: int, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of the minimum-hash n-gram in each window of `span` words.

        The selection depends only on the words in the window, so two texts that share `span` consecutive words share
        a fingerprint at the same position within them (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
        """
        _, anchor_indices, ngram_hashes = self.anchors(ngram_size, span)
        anchor_indices = anchor_indices[
            np.flatnonzero(np.diff(anchor_indices, prepend=-1) != 0)
        ]
        return anchor_indices, ngram_hashes[anchor_indices]

    def anchors(
        self, ngram_size: int, span: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start of each `span`-word window, the start of its minimum-hash n-gram, and all n-gram hashes."""
        ngram_hashes = self.ngrams(ngram_size)
        ngrams_per_window = span - ngram_size + 1
        # Pack the word index into the low 32 bits, so the minimum also gives its position and ties go to the leftmost.
        keys = np.pad(
            (ngram_hashes & ~_LOW_32_BITS_MASK) | np.arange(len(self), dtype=np.uint64),
            (0, ngrams_per_window),
        )
        min_keys = keys[: len(self)].copy()
        for shift in range(1, ngrams_per_window):
            np.minimum(min_keys, keys[shift : shift + len(self)], out=min_keys)
        window_starts = np.flatnonzero(self.remaining >= span)
        return (
            window_starts,
            (min_keys[window_starts] & _LOW_32_BITS_MASK).view(np.int64),
            ngram_hashes,
        )


class WordChunk(NamedTuple):
    """A chunk of `words` from the texts starting at index `first`.

    `seen` is the number of words that overlap the previous chunk. `is_cut` is true if the text continues in the next.
    """

    first: int
    words: Words
    seen: int = 0
    is_cut: bool = False


def pieces(
    texts: pa.Array, overlap: int, word_mask: bytes = NON_SPACE, fold_case: bool = True
) -> Iterator[WordChunk]:
    """Yield the words of `texts` in chunks of bounded size.

    Short texts share a chunk. A long text is split at word boundaries, and each later chunk starts with up to `overlap`
    words from before the split. Every run of `overlap` + 1 words therefore ends past the overlap in exactly one chunk.
    """
    delimiter_pattern = re.compile(
        b"[%s]|\\Z"
        % re.escape(bytes(value for value in range(256) if not word_mask[value]))
    )
    next_index = 0
    for long_index in np.flatnonzero(
        pc.binary_length(texts).fill_null(0).to_numpy() > SLICE_BYTES
    ).tolist():
        if next_index < long_index:
            yield WordChunk(
                next_index, Words(texts[next_index:long_index], word_mask, fold_case)
            )
        data = memoryview(texts[long_index].as_buffer()).cast("B")
        start = 0
        overlap_words = []
        while start < len(data):
            stop = delimiter_pattern.search(data, start + SLICE_BYTES).start()
            words = Words(
                pa.array(
                    [b" ".join([*overlap_words, data[start:stop]])], pa.large_binary()
                ),
                word_mask,
                fold_case,
            )
            yield WordChunk(long_index, words, len(overlap_words), stop < len(data))
            overlap_indices = range(max(len(words) - overlap, 0), len(words))
            start = stop
            overlap_words = [
                words.data[words.starts[index] : words.ends[index]]
                for index in overlap_indices
            ]
        next_index = long_index + 1
    if next_index < len(texts):
        yield WordChunk(next_index, Words(texts[next_index:], word_mask, fold_case))
