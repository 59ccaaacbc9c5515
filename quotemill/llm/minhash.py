"""Shingle sets and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from quotemill.llm.words import counts_to_offsets, pieces, hash_with_salt, mix64


@dataclass(frozen=True)
class MinHash:
    """Compares texts as sets of `shingle_words`-word shingles, matching at a Jaccard similarity of `threshold` or more.

    A signature stores the low `bits` bits of each of `hashes` MinHash values. The LSH band size and the estimate cutoff
    are chosen so that each has a false negative rate of at most `miss_rate` for pairs exactly at the threshold, and a
    lower rate for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    miss_rate: float = 3e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.hashes <= 0
            or self.hashes % 64
            or not 1 <= self.bits <= 8
        ):
            raise ValueError(
                "Need a threshold above 0 and up to 1, hashes in multiples of 64, and 1 to 8 bits"
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def band_size(self) -> int:
        """The largest LSH band size that satisfies `miss_rate`. Larger bands produce fewer false positives."""
        sizes = range(1, self.hashes + 1)
        return max(
            (
                n
                for n in sizes
                if (1 - self.threshold**n) ** (self.hashes // n) <= self.miss_rate
            ),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The minimum accepted similarity estimate, derived from the binomial tail for a pair at the threshold."""
        n = self.hashes
        p_diff = (1 - self.threshold) * (1 - 2.0**-self.bits)
        cdf = accumulate(
            math.comb(n, k) * (1 - p_diff) ** k * p_diff ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            sum(probability <= self.miss_rate for probability in cdf)
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and the offsets that delimit the texts.

        Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than `shingle_words`
        words produces one shingle. Long texts are processed in chunks, so they use little memory beyond their hashes.
        """
        hash_chunks = [np.empty(0, np.uint64)]
        sizes = np.zeros(len(texts), np.int64)
        for row, words, overlap, is_partial in pieces(texts, self.shingle_words - 1):
            is_whole_text = not is_partial and not (overlap and sizes[row])
            starts = np.flatnonzero(
                (words.remaining >= self.shingle_words)
                | ((words.positions == 0) & is_whole_text)
            )
            hash_chunks.append(words.ngrams(self.shingle_words)[starts])
            sizes[row : row + len(words.counts)] += np.diff(
                np.searchsorted(starts, words.bounds)
            )
        values = np.concatenate(hash_chunks)
        offsets = counts_to_offsets(sizes)
        hash_chunks.clear()
        for start, stop in pairwise(offsets.tolist()):
            values[start:stop].sort()
        is_first_occurrence = np.append(values != np.roll(values, 1), True)
        is_first_occurrence[offsets] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return values[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per shingle set with its minimum under each permutation, using zeros for an empty set."""
        values = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_values = np.zeros((len(offsets) - 1, self.hashes), np.uint64)
        for i, multiplier in enumerate(
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        ):
            min_values[non_empty, i] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        # A product's low bits depend only on the low bits of its factors, so rehash before truncating to b bits.
        return hash_with_salt(min_values, np.arange(self.hashes))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each row of minima."""
        n_bands = self.hashes // self.band_size
        return (
            minima[:, : n_bands * self.band_size]
            .reshape(len(minima), n_bands, self.band_size)
            .sum(2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words, with one bit plane per bit."""
        low_bytes = minima.astype(np.uint8)
        return np.stack(
            [np.packbits(low_bytes & (1 << bit), axis=1) for bit in range(self.bits)], 1
        ).view(np.uint64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each signature pair from the number of minima that differ in any bit."""
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            1, dtype=np.int64
        )
        return self._corrected(self.hashes - n_mismatches)

    def is_match(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold using integer arithmetic, so that a pair exactly at the threshold matches."""
        return (
            intersection * self.exact_threshold.denominator
            >= union * self.exact_threshold.numerator
        )

    def _corrected(self, n_matches):
        """Estimate similarity, correcting for low-bit collisions between unequal minima (probability `2 ** -bits`)."""
        p_collision = 2.0**-self.bits
        return (n_matches / self.hashes - p_collision) / (1 - p_collision)
