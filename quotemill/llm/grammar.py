"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. The original algorithm replaces one pair
at a time; here, each pass replaces every occurrence that is more frequent than both pairs overlapping it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quotemill.llm.words import counts_to_offsets

# A rule stores two symbols and a length, and each use of it saves one symbol.
MIN_USES = 4
# Stop once a pass shortens the sequence by no more than this fraction.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `terminals` are token ids. Symbol `terminals + n` expands to `lefts[n]`
    followed by `rights[n]`, for a total of `lengths[n]` token ids. `sequence` expands to the whole shard.
    """

    terminals: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(
        cls, token_ids: np.ndarray, min_uses: int = MIN_USES, min_gain: float = MIN_GAIN
    ) -> "Grammar":
        sequence = token_ids.astype(np.int32)
        terminals = int(sequence.max(initial=0)) + 1
        lefts = rights = np.empty(0, np.int32)
        sizes = np.ones(terminals, np.int32)
        candidates = np.arange(len(sequence) - 1)
        while len(candidates) >= min_uses:
            previous_length = len(sequence)
            frequent_positions, counts = _filter_frequent_pairs(
                *_group_positions_by_pair(sequence, candidates, len(sizes)), min_uses
            )
            positions, use_counts = _select_non_overlapping_pairs(
                frequent_positions, counts, previous_length, min_uses
            )
            first_positions = positions[counts_to_offsets(use_counts)[:-1]]
            left = sequence[first_positions]
            right = sequence[first_positions + 1]
            sequence[positions] = np.repeat(
                np.arange(len(sizes), len(sizes) + len(use_counts), dtype=np.int32),
                use_counts,
            )
            sequence[positions + 1] = -1
            candidates = _positions_to_recount(sequence, frequent_positions, positions)
            sequence = sequence.compress(sequence >= 0)
            lefts = np.append(lefts, left)
            rights = np.append(rights, right)
            sizes = np.append(sizes, sizes[left] + sizes[right])
            if len(positions) <= min_gain * previous_length:
                break
        return cls(terminals, lefts, rights, sizes[terminals:], sequence)

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the token ids in `[start, stop)`, using rule lengths to expand only the symbols in that range."""
        start = max(start, 0)
        stop = len(self) if stop is None else min(stop, len(self))
        token_ids = np.empty(max(stop - start, 0), "<u4")
        if not len(token_ids):
            return token_ids
        first = np.searchsorted(self._offsets, start, "right") - 1
        end = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:end]
        positions = self._offsets[first:end] - start
        needs_clipping = positions[0] < 0 or self._offsets[end] > stop
        while len(symbols):
            if needs_clipping:
                overlaps_range = (positions < len(token_ids)) & (
                    positions + self._sizes[symbols] > 0
                )
                symbols = symbols[overlaps_range]
                positions = positions[overlaps_range]
            # A nonterminal written here is overwritten by its first token id in a later iteration.
            token_ids[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminal_indices] - self.terminals
            positions = positions[nonterminal_indices]
            left = self.lefts[rules]
            symbols = np.append(left, self.rights[rules])
            positions = np.append(positions, positions + self._sizes[left])
        return token_ids

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.append(np.ones(self.terminals, np.int32), self.lengths)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return counts_to_offsets(self._sizes[self.sequence])


def pack_integers(values: np.ndarray) -> bytes:
    """Bit-pack integers as a 4-byte count, a 1-byte bit width, the low byte planes and then the high bit planes."""
    width = int(values.max(initial=0)).bit_length()
    byte_aligned_width = width - width % 8
    planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, byte_aligned_width, 8)
    ]
    planes += [
        np.packbits(values & (1 << bit) != 0)
        for bit in range(byte_aligned_width, width)
    ]
    return b"".join([len(values).to_bytes(4, "little"), bytes([width]), *planes])


def unpack_integers(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:4], "little")
    width = data[4]
    planes = np.frombuffer(data, np.uint8)[5:]
    byte_planes, bit_planes = np.split(planes, [count * (width // 8)])
    values = np.zeros(count, np.int32)
    for byte, plane in enumerate(byte_planes.reshape(width // 8, count)):
        values |= plane.astype(np.int32) << 8 * byte
    for bit, plane in enumerate(
        bit_planes.reshape(width % 8, (count + 7) // 8), width - width % 8
    ):
        values |= np.unpackbits(plane, count=count).astype(np.int32) << bit
    return values


def _positions_to_recount(
    sequence: np.ndarray, frequent_positions: np.ndarray, replaced_positions: np.ndarray
) -> np.ndarray:
    """Return the start positions, after compaction, of pairs that were frequent or contain a new symbol.

    Other pairs can be skipped because an infrequent pair never becomes frequent.
    """
    is_candidate = np.zeros(len(sequence), bool)
    is_candidate[frequent_positions] = is_candidate[
        np.maximum(replaced_positions - 1, 0)
    ] = True
    return np.flatnonzero(is_candidate.compress(sequence >= 0)[:-1])


def _select_non_overlapping_pairs(
    positions: np.ndarray, counts: np.ndarray, length: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-overlapping `positions` of frequent pairs, grouped by pair, and the count for each pair."""
    if not len(counts):
        return positions, counts
    # Infrequent pairs have rank 0. All other ranks are unique, so adjacent pairs tie only within a run of one symbol.
    pair_ranks = np.empty(len(counts), np.int32)
    pair_ranks[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
    padded_ranks = np.zeros(length + 1, np.int32)
    previous_rank = padded_ranks[:-2]
    rank = padded_ranks[1:-1]
    next_rank = padded_ranks[2:]
    rank[positions] = np.repeat(pair_ranks, counts)

    should_replace = (rank >= previous_rank) & (rank >= next_rank)
    run_positions = np.flatnonzero((rank == previous_rank) & (rank > 0))
    run_start = np.maximum.accumulate(
        np.where(np.diff(run_positions, prepend=-1) > 1, run_positions - 1, 0)
    )
    should_replace[run_positions[(run_positions - run_start) % 2 == 1]] = False

    is_selected = should_replace[positions]
    return _filter_frequent_pairs(
        positions.compress(is_selected),
        np.add.reduceat(is_selected, counts_to_offsets(counts)[:-1], dtype=np.int32),
        min_uses,
    )


def _group_positions_by_pair(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sequence.take(positions).astype(np.int64)
    pairs *= n_symbols
    pairs += sequence[1:].take(positions)
    position_bits = len(sequence).bit_length()
    if n_symbols**2 << position_bits < 1 << 63:
        # Packing the position into the low bits and sorting in place is several times faster than argsort.
        pairs <<= position_bits
        pairs |= positions
        pairs.sort()
        positions = pairs & ((1 << position_bits) - 1)
        pairs >>= position_bits
    else:
        order = np.argsort(pairs, kind="stable")
        positions, pairs = positions[order], pairs[order]
    return positions, np.diff(
        np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1], [True])))
    )


def _filter_frequent_pairs(
    positions: np.ndarray, counts: np.ndarray, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    is_frequent = counts >= min_uses
    return positions.compress(np.repeat(is_frequent, counts)), counts.compress(
        is_frequent
    )
