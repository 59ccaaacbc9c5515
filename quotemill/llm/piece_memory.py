"""Per-worker cache of token ids for short text pieces, backed by fixed-size flat arrays."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm.batches import flatten_bytes
from quotemill.llm.words import GOLDEN_GAMMA, mix64

# A key holds a piece's bytes followed by its length. A record holds a token count followed by the token ids.
_KEY_BYTES = 32
_RECORD_IDS = 15
_KEY_BYTE_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)
_HASH_MULTIPLIERS = np.cumprod(np.full(_KEY_BYTES // 8, GOLDEN_GAMMA))
_SLOTS_PER_PIECE = 4


def piece_keys(pieces: pa.Array) -> np.ndarray:
    """Return a fixed-width cache key for each piece, as a row of bytes. Pieces must be non-empty."""
    data, offsets = flatten_bytes(pieces)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = _gather_windows(
        np.frombuffer(data, np.uint8), offsets[:-1], _KEY_BYTES
    ) & _KEY_BYTE_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys


class PieceCache:
    """FIFO cache of up to `capacity` pieces, using 80 bytes per piece when token ids fit in 16 bits.

    Keys are compared in full, so a cache hit is always correct. A piece that is too long, has too many token ids or
    was evicted by a hash collision is a cache miss.
    """

    def __init__(self, capacity: int, greatest_id: int):
        self._keys = np.zeros((capacity, _KEY_BYTES), np.uint8)
        self._records = np.zeros(
            (capacity, 1 + _RECORD_IDS), np.min_scalar_type(greatest_id)
        )
        self._entries = np.zeros(_SLOTS_PER_PIECE * capacity, np.int32)
        self._written = 0

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up `keys` and return a hit mask, the concatenated token ids of the hits, and the token count per hit."""
        entries = self._entries[self._slots(keys)]
        is_hit = (
            self._keys.take(entries, axis=0).view(np.uint64) == keys.view(np.uint64)
        ).all(axis=1)
        records = self._records.take(entries[is_hit], axis=0)
        return (
            is_hit,
            records[:, 1:][np.arange(_RECORD_IDS) < records[:, :1]].astype(np.int32),
            records[:, 0],
        )

    def learn(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Cache each key's token `ids`, delimited by `offsets`, evicting the oldest entries."""
        counts = np.diff(offsets)
        capacity = len(self._keys)
        cacheable = np.flatnonzero(
            (keys[:, -1] < _KEY_BYTES) & (counts <= _RECORD_IDS)
        )[:capacity]
        entries = (self._written + np.arange(len(cacheable))) % capacity
        self._keys[entries] = keys[cacheable]
        self._records[entries] = np.column_stack(
            (counts[cacheable], _gather_windows(ids, offsets[cacheable], _RECORD_IDS))
        )
        self._entries[self._slots(keys[cacheable])] = entries
        self._written += len(cacheable)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return mix64(mix64(keys.view(np.uint64)) @ _HASH_MULTIPLIERS) % len(
            self._entries
        )


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]
