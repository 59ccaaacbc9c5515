"""What a task does with one tile of series. This module imports nothing from the package."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Series are multiplied so many by so many at a time, which bounds memory and stays near the CPU cache.
_SQUARE_SIDE = 512
# Peers are ranked by their correlation to nine places, so that rounding noise does not order copies.
RANKING_SCALE = 1e9
_NO_PEER = -(2**62)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(lists))
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def standardize_rows(returns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Each series centred and scaled to length 1, so a dot product is a Pearson correlation.

    A series that is constant or too short to vary becomes all zeros.
    """
    matrix = as_matrix(returns)
    shifted = matrix - matrix[:, :1]
    centred = shifted - shifted.sum(axis=1, keepdims=True) / max(matrix.shape[1], 1)
    length = np.linalg.norm(centred, axis=1, keepdims=True)
    return np.divide(centred, length, out=np.zeros_like(centred), where=length > 0)


class Tile:
    """The series of two blocks, or of one block on the diagonal, numbered in ascending order of id."""

    def __init__(self, series: pa.Table):
        self.series = series.sort_by("crypto_id")
        self.units = standardize_rows(self.series["returns"])
        low = series["low_block"][0].as_py()
        high = series["high_block"][0].as_py()
        block = self.series["block"].to_numpy()
        self.left = np.flatnonzero(block == low)
        self.right = np.flatnonzero(block == high)
        self.is_diagonal = low == high

    def take(self, column: str, members: np.ndarray) -> pa.Array:
        return self.series[column].take(members).combine_chunks()

    def squares(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """`(rows, columns, correlations)` that cover each pair once, or twice where `rows is columns`."""
        lefts = _split_into_chunks(self.left)
        for number, rows in enumerate(lefts):
            own = self.units[rows]
            for columns in (
                lefts[number:] if self.is_diagonal else _split_into_chunks(self.right)
            ):
                yield rows, columns, own @ self.units[columns].T

    def squares_both_ways(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """As `squares`, with every ordered pair once. The mirror image of a square is not multiplied again."""
        for rows, columns, correlations in self.squares():
            yield rows, columns, correlations
            if rows is not columns:
                yield columns, rows, correlations.T

    def pairs(
        self, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """`(smaller member, greater member, correlation)` for each pair at or above `threshold`.

        Hashed series meet in several bands. Such a pair belongs to the first, so it too comes only once.
        """
        is_hashed = "earlier_buckets" in self.series.column_names
        earlier_bands = as_matrix(self.series["earlier_buckets"]).T if is_hashed else []
        for rows, columns, correlations in self.squares():
            cells = np.flatnonzero(correlations >= threshold)
            a = rows[cells // len(columns)]
            b = columns[cells % len(columns)]
            is_new = a < b if rows is columns else np.full(len(cells), True)
            for buckets in earlier_bands:
                is_new &= buckets[a] != buckets[b]
            a, b = a[is_new], b[is_new]
            yield np.minimum(a, b), np.maximum(a, b), correlations.ravel()[
                cells[is_new]
            ].clip(-1, 1)


def wrap_arrow_kernel(kernel: Callable[[Tile], Iterator[dict]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(Tile(pa.Table.from_batches(batches))):
            yield pa.record_batch(columns)

    return run


def all_cells(tile: Tile) -> Iterator[dict]:
    """The tile's part of a run's correlation matrix, null wherever either series does not vary."""
    is_flat = ~tile.units.any(axis=1)
    for rows, columns, correlations in tile.squares_both_ways():
        a = np.repeat(rows, len(columns))
        b = np.tile(columns, len(rows))
        cells = np.where(a == b, 1.0, correlations.ravel().clip(-1, 1))
        yield {
            "run_id": tile.take("run_id", a),
            "crypto_id_a": tile.take("crypto_id", a),
            "crypto_id_b": tile.take("crypto_id", b),
            "symbol_a": tile.take("symbol", a),
            "symbol_b": tile.take("symbol", b),
            "observations": np.full(len(a), tile.units.shape[1]),
            "correlation": pa.array(cells, mask=is_flat[a] | is_flat[b]),
        }


def best_peers(tile: Tile, count: int) -> Iterator[dict]:
    """Each series' `count` best peers in the tile, but none below its `floor`, if the series have one.

    A peer's key has its score in the high half and its number taken off, so the smaller id wins a tie.
    """
    best = np.full((len(tile.units), count), _NO_PEER)
    has_floor = "floor" in tile.series.column_names
    needed = (
        tile.series["floor"].fill_null(-1).to_numpy().copy()
        if has_floor
        else np.full(len(best), -1.0)
    )
    for rows, columns, correlations in tile.squares_both_ways():
        # The margin lets through what ties with the needed correlation once both are rounded.
        reaches = correlations >= needed[rows, None] - 2 / RANKING_SCALE
        if rows is columns:
            np.fill_diagonal(reaches, False)
        gaining = np.flatnonzero(reaches.any(axis=1))
        members = rows[gaining]
        keys = (
            np.rint(correlations[gaining] * RANKING_SCALE).astype(np.int64) << 32
        ) - columns
        offered = np.hstack(
            [best[members], np.where(reaches[gaining], keys, _NO_PEER - 1 - columns)]
        )
        best[members] = np.partition(offered, -count, axis=1)[:, -count:]
        needed[members] = np.maximum(
            needed[members], (best[members, 0] >> 32) / RANKING_SCALE
        )
    members, places = np.nonzero(best > _NO_PEER)
    peers = -best[members, places] & 0xFFFFFFFF
    yield {
        "crypto_id": tile.take("crypto_id", members),
        "peer_id": tile.take("crypto_id", peers),
        "correlation": np.einsum(
            "ij,ij->i", tile.units[members], tile.units[peers]
        ).clip(-1, 1),
    }


def spanning_links(tile: Tile, threshold: float) -> Iterator[dict]:
    """Each linked series' number of links in the tile, and the smallest id that they connect it to.

    A link counts once for each of the `copies` that its other end stands for. A crowd of near copies has a quadratic
    number of links, but leaves here as one row per series.
    """
    size = len(tile.units)
    copies = tile.series["copies"].to_numpy()
    links = np.zeros(size, dtype=np.int64)
    root = np.arange(size)
    for a, b, _ in tile.pairs(threshold):
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while (apart := root[a] != root[b]).any():
            a, b = root[a[apart]], root[b[apart]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    linked = np.flatnonzero(links)
    yield {
        "crypto_id": tile.take("crypto_id", linked),
        "linked_id": tile.take("crypto_id", root[linked]),
        "links": links[linked],
    }


def strong_pairs(tile: Tile, threshold: float) -> Iterator[dict]:
    """The pairs at or above `threshold`, with the smaller id first."""
    for a, b, correlations in tile.pairs(threshold):
        yield {
            "crypto_id_a": tile.take("crypto_id", a),
            "crypto_id_b": tile.take("crypto_id", b),
            "correlation": correlations,
        }


def _split_into_chunks(members: np.ndarray) -> list[np.ndarray]:
    return [
        members[start : start + _SQUARE_SIDE]
        for start in range(0, len(members), _SQUARE_SIDE)
    ]
