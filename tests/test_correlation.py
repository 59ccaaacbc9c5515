"""Test panels against hand-computed values and market-wide searches against a full NumPy correlation matrix."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from quotemill.correlation import kernels, market_wide
from quotemill.correlation.hashing import LshConfig
from quotemill.correlation.watchlists import SymbolCollisionError, Watchlists
from quotemill.schemas import COLLECTION_RUNS_SCHEMA, DOUBLE, TEXT, schema
from quotemill.sources.tables import write_dataset
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import day, make_df, make_market


@pytest.fixture(autouse=True)
def small_squares(monkeypatch):
    monkeypatch.setattr(kernels, "_SQUARE_SIDE", 17)


@pytest.fixture(scope="module")
def returns() -> np.ndarray:
    """Generate noisy one-factor returns, scaled copies (a third of all series), and a chain with uncorrelated ends."""
    rng = np.random.default_rng(5)
    factor_returns = rng.normal(size=(240, 90)) + rng.uniform(
        -0.3, 0.9, (240, 1)
    ) * rng.normal(size=90)
    scaled_copies = rng.uniform(0.5, 2, (150, 1)) * rng.normal(size=90)
    chain = [rng.normal(size=90)]
    for _ in range(59):
        chain.append(0.94 * chain[-1] + 0.34 * rng.normal(size=90))
    return rng.permutation(np.vstack([factor_returns, scaled_copies, chain]))


@pytest.fixture(scope="module")
def ids(returns) -> list[str]:
    return [f"asset-{i:03}" for i in range(len(returns))]


@pytest.fixture(scope="module")
def series(spark, returns, ids):
    return make_df(
        spark,
        schema(crypto_id=TEXT, returns=ArrayType(DOUBLE)),
        zip(ids, returns.tolist(), strict=True),
    )


@pytest.mark.parametrize("block_size", [40, 10_000])
def test_top_peers_match_full_correlation_matrix(series, returns, ids, block_size):
    matrix = np.corrcoef(returns)
    np.fill_diagonal(matrix, -2)
    top_k = np.argsort(-matrix.round(9), axis=1, kind="stable")[:, :5]
    expected = [
        (ids[a], rank, ids[b], matrix[a, b])
        for a, peers in enumerate(top_k)
        for rank, b in enumerate(peers, 1)
    ]
    assert_same_rows(
        market_wide.correlated_peers(series, block_size=block_size), expected
    )


def test_tiles_prune_candidates_below_lower_bound(series):
    bounded_df = market_wide.with_correlation_lower_bound(series, 5, block_size=40)
    candidates = (
        market_wide.find_peer_candidates(series, 5, block_size=40)
        .join(bounded_df, "crypto_id")
        .collect()
    )
    expected = [
        row[:3]
        for row in candidates
        if row.floor is None or row.correlation >= row.floor - 1e-9
    ]
    assert len(expected) < len(candidates)
    assert_same_rows(
        market_wide.find_peer_candidates(bounded_df, 5, block_size=40), expected
    )


def test_small_market_returns_fewer_peers(series):
    assert market_wide.correlated_peers(series.limit(1)).isEmpty()
    assert market_wide.correlated_peers(series.limit(4), block_size=1).count() == 4 * 3


def reference_clusters(ids: list[str], returns: np.ndarray) -> list[tuple]:
    adjacency = np.corrcoef(returns) >= 0.9
    reachable = adjacency
    for _ in range(9):
        reachable = reachable.astype(float) @ reachable > 0
    return [
        (ids[n], ids[row.argmax()], int(row.sum()), int(adjacency[n].sum()) - 1)
        for n, row in enumerate(reachable)
    ]


@pytest.mark.parametrize("hashing", [None, LshConfig(miss_rate=1e-6, bucket_size=20)])
def test_clusters_match_connected_components_of_full_adjacency_matrix(
    series, returns, ids, hashing
):
    expected = reference_clusters(ids, returns)
    assert {1, 150} < {size for _, _, size, _ in expected}
    assert_same_rows(
        market_wide.correlation_clusters(series, hashing=hashing, block_size=40),
        expected,
    )


def test_identical_series_are_deduplicated_before_tiling_but_still_count_as_edges(
    series, monkeypatch
):
    rng = np.random.default_rng(2)
    base, other, noise = rng.normal(size=(3, 90))
    returns = rng.permutation(
        [base] * 200 + [base + 0.2 * noise] * 7 + [2 * base] + [other] * 3 + [noise]
    )
    ids = [f"asset-{i:03}" for i in range(len(returns))]
    rows = [
        *zip(ids, returns.tolist(), strict=True),
        ("flat", [1.0] * 90),
        ("flat too", [1.0] * 90),
    ]
    input_counts = []
    apply_to_tiles = market_wide.apply_to_tiles

    def record_input_count(df, *args):
        input_counts.append(df.count())
        return apply_to_tiles(df, *args)

    monkeypatch.setattr(market_wide, "apply_to_tiles", record_input_count)
    clusters_df = market_wide.correlation_clusters(
        make_df(series.sparkSession, series.schema, rows)
    )
    assert_same_rows(
        clusters_df,
        [
            *reference_clusters(ids, returns),
            ("flat", "flat", 1, 0),
            ("flat too", "flat too", 1, 0),
        ],
    )
    assert input_counts == [7]


@pytest.mark.parametrize(
    "sizes", [{}, {"hashing": LshConfig(bucket_size=2), "block_size": 40}]
)
def test_lsh_pairs_are_correct_and_unique_with_high_recall(series, returns, ids, sizes):
    matrix = np.corrcoef(returns)
    true_pairs = {
        (ids[a], ids[b]): matrix[a, b]
        for a, b in np.argwhere(np.triu(matrix, 1) >= 0.9)
    }
    actual = collect_rows(market_wide.find_correlated_pairs(series, **sizes))
    keys = {(a, b) for a, b, _ in actual}
    assert len(keys) == len(actual)
    assert_same_rows(actual, [(*pair, true_pairs[pair]) for pair in keys])
    weaker_pairs = {
        pair for pair, correlation in true_pairs.items() if correlation < 0.99
    }
    assert len(weaker_pairs - keys) <= 0.05 * len(weaker_pairs)
    assert set(true_pairs) - weaker_pairs <= keys
    assert {
        (a, b)
        for a, b, _ in collect_rows(
            market_wide.find_correlated_pairs(series.repartition(3), **sizes)
        )
    } == keys


def test_factor_loadings_match_leading_eigenvector_of_full_matrix(series, returns, ids):
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(returns))
    loadings = (
        eigenvectors[:, -1]
        * np.sign(eigenvectors[:, -1].sum())
        * np.sqrt(eigenvalues[-1])
    )
    expected = [
        (crypto_id, loading, eigenvalues[-1] / len(ids))
        for crypto_id, loading in zip(ids, loadings, strict=True)
    ]
    assert_same_rows(market_wide.factor_loadings(series), expected)


def test_recent_returns_exclude_partial_period_and_constant_series(spark):
    market = make_market(
        spark,
        gaps=[4, None, None, 8, 0, 2],
        late=[None, None, 1, 2, 3, 4],
        gone=[1, 2, 3, 4, 5],
        flat=[7] * 6,
    )
    assert collect_rows(market_wide.recent_returns(market, days=4)) == [
        ("gaps", [0.0, 1.0, 0.0, -0.75])
    ]


def test_shortest_history_limits_observations_for_all_pairs(spark):
    market = make_market(
        spark,
        a=[n * n + 1 for n in range(10)],
        flat=[5] * 10,
        young=[None] * 6 + [1, 2, 3, 5],
    )
    matrix = Watchlists(market).return_correlation().collect()
    assert [cell.observations for cell in matrix] == [3] * 9
    assert all(
        (cell.correlation is None) == ("flat" in (cell.crypto_id_a, cell.crypto_id_b))
        for cell in matrix
    )


def test_prices_are_forward_filled_and_dates_after_zero_price_are_dropped(spark):
    market = make_market(spark, a=[1, 2, 4, 8, 16], b=[1, 0, None, 3])
    expected = [
        (0, "a", day(1), 1.0),
        (0, "b", day(1), -1.0),
        (0, "a", day(4), 1.0),
        (0, "b", day(4), 0.0),
    ]
    assert_same_rows(Watchlists(market).aligned_returns(), expected)


def test_gap_drops_two_dates_without_forward_fill(spark):
    market = make_market(spark, a=[1, 2, 4, 8, 16], b=[1, 3, None, 2, 1])
    expected = [
        (0, "a", day(1), 1.0),
        (0, "b", day(1), 2.0),
        (0, "a", day(4), 1.0),
        (0, "b", day(4), -0.5),
    ]
    assert_same_rows(Watchlists(market, carry_prices=False).aligned_returns(), expected)


def test_watchlist_correlation_is_unchanged_by_tiling(awkward_feed):
    watchlists = Watchlists(awkward_feed.market(), awkward_feed.collection_runs())
    assert_same_rows(
        watchlists.return_correlation(block_size=1), watchlists.return_correlation()
    )


def test_wide_panel_has_one_column_per_symbol_and_rejects_collisions(spark):
    assets = [("a", "A.B", "One"), ("b", "S", "Two"), ("c", "S", "Three")]
    runs_df = make_df(
        spark,
        COLLECTION_RUNS_SCHEMA,
        [{"run_id": 1, "cryptos": ["b", "a"]}, {"run_id": 2, "cryptos": ["b", "c"]}],
    )
    watchlists = Watchlists(
        make_market(spark, assets, a=[1, None], b=[2, 3], c=[None, 4]), runs_df
    )
    panel_df = watchlists.wide_panel(1)
    assert (panel_df.columns, collect_rows(panel_df)) == (
        ["date", "A.B", "S"],
        [(day(0), 1.0, 2.0), (day(1), None, 3.0)],
    )
    assert collect_rows(watchlists.symbol_clashes()) == [(2, "S", 1, day(1))]
    with pytest.raises(SymbolCollisionError, match="'S'"):
        watchlists.wide_panel(2)


def test_wide_panel_is_writable_with_many_columns_and_case_insensitive_collisions(
    spark, tmp_path
):
    symbols = ["ABC", "DATE", "abc", "abc_2", *(f"s{i:04}" for i in range(1001))]
    market = make_market(
        spark,
        [(sym, sym, sym) for sym in symbols],
        **{sym: [n] for n, sym in enumerate(symbols)},
    )
    saved_df = write_dataset(Watchlists(market).wide_panel(), str(tmp_path), "panel")
    assert saved_df.columns == ["date", "ABC", "DATE_2", "abc_3", *symbols[3:]]
    assert collect_rows(saved_df) == [(day(0), *range(len(symbols)))]
