"""Tests that validate the models against NumPy reference implementations and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill import Market
from quotemill.models import anomalies, direction, regression, segments, volatility
from quotemill.schemas import DOUBLE, PRICES_SCHEMA, TEXT, schema
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import prices_from_returns, day, make_df, make_market, prices_of

PROFILES = schema(crypto_id=TEXT, mean_return=DOUBLE, volatility=DOUBLE)


@pytest.fixture(params=["sample_feed", "awkward_feed"])
def feed(request):
    return request.getfixturevalue(request.param)


def to_indexed_pandas(df) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas(date_as_object=False)
        .set_index(["crypto_id", "date"])
        .sort_index()
    )


def compute_clipped_returns(feed) -> tuple[pd.Series, pd.Series]:
    """Compute each price's clipped percentage return and its age in days relative to the latest date."""
    prices = to_indexed_pandas(feed.prices()).price_usd
    returns = (
        (prices / prices.groupby("crypto_id").shift().replace(0, np.nan) - 1) * 100
    ).clip(-20, 20)
    dates = prices.index.to_frame().date
    return returns, (dates.max() - dates).dt.days


def test_direction_model_matches_l2_logistic_regression_fitted_on_earlier_dates(
    feed, tmp_path
):
    returns, age_days = compute_clipped_returns(feed)
    examples = pd.concat(
        [returns.groupby("crypto_id").shift(lag) for lag in range(4)], axis=1
    ).dropna()
    labels = examples.iloc[:, 0].to_numpy() > 0
    features = np.c_[np.ones(len(examples)), examples.iloc[:, 1:]]
    train_mask = (age_days[examples.index] >= 30).to_numpy()
    x = features[train_mask]
    y = labels[train_mask]
    weights = np.zeros(4)
    ridge = np.diag([0, 0.01, 0.01, 0.01])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(x) + ridge,
            x.T @ (p - y) / len(x) + ridge @ weights,
        )

    scores = to_indexed_pandas(
        direction.predict_direction(feed.market(), str(tmp_path))
    )
    assert scores.index.equals(examples.index[~train_mask])
    assert list(scores.went_up) == list(labels[~train_mask])
    assert np.allclose(
        scores.probability_up,
        1 / (1 + np.exp(-features[~train_mask] @ weights)),
        atol=1e-4,
    )
    evaluation = feed.spark.read.parquet(f"{tmp_path}/evaluation").first()
    assert evaluation.accuracy == pytest.approx(
        (scores.went_up == (scores.probability_up > 0.5)).mean()
    )


def test_direction_predictions_are_null_when_prices_only_rise(spark, tmp_path):
    scores = direction.predict_direction(
        make_market(spark, a=range(1, 51)), str(tmp_path)
    )
    assert (
        collect_rows(scores.select("went_up", "probability_up", "predicted_up"))
        == [(True, None, None)] * 30
    )


def test_volatility_forecast_beats_naive_baseline(feed, tmp_path):
    returns, age_days = compute_clipped_returns(feed)
    windows = pd.concat(
        {
            offset: returns.groupby("crypto_id").shift(-offset)
            for offset in range(-29, 8)
        },
        axis=1,
    )
    windows = windows[age_days < 30].dropna()

    forecasts = to_indexed_pandas(
        volatility.forecast_volatility(feed.market(), str(tmp_path))
    )
    assert forecasts.index.equals(windows.index)
    assert np.allclose(forecasts.recent_volatility, windows.loc[:, -6:0].std(axis=1))
    assert np.allclose(forecasts.actual_volatility, windows.loc[:, 1:7].std(axis=1))
    assert forecasts.predicted_volatility.min() >= 0
    rmse = np.sqrt((forecasts.sub(forecasts.actual_volatility, axis=0) ** 2).mean())
    assert rmse.predicted_volatility <= 0.95 * rmse.recent_volatility
    expected = [(len(forecasts), rmse.predicted_volatility, rmse.recent_volatility)]
    assert_same_rows(feed.spark.read.parquet(f"{tmp_path}/evaluation"), expected)


def test_volatility_forecast_has_no_lookahead_bias(awkward_feed, tmp_path):
    def collect_forecasts_until(cutoff_date, prices):
        forecasts = volatility.forecast_volatility(
            Market(awkward_feed.assets(), prices), str(tmp_path)
        )
        return collect_rows(
            forecasts.where(F.col("date") <= cutoff_date).drop("actual_volatility")
        )

    perturbed_price = F.col("price_usd") * F.when(
        F.col("date") > day(110), F.dayofweek("date")
    ).otherwise(1)
    expected = collect_forecasts_until(day(110), awkward_feed.prices())
    assert expected
    assert_same_rows(
        collect_forecasts_until(
            day(110), awkward_feed.prices().withColumn("price_usd", perturbed_price)
        ),
        expected,
    )


@pytest.mark.parametrize("prices", [[100 + n % 3 for n in range(45)], [1.0] * 100])
def test_forecast_falls_back_to_recent_volatility_without_usable_training_data(
    spark, tmp_path, prices
):
    forecasts = volatility.forecast_volatility(
        make_market(spark, a=prices), str(tmp_path)
    ).collect()
    assert forecasts
    assert all(row.predicted_volatility == row.recent_volatility for row in forecasts)


def test_outlook_estimates_true_volatility_better_than_trailing_week(spark, tmp_path):
    rng = np.random.default_rng(8)
    true_volatility = {f"asset-{i}": rng.uniform(0.5, 7) for i in range(60)}
    series = {
        name: prices_from_returns(rng.normal(0, sigma / 100, 119))
        for name, sigma in true_volatility.items()
    }
    ineligible = {
        "young": [None] * 100 + [1, 2] * 10,
        "delisted": [1, 2] * 50,
        "hit-zero": [1, 2] * 55 + [0] + [1] * 9,
    }
    outlook = volatility.volatility_outlook(
        make_market(spark, **series, **ineligible), str(tmp_path)
    ).collect()
    assert {(row.crypto_id, row.date) for row in outlook} == {
        (name, day(119)) for name in true_volatility
    }

    def compute_mae(column: str) -> float:
        return np.mean(
            [abs(row[column] - true_volatility[row.crypto_id]) for row in outlook]
        )

    assert compute_mae("predicted_volatility") < 0.6 * compute_mae("recent_volatility")


def test_segments_are_compact_ordered_deterministic_and_saved(feed, tmp_path):
    profiles = segments.compute_risk_profiles(feed.market())
    segmented = segments.segment_assets(profiles, str(tmp_path))
    assets = segmented.toArrow().to_pandas().set_index("crypto_id").sort_index()
    returns, age_days = compute_clipped_returns(feed)
    expected = (
        returns[age_days <= 90]
        .groupby("crypto_id")
        .agg(["mean", "std", "count"])
        .query("count >= 30")
    )
    features = assets[list(segments.FEATURES)]
    assert np.allclose(features, expected[["mean", "std"]])

    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(assets.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(assets.groupby("segment").volatility.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]
    assert (squared_distances.argmin(axis=1) + 1 == assets.segment).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= (scaled_features**2).sum().sum() / 2
    assert_same_rows(
        feed.spark.read.parquet(f"{tmp_path}/centres"), centroids.itertuples()
    )
    assert_same_rows(
        segments.segment_assets(profiles.repartition(5), str(tmp_path)), segmented
    )


@pytest.mark.parametrize(
    "levels", [[2.0], [0.1] * 9, [3.0, 1.0] * 5, [0.0] * 500 + [1.0, 2.0, 3.0]]
)
def test_segment_count_matches_distinct_points_up_to_four(spark, tmp_path, levels):
    profiles = make_df(
        spark, PROFILES, [(f"asset-{n}", 0.1, level) for n, level in enumerate(levels)]
    )
    actual = set(
        collect_rows(
            segments.segment_assets(profiles, str(tmp_path)).select(
                "segment", "volatility"
            )
        )
    )
    assert actual == set(enumerate(sorted(set(levels)), 1))


def test_flags_injected_anomalies_but_not_real_price_moves(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = []
    anomaly_keys = set()
    for asset_index in range(60):
        returns = rng.normal(0, 0.001 * asset_index, 99)
        returns[50] = -0.4 if asset_index % 2 else returns[50]
        anomaly_day = int(rng.integers(100))
        anomaly_field = asset_index % 2
        for day_offset, price in enumerate(
            prices_from_returns(returns, 10 ** rng.uniform(-6, 4))
        ):
            values = [
                price,
                price * 1e7,
                rng.choice([rng.lognormal(15, 0.3), None], p=[0.95, 0.05]),
            ]
            if day_offset == anomaly_day:
                values[anomaly_field] *= (
                    rng.choice([0.01, 0.1, 10, 100]) if asset_index else 0
                )
                anomaly_keys.add((f"asset-{asset_index}", day(day_offset)))
            rows.append((f"asset-{asset_index}", day(day_offset), *values))
    rows.append(("lonely", day(0), 1.0, None, None))

    scores = anomalies.score_quotes(
        make_df(spark, PRICES_SCHEMA, rows), str(tmp_path)
    ).collect()
    assert len(scores) == len(rows)
    assert all(0 <= row.anomaly_score <= 1 for row in scores)
    assert {
        (row.crypto_id, row.date) for row in scores if row.is_anomaly
    } == anomaly_keys


def test_trend_forecast_extrapolates_constant_growth_exactly(spark):
    market = make_market(
        spark,
        grows=prices_from_returns([0.02] * 39),
        flat=[0.1] * 40,
        short=range(1, 30),
    )
    expected = [
        ("grows", 40, 2.0, 1.0, day(46), 100 * 1.02**46),
        ("flat", 40, 0.0, None, day(46), 0.1),
    ]
    assert_same_rows(regression.price_trend_forecast(market), expected)


def test_walk_forward_model_skips_months_without_unique_solution(spark):
    assert regression.walk_forward_return_model(
        prices_of(spark, seesaw=[10, 11] * 100)
    ).isEmpty()
