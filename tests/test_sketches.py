"""Compare sketch estimates with exact results, including on inputs large enough to force approximation."""

import math

import numpy as np
from pyspark.sql import functions as F

from quotemill.operators.metrics import daily_metrics
from quotemill.quality import sketches
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import START_DATE


def quotes(spark, count, asset_col, days=40):
    date_col = F.date_add(F.lit(START_DATE), F.pmod(F.hash("id"), F.lit(days)))
    return (
        spark.range(count)
        .select(asset_col.cast("string"), date_col, F.lit(1.0))
        .toDF("crypto_id", "date", "price")
    )


def exact_active_assets(raw_quotes_df) -> dict[tuple, tuple]:
    priced_df = raw_quotes_df.dropna(subset="price").withColumn(
        "day", F.col("date").cast("string")
    )
    counts_df = priced_df.rollup(F.substring("day", 1, 7), "day").agg(
        F.count("*"), F.count_distinct("crypto_id")
    )
    return {
        ("day" if day else "month" if month else "all", day or month or "all"): (
            quote_count,
            asset_count,
        )
        for month, day, quote_count, asset_count in counts_df.collect()
    }


def test_active_asset_estimates_are_exact_for_small_input(awkward_feed):
    expected = [
        (*period, *counts)
        for period, counts in exact_active_assets(awkward_feed.raw_quotes()).items()
    ]
    assert_same_rows(
        sketches.estimate_active_assets(awkward_feed.raw_quotes()), expected
    )


def test_active_asset_estimates_are_within_five_percent_and_ignore_duplicates(spark):
    quotes_df = quotes(spark, 400_000, F.col("id") % 250_000, days=4)
    exact_counts = exact_active_assets(quotes_df)
    estimates_df = sketches.estimate_active_assets(quotes_df)
    for grain, period, quote_count, asset_count in collect_rows(estimates_df):
        assert quote_count == exact_counts[grain, period][0]
        assert math.isclose(asset_count, exact_counts[grain, period][1], rel_tol=0.05)
    with_duplicates_df = sketches.estimate_active_assets(
        quotes_df.union(quotes_df).coalesce(1)
    )
    assert_same_rows(
        with_duplicates_df.drop("quote_count"), estimates_df.drop("quote_count")
    )


def test_finds_all_heavy_hitters_in_high_cardinality_input(spark):
    bucket = F.col("id") % 10_000
    asset_col = (
        F.when(bucket < 3000, -1)
        .when(bucket < 3100, -2)
        .when(bucket < 3189, -3)
        .otherwise(F.col("id"))
    )
    heavy_hitters = sketches.estimate_most_quoted_assets(
        quotes(spark, 1_000_000, asset_col, days=20)
    ).collect()
    estimates = {row.crypto_id: row.approx_quotes for row in heavy_hitters}
    assert {(row.month, row.month_quotes) for row in heavy_hitters} == {
        ("2024-10", 1_000_000)
    }
    assert estimates.keys() == {"-1", "-2"}
    assert abs(estimates["-1"] - 300_000) <= 1000
    assert abs(estimates["-2"] - 10_000) <= 1000


def test_heavy_hitter_counts_are_exact_for_small_input(awkward_feed):
    quotes_df = awkward_feed.raw_quotes().select(
        F.date_format("date", "yyyy-MM").alias("month"), "crypto_id"
    )
    totals = dict(collect_rows(quotes_df.groupBy("month").count()))
    counts = collect_rows(quotes_df.groupBy("month", "crypto_id").count())
    expected = [
        (month, asset, totals[month], n)
        for month, asset, n in counts
        if n >= 0.0095 * totals[month]
    ]
    assert_same_rows(
        sketches.estimate_most_quoted_assets(awkward_feed.raw_quotes()), expected
    )


def test_quantile_estimates_are_within_rank_error(spark, awkward_feed):
    heavy_tailed_df = quotes(spark, 300_000, F.col("id")).select(
        "date", (F.randn(1) / F.randn(2)).alias("daily_return")
    )
    metrics_df = heavy_tailed_df.unionByName(
        daily_metrics(awkward_feed.prices()).select("date", "daily_return")
    )
    returns_pdf = (
        metrics_df.select(
            F.date_format("date", "yyyy-MM").alias("month"), "daily_return"
        )
        .toArrow()
        .to_pandas()
    )
    estimates = sketches.estimate_return_quantiles(metrics_df).collect()
    assert {row.month for row in estimates} == set(returns_pdf.month)
    for row in estimates:
        sorted_returns = np.sort(
            returns_pdf.daily_return[returns_pdf.month == row.month]
        )
        assert row.return_count == (n := len(sorted_returns))
        for name, q in sketches.RETURN_QUANTILES.items():
            min_rank, max_rank = np.clip(
                [math.floor((q - 0.001) * n), math.ceil((q + 0.001) * n) + 1], 1, n
            )
            assert (
                sorted_returns[min_rank - 1]
                <= row[name]
                <= sorted_returns[max_rank - 1]
            )
