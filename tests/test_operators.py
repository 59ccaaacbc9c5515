import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotemill.operators import skew
from quotemill.operators.cleaning import daily_prices, get_latest_descriptions
from quotemill.operators.components import find_connected_components
from quotemill.operators.metrics import daily_metrics
from quotemill.operators.ranking import with_descending_rank
from quotemill.schemas import (
    DOUBLE,
    LONG,
    PRICES_SCHEMA,
    RAW_ASSETS_SCHEMA,
    RAW_QUOTES_SCHEMA,
    schema,
)
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.feeds import prices_from_returns, day, make_df, prices_of


def test_deduplication_keeps_entire_latest_quote_with_non_null_price(spark):
    quotes = [
        ("a", day(0), 12.0, None, 2.0, 2),
        ("a", day(0), None, 9.0, 9.0, 3),
        ("a", day(0), 10.0, 5.0, 1.0, 1),
    ]
    assert collect_rows(daily_prices(make_df(spark, RAW_QUOTES_SCHEMA, quotes))) == [
        ("a", day(0), 12.0, None, 2.0)
    ]


def test_incomplete_description_does_not_replace_complete_one(spark):
    rows = [
        {"id": "a", "symbol": "OLD", "name": "Old", "seq": 1},
        {"id": "a", "symbol": "", "name": " New ", "seq": 2},
        {"id": "a", "symbol": "X", "seq": 3},
        {"id": "b", "name": "No symbol", "seq": 4},
    ]
    assets = get_latest_descriptions(make_df(spark, RAW_ASSETS_SCHEMA, rows))
    assert collect_rows(assets.select("crypto_id", "symbol", "name")) == [
        ("a", "", " New ")
    ]


def test_daily_prices_are_independent_of_input_partitioning(awkward_feed):
    assert_same_rows(
        daily_prices(awkward_feed.raw_quotes().repartition(13)), awkward_feed.prices()
    )


def test_volatility_requires_full_window(spark):
    metrics = daily_metrics(prices_of(spark, a=range(1, 32)))
    assert tuple(
        metrics.agg(
            F.count("*"), F.count("volatility_7d"), F.count("volatility_30d")
        ).first()
    ) == (30, 24, 1)


def test_volatility_is_sample_stddev_of_percent_returns(spark):
    metrics = daily_metrics(
        prices_of(
            spark, a=prices_from_returns(n / 100 for n in range(1, 8)), flat=[0.1] * 8
        )
    )
    latest_volatility = dict(
        collect_rows(
            metrics.filter(F.col("date") == day(7)).select("crypto_id", "volatility_7d")
        )
    )
    assert latest_volatility == {"a": pytest.approx(math.sqrt(28 / 6)), "flat": 0.0}


def test_returns_skip_calendar_gaps_and_are_never_infinite(spark):
    metrics = daily_metrics(
        prices_of(
            spark, gap=[100, None, None, 110], zero=[10, 0, 5], overflow=[1e-290, 1e290]
        )
    )
    expected = [("gap", day(3), 10.0), ("zero", day(1), -100.0)]
    assert_same_rows(metrics.select("crypto_id", "date", "daily_return"), expected)


@pytest.mark.parametrize(
    ("fill", "expected"), [(True, [0.0, 50.0]), (False, [None, None])]
)
def test_null_volume_is_forward_filled_when_enabled(spark, fill, expected):
    prices = make_df(
        spark,
        PRICES_SCHEMA,
        [("a", day(n), 1.0, None, volume) for n, volume in enumerate([100, None, 150])],
    )
    metrics = daily_metrics(prices, fill_volume=fill).orderBy("date")
    assert [row.volume_change_24h for row in metrics.collect()] == expected


def test_ranks_are_exact_with_many_ties(spark):
    rng = random.Random(2)
    rows = [
        (n, n % 3, rng.choice([7.0, 7.0, 0.0, -0.0, rng.gauss(0, 9), rng.random()]))
        for n in range(600)
    ]
    df = make_df(spark, schema(id=LONG, group=LONG, value=DOUBLE), rows)
    expected = [
        (n, 1 + sum(g == group and v > value for _, g, v in rows))
        for n, group, value in rows
    ]
    assert_same_rows(
        with_descending_rank(df, "group", "value", "id", "rank").select("id", "rank"),
        expected,
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1500, n) for n in range(1000, 1300)),
        (7000, 7000),
        (5001, 5000),
    ]
    expected = (
        [(n, 0) for n in range(1, 200)]
        + [(n, 1000) for n in [*range(1001, 1300), 1500]]
        + [(5001, 5000)]
    )
    assert_same_rows(
        find_connected_components(make_df(spark, schema(a=LONG, b=LONG), edges)),
        expected,
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(4000).withColumn(
        "key", F.greatest(F.col("id") - 3000, F.lit(0))
    )
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], "id")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    assert (
        max(Counter(collect_rows(joined_df.select(F.spark_partition_id()))).values())
        < 1600
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, session_settings, monkeypatch, limit, is_broadcast
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", limit)
    joined_df = spark.range(1000).join(skew.broadcast_if_small(spark.range(10)), "id")
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
