"""Tests for tables with enough buckets that jobs run one task per bucket. Assets and prices are synthetic."""

import re
from collections.abc import Iterator
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quotemill import Warehouse
from quotemill.operators.cleaning import last_value_aggregates
from quotemill.operators.metrics import daily_metrics
from quotemill.plans import queries, upsert
from quotemill.plans.backfill import backfill
from quotemill.runtime import settings
from quotemill.schemas import (
    API_RESPONSES_SCHEMA,
    METRICS_SCHEMA,
    PRICE_KEY,
    PRICES_SCHEMA,
    QUOTE_UPDATES_SCHEMA,
    RAW_QUOTES_SCHEMA,
)
from quotemill.sources.tables import Table, collect_distinct_dates
from quotemill.streaming.quotes import DailyMetricStream
from tests.compare import assert_same_rows, physical_plan
from tests.feeds import make_chart_body, day, make_df, moment, write_feed
from tests.spying import list_data_files, recorded_plans
from tests.stops import Stopped, stop_at
from tests.warehouses import ALPHA, load_rows, update

IDS = [f"coin-{i}" for i in range(6)]
ASSET_ROWS = [
    ALPHA | {"id": crypto_id, "symbol": crypto_id.upper()} for crypto_id in IDS
]
QUOTES = [
    (crypto_id, day(n), 1.0 + n + i, 1e9, 1e9, 100 * n + i)
    for n in (0, 1, 70, 71)
    for i, crypto_id in enumerate(IDS)
]


@pytest.fixture
def many(spark) -> Iterator[int]:
    """Yield a bucket count large enough to use every core.

    The shuffle partition count is set even higher, which encourages Spark to ignore bucketing.
    """
    num_buckets = max(8, spark.sparkContext.defaultParallelism)
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_buckets + 1)}):
        yield num_buckets


@pytest.fixture
def large(warehouse, many) -> Warehouse:
    load_rows(warehouse, ASSET_ROWS, QUOTES, buckets=many)
    return warehouse


def assert_tables_consistent(prices: Table, metrics: Table) -> None:
    """Assert that metrics match a full rebuild and each bucket has at most one file per date partition."""
    assert_same_rows(
        metrics.read().select(*METRICS_SCHEMA.names), daily_metrics(prices.read())
    )
    for paths in (
        [*list_data_files(prices).values(), *list_data_files(metrics).values()]
        if prices.buckets
        else ()
    ):
        assert len({re.search(r"_(\d+)\.c000", path.name)[1] for path in paths}) == len(
            paths
        )


def test_upsert_does_not_shuffle_unchanged_rows(large):
    updates = [
        update("coin-1", 70, 0.0, 1),
        update("coin-2", 72, 9.0, 2),
        update("coin-2", 72, 5.0, 3),
    ]
    updates += [update("new", 72, 1.0, 4)]
    with recorded_plans() as plans:
        upsert.apply_updates(large, make_df(large.spark, QUOTE_UPDATES_SCHEMA, updates))
    assert not any(
        re.search(r"Exchange hashpartitioning\(date#\d+, slice", plan.text)
        for plan in plans
    )
    assert not any("Bucketed: false" in plan.text for plan in plans)
    expected = {row[:2]: row[:5] for row in QUOTES + updates}
    assert_same_rows(
        large.prices.read().select(*PRICES_SCHEMA.names), expected.values()
    )
    assert_tables_consistent(large.prices, large.metrics)

    files_before = list_data_files(large.prices)
    upsert.apply_updates(large, make_df(large.spark, QUOTE_UPDATES_SCHEMA, updates))
    assert list_data_files(large.prices) == files_before


def test_publish_with_different_bucket_count_keeps_all_rows_including_null_ids(
    spark, tmp_path, many
):
    table = Table(
        spark, str(tmp_path), "prices", PRICES_SCHEMA, by_date=True, buckets=2 * many
    )
    table.replace(
        make_df(
            spark,
            PRICES_SCHEMA,
            [(crypto_id, day(0), 1.0) for crypto_id in (*IDS, None)],
        )
    )
    changes = make_df(spark, PRICES_SCHEMA, [(None, day(0), 2.0)])
    with stop_at(Table, "stage_merge", after=True), pytest.raises(Stopped):
        table.merge(
            changes,
            PRICE_KEY,
            last_value_aggregates(changes, PRICE_KEY, ~F.col("is_stored")),
        )
    replace(table, buckets=many).publish()
    assert_same_rows(
        table.read().select("crypto_id", "price_usd"),
        [(None, 2.0), *((crypto_id, 1.0) for crypto_id in IDS)],
    )


@pytest.mark.parametrize("has_buckets", [False, True])
def test_stream_stages_metrics_only_for_existing_dates(warehouse, many, has_buckets):
    if has_buckets:
        warehouse.reserve_buckets(many)
    stream = DailyMetricStream(spark := warehouse.spark, warehouse.folder)
    quotes = [
        (crypto_id, day(n), 1.0 + n % 5, 1e9, 1e9, n)
        for n in range(20)
        for crypto_id in IDS[:2]
    ]
    with stop_at(Table, "_write", call=3), pytest.raises(Stopped):
        stream.process(make_df(spark, RAW_QUOTES_SCHEMA, quotes[:20]), 0)
    stream.process(make_df(spark, RAW_QUOTES_SCHEMA, quotes[:20]), 0)
    stream.process(
        make_df(
            spark,
            RAW_QUOTES_SCHEMA,
            [*quotes[20:], (IDS[0], day(8), 0.0, None, None, 99)],
        ),
        1,
    )

    assert stream.prices.read().agg(F.count("*"), F.sum("quotes_seen")).first() == (
        40,
        41,
    )
    assert_tables_consistent(stream.prices, stream.metrics)
    assert collect_distinct_dates(stream.metrics.staged.read()) == [day(8), day(9)]


def test_price_writes_and_gap_detection_avoid_shuffle(warehouse, many):
    chart = (
        7,
        1,
        "alpha",
        "market_chart",
        200,
        moment(9),
        make_chart_body([7, 7, 7, None, 7]),
    )
    with recorded_plans() as plans:
        load_rows(
            warehouse,
            quotes=[("alpha", day(n), 1.0, None, None, n) for n in (1, 4)],
            buckets=many,
        )
        backfill_report = backfill(
            warehouse, make_df(warehouse.spark, API_RESPONSES_SCHEMA, [chart])
        )
    assert_same_rows(
        backfill_report.select("date", "status"),
        [(day(2), "filled"), (day(3), "still_missing")],
    )
    assert_tables_consistent(warehouse.prices, warehouse.metrics)

    write_plans = [
        plan.text
        for plan in plans
        if plan.action == "insertInto" and "is_first" in plan.text
    ]
    assert len(write_plans) == 2 and not any(
        "Exchange" in text.split("InMemoryTableScan")[0] for text in write_plans
    )
    (gap_plan,) = (plan.text for plan in plans if "first_missing" in plan.text)
    assert "Bucketed: true" in gap_plan


def test_monthly_view_aggregates_before_join_and_weights_days_equally(warehouse):
    prices = [
        ("alpha", 0, 1.0),
        ("alpha", 1, 2.0),
        ("twin", 30, 6.0),
        ("twin", 31, 5.0),
    ]
    load_rows(
        warehouse,
        [ALPHA, ALPHA | {"id": "twin"}],
        [(crypto_id, day(n), price, 1.0, 1.0, n) for crypto_id, n, price in prices],
    )
    view = warehouse.database().spark.table("vw_monthly_performance")
    assert re.search(
        r"HashAggregate\(keys=\[crypto_id#.*partial_sum\(", physical_plan(view)
    )
    months = [
        ("2024-10", 1.0, 6.0, 3.0, 500.0, 3.0),
        ("2024-11", 5.0, 5.0, 5.0, 0.0, 1.0),
    ]
    assert_same_rows(view, [("ALP", "Alpha", *month) for month in months])


def test_incremental_metrics_refresh_uses_bucketed_scan(
    spark, tmp_path, monkeypatch, many
):
    monkeypatch.setattr(queries, "bucket_count", lambda rows: many)
    feed = write_feed(
        spark, tmp_path, raw_quotes=QUOTES, quote_updates=[update("coin-0", 70, 4.0, 1)]
    )
    refreshed = queries.incremental_metrics_refresh(spark, feed.folder)
    assert "Bucketed: true" in physical_plan(refreshed)
    assert_same_rows(
        refreshed.select("date", "daily_return"), [(day(70), 100.0), (day(71), 1700.0)]
    )


def test_rebucket_avoids_shuffle(large, many):
    with recorded_plans() as plans:
        large.rebucket(many + 3)
    write_plans = [
        plan.text
        for plan in plans
        if plan.action == "insertInto" and "date#" in plan.text
    ]
    assert len(write_plans) == 4 and not any("Exchange" in text for text in write_plans)
    assert_tables_consistent(large.prices, large.metrics)
    prices = large.market().prices.select(*PRICES_SCHEMA.names)
    for crypto_id in IDS:
        assert_same_rows(
            prices.filter(F.col("crypto_id") == crypto_id),
            [row[:5] for row in QUOTES if row[0] == crypto_id],
        )
