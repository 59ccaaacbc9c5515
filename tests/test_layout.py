"""Tests for rebucketing stored tables in place. Assets and prices are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotemill import Warehouse, cli
from quotemill.plans import upsert
from quotemill.plans.layout import rebucket
from quotemill.reports.views import select_series
from quotemill.schemas import QUOTE_UPDATES_SCHEMA, RAW_QUOTES_SCHEMA, TABLE_NAMES
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import IncompleteLoad
from quotemill.streaming.quotes import DailyMetricStream
from tests.compare import physical_plan, collect_rows
from tests.feeds import day, make_df
from tests.spying import list_data_files
from tests.stops import Stopped, stop_at
from tests.warehouses import ALPHA, load_rows, update

IDS = [f"coin-{i}" for i in range(12)]
ASSET_ROWS = [
    ALPHA | {"id": crypto_id, "symbol": crypto_id.upper()} for crypto_id in IDS
]
QUOTES = [
    (crypto_id, day(n), 1.0 + n + i, 1e9, 1e9, 100 * n + i)
    for n in range(3)
    for i, crypto_id in enumerate(IDS)
]


@pytest.fixture
def small(warehouse) -> Warehouse:
    load_rows(warehouse, ASSET_ROWS, QUOTES, buckets=2)
    return warehouse


def read_stored_rows(warehouse: Warehouse) -> list[Counter]:
    """Return a multiset of rows for each table, including internal columns hidden from readers."""
    tables = (
        warehouse.spark.read.parquet(f"{warehouse.folder}/{name}")
        for name in TABLE_NAMES
    )
    return [
        Counter(frozenset(row.asDict().items()) for row in table.collect())
        for table in tables
    ]


def assert_rows_in_correct_buckets(warehouse: Warehouse) -> None:
    file_bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
    for name in TABLE_NAMES:
        df = warehouse.spark.read.parquet(f"{warehouse.folder}/{name}")
        assert df.filter(
            file_bucket_id != F.pmod(F.hash("crypto_id"), F.lit(warehouse.buckets))
        ).isEmpty()


def test_rebucket_preserves_updates_and_supports_bucketed_joins_and_lookups(
    small, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    upsert.apply_updates(
        small,
        make_df(small.spark, QUOTE_UPDATES_SCHEMA, [update("coin-3", 1, 50.0, 7)]),
    )
    rows_before = read_stored_rows(small)
    layout = {row.table_name: row for row in rebucket(small, 5).collect()}

    assert read_stored_rows(small) == rows_before
    assert_rows_in_correct_buckets(small)
    market = small.market()
    assert "Exchange" not in physical_plan(market.named(market.prices_with_metrics))
    assert collect_rows(select_series(market, "COIN-3").select("price_usd")) == [
        (4.0,),
        (50.0,),
        (6.0,),
    ]
    assets_per_bucket = Counter(
        collect_rows(market.assets.select(F.pmod(F.hash("crypto_id"), F.lit(5))))
    )
    size_bytes = sum(
        path.stat().st_size for path in Path(small.prices.path).rglob("*.parquet")
    )
    assert layout["price_history"][1:] == (
        5,
        len(QUOTES),
        3 * len(assets_per_bucket),
        size_bytes,
        3 * max(assets_per_bucket.values()),
    )


def test_default_rebucket_derives_count_from_prices_and_skips_rewrite_if_unchanged(
    small,
):
    cli.main(["rebucket", small.folder], small.spark)
    files_before = list_data_files(small.prices)
    small.rebucket()
    assert (small.buckets, list_data_files(small.prices)) == (1, files_before)


def test_interrupted_rebucket_blocks_reads_until_writer_restores_consistent_layout(
    small,
):
    rows_before = read_stored_rows(small)
    for step, call, expected_buckets in [("_mark_staged", 5, 2), ("_write", 5, 3)]:
        with stop_at(Table, step, call, after=True), pytest.raises(Stopped):
            small.rebucket(3)
        with pytest.raises(IncompleteLoad):
            small.market()
        assert not all(
            table.is_whole() for table in (small.assets, small.prices, small.metrics)
        )
        with small.updating():
            assert small.buckets == expected_buckets
        assert read_stored_rows(small) == rows_before and small.history.is_in_step()
        assert_rows_in_correct_buckets(small)


def test_unbucketed_stream_resumes_after_rebucket(small, tmp_path):
    spark = small.spark
    input_dir = str(tmp_path / "inbox")
    stream_warehouse = Warehouse(small.spark, str(tmp_path / "stream"))

    def ingest_quotes(quotes: list[tuple]) -> None:
        make_df(spark, RAW_QUOTES_SCHEMA, quotes).write.parquet(
            input_dir, mode="append"
        )
        DailyMetricStream(
            spark, stream_warehouse.folder, small.current_assets
        ).catch_up(input_dir)

    ingest_quotes(QUOTES[:24])
    rows_before = read_stored_rows(stream_warehouse)
    stream_warehouse.rebucket(3)
    assert read_stored_rows(stream_warehouse) == rows_before
    ingest_quotes(QUOTES[24:])
    assert_rows_in_correct_buckets(stream_warehouse)
    returns = (
        warehouse.market().metrics.select("crypto_id", "date", "daily_return")
        for warehouse in (stream_warehouse, small)
    )
    assert sorted(collect_rows(next(returns))) == sorted(collect_rows(next(returns)))


def test_write_with_stale_bucket_count_fails_and_is_published_later(small):
    stale_table = small.metrics
    small.rebucket(3)
    with pytest.raises(RuntimeError, match="other buckets"):
        stale_table.rewrite(
            lambda df: df.withColumn("market_cap_rank", F.lit(1)), [day(2)]
        )
    small.rebucket(3)
    assert_rows_in_correct_buckets(small)
    assert small.market().metrics.filter("market_cap_rank = 1").count() == len(IDS)


def test_rebucket_rejects_missing_tables_and_non_positive_bucket_count(warehouse):
    with pytest.raises(IncompleteLoad):
        warehouse.rebucket(4)
    with pytest.raises(ValueError, match="0 buckets"):
        warehouse.rebucket(0)
    assert not Path(warehouse.folder).exists()
