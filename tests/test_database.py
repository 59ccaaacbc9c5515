"""Test the tables and views in Spark's catalog: query plans, metadata, and reads during concurrent writes."""

import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from quotemill import Warehouse
from quotemill.operators import skew
from quotemill.plans import load, publish, upsert
from quotemill.plans.queries import PRICE_VIEW_PREVIEW
from quotemill.plans.verify import verify_tables
from quotemill.quality.audits import profile_tables
from quotemill.reports import summaries
from quotemill.reports.views import select_series
from quotemill.schemas import QUOTE_UPDATES_SCHEMA, TABLE_NAMES
from quotemill.sources.database import Database
from quotemill.sources.warehouse import IncompleteLoad
from quotemill.streaming.quotes import DailyMetricStream
from tests.compare import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_sql_definition,
)
from tests.feeds import day, make_df
from tests.warehouses import load_rows, update

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}
VIEWS = ("vw_price_analysis", "vw_monthly_performance")


def correct_and_extend(warehouse: Warehouse) -> None:
    rows = [update("alpha", 2, 9.0, 1), update("alpha", 3, 6.0, 2)]
    upsert.apply_updates(
        warehouse, make_df(warehouse.spark, QUOTE_UPDATES_SCHEMA, rows)
    )


def test_prices_metrics_and_assets_join_without_shuffle(
    loaded_once, awkward_feed, session_settings
):
    session_settings(NO_BROADCASTS)
    market = loaded_once.market()
    preview_df = publish.run_sql(loaded_once, PRICE_VIEW_PREVIEW)
    recent_df = market.named(market.prices_with_metrics).filter(
        F.col("date") >= day(120)
    )
    for plan in map(physical_plan, (preview_df, recent_df)):
        assert (
            plan.count("SortMergeJoin") == 2
            and plan.count("Bucketed: true") == 3
            and "Exchange" not in plan
        )
    assert (
        len(
            re.findall(
                rf"Bucketed: true.*PartitionFilters: \[[^]]*>= {day(120)}",
                physical_plan(recent_df),
            )
        )
        == 2
    )
    assert_same_rows(preview_df, run_sql_definition("adhoc_sql", awkward_feed.folder))


def test_bucketing_is_preserved_by_upserts_and_streaming_writes(
    loaded, awkward_feed, tmp_path, session_settings
):
    session_settings(NO_BROADCASTS)
    upsert.apply_updates(
        loaded, awkward_feed.quote_updates().filter(F.col("date") > day(100))
    )
    upsert.merge_asset_documents(loaded, awkward_feed.api_responses())
    (
        stream_warehouse := Warehouse(loaded.spark, str(tmp_path / "stream"))
    ).reserve_buckets(3)
    quotes_df = awkward_feed.raw_quotes().filter(F.col("date") > day(125))
    DailyMetricStream(
        loaded.spark, stream_warehouse.folder, loaded.current_assets
    ).replay(quotes_df, deliveries=1)

    for warehouse in (loaded, stream_warehouse):
        view_df = publish.run_sql(
            warehouse,
            "SELECT symbol, date, daily_return FROM vw_price_analysis",
            analyse=False,
        )
        reference_df = warehouse.prices.read().join(
            warehouse.metrics.read(), ["crypto_id", "date"], "left"
        )
        assert "hashpartitioning" not in physical_plan(view_df)
        assert_same_rows(
            view_df,
            reference_df.join(warehouse.assets.read(), "crypto_id").select(
                view_df.columns
            ),
        )
    with pytest.raises(ValueError, match="3 buckets"):
        stream_warehouse.reserve_buckets(4)


def test_asset_lookup_prunes_other_buckets(loaded, awkward_feed):
    (bucket,) = loaded.spark.sql(
        f"SELECT pmod(hash('walk-1'), {loaded.buckets})"
    ).first()
    for path in Path(loaded.prices.path).rglob("*.parquet"):
        if f"_{bucket:05}." not in path.name:
            # Corrupt the other buckets' files so that reading them fails the test.
            path.write_bytes(b"not to be read")
    assert collect_rows(select_series(loaded.market(), "WALK-1")) == collect_rows(
        select_series(awkward_feed.market(), "walk-1")
    )


def test_salted_join_shuffles_on_salt_in_reader_session(loaded_once, session_settings):
    session_settings(NO_BROADCASTS)
    assets_df = loaded_once.market().assets
    plan = physical_plan(
        skew.salted_join(
            assets_df, assets_df.groupBy("symbol").count(), ["symbol"], "crypto_id"
        )
    )
    assert (
        re.search(r"Exchange hashpartitioning\((.*?), \d+\)", plan)[1].count("#") == 2
    )


def test_new_session_lists_and_describes_tables_and_views_with_statistics(
    loaded, awkward_feed
):
    session = loaded.spark.newSession()
    original_conf = session.conf.getAll
    database = Warehouse(session, loaded.folder).database(analyse=True)
    tables_df = database.spark.sql("SHOW TABLES").select("tableName", "isTemporary")
    assert_same_rows(tables_df, [(name, False) for name in (*TABLE_NAMES, *VIEWS)])

    row_counts = {
        row[0]: row[1]
        for row in collect_rows(
            run_sql_definition("load_market_tables", awkward_feed.folder)
        )
    }
    expected = [(name, "table", 2, row_counts[name], True) for name in TABLE_NAMES]
    metadata_df = database.objects().select(
        "object_name", "kind", "buckets", "row_count", F.col("size_bytes") > 0
    )
    assert_same_rows(
        metadata_df, expected + [(name, "view", None, None, None) for name in VIEWS]
    )
    assert collect_rows(
        database.columns(["price_history"]).drop("object_name", "column_no")
    ) == [
        ("crypto_id", "string", False, True),
        *(
            (name, "double", False, False)
            for name in ("price_usd", "market_cap", "total_volume")
        ),
        ("created_at", "timestamp", False, False),
        ("date", "date", True, False),
    ]
    assert ("month", "string") in collect_rows(
        database.spark.sql("DESCRIBE vw_monthly_performance").drop("comment")
    )
    assert session.table(f"{database.name}.metrics").count() == row_counts["metrics"]
    assert (session.catalog.currentDatabase(), session.conf.getAll) == (
        "default",
        original_conf,
    )


def test_stored_and_custom_views_reflect_upserts_and_reloads(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% mine"))
    load_rows(warehouse)
    with Path(warehouse.folder, "views.sql").open("a") as views_file:
        views_file.write(
            "CREATE OR REPLACE VIEW highs AS SELECT max(max_price) AS high FROM vw_monthly_performance;"
        )

    def get_max_price_and_row_count() -> tuple:
        database = Warehouse(spark.newSession(), warehouse.folder).database(
            analyse=True
        )
        row_count = (
            database.objects().filter("object_name = 'price_history'").first().row_count
        )
        return database.spark.table("highs").first().high, row_count

    assert get_max_price_and_row_count() == (3.0, 3)
    correct_and_extend(warehouse)
    assert get_max_price_and_row_count() == (9.0, 4)
    load_rows(warehouse, quotes=[], buckets=3)
    assert get_max_price_and_row_count() == (None, 0)


@pytest.mark.parametrize("write", [correct_and_extend, load_rows])
def test_concurrent_write_during_listing_is_detected(warehouse, write):
    load_rows(warehouse)
    original_init = Database.__init__

    def init_with_concurrent_write(*args):
        write(warehouse)
        original_init(*args)

    with mock.patch.object(
        Database, "__init__", init_with_concurrent_write
    ), pytest.raises(IncompleteLoad, match="while it was read"):
        warehouse.market()
    market = warehouse.market()
    assert market.metrics.count() == market.prices.count() - 1


def test_open_reader_keeps_snapshot_and_report_fails_if_snapshot_is_invalidated(
    warehouse,
):
    load_rows(warehouse)
    database = warehouse.database()
    upsert.apply_updates(
        warehouse,
        make_df(warehouse.spark, QUOTE_UPDATES_SCHEMA, [update("alpha", 3, 6.0, 1)]),
    )
    assert warehouse.market().prices.count() == 4
    assert collect_rows(
        database.spark.sql(
            "SELECT count(*), count(daily_return) FROM vw_price_analysis"
        )
    ) == [(3, 2)]

    most_volatile = summaries.most_volatile

    def upsert_then_report(market):
        correct_and_extend(warehouse)
        return most_volatile(market)

    with mock.patch.object(
        summaries, "most_volatile", upsert_then_report
    ), pytest.raises(IncompleteLoad):
        verify_tables(warehouse)


def test_verification_report_has_all_columns_and_fills_preview_from_earlier_dates(
    warehouse,
):
    load_rows(warehouse)
    sections = {
        name: collect_rows(df) for name, df in verify_tables(warehouse).sections.items()
    }
    returns = {2: 50.0, 1: 100.0, 0: None}
    assert sections == {
        "table_counts": [("cryptocurrencies", 1), ("price_history", 3), ("metrics", 2)],
        "date_range": [("min_date", day(0)), ("max_date", day(2))],
        "preview": [
            ("ALP", "Alpha", day(n), 1.0 + n, 1e9, 1e9, daily_return, None, None)
            for n, daily_return in returns.items()
        ],
        "top_market_caps": [("ALP", "Alpha", 1.0, 3.0)],
        "most_volatile": [],
    }


def test_profile_observed_during_load_matches_stored_tables(warehouse, awkward_feed):
    quotes_df = awkward_feed.raw_quotes().filter(
        F.col("date").between(day(105), day(112))
    )
    profiles_df = load.load(awkward_feed.raw_assets(), quotes_df, warehouse)
    assert "FileScan" not in physical_plan(profiles_df)
    table_names = (*TABLE_NAMES, "rejected_assets", "rejected_quotes")
    stored_tables = {
        name: warehouse.spark.read.parquet(f"{warehouse.folder}/{name}")
        for name in table_names
    }
    assert_same_rows(profiles_df, profile_tables(stored_tables))
