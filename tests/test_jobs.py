"""Tests for batch job outputs, idempotency, validation failures and crash recovery."""

import re
from datetime import timedelta
from pathlib import Path
from threading import Timer

import pytest
from pyspark.sql import functions as F

from quotemill import Feed, Warehouse
from quotemill.operators import skew
from quotemill.operators.metrics import daily_metrics
from quotemill.plans import collect, deliveries, load, publish, upsert
from quotemill.plans.backfill import backfill
from quotemill.plans.daily import MissedReports, run_daily_updates
from quotemill.plans.end_to_end import run_end_to_end
from quotemill.plans.load_folders import load_and_analyse_folders, load_folders
from quotemill.quality.constraints import ConstraintViolation
from quotemill.reports import catalogue, summaries
from quotemill.reports.tracked_lists import tracked_list_review, write_latest_list
from quotemill.schemas import (
    API_RESPONSES_SCHEMA,
    METRICS_SCHEMA,
    PRICES_SCHEMA,
    QUOTE_UPDATES_SCHEMA,
)
from quotemill.sources.history import History
from quotemill.sources.landing_files import LandingFolder
from quotemill.sources.landing_lines import ASSET_FILE, QUOTE_FILE, scan_folders
from quotemill.sources.tables import ForeignFolder, Table
from quotemill.sources.warehouse import FolderTables, IncompleteLoad
from tests.compare import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_sql_definition,
)
from tests.feeds import make_chart_body, day, make_df, make_info_body, moment
from tests.spying import list_data_files
from tests.stops import Stopped, stop_at
from tests.warehouses import ALPHA, ALPHA_QUOTES, load_rows, update


def assert_metrics_match_rebuild(warehouse):
    assert_same_rows(
        warehouse.metrics.read().select(*METRICS_SCHEMA.names),
        daily_metrics(warehouse.prices.read()),
    )


def test_manifest_counts_match_written_files(awkward_feed, tmp_path, monkeypatch):
    landing = LandingFolder(awkward_feed.spark, str(tmp_path))
    for broadcast_limit in (skew.BROADCAST_LIMIT_BYTES, 0):
        monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
        collect.collect(
            awkward_feed.api_responses(), landing, awkward_feed.collection_runs()
        )
    assert_same_rows(
        landing.read_manifests(),
        run_sql_definition("collect_landing_files", awkward_feed.folder),
    )
    for file_type, column in [
        (ASSET_FILE, "cryptos_count"),
        (QUOTE_FILE, "data_points"),
    ]:
        manifest_counts = (
            landing.read_manifests().select("run_id", column).filter(F.col(column) > 0)
        )
        assert_same_rows(
            landing.read(file_type).groupBy("run_id").count(), manifest_counts
        )
    reasons = {
        row.reason
        for row in awkward_feed.spark.read.parquet(
            f"{tmp_path}/rejected_responses"
        ).collect()
    }
    assert reasons == {"request_failed", "bad_json", "bad_shape", "unequal_arrays"}


def test_run_sql_exposes_timestamped_tables_and_both_views(loaded, awkward_feed):
    query = " UNION ".join(
        f"SELECT created_at FROM {t}"
        for t in ("cryptocurrencies", "price_history", "metrics")
    )
    assert collect_rows(publish.run_sql(loaded, query)) == [(moment(200),)]
    for view in ("vw_price_analysis", "vw_monthly_performance"):
        assert_same_rows(
            publish.run_sql(loaded, f"SELECT * FROM {view}"),
            run_sql_definition(view, awkward_feed.folder),
        )
    orphans = loaded.spark.read.parquet(f"{loaded.folder}/orphan_facts")
    assert_same_rows(orphans, run_sql_definition("orphan_facts", awkward_feed.folder))


def test_run_sql_supports_grouping_by_week_label(loaded):
    weeks = publish.run_sql(
        loaded,
        "SELECT week_label(date) AS week, min(date) FROM price_history GROUP BY week",
    )
    assert [
        week
        for week, first_day in weeks.collect()
        if week != first_day.strftime("%Y-W%W")
    ] == []
    assert weeks.count() == 20


def test_reports_and_ad_hoc_sql_prune_date_partitions(loaded, session_settings):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(catalogue.volume_ranking(loaded.market(), "latest"))
    assert re.search(r"PartitionFilters: \[.*date#\d+ >= 2025-01-08", plan)
    plan = physical_plan(
        publish.run_sql(
            loaded, "SELECT * FROM vw_price_analysis WHERE date >= '2025-02-01'"
        )
    )
    scans = re.findall(
        r"FileScan.*/(price_history|metrics)\], PartitionFilters: \[(.*?)\], Pushed",
        plan,
    )
    assert {table for table, _ in scans} == {"price_history", "metrics"}
    assert all(re.search(r"date#\d+ >= 2025-02-01", filters) for _, filters in scans)


def test_interrupted_load_blocks_reads_and_updates_until_rerun(loaded):
    with stop_at(Table, "replace", call=2), pytest.raises(Stopped):
        load_rows(loaded)
    with pytest.raises(IncompleteLoad):
        loaded.market()
    with pytest.raises(IncompleteLoad, match="before any update"):
        upsert.merge_updates(loaded, make_df(loaded.spark, QUOTE_UPDATES_SCHEMA, []))
    counts = dict(collect_rows(load_rows(loaded).select("table_name", "row_count")))
    no_rejects = {"rejected_assets": 0, "rejected_quotes": 0}
    assert (
        counts == {"cryptocurrencies": 1, "price_history": 3, "metrics": 2} | no_rejects
    )


def test_load_with_constraint_violation_preserves_existing_tables(warehouse):
    load_rows(warehouse)
    with pytest.raises(ConstraintViolation, match="price_history.key_not_null"):
        load_rows(warehouse, quotes=[(None, day(0), 1.0, None, None, 1)])
    assert warehouse.market().prices.count() == 3


def test_strict_load_writes_only_when_all_constraints_pass(warehouse):
    null_price_quote = ("alpha", day(0), None, None, None)
    report = load_rows(
        warehouse,
        [ALPHA, ALPHA],
        [*ALPHA_QUOTES, (*null_price_quote, 9)],
        load.strict_load,
    )
    violations = [
        ("cryptocurrencies", "key_unique", 1, False),
        ("price_history", "price_not_null", 1, False),
    ]
    assert_same_rows(report.filter("violations > 0"), violations)
    assert not Path(warehouse.folder).exists()

    report = load_rows(
        warehouse, [ALPHA], [*ALPHA_QUOTES, (*null_price_quote, -1)], load.strict_load
    )
    assert set(collect_rows(report.select("violations", "load_allowed"))) == {(0, True)}
    assert warehouse.market().metrics.count() == 2


def test_rejected_folder_writes_only_rejection_details(awkward_feed, tmp_path):
    statuses = dict(
        collect_rows(
            load_folders(awkward_feed.landing_lines(), str(tmp_path)).select(
                "folder_id", "status"
            )
        )
    )
    expected = (
        ["loaded"] * 3 + ["missing_file"] * 2 + ["unreadable"] * 3 + ["constraint"] * 5
    )
    assert statuses == dict(enumerate(expected))

    def read_folder_ids(table: str) -> set[int]:
        return {
            row.folder_id
            for row in awkward_feed.spark.read.parquet(f"{tmp_path}/{table}").collect()
        }

    assert [
        read_folder_ids(table)
        for table in ("cryptocurrencies", "price_history", "metrics")
    ] == [{0, 1}, {0, 1}, {0}]
    assert read_folder_ids("refusals") == set(range(3, 13))
    assert read_folder_ids("rejected_lines") == {6, 7}


def test_published_reports_are_complete_and_overwrite_previous_output(
    loaded, awkward_feed, tmp_path
):
    stale = publish.publish_catalogue(loaded, str(tmp_path), day(900))
    assert stale.filter("report = 'weekly_trends'").first()[1:3] == (day(900), 0)
    for row in publish.publish_catalogue(loaded, str(tmp_path), "latest").collect():
        written = loaded.spark.read.parquet(f"{tmp_path}/{row.report}")
        assert_same_rows(written, run_sql_definition(row.report, awkward_feed.folder))


def test_restart_requires_only_previous_stage_output(awkward_feed, tmp_path):
    expected = collect_rows(run_end_to_end(awkward_feed, str(tmp_path), "latest"))
    missing_feed = Feed(awkward_feed.spark, str(tmp_path / "nowhere"))
    for stage in ("load", "analyse"):
        assert_same_rows(
            run_end_to_end(missing_feed, str(tmp_path), "latest", start_at=stage),
            expected,
        )


@pytest.mark.parametrize("broadcast_limit", [0, skew.BROADCAST_LIMIT_BYTES])
def test_incremental_update_matches_rebuild_and_is_idempotent(
    loaded, awkward_feed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    upsert.apply_updates(loaded, awkward_feed.quote_updates())
    assert_metrics_match_rebuild(loaded)
    prices = collect_rows(loaded.prices.read())
    metrics = collect_rows(loaded.metrics.read())
    upsert.apply_updates(loaded, awkward_feed.quote_updates())
    assert_same_rows(loaded.prices.read(), prices)
    assert_same_rows(loaded.metrics.read(), metrics)


def test_correcting_price_to_zero_deletes_next_metric_row(warehouse):
    load_rows(warehouse)
    upsert.apply_updates(
        warehouse,
        make_df(
            warehouse.spark,
            QUOTE_UPDATES_SCHEMA,
            [("alpha", day(1), 0.0, None, None, 1, 1)],
        ),
    )
    assert collect_rows(warehouse.metrics.read().select("date", "daily_return")) == [
        (day(1), -100.0)
    ]


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (Table, "append", 1),
        (Table, "_stage", 4),
        (Table, "rewrite", 3),
        (History, "refresh_metrics", 1),
        (deliveries, "record_delivery", 3),
    ],
)
def test_deliveries_recover_to_same_state_from_any_crash_point(
    loaded, awkward_feed, owner, step, call
):
    updates = awkward_feed.quote_updates()
    with stop_at(owner, step, call), pytest.raises(Stopped):
        deliveries.apply_pending_deliveries(loaded, updates)

    restarted = Warehouse(loaded.spark, loaded.folder)
    ledger = deliveries.apply_pending_deliveries(restarted, updates)
    assert_same_rows(
        ledger, run_sql_definition("resume_interrupted_load", awkward_feed.folder)
    )
    final_prices = run_sql_definition("daily_price_upsert", awkward_feed.folder).select(
        PRICES_SCHEMA.names
    )
    assert_same_rows(restarted.prices.read().select(*PRICES_SCHEMA.names), final_prices)
    assert_same_rows(
        restarted.rejected_deliveries.read(), updates.filter("price IS NULL")
    )
    assert_metrics_match_rebuild(restarted)
    assert deliveries.list_pending_batches(restarted, updates) == []


def test_full_load_resets_applied_deliveries_to_pending(warehouse):
    updates = make_df(
        warehouse.spark,
        QUOTE_UPDATES_SCHEMA,
        [("alpha", day(9), 5.0, None, None, 1, 7)],
    )
    load_rows(warehouse)
    deliveries.apply_pending_deliveries(warehouse, updates, refresh=False)
    load_rows(warehouse)
    assert deliveries.list_pending_batches(warehouse, updates) == [7]


def test_only_strictly_newer_document_renames_asset(warehouse):
    def merge_and_get_names(*documents: tuple) -> dict[str, str]:
        rows = [
            (
                response_id,
                1,
                crypto_id,
                "info",
                200,
                moment(fetched_at),
                make_info_body(crypto_id, name=name),
            )
            for response_id, (crypto_id, name, fetched_at) in enumerate(documents)
        ]
        upsert.merge_asset_documents(
            warehouse, make_df(warehouse.spark, API_RESPONSES_SCHEMA, rows)
        )
        return dict(collect_rows(warehouse.assets.read().select("crypto_id", "name")))

    load_rows(warehouse)
    assert merge_and_get_names(("alpha", "Same time", 5), ("beta", "Beta", 1)) == {
        "alpha": "Alpha",
        "beta": "Beta",
    }
    assert merge_and_get_names(("alpha", "Newest", 7), ("alpha", "Newer", 6)) == {
        "alpha": "Newest",
        "beta": "Beta",
    }


def test_stale_metrics_block_reports_until_next_update(warehouse):
    load_rows(warehouse)
    with stop_at(History, "refresh_metrics"), pytest.raises(Stopped):
        upsert.apply_updates(
            warehouse,
            make_df(
                warehouse.spark, QUOTE_UPDATES_SCHEMA, [update("alpha", 3, 6.0, 1)]
            ),
        )
    with pytest.raises(IncompleteLoad):
        warehouse.market()
    deliveries.apply_pending_deliveries(
        warehouse, make_df(warehouse.spark, QUOTE_UPDATES_SCHEMA, [])
    )
    assert_same_rows(
        warehouse.market().metrics.select("daily_return"), [(100.0,), (50.0,), (100.0,)]
    )


def test_delivery_processes_only_affected_date_partitions(warehouse):
    def apply_and_get_written_dates(*rows: tuple) -> list[set]:
        before = [
            list_data_files(table) for table in (warehouse.prices, warehouse.metrics)
        ]
        deliveries.apply_pending_deliveries(
            warehouse, make_df(warehouse.spark, QUOTE_UPDATES_SCHEMA, rows)
        )
        after = [
            list_data_files(table) for table in (warehouse.prices, warehouse.metrics)
        ]
        return [
            {date for date in new if new[date] != old.get(date)}
            for old, new in zip(before, after, strict=True)
        ]

    load_rows(
        warehouse,
        quotes=[
            ("alpha", day(offset), 1.0 + offset, 1e9, 1e9, offset)
            for offset in range(70)
        ],
    )
    written_dates = apply_and_get_written_dates(
        update("alpha", 30, 5.0, 10), update("alpha", 2, 3.0, 11)
    )
    assert written_dates == [{day(2), day(30)}, set(map(day, range(30, 61)))]
    assert_metrics_match_rebuild(warehouse)

    for path in (
        list_data_files(warehouse.prices)[day(5)]
        | list_data_files(warehouse.metrics)[day(5)]
    ):
        path.write_bytes(b"not to be read")
    stale = update("alpha", 30, 9.0, 1, 2)
    new_day = update("alpha", 70, 1.0, 12, 2)
    assert apply_and_get_written_dates(
        stale, new_day, update("new-asset", 70, 1.0, 13, 2)
    ) == [{day(70)}, {day(70)}]
    assert collect_rows(warehouse.delivery_ledger.read().filter("batch_no = 2")) == [
        (2, 3, 0, 2, 72, day(70))
    ]


def test_per_delivery_report_snapshots_survive_crash(warehouse, tmp_path):
    load_rows(warehouse)
    rows = [
        update("alpha", 90, 4.0, 5, 1),
        update("alpha", 91, 6.0, 6, 2),
        update("alpha", 90, 9.0, 1, 2),
    ]
    updates = make_df(
        warehouse.spark, QUOTE_UPDATES_SCHEMA, [*rows, update("alpha", 95, None, 7, 2)]
    )
    output_dir = str(tmp_path)
    with stop_at(History, "refresh_metrics", call=2), pytest.raises(Stopped):
        run_daily_updates(warehouse, updates, output_dir)
    first_batch_files = set(tmp_path.glob("batch-1/*/*.parquet"))
    summary = collect_rows(
        run_daily_updates(
            Warehouse(warehouse.spark, warehouse.folder), updates, output_dir
        )
    )

    assert (
        len(summary) == 22
        and set(tmp_path.glob("batch-1/*/*.parquet")) == first_batch_files
    )
    assert [
        row
        for row in summary
        if row[1] in ("top_movers", "top_performers_90d", "return_distribution")
    ] == [
        (1, "return_distribution", day(90), 1, 0, 61.11, 61.11),
        (1, "top_movers", day(90), 0, 0, None, None),
        (1, "top_performers_90d", day(90), 1, 0, 300.0, 300.0),
        (2, "return_distribution", day(91), 1, 0, 58.33, 58.33),
        (2, "top_movers", day(91), 1, 0, 50.0, 50.0),
        (2, "top_performers_90d", day(91), 1, 0, 200.0, 200.0),
    ]
    assert warehouse.rejected_deliveries.read().count() == 1


def test_already_applied_deliveries_get_reports_or_are_flagged_as_missed(
    warehouse, tmp_path
):
    load_rows(warehouse)
    updates = make_df(
        warehouse.spark,
        QUOTE_UPDATES_SCHEMA,
        [update("alpha", 3, 4.0, 1, 1), update("alpha", 4, 6.0, 2, 2)],
    )
    with stop_at(History, "refresh_metrics"), pytest.raises(Stopped):
        run_daily_updates(warehouse, updates, str(tmp_path))
    deliveries.apply_pending_deliveries(warehouse, updates)
    with pytest.warns(MissedReports, match=r"\[1\]"):
        summary = run_daily_updates(warehouse, updates, str(tmp_path))
    assert collect_rows(summary.filter("report = 'top_movers'")) == [
        (2, "top_movers", day(4), 1, 0, 50.0, 50.0)
    ]
    assert collect_rows(warehouse.spark.read.parquet(f"{tmp_path}/missed_batches")) == [
        (1,)
    ]

    deliveries.apply_delivery(
        warehouse,
        make_df(warehouse.spark, QUOTE_UPDATES_SCHEMA, [update("alpha", 5, 1.0, 3, 3)]),
        3,
    )
    with pytest.warns(MissedReports, match=r"\[1, 2\]"):
        assert run_daily_updates(warehouse, updates, f"{tmp_path}/elsewhere").isEmpty()


def test_latest_tracked_list_is_valid_watchlist_input(loaded_once, tmp_path):
    review = tracked_list_review(loaded_once.market(), size=3)
    latest_ids = [
        row.crypto_id
        for row in review.collect()
        if row.month == "2025-02" and row.place
    ]
    ids = loaded_once.spark.read.text(write_latest_list(review, str(tmp_path)))
    assert collect_rows(ids) == list(zip(latest_ids)) and len(latest_ids) == 3
    assert (
        publish.publish_watchlist_analysis(loaded_once, str(tmp_path), ids)[
            "dominance_shares"
        ].count()
        == 3
    )


def test_backfill_inserts_only_missing_dates_and_is_idempotent(warehouse):
    load_rows(
        warehouse,
        quotes=[("alpha", day(offset), 1.0, None, None, offset) for offset in (1, 4)],
    )
    charts = [
        ("alpha", make_chart_body([7, 7, 0, None, 7, 7])),
        ("new", make_chart_body([1, 2, 3])),
        ("alpha", "<html>"),
    ]
    rows = [
        (n, 1, crypto_id, "market_chart", 200, moment(9), body)
        for n, (crypto_id, body) in enumerate(charts)
    ]
    responses = make_df(warehouse.spark, API_RESPONSES_SCHEMA, rows)
    still_missing = ("alpha", day(3), "still_missing", *[None] * 4)
    assert_same_rows(
        backfill(warehouse, responses),
        [("alpha", day(2), "filled", 0.0, 0.0, 0.0, 0), still_missing],
    )
    assert_same_rows(
        warehouse.market().prices.select("date", "price_usd"),
        [(day(1), 1), (day(2), 0), (day(4), 1)],
    )
    assert_metrics_match_rebuild(warehouse)
    rejected = warehouse.spark.read.parquet(f"{warehouse.folder}/rejected_charts")
    assert collect_rows(rejected.select("reason")) == [("bad_json",)]
    files_before = list_data_files(warehouse.prices)
    assert (
        collect_rows(backfill(warehouse, responses)) == [still_missing]
        and list_data_files(warehouse.prices) == files_before
    )


def test_watchlist_analysis_is_scoped_to_listed_assets(loaded, tmp_path):
    datasets = publish.publish_watchlist_analysis(
        loaded, str(tmp_path), ["delisted", None, "orphan", "unquoted"] * 2
    )
    assert collect_rows(datasets["performance_comparison"].select("symbol")) == [
        ("RELAY",)
    ]
    assert collect_rows(
        datasets["return_correlation"].select("observations", "correlation")
    ) == [(49, 1.0)]
    unusable_ids = loaded.spark.read.parquet(f"{tmp_path}/unusable_ids")
    assert_same_rows(unusable_ids, [("orphan", "no_asset"), ("unquoted", "no_price")])


def test_collected_folders_load_in_recorded_order_and_produce_reports(spark, tmp_path):
    new_name, old_name = 'New,\r\n"name"\n', "Old"
    bodies = [
        (9, "info", make_info_body(name=new_name)),
        (1, "info", make_info_body(name=old_name)),
    ]
    bodies += [(9, "market_chart", make_chart_body([1 + n % 3 for n in range(33)]))]
    bodies += [(1, "market_chart", make_chart_body([7] * 33))]
    rows = [
        (n, 1, "alpha", endpoint, 200, moment(fetched_at), body)
        for n, (fetched_at, endpoint, body) in enumerate(bodies)
    ]
    landing = LandingFolder(spark, f"{tmp_path}/landing/monday")
    collect.collect(
        make_df(spark, API_RESPONSES_SCHEMA, rows).repartitionByRange(4, "response_id"),
        landing,
    )

    lines = scan_folders(spark, f"{tmp_path}/landing")
    summary_rows = collect_rows(
        load_and_analyse_folders(lines, f"{tmp_path}/tables", f"{tmp_path}/reports")
    )
    market = FolderTables(spark, f"{tmp_path}/tables", summary_rows[0][0]).market()
    assert len(summary_rows) == 3 and collect_rows(market.assets) == [
        ("alpha", "ALP", new_name)
    ]
    assert_same_rows(
        market.prices.select("date", "price_usd"),
        [(day(n), 1 + n % 3) for n in range(33)],
    )
    for report in (
        summaries.performers_summary,
        summaries.volatility_summary,
        summaries.dominance_summary,
    ):
        written = spark.read.parquet(f"{tmp_path}/reports/{report.__name__}").drop(
            "folder_id", "place"
        )
        assert (written.columns, collect_rows(written)) == (
            report(market).columns,
            collect_rows(report(market)),
        )


def test_folder_load_requires_input_and_does_not_overwrite_warehouse(
    warehouse, awkward_feed, tmp_path
):
    load_rows(warehouse)
    with pytest.raises(FileNotFoundError):
        scan_folders(warehouse.spark, str(tmp_path))
    with pytest.raises(ForeignFolder):
        load_folders(awkward_feed.landing_lines(), warehouse.folder)
    assert warehouse.market().prices.count() == 3


def test_current_assets_waits_for_in_progress_update(warehouse):
    load_rows(warehouse)
    responses = make_df(
        warehouse.spark,
        API_RESPONSES_SCHEMA,
        [(1, 1, "alpha", "info", 200, moment(9), make_info_body(name="New"))],
    )
    with stop_at(Table, "stage_merge", after=True), pytest.raises(Stopped):
        upsert.merge_asset_documents(warehouse, responses)
    with pytest.raises(IncompleteLoad):
        warehouse.current_assets(patience=timedelta(0))
    Timer(0.5, upsert.merge_asset_documents, [warehouse, responses.limit(0)]).start()
    assert collect_rows(warehouse.current_assets()) == [("alpha", "ALP", "New")]
