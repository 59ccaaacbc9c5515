"""The streams under shuffled arrival, several batches per run, and batches that are repeated after a stop."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotemill import Warehouse
from quotemill.plans import load, publish, upsert
from quotemill.runtime import settings
from quotemill.schemas import API_RESPONSES_SCHEMA, RAW_ASSETS_SCHEMA, RAW_QUOTES_SCHEMA
from quotemill.sources.responses import validate_responses, rejected_responses
from quotemill.sources.history import History
from quotemill.sources.tables import ForeignFolder
from quotemill.sources.warehouse import IncompleteLoad
from quotemill.streaming import quotes, responses
from quotemill.streaming.job import StreamJob
from tests.compare import assert_same_rows, collect_rows, run_sql_definition
from tests.feeds import make_chart_body, day, make_df, make_info_body, moment
from tests.stops import stop_at

JOBS = {
    "stream_daily_prices": lambda feed, folder: quotes.DailyPriceStream(
        feed.spark, folder
    ),
    "stream_daily_metrics": lambda feed, folder: quotes.DailyMetricStream(
        feed.spark, folder
    ),
    "stream_market_totals": lambda feed, folder: quotes.MarketTotalStream(
        feed.spark, folder, feed.assets
    ),
    "stream_top_movers": lambda feed, folder: quotes.TopMoverStream(
        feed.spark, folder, feed.assets
    ),
    "stream_weekly_candles": lambda feed, folder: quotes.WeeklyCandleStream(
        feed.spark, folder
    ),
    "stream_response_ingest": lambda feed, folder: responses.ChartIngestStream(
        feed.spark, folder
    ),
    "stream_collection_health": lambda feed, folder: responses.CollectionHealthStream(
        feed.spark, folder
    ),
    "stream_endpoint_pairing": lambda feed, folder: responses.EndpointPairingStream(
        feed.spark, folder
    ),
}


def delete_checkpoint_commit(job: StreamJob, batch: int) -> None:
    """Leave the saved progress as a stop does between a batch's writes and its commit."""
    for name in (f"{batch}", f".{batch}.crc"):
        Path(job.folder, "_progress", "commits", name).unlink()


@pytest.mark.parametrize("name", JOBS)
def test_order_batching_and_a_repeated_batch_do_not_matter(
    awkward_feed, tmp_path, name
):
    job = JOBS[name](awkward_feed, str(tmp_path / "job"))
    inbox = str(tmp_path / "inbox")
    rows = (
        awkward_feed.api_responses()
        if isinstance(job, responses.ResponseStream)
        else awkward_feed.raw_quotes()
    )
    comes_first = F.xxhash64(job.arrival_order) > 0

    rows.filter(comes_first).repartition(2).write.parquet(inbox)
    job.start(inbox, max_files_per_batch=1).awaitTermination()
    delete_checkpoint_commit(job, batch=1)
    rows.filter(~comes_first).write.mode("append").parquet(inbox)
    restarted = JOBS[name](awkward_feed, job.folder)
    restarted.catch_up(inbox)

    assert_same_rows(restarted.result(), run_sql_definition(name, awkward_feed.folder))
    if isinstance(restarted, quotes.DailyPriceStream):
        assert_same_rows(restarted.rejected_quotes.read(), rows.filter("price IS NULL"))
    if isinstance(restarted, responses.ChartIngestStream):
        bad_charts = rejected_responses(
            validate_responses(rows.filter("endpoint = 'market_chart'"))
        )
        assert_same_rows(restarted.rejected_responses.read(), bad_charts)


@pytest.mark.parametrize("limit", [0, 600])
def test_pairs_reach_exactly_to_the_limit_in_both_directions(spark, tmp_path, limit):
    gaps = [-600.000001, -600, -0.000001, 0, 599.5, 600, 600.000001]
    charts = [
        (n, 1, "a", "market_chart", 200, moment(seconds=gap))
        for n, gap in enumerate(gaps)
    ]
    rows = make_df(
        spark, API_RESPONSES_SCHEMA, [*charts, (9, 1, "a", "info", 200, moment())]
    )
    job = responses.EndpointPairingStream(
        spark, str(tmp_path), timedelta(seconds=limit)
    )
    found = collect_rows(
        job.replay(rows, deliveries=1).select("gap_seconds").orderBy("gap_seconds")
    )
    assert found == [(gap,) for gap in gaps if abs(gap) <= limit]


def test_starting_a_stream_leaves_the_session_settings_as_they_were(spark, tmp_path):
    before = spark.conf.getAll
    (tmp_path / "inbox").mkdir()
    responses.CollectionHealthStream(spark, str(tmp_path)).catch_up(
        str(tmp_path / "inbox")
    )
    assert spark.conf.getAll == before


def test_a_flood_of_one_request_is_reduced_before_state_of_the_shuffle_width(
    spark, tmp_path
):
    copies = make_df(
        spark,
        API_RESPONSES_SCHEMA,
        [(n, 1, "a", "info", 429, moment()) for n in range(20_000)],
    )
    copies.repartition(2).write.parquet(inbox := str(tmp_path / "inbox"))
    job = responses.CollectionHealthStream(spark, str(tmp_path / "job"))
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        query = job.start(inbox)
    query.awaitTermination()

    step = query._jsq.streamingQuery().lastExecution().executedPlan()
    while step.nodeName() != "Exchange":
        step = step.children().head()
    assert step.metrics().apply("shuffleRecordsWritten").value() == 2
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 5
    assert collect_rows(job.result()) == [(moment(), "info", 1, 0, 1, 0, 0)]


def test_running_streams_follow_an_update_of_the_assets(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    inbox = str(tmp_path / "inbox")
    alpha = {"id": "alpha", "symbol": "ALP", "name": "Old", "seq": 1}
    load.load(
        make_df(spark, RAW_ASSETS_SCHEMA, [alpha]),
        make_df(spark, RAW_QUOTES_SCHEMA, []),
        warehouse,
    )
    kinds = (quotes.TopMoverStream, quotes.MarketTotalStream, quotes.DailyMetricStream)
    jobs = [
        kind(spark, f"{tmp_path}/{kind.__name__}", warehouse.current_assets)
        for kind in kinds
    ]
    movers, totals, metrics = jobs

    def deliver(number: int) -> None:
        rows = make_df(
            spark,
            RAW_QUOTES_SCHEMA,
            [("alpha", day(number), 1.0 + number, None, None, number)],
        )
        rows.coalesce(1).write.mode("append").parquet(inbox)

    deliver(0)
    running = [job.start(inbox, poll_every="1 second") for job in jobs]
    try:
        for query in running:
            query.processAllAvailable()
        renamed = make_df(
            spark,
            API_RESPONSES_SCHEMA,
            [(1, 1, "alpha", "info", 200, moment(), make_info_body(name="New"))],
        )
        upsert.merge_asset_documents(warehouse, renamed)
        deliver(1)
        for query in running:
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    assert collect_rows(movers.result().select("name", "change_24h_pct")) == [
        ("New", 100.0)
    ]
    assert totals.result().count() == 2
    statement = "SELECT name, daily_return FROM vw_price_analysis LIMIT 1"
    assert collect_rows(
        publish.run_sql(Warehouse(spark, metrics.folder), statement)
    ) == [("New", 100.0)]
    with pytest.raises(ForeignFolder):
        quotes.DailyPriceStream(spark, warehouse.folder).start(inbox)


def test_streamed_tables_can_be_read_after_each_finished_batch_and_not_between(
    spark, tmp_path
):
    job = responses.MarketIngestStream(spark, str(tmp_path / "job"))
    inbox = str(tmp_path / "inbox")
    tables = Warehouse(spark, job.folder)
    statement = "SELECT name, daily_return FROM vw_price_analysis"

    def deliver(*answers: tuple) -> None:
        rows = [
            (n, 1, "alpha", endpoint, 200, moment(n), body)
            for n, endpoint, body in answers
        ]
        make_df(spark, API_RESPONSES_SCHEMA, rows).write.mode("append").parquet(inbox)
        job.catch_up(inbox)

    deliver((1, "market_chart", make_chart_body([1, 2])))
    assert publish.run_sql(tables, statement).isEmpty()
    with stop_at(History, "refresh_metrics"), pytest.raises(StreamingQueryException):
        deliver(
            (2, "info", make_info_body()),
            (3, "market_chart", make_chart_body([4])),
            (4, "info", "<html>"),
        )
    with pytest.raises(IncompleteLoad):
        tables.market()
    job.catch_up(inbox)
    assert collect_rows(publish.run_sql(tables, statement)) == [
        ("Alpha", -50.0),
        ("Alpha", None),
    ]
    assert collect_rows(
        job.rejected_responses.read().select("response_id", "reason")
    ) == [(4, "bad_json")]
