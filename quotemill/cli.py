"""Command-line interface. All paths and URIs must be accessible from every node in the Spark cluster."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from quotemill.correlation.watchlists import Watchlists
from quotemill.market import AsOf
from quotemill.models import anomalies, direction, segments, volatility
from quotemill.named_queries import named_queries
from quotemill.operators.versions import price_versions, get_prices_as_of
from quotemill.plans import (
    backfill,
    collect,
    daily,
    deliveries,
    end_to_end,
    load,
    load_folders,
    publish,
    upsert,
)
from quotemill.plans.consolidate import consolidate
from quotemill.plans.layout import rebucket, describe_table_layout
from quotemill.plans.scripts import run_script
from quotemill.plans.verify import verify_tables
from quotemill.quality.constraints import raise_on_violations
from quotemill.reports import summaries
from quotemill.reports.tracked_lists import tracked_list_review, write_latest_list
from quotemill.reports.views import select_series
from quotemill.session import build_session
from quotemill.sources import files
from quotemill.sources.feed import Feed
from quotemill.sources.landing_files import LandingFolder
from quotemill.sources.landing_lines import ASSET_FILE, QUOTE_FILE, scan_folders
from quotemill.sources.sql_text import read_packaged_script
from quotemill.sources.tables import write_dataset
from quotemill.sources.warehouse import FolderTables, MarketTables, Warehouse
from quotemill.streaming import quotes, responses

Arguments = argparse.Namespace
# Result DataFrames keyed by section heading.
Sections = dict[str, DataFrame]

STREAMS = {
    "daily-prices": quotes.DailyPriceStream,
    "daily-metrics": quotes.DailyMetricStream,
    "weekly-candles": quotes.WeeklyCandleStream,
    "chart-ingest": responses.ChartIngestStream,
    "market-ingest": responses.MarketIngestStream,
    "collection-health": responses.CollectionHealthStream,
    "endpoint-pairing": responses.EndpointPairingStream,
}
STREAMS_WITH_ASSETS = {
    "daily-metrics": quotes.DailyMetricStream,
    "market-totals": quotes.MarketTotalStream,
    "top-movers": quotes.TopMoverStream,
}
SUMMARIES = (
    summaries.top_market_caps,
    summaries.most_volatile,
    summaries.performers_summary,
    summaries.volatility_summary,
    summaries.dominance_summary,
)
REPORTS = {
    report.__name__: report
    for report in (*publish.CATALOGUE, *SUMMARIES, select_series)
}
MODELS = {
    "direction": direction.predict_direction,
    "volatility": volatility.forecast_volatility,
    "outlook": volatility.volatility_outlook,
    "segments": lambda market, output: segments.segment_assets(
        segments.compute_risk_profiles(market), output
    ),
    "anomalies": lambda market, output: anomalies.score_quotes(market.prices, output),
}


def run_collect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert raw API responses to CSV landing files and one manifest per run."""
    feed = Feed(spark, args.feed)
    landing = LandingFolder(spark, args.landing)
    collect.collect(feed.api_responses(), landing, feed.collection_runs())
    return landing.read_manifests()


def run_load(spark: SparkSession, args: Arguments) -> Sections:
    """Rebuild the asset, price and metric tables from a feed or from a landing folder, and verify them."""
    if args.feed:
        feed = Feed(spark, args.feed)
        raw_dfs = feed.raw_assets(), feed.raw_quotes()
    else:
        landing = LandingFolder(spark, args.landing, args.one_line_records)
        raw_dfs = landing.read(ASSET_FILE), landing.read(QUOTE_FILE)
    warehouse = Warehouse(spark, args.tables)
    if args.strict:
        raise_on_violations(
            report := load.strict_load(*raw_dfs, warehouse, buckets=args.buckets)
        )
    else:
        report = load.load(*raw_dfs, warehouse, buckets=args.buckets)
    return {"load": report, **verify_tables(warehouse).sections}


def run_consolidate(spark: SparkSession, args: Arguments) -> Sections:
    """Merge landing folders into one set of tables, keeping the latest record per key, and verify the tables."""
    warehouse = Warehouse(spark, args.tables)
    report = consolidate(_read_landing_lines(spark, args), warehouse, args.buckets)
    return {"load": report, **verify_tables(warehouse).sections}


def run_verify(spark: SparkSession, args: Arguments) -> Sections:
    """Show the stored tables' row counts and date range, a preview, and the largest and most volatile assets."""
    sections = verify_tables(_open_tables(spark, args)).sections
    return {
        name: _save_if_requested(df.coalesce(1), args.output, name)
        for name, df in sections.items()
    }


def run_describe(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the stored tables and views with their statistics, or show the schemas of the named ones."""
    database = _open_tables(spark, args).database(
        analyse=args.analyse and not args.names
    )
    if unknown_names := sorted({*args.names} - database.kinds().keys()):
        raise SystemExit(f"{args.tables} has no {', '.join(unknown_names)}")
    return database.columns(args.names) if args.names else database.objects()


def run_layout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show how the stored rows are distributed across buckets and files."""
    return describe_table_layout(Warehouse(spark, args.tables))


def run_rebucket(spark: SparkSession, args: Arguments) -> DataFrame:
    """Change the bucket count of the stored tables, preserving all applied updates."""
    return rebucket(Warehouse(spark, args.tables), args.buckets)


def run_load_folders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load multiple landing folders in one batch, each on an all-or-nothing basis."""
    lines = _read_landing_lines(spark, args)
    if args.reports:
        return load_folders.load_and_analyse_folders(lines, args.tables, args.reports)
    return load_folders.load_folders(lines, args.tables)


def run_update_prices(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply all pending quote deliveries to the stored prices and metrics."""
    return deliveries.apply_pending_deliveries(
        Warehouse(spark, args.tables), Feed(spark, args.feed).quote_updates()
    )


def run_update_assets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert newly fetched asset documents into the stored asset table."""
    warehouse = Warehouse(spark, args.tables)
    upsert.merge_asset_documents(warehouse, Feed(spark, args.feed).api_responses())
    return warehouse.assets.read()


def run_daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply all pending deliveries, publishing the report catalogue and a long-term ranking after each."""
    updates = Feed(spark, args.feed).quote_updates()
    return daily.run_daily_updates(
        Warehouse(spark, args.tables), updates, args.output, args.ranking_days
    )


def run_backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill missing days in the stored prices from raw chart responses."""
    missing_days = backfill.backfill(
        Warehouse(spark, args.tables), Feed(spark, args.feed).api_responses()
    )
    return _save_if_requested(missing_days, args.output, "missing_days")


def run_versions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write every version of each daily price with its validity interval."""
    return write_dataset(
        price_versions(Feed(spark, args.feed).raw_quotes()),
        args.versions,
        "price_versions",
    )


def run_known_at(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the daily prices as of a point in time, using the output of `versions`."""
    prices = get_prices_as_of(
        spark.read.parquet(f"{args.versions}/price_versions"), args.instant
    )
    return _save_if_requested(prices, args.output, "known_prices")


def run_analyse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the three summaries and six chart datasets, for a list of assets or for the whole market."""
    if args.feed:
        return publish.publish_analysis(
            _open_tables(spark, args),
            args.output,
            Feed(spark, args.feed).collection_runs(),
        )
    asset_ids = (
        spark.read.text(args.assets_file)
        if args.assets_file
        else args.assets.split(",")
    )
    datasets = publish.publish_watchlist_analysis(
        _open_tables(spark, args), args.output, asset_ids
    )
    return publish.summarise(datasets, publish.ANALYSIS_HEADLINES)


def run_catalogue(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the ten standard reports for one reporting date."""
    return publish.publish_catalogue(_open_tables(spark, args), args.output, args.as_of)


def run_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a single report on the stored tables with custom parameters."""
    report = REPORTS[args.name]
    return _save_if_requested(
        report(
            _open_tables(spark, args).market(), **parse_parameters(report, args.set)
        ),
        args.output,
        args.name,
    )


def run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL statement on the stored tables and views."""
    result = publish.run_sql(
        _open_tables(spark, args), args.statement, args.as_of, args.analyse
    )
    return _save_if_requested(result, args.output, "result")


def run_sql_file(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL script on the stored tables and views, and write every result."""
    script = (
        files.read_text(spark, args.file)
        if args.file
        else read_packaged_script("catalogue")
    )
    return run_script(
        _open_tables(spark, args), script, args.output, args.as_of, args.analyse
    )


def run_track(spark: SparkSession, args: Arguments) -> DataFrame:
    """Review each month's largest assets, and write the latest list for `analyse --assets-file`."""
    with _open_tables(spark, args).reading() as database:
        review = write_dataset(
            tracked_list_review(database.market, args.size),
            args.output,
            "tracked_list_review",
        )
    write_latest_list(review, args.output)
    return review


def run_panel(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a collection run's prices, pivoted to one column per symbol."""
    watchlists = Watchlists(
        Warehouse(spark, args.tables).market(), Feed(spark, args.feed).collection_runs()
    )
    return _save_if_requested(watchlists.wide_panel(args.run_id), args.output, "panel")


def run_all(spark: SparkSession, args: Arguments) -> DataFrame:
    """Collect, load and rank by volatility in one run."""
    return end_to_end.run_end_to_end(
        Feed(spark, args.feed), args.output, args.as_of, args.start_at
    )


def run_train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a model on the stored tables, and save it with its scores."""
    scores = MODELS[args.model](Warehouse(spark, args.tables).market(), args.output)
    return write_dataset(scores, args.output, "scores")


def run_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job that updates a table from Parquet files arriving in the inbox folder."""
    if args.buckets:
        Warehouse(spark, args.output).reserve_buckets(args.buckets)
    if args.tables and args.job in STREAMS_WITH_ASSETS:
        job = STREAMS_WITH_ASSETS[args.job](
            spark, args.output, Warehouse(spark, args.tables).current_assets
        )
    elif args.job in STREAMS:
        job = STREAMS[args.job](spark, args.output)
    else:
        raise SystemExit(f"{args.job} needs --tables for the asset table")
    job.start(
        args.inbox, args.every, args.max_files, args.state_partitions
    ).awaitTermination()
    return job.result()


def run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query directly on a feed folder."""
    query = named_queries()[args.name]
    return _save_if_requested(
        query(spark, args.feed, **parse_parameters(query, args.set)),
        args.output,
        args.name,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, /, *positionals: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name,
            help=getdoc(handler),
            description=getdoc(handler),
            formatter_class=formatter,
        )
        subparser.set_defaults(run=handler)
        for positional, allowed in choices.items():
            subparser.add_argument(
                positional,
                choices=allowed,
                metavar=positional,
                help="one of %(choices)s",
            )
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    def add_source(subparser: argparse.ArgumentParser, landing_help: str) -> None:
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--feed", help="a feed folder of raw Parquet tables")
        source_group.add_argument("--landing", help=landing_help)

    def add_as_of(subparser: argparse.ArgumentParser, default: str = "today") -> None:
        subparser.add_argument(
            "--as-of",
            type=reporting_date,
            default=default,
            help=f"a date, today or latest ({default})",
        )

    def add_buckets(
        subparser: argparse.ArgumentParser, default: str = "by the number of prices"
    ) -> None:
        subparser.add_argument(
            "--buckets",
            type=int,
            help=f"the tables' buckets by asset; default: {default}",
        )

    def add_statistics(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--no-statistics",
            dest="analyse",
            action="store_false",
            help="do not count the tables first",
        )

    def add_output(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("--output", help="also write the result here")

    def add_parameters(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter, like days=90",
        )
        add_output(subparser)

    def add_read_command(
        name: str, handler: Callable, /, *positionals: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, "tables", *positionals, **choices)
        subparser.add_argument(
            "--folder", help="for tables from load-folders: the folder_id to read"
        )
        return subparser

    add_command("collect", run_collect, "feed", "landing")

    load_parser = add_command("load", run_load, "tables")
    add_source(load_parser, "a folder with the two CSV landing files")
    load_parser.add_argument(
        "--strict", action="store_true", help="fail instead of setting bad rows aside"
    )
    load_parser.add_argument(
        "--one-line-records", action="store_true", help="refuse quoted line breaks"
    )
    add_buckets(load_parser)

    add_source(
        consolidate_parser := add_command("consolidate", run_consolidate, "tables"),
        "a folder of landing folders",
    )
    add_buckets(consolidate_parser)
    add_output(add_read_command("verify", run_verify))
    add_statistics(describe_parser := add_read_command("describe", run_describe))
    describe_parser.add_argument(
        "names", nargs="*", help="tables or views whose columns to show"
    )
    add_command("layout", run_layout, "tables")
    add_buckets(add_command("rebucket", run_rebucket, "tables"))

    load_folders_parser = add_command("load-folders", run_load_folders, "tables")
    add_source(load_folders_parser, "a folder of landing folders")
    load_folders_parser.add_argument(
        "--reports", help="also write each loaded folder's three summaries here"
    )

    add_command("update-prices", run_update_prices, "feed", "tables")
    add_command("update-assets", run_update_assets, "feed", "tables")
    daily_parser = add_command("daily", run_daily, "feed", "tables", "output")
    daily_parser.add_argument(
        "--ranking-days", type=int, default=90, help="the period of the long ranking"
    )
    add_output(add_command("backfill", run_backfill, "feed", "tables"))

    add_command("versions", run_versions, "feed", "versions")
    add_output(known_at_parser := add_command("known-at", run_known_at, "versions"))
    known_at_parser.add_argument(
        "instant",
        type=instant,
        help="like 2025-01-31T18:00, in UTC unless it has an offset",
    )

    scope_group = add_read_command(
        "analyse", run_analyse, "output"
    ).add_mutually_exclusive_group(required=True)
    scope_group.add_argument(
        "--assets", metavar="ID,ID,...", help="analyse these assets as one market"
    )
    scope_group.add_argument(
        "--assets-file", help="the same, from a text file with an id on each line"
    )
    scope_group.add_argument(
        "--feed",
        help="analyse the whole market, correlating within this feed's collection runs",
    )

    add_as_of(add_read_command("catalogue", run_catalogue, "output"))
    add_parameters(add_read_command("report", run_report, name=list(REPORTS)))
    add_output(sql_parser := add_read_command("sql", run_sql, "statement"))
    script_parser = add_read_command("script", run_sql_file, "output")
    script_parser.add_argument(
        "--file",
        help="UTF-8 statements, separated by semicolons; default: the ten standard reports",
    )
    for command_parser in (sql_parser, script_parser):
        add_as_of(command_parser, "latest")
        add_statistics(command_parser)
    add_read_command("track", run_track, "output").add_argument(
        "--size", type=int, default=50, help="the length of the list"
    )

    add_output(panel_parser := add_command("panel", run_panel, "feed", "tables"))
    panel_parser.add_argument("run_id", type=int)

    run_parser = add_command("run", run_all, "feed", "output")
    add_as_of(run_parser)
    run_parser.add_argument(
        "--start-at", choices=end_to_end.STAGES, default=end_to_end.STAGES[0]
    )

    add_command("train", run_train, "tables", "output", model=list(MODELS))

    stream_parser = add_command(
        "stream", run_stream, "inbox", "output", job=list(STREAMS | STREAMS_WITH_ASSETS)
    )
    stream_parser.add_argument(
        "--tables",
        help=f"where the asset table is, for {', '.join(STREAMS_WITH_ASSETS)}",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, like '5 minutes'",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )
    add_buckets(stream_parser, "none; after the first start, use rebucket")
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at first start; default: the shuffle width",
    )

    query_parser = add_command("query", run_query, "feed", name=list(named_queries()))
    add_parameters(query_parser)
    query_parser.epilog = "\n".join(
        f"{name:30}{getdoc(query)}" for name, query in named_queries().items()
    )
    return parser


def reporting_date(text: str) -> AsOf:
    return text if text in ("today", "latest") else date.fromisoformat(text)


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_parameters(
    function: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments, using the type annotations of `function`."""
    converters = {int: int, float: float, str: str, AsOf: reporting_date}
    declared = {
        name: param
        for name, param in signature(function).parameters.items()
        if param.annotation in converters
    }
    declared.pop("feed_dir", None)
    provided = {
        name: value
        for name, _, value in (assignment.partition("=") for assignment in assignments)
    }
    required = {
        name for name, param in declared.items() if param.default is param.empty
    }
    if not required <= provided.keys() <= declared.keys():
        raise SystemExit(
            f"{function.__name__} takes --set for: {', '.join(declared) or 'nothing'}"
        )
    return {
        name: converters[declared[name].annotation](value)
        for name, value in provided.items()
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.run(spark or build_session(), args)
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=40)
        return
    for heading, df in result.items():
        print(heading)
        df.show(args.show, truncate=40)


def _read_landing_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        Feed(spark, args.feed).landing_lines()
        if args.feed
        else scan_folders(spark, args.landing)
    )


def _open_tables(spark: SparkSession, args: Arguments) -> MarketTables:
    return (
        FolderTables(spark, args.tables, args.folder)
        if args.folder
        else Warehouse(spark, args.tables)
    )


def _save_if_requested(result: DataFrame, output: str | None, name: str) -> DataFrame:
    return write_dataset(result, output, name) if output else result
