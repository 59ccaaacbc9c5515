"""Strict bulk load of landing folders: each folder is either loaded in full or rejected."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.cleaning import to_price_rows, deduplicate_keep_last
from quotemill.operators.metrics import daily_metrics
from quotemill.plans.publish import ANALYSIS_HEADLINES
from quotemill.quality.constraints import find_market_violations
from quotemill.reports import per_folder
from quotemill.runtime import checkpoint, run_concurrently
from quotemill.schemas import ASSETS_SCHEMA, PRICE_KEY
from quotemill.sources.landing_lines import (
    ASSET_FILE,
    QUOTE_FILE,
    filter_malformed_lines,
    read_headers,
    read_lines,
)
from quotemill.sources.tables import write_dataset
from quotemill.sources.warehouse import LOADING, FolderTables, writing_tables

# Reasons for rejecting a folder, in priority order. The first match becomes its status.
REJECTION_STATUSES = MISSING_FILE, UNREADABLE, CONSTRAINT = (
    "missing_file",
    "unreadable",
    "constraint",
)
LOADED = "loaded"

_LANDING_FILES = (ASSET_FILE, QUOTE_FILE)


class ParsedFolders(NamedTuple):
    """Parsed assets, deduplicated prices, rejection reasons and malformed lines for all folders, by `folder_id`."""

    assets: DataFrame
    prices: DataFrame
    refusals: DataFrame
    rejected_lines: DataFrame


def read_folders(lines: DataFrame) -> ParsedFolders:
    """Parse both files in each folder, keep the last quote per asset and date, and validate constraints."""
    asset_lines, quote_lines = run_concurrently(
        lines.sparkSession,
        lambda: checkpoint(read_lines(lines, ASSET_FILE)),
        lambda: checkpoint(read_lines(lines, QUOTE_FILE)),
    )
    is_parsed = F.col("problem").isNull()
    order_column = "arrival" if "arrival" in quote_lines.columns else "line_id"
    assets = _keep_latest_fetches(
        asset_lines.filter(is_parsed).withColumnRenamed("id", "crypto_id")
    )
    quotes = to_price_rows(quote_lines.filter(is_parsed), "folder_id", order_column)
    prices = deduplicate_keep_last(
        quotes, ["folder_id", *PRICE_KEY], order_column
    ).drop(order_column)
    rejected_lines = filter_malformed_lines(asset_lines).unionByName(
        filter_malformed_lines(quote_lines)
    )
    return ParsedFolders(
        assets,
        prices,
        _find_rejections(lines, rejected_lines, assets, prices),
        rejected_lines,
    )


def load_folders(lines: DataFrame, output: str) -> DataFrame:
    """Load every valid folder in `lines`, and return each folder's status and load statistics.

    `cryptocurrencies`, `price_history` and `metrics` under `output` have a `folder_id` column rather than
    a partition directory per folder, since folders are numerous and mostly small. `refusals` records every
    reason a folder was rejected, and `rejected_lines` holds the lines that could not be parsed.

    Files written by `collect` are ordered by their recorded arrival order. They contain one asset description per
    fetch, and only the latest is kept. An `output` that holds another job's tables is never modified.
    """
    spark = lines.sparkSession
    FolderTables(spark, output).claim()
    assets, prices, rejections, rejected_lines = read_folders(lines)
    with writing_tables(spark, output, LOADING):
        # Write the rejections first so Spark knows their size and can broadcast them, or else split skewed folders.
        rejections = write_dataset(rejections, output, "refusals")
        stored_assets, stored_prices, _ = run_concurrently(
            spark,
            lambda: write_dataset(
                assets.join(rejections, "folder_id", "left_anti"),
                output,
                "cryptocurrencies",
            ),
            lambda: write_dataset(
                prices.join(rejections, "folder_id", "left_anti"),
                output,
                "price_history",
            ),
            lambda: write_dataset(rejected_lines, output, "rejected_lines"),
        )
        stored_metrics = write_dataset(
            daily_metrics(stored_prices, ["folder_id", "crypto_id"]), output, "metrics"
        )
    return _build_load_summary(
        lines, rejections, stored_assets, stored_prices, stored_metrics
    )


def publish_folder_summaries(tables: FolderTables, output: str) -> DataFrame:
    """Write the three summary reports for every loaded folder, and return each row's symbol and headline `value`."""
    assets, prices, metrics = tables.read()
    snapshots = per_folder.get_latest_snapshots(assets, prices)
    reports = {
        "performers_summary": per_folder.performers_summary(snapshots),
        "volatility_summary": per_folder.volatility_summary(assets, metrics),
        "dominance_summary": per_folder.dominance_summary(snapshots),
    }

    def publish_report(name: str) -> DataFrame:
        value = F.col(ANALYSIS_HEADLINES[name]).alias("value")
        written = write_dataset(reports[name], output, name)
        return written.select(
            "folder_id", F.lit(name).alias("report"), "place", "symbol", value
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            tables.spark, *(partial(publish_report, name) for name in reports)
        ),
    )


def load_and_analyse_folders(
    lines: DataFrame, tables_path: str, output: str
) -> DataFrame:
    """Run `load_folders` into `tables_path`, then `publish_folder_summaries` from those tables into `output`."""
    load_folders(lines, tables_path)
    return publish_folder_summaries(
        FolderTables(lines.sparkSession, tables_path), output
    )


def _keep_latest_fetches(assets: DataFrame) -> DataFrame:
    """Keep the latest fetch of each asset per folder.

    Duplicate ids in a file with no recorded arrival order are kept, and so fail validation.
    """
    if "arrival" in assets.columns:
        has_arrival_order = F.coalesce("arrival.seq", "arrival.response_id").isNotNull()
        latest_assets = deduplicate_keep_last(
            assets.filter(has_arrival_order), ["folder_id", "crypto_id"], "arrival"
        )
        assets = latest_assets.unionByName(assets.filter(~has_arrival_order))
    return assets.select("folder_id", *ASSETS_SCHEMA.names)


def _find_rejections(
    lines: DataFrame, rejected_lines: DataFrame, assets: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return distinct rejection reasons as `(folder_id, status, place, fault)`, where `place` is a file or table."""

    def to_rejections(
        df: DataFrame, status: str, location: Column, reason: Column
    ) -> DataFrame:
        return df.select(
            "folder_id",
            F.lit(status).alias("status"),
            location.alias("place"),
            reason.alias("fault"),
        )

    missing = F.array(
        *(
            F.when(~F.bool_or(F.col("file_name") == file.name), file.name)
            for file in _LANDING_FILES
        )
    )
    missing_files = lines.groupBy("folder_id").agg(
        F.array_compact(missing).alias("names")
    )
    violations = find_market_violations(assets, prices, "folder_id").filter(
        F.col("violations") > 0
    )
    rejections = [
        to_rejections(
            missing_files, MISSING_FILE, F.explode("names"), F.lit("no_lines")
        ),
        to_rejections(rejected_lines, UNREADABLE, F.col("file_name"), F.col("problem")),
        to_rejections(violations, CONSTRAINT, F.col("table_name"), F.col("rule")),
    ]
    for file in _LANDING_FILES:
        # Check headers separately: a header-only file has no data line to report the error on.
        invalid_headers = read_headers(lines, file).filter(~F.col("header_ok"))
        rejections.append(
            to_rejections(
                invalid_headers, UNREADABLE, F.lit(file.name), F.lit("header")
            )
        )
    return reduce(DataFrame.unionByName, rejections).distinct()


def _build_load_summary(
    lines: DataFrame,
    rejections: DataFrame,
    assets: DataFrame,
    prices: DataFrame,
    metrics: DataFrame,
) -> DataFrame:
    summary_inputs = [
        lines.select("folder_id"),
        rejections.select("folder_id", "status"),
        assets.select("folder_id", "crypto_id"),
        prices.select("folder_id", F.col("date").alias("price_date")),
        metrics.select("folder_id", F.col("date").alias("metric_date")),
    ]
    matched_statuses = (
        F.when(F.bool_or(F.col("status") == status), status)
        for status in REJECTION_STATUSES
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            summary_inputs,
        )
        .groupBy("folder_id")
        .agg(
            F.coalesce(*matched_statuses, F.lit(LOADED)).alias("status"),
            F.count("crypto_id").alias("asset_rows"),
            F.count("price_date").alias("price_rows"),
            F.count("metric_date").alias("metric_rows"),
            F.min("price_date").alias("min_date"),
            F.max("price_date").alias("max_date"),
        )
    )
