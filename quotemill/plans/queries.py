"""Batch job entry points that read a feed folder and write to a scratch folder on shared storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.cleaning import has_price, get_latest_descriptions
from quotemill.operators.versions import price_versions
from quotemill.plans import collect, deliveries, layout, load, publish, upsert
from quotemill.plans.backfill import backfill
from quotemill.plans.consolidate import consolidate, read_prices_with_lineage
from quotemill.plans.daily import run_daily_updates
from quotemill.plans.end_to_end import run_end_to_end
from quotemill.plans.load_folders import load_and_analyse_folders, load_folders
from quotemill.plans.scripts import run_script
from quotemill.plans.verify import profile_objects, verify_tables
from quotemill.runtime import cached, create_scratch_folder
from quotemill.schemas import ASSETS_SCHEMA, METRICS_SCHEMA
from quotemill.sources import files
from quotemill.sources.feed import Feed
from quotemill.sources.history import get_earliest_dates
from quotemill.sources.landing_files import LandingFolder
from quotemill.sources.sql_text import read_packaged_script
from quotemill.sources.tables import bucket_count, write_dataset
from quotemill.sources.warehouse import Warehouse

PRICE_VIEW_PREVIEW = """
    SELECT *
    FROM vw_price_analysis
    ORDER BY date DESC, symbol, name, price_usd, market_cap, total_volume, daily_return, volatility_30d
    LIMIT 10
"""


def collect_landing_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the landing files for all collection runs and return their manifests."""
    feed = Feed(spark, feed_dir)
    landing = LandingFolder(spark, create_scratch_folder(spark, "landing"))
    collect.collect(feed.api_responses(), landing, feed.collection_runs())
    return landing.read_manifests()


def collection_retry_list(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the requests to retry for partial or stopped collection runs."""
    feed = Feed(spark, feed_dir)
    return collect.build_retry_list(feed.api_responses(), feed.collection_runs())


def load_market_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild the warehouse tables from the raw data and profile each table."""
    feed = Feed(spark, feed_dir)
    return load.load(
        feed.raw_assets(), feed.raw_quotes(), _create_scratch_warehouse(spark)
    )


def constraint_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Attempt a strict load of the raw data and return the violation count for each constraint."""
    feed = Feed(spark, feed_dir)
    return load.strict_load(
        feed.raw_assets(), feed.raw_quotes(), _create_scratch_warehouse(spark)
    )


def load_landing_folders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load or reject each CSV landing folder and report the outcomes."""
    return load_folders(
        Feed(spark, feed_dir).landing_lines(), create_scratch_folder(spark, "folders")
    )


def load_verification_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the tables, write each section of the verification report, and return its headlines."""
    report = verify_tables(_create_loaded_warehouse(Feed(spark, feed_dir)))
    output_dir = create_scratch_folder(spark, "reports")
    for name, section_df in report.sections.items():
        write_dataset(section_df.coalesce(1), output_dir, name)
    return report.headlines


def consolidate_landing_folders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge all valid landing folders into one price history and return each price with its source folder."""
    consolidate(
        Feed(spark, feed_dir).landing_lines(),
        warehouse := _create_scratch_warehouse(spark),
    )
    return read_prices_with_lineage(warehouse)


def stored_views_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile the stored tables and views by name after a load, and again after all updates are merged."""
    warehouse = _create_loaded_warehouse(feed := Feed(spark, feed_dir))

    def profile_stage(stage: str) -> DataFrame:
        return profile_objects(Warehouse(spark, warehouse.folder)).select(
            F.lit(stage).alias("stage"), "*"
        )

    initial_profiles = profile_stage("loaded")
    upsert.apply_updates(warehouse, feed.quote_updates())
    return initial_profiles.union(profile_stage("updated"))


def rebucket_tables_run(
    spark: SparkSession, feed_dir: str, growth: int = 2
) -> DataFrame:
    """Load the tables, multiply their bucket count by `growth` in place, and return the layout before and after."""
    warehouse = _create_loaded_warehouse(Feed(spark, feed_dir))
    initial_layout = layout.describe_table_layout(warehouse).select(
        F.lit("loaded").alias("stage"), "*"
    )
    return initial_layout.union(
        layout.rebucket(warehouse, growth * warehouse.buckets).select(
            F.lit("rebucketed"), "*"
        )
    )


def sql_script_run(
    spark: SparkSession, feed_dir: str, script_file: str = ""
) -> DataFrame:
    """Load the tables, run a SQL script (the catalogue by default), and summarise each result's columns."""
    script = (
        files.read_text(spark, script_file)
        if script_file
        else read_packaged_script("catalogue")
    )
    return run_script(
        _create_loaded_warehouse(Feed(spark, feed_dir)),
        script,
        create_scratch_folder(spark, "results"),
    )


def adhoc_sql(
    spark: SparkSession, feed_dir: str, statement: str = PRICE_VIEW_PREVIEW
) -> DataFrame:
    """Load the tables and run SQL on them, by default a ten-row preview of the price view."""
    return publish.run_sql(_create_loaded_warehouse(Feed(spark, feed_dir)), statement)


def catalogue_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the tables, publish the ten standard reports as of the latest date, and summarise each."""
    warehouse = _create_loaded_warehouse(Feed(spark, feed_dir))
    return publish.publish_catalogue(
        warehouse, create_scratch_folder(spark, "reports"), "latest"
    )


def analysis_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the tables, publish the summaries and chart datasets, and summarise each."""
    feed = Feed(spark, feed_dir)
    return publish.publish_analysis(
        _create_loaded_warehouse(feed),
        create_scratch_folder(spark, "reports"),
        feed.collection_runs(),
    )


def responses_to_risk_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Convert API responses to CSV landing files, load the tables, and return the volatility ranking."""
    return run_end_to_end(
        Feed(spark, feed_dir), create_scratch_folder(spark, "run"), "latest"
    )


def daily_price_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the daily prices, upsert all updates, and return the table with each row's change type."""
    feed = Feed(spark, feed_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.replace_prices(feed.prices())
    return upsert.apply_and_audit_updates(
        warehouse, feed.quote_updates(), refresh=False
    )


def incremental_metrics_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load prices and metrics, merge all updates, and return the refreshed metric rows."""
    warehouse = _create_warehouse_with_history(feed := Feed(spark, feed_dir))
    upsert.apply_updates(warehouse, feed.quote_updates())
    refresh_start_dates = get_earliest_dates(
        feed.quote_updates().filter(has_price()), "refresh_from"
    )
    metrics = warehouse.metrics.read_by_bucket().join(
        warehouse.metrics.as_lookup(refresh_start_dates), "crypto_id"
    )
    return (
        metrics.filter(F.col("date") >= F.col("refresh_from"))
        .select(*METRICS_SCHEMA.names)
        .drop("market_cap_rank")
    )


def asset_dimension_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the assets, upsert the fetched asset documents, and return the table with any previous symbol and name."""
    feed = Feed(spark, feed_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.replace_assets(get_latest_descriptions(feed.raw_assets()))
    upsert.merge_asset_documents(warehouse, feed.api_responses())
    changes = upsert.classify_changes(
        feed.assets(),
        warehouse.assets.read().select(*ASSETS_SCHEMA.names),
        ["crypto_id"],
    )
    previous_columns = {
        "previous_symbol": F.col("previous.symbol"),
        "previous_name": F.col("previous.name"),
    }
    return changes.withColumns(previous_columns).drop("previous")


def resume_interrupted_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Simulate a failure between applying and recording the middle batch, then resume and return the ledger."""
    feed = Feed(spark, feed_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.replace_prices(feed.prices())
    updates = feed.quote_updates()
    if pending_batches := deliveries.list_pending_batches(warehouse, updates):
        interrupted_batch = pending_batches[len(pending_batches) // 2]
        deliveries.apply_pending_deliveries(
            warehouse,
            updates.filter(F.col("batch_no") < interrupted_batch),
            refresh=False,
        )
        deliveries.apply_delivery(warehouse, updates, interrupted_batch, refresh=False)
    return deliveries.apply_pending_deliveries(
        Warehouse(spark, warehouse.folder), updates, refresh=False
    )


def daily_update_run(
    spark: SparkSession, feed_dir: str, ranking_days: int = 90
) -> DataFrame:
    """Load the tables, apply each batch and publish its reports, simulating one restart before a metrics refresh."""
    feed = Feed(spark, feed_dir)
    output_dir = create_scratch_folder(spark, "reports")
    warehouse = _create_loaded_warehouse(feed)
    updates = feed.quote_updates()
    if pending_batches := deliveries.list_pending_batches(warehouse, updates):
        interrupted_batch = pending_batches[len(pending_batches) // 2]
        run_daily_updates(
            warehouse,
            updates.filter(F.col("batch_no") < interrupted_batch),
            output_dir,
            ranking_days,
        )
        deliveries.apply_delivery(warehouse, updates, interrupted_batch, refresh=False)
    return run_daily_updates(
        Warehouse(spark, warehouse.folder), updates, output_dir, ranking_days
    )


def watchlist_analysis_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the tables, analyse the latest run's watchlist as one market, and return all headline figures."""
    feed = Feed(spark, feed_dir)
    watchlist_ids = (
        feed.collection_runs()
        .orderBy(F.desc("started_at"), F.desc("run_id"))
        .limit(1)
        .select(F.explode("cryptos"))
    )
    datasets = publish.publish_watchlist_analysis(
        _create_loaded_warehouse(feed),
        create_scratch_folder(spark, "reports"),
        watchlist_ids,
    )
    return publish.extract_analysis_headlines(datasets)


def landing_folders_to_reports(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load each valid CSV landing folder and return its three summary reports."""
    folder = create_scratch_folder(spark, "folders")
    return load_and_analyse_folders(
        Feed(spark, feed_dir).landing_lines(), f"{folder}/tables", f"{folder}/reports"
    )


def backfill_price_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load prices and metrics, backfill missing dates from chart responses, and report the gaps found."""
    feed = Feed(spark, feed_dir)
    return backfill(_create_warehouse_with_history(feed), feed.api_responses())


def price_version_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write every version of each daily price with its validity interval."""
    versions = price_versions(Feed(spark, feed_dir).raw_quotes())
    return write_dataset(
        versions, create_scratch_folder(spark, "versions"), "price_versions"
    )


def _create_warehouse_with_history(feed: Feed) -> Warehouse:
    warehouse = _create_scratch_warehouse(feed.spark)
    num_buckets = bucket_count(feed.prices().count())
    with load.by_asset(feed.prices(), num_buckets) as prices, warehouse.loading(
        num_buckets
    ):
        load.store_history(warehouse, prices)
    return warehouse


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "tables"))


def _create_loaded_warehouse(feed: Feed) -> Warehouse:
    warehouse = _create_scratch_warehouse(feed.spark)
    load.load(feed.raw_assets(), feed.raw_quotes(), warehouse)
    return warehouse
