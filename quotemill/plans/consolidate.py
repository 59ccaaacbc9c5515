"""Consolidation job: merge the landing folders of many short, overlapping collections into one price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.cleaning import deduplicate_keep_last, last_value_aggregates
from quotemill.operators.skew import broadcast_if_small
from quotemill.plans.load import store_market
from quotemill.plans.load_folders import read_folders
from quotemill.runtime import checkpoint
from quotemill.schemas import (
    ASSETS_SCHEMA,
    PRICE_KEY,
    PRICE_VALUE_COLUMNS,
    PRICES_SCHEMA,
)
from quotemill.sources.tables import write_dataset
from quotemill.sources.warehouse import Warehouse

LINEAGE_COLUMNS = ["folder_id", "folder_count", "distinct_prices"]


def consolidate(
    lines: DataFrame, warehouse: Warehouse, buckets: int | None = None
) -> DataFrame:
    """Overwrite the tables with the merged rows of all valid folders in `lines`, and return the table profiles.

    As in `load_folders`, each folder is accepted or rejected as a whole, with reasons in `refusals` and
    `rejected_lines`. Folders are ordered by last quote date, with ties broken by id. Each asset, and each price for an
    asset and date, is taken in full from the latest folder that contains it. `price_origins` records the lineage of
    each price: its source folder, the number of folders that quote it, and the number of distinct prices among them.
    """
    folders = read_folders(lines)
    rejections = checkpoint(folders.refusals)
    all_rows = folders.prices.unionByName(folders.assets, allowMissingColumns=True)
    max_dates = all_rows.groupBy("folder_id").agg(F.max("date").alias("max_date"))
    valid_folders = broadcast_if_small(
        max_dates.join(rejections, "folder_id", "left_anti")
    )

    folder_order = F.struct("max_date", "folder_id")
    assets = deduplicate_keep_last(
        folders.assets.join(valid_folders, "folder_id"), ["crypto_id"], folder_order
    )
    quotes_by_key = folders.prices.join(valid_folders, "folder_id").groupBy(*PRICE_KEY)
    prices = checkpoint(
        quotes_by_key.agg(
            *last_value_aggregates(folders.prices, PRICE_KEY, folder_order),
            F.count("*").alias("folder_count"),
            F.count_distinct("price_usd").alias("distinct_prices"),
        )
    )

    def write_audit_datasets() -> None:
        write_dataset(
            prices.select(*PRICE_KEY, *LINEAGE_COLUMNS),
            warehouse.folder,
            "price_origins",
        )
        write_dataset(rejections, warehouse.folder, "refusals")
        write_dataset(folders.rejected_lines, warehouse.folder, "rejected_lines")

    merged = assets.select(ASSETS_SCHEMA.names), prices.select(PRICES_SCHEMA.names)
    return store_market(warehouse, *merged, write_audit_datasets, buckets=buckets)


def read_prices_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each price written by `consolidate`, with its asset symbol (if any), daily return and lineage."""
    market = warehouse.market()
    lineage = warehouse.spark.read.parquet(f"{warehouse.folder}/price_origins")
    enriched = market.prices_with_metrics.join(lineage, PRICE_KEY).join(
        market.assets, "crypto_id", "left"
    )
    return enriched.select(
        *PRICE_KEY, "symbol", *PRICE_VALUE_COLUMNS, "daily_return", *LINEAGE_COLUMNS
    )
