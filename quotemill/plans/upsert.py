"""Incremental upserts into the warehouse tables. Every operation is idempotent."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.cleaning import (
    to_price_rows,
    has_price,
    deduplicate_keep_last,
    with_created_at,
)
from quotemill.operators.skew import broadcast_if_small
from quotemill.runtime import checkpoint, run_concurrently
from quotemill.schemas import (
    ASSETS_SCHEMA,
    PRICE_KEY,
    PRICE_VALUE_COLUMNS,
    PRICES_SCHEMA,
)
from quotemill.sources.responses import asset_rows, fetch_order, validate_responses
from quotemill.sources.tables import collect_distinct_dates, write_dataset
from quotemill.sources.warehouse import Warehouse

_MIN_UPDATE_SEQ = -(2**63)


def apply_updates(
    warehouse: Warehouse, updates: DataFrame, refresh: bool = True
) -> None:
    """Merge `updates` into the warehouse tables and write rows without a price to `rejected_updates`."""
    run_concurrently(
        warehouse.spark,
        lambda: merge_updates(warehouse, updates, refresh),
        lambda: write_dataset(
            updates.filter(~has_price()), warehouse.folder, "rejected_updates"
        ),
    )


def apply_and_audit_updates(
    warehouse: Warehouse, updates: DataFrame, refresh: bool = True
) -> DataFrame:
    """Run `apply_updates` and return the full price table with each row's change type in `action`."""
    update_keys = broadcast_if_small(updates.select(*PRICE_KEY).distinct())
    warehouse.history.recover()
    before_df = checkpoint(
        warehouse.prices.read(collect_distinct_dates(update_keys))
        .select(*PRICES_SCHEMA.names)
        .join(update_keys, PRICE_KEY, "left_semi")
    )
    apply_updates(warehouse, updates, refresh)
    after_df = warehouse.prices.read().select(*PRICES_SCHEMA.names)
    unmatched_df = after_df.join(update_keys, PRICE_KEY, "left_anti").withColumn(
        "action", F.lit("unchanged")
    )
    matched_df = classify_changes(
        before_df, after_df.join(update_keys, PRICE_KEY, "left_semi"), PRICE_KEY
    )
    return unmatched_df.unionByName(matched_df.drop("previous"))


def merge_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    refresh: bool = True,
    created_at: datetime | None = None,
) -> None:
    """Upsert the priced `updates` into the price table and, if `refresh` is set, recompute the affected metrics.

    For each asset and date, all price values come from the row with the highest `update_seq`, in any merge order.
    Without `refresh`, the metrics stay stale and reports reject the tables until a later merge refreshes them.
    """
    update_order = F.coalesce("update_seq", F.lit(_MIN_UPDATE_SEQ))
    arrival_order = F.when(F.col("is_stored"), _MIN_UPDATE_SEQ).otherwise(
        F.col("first_batch_no")
    )
    merge_aggregations = [
        *(
            F.max_by(name, update_order).alias(name)
            for name in (*PRICE_VALUE_COLUMNS, "update_seq")
        ),
        *(
            F.min_by(name, arrival_order).alias(name)
            for name in ("created_at", "first_batch_no")
        ),
    ]
    price_updates = to_price_rows(
        updates.filter(has_price()),
        "update_seq",
        F.col("batch_no").alias("first_batch_no"),
    )
    with warehouse.updating():
        warehouse.history.merge_prices(
            with_created_at(price_updates, created_at), merge_aggregations
        )
        if refresh:
            warehouse.history.refresh_metrics()


def merge_asset_documents(
    warehouse: Warehouse, responses: DataFrame, created_at: datetime | None = None
) -> None:
    """Upsert assets from the latest valid document for each id. No rows are deleted.

    A document replaces a stored row only if it was fetched strictly later.
    """
    merge_aggregations = [
        *(
            F.max_by(name, F.struct("fetched_at", "is_stored")).alias(name)
            for name in ("symbol", "name", "fetched_at")
        ),
        F.max_by("created_at", "is_stored").alias("created_at"),
    ]
    documents = asset_rows(validate_responses(responses)).withColumnRenamed(
        "id", "crypto_id"
    )
    latest_documents = deduplicate_keep_last(
        documents, ["crypto_id"], fetch_order(documents)
    ).select(*ASSETS_SCHEMA.names, "fetched_at")
    with warehouse.updating():
        warehouse.assets.merge(
            with_created_at(latest_documents, created_at),
            ["crypto_id"],
            merge_aggregations,
        )


def classify_changes(
    before_df: DataFrame, after_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return `after_df` with each row's `action` relative to `before_df`: `inserted`, `updated` or `unchanged`.

    Updated rows have their old values in the `previous` struct. Values are compared with null-safe equality.
    """
    values = F.struct(*(name for name in after_df.columns if name not in key_columns))
    joined_df = after_df.join(
        before_df.select(*key_columns, values.alias("previous")), key_columns, "left"
    )
    previous = F.col("previous")
    action = (
        F.when(previous.isNull(), "inserted")
        .when(previous == values, "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumns(
        {"action": action, "previous": F.when(previous != values, previous)}
    )
