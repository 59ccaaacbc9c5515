"""Apply deliveries (numbered batches of quotes) in order, exactly once, even across restarts.

A batch is committed once it has a row in the ledger. All earlier steps are idempotent,
so a restart resumes from the first batch missing from the ledger.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.cleaning import has_price
from quotemill.plans.upsert import merge_updates
from quotemill.sources.tables import collect_distinct_dates
from quotemill.sources.warehouse import Warehouse


def apply_pending_deliveries(
    warehouse: Warehouse,
    updates: DataFrame,
    refresh: bool = True,
    before_recording: Callable[[int], None] | None = None,
) -> DataFrame:
    """Apply all pending batches, refreshing the metrics if `refresh` is set, and return the ledger.

    `before_recording` is called with each batch number just before the commit and must be idempotent.
    """
    if not (pending_batches := list_pending_batches(warehouse, updates)) and refresh:
        with warehouse.updating():
            warehouse.history.refresh_metrics()
    for batch_no in pending_batches:
        apply_delivery(warehouse, updates, batch_no, refresh)
        if before_recording:
            before_recording(batch_no)
        record_delivery(warehouse, updates, batch_no)
    return warehouse.delivery_ledger.read().orderBy("batch_no")


def list_pending_batches(warehouse: Warehouse, updates: DataFrame) -> list[int]:
    """Return the batch numbers missing from the ledger, in ascending order. There is one batch per day."""
    pending = (
        updates.select("batch_no")
        .distinct()
        .join(warehouse.delivery_ledger.read(), "batch_no", "left_anti")
    )
    return sorted(row.batch_no for row in pending.collect())


def apply_delivery(
    warehouse: Warehouse, updates: DataFrame, batch_no: int, refresh: bool = True
) -> None:
    """Quarantine a batch's rows that have no price, which marks the batch as started, and upsert the rest."""
    batch = updates.filter(F.col("batch_no") == batch_no)
    warehouse.rejected_deliveries.put(batch_no, batch.filter(~has_price()))
    merge_updates(warehouse, batch, refresh)


def record_delivery(warehouse: Warehouse, updates: DataFrame, batch_no: int) -> None:
    """Commit an applied batch to the ledger, reading only the dates it has quotes for.

    Inserted keys are counted using `first_batch_no`. Comparing row counts before and after
    would undercount if an interrupted attempt had already written some of them.
    """
    batch = updates.filter(F.col("batch_no") == batch_no)
    stored = warehouse.prices.read(collect_distinct_dates(batch)).select(
        "first_batch_no"
    )
    ledger_entry = (
        batch.select(has_price().alias("is_priced"))
        .unionByName(stored, allowMissingColumns=True)
        .agg(
            F.lit(batch_no).alias("batch_no"),
            F.count("is_priced").alias("rows_received"),
            F.count_if(~F.col("is_priced")).alias("rows_rejected"),
            F.count_if(F.col("first_batch_no") == batch_no).alias("keys_inserted"),
            F.lit(warehouse.history.price_count()).cast("long").alias("table_rows"),
            F.lit(max(warehouse.prices.dates(), default=None))
            .cast("date")
            .alias("max_date"),
        )
    )
    warehouse.delivery_ledger.put(batch_no, ledger_entry)
