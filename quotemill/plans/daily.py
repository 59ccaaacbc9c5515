"""Daily job: apply each pending delivery batch and publish its reports before applying the next."""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.plans import deliveries
from quotemill.plans.publish import publish_catalogue
from quotemill.runtime import create_local_dataframe
from quotemill.schemas import DATE, DOUBLE, INT, LONG, TEXT, schema
from quotemill.sources.tables import BatchLog, write_dataset
from quotemill.sources.warehouse import Warehouse

DAILY_SUMMARY_SCHEMA = schema(
    batch_no=INT,
    report=TEXT,
    as_of=DATE,
    row_count=LONG,
    null_count=LONG,
    min_value=DOUBLE,
    max_value=DOUBLE,
)


class MissedReports(UserWarning):
    """Another job applied batches without publishing their reports, and the tables have since changed."""


def run_daily_updates(
    warehouse: Warehouse, updates: DataFrame, output: str, ranking_days: int = 90
) -> DataFrame:
    """Write each batch's catalogue and long-term ranking to `<output>/batch-<n>`, and return the combined summary.

    Reports are as of the latest price date. A batch is committed to the ledger only after its reports are written, so
    a restart rebuilds any interrupted reports from the same table state and never modifies earlier ones.

    The price update job shares the ledger but publishes no reports. Reports for its last batch are published here,
    unless another batch has since started. Reports for the rest cannot be recovered: those batches are listed in
    `<output>/missed_batches` and trigger a warning.
    """
    summary_log = BatchLog(warehouse.spark, output, "summary", DAILY_SUMMARY_SCHEMA)

    def publish_reports(batch_no: int) -> None:
        summary = publish_catalogue(
            warehouse, f"{output}/batch-{batch_no}", "latest", [ranking_days]
        )
        # Coalesce to a single file so the summary is written atomically.
        summary_log.put(
            batch_no, summary.withColumn("batch_no", F.lit(batch_no)).coalesce(1)
        )

    committed = _read_batch_numbers(warehouse.delivery_ledger)
    missed = sorted(committed - _read_batch_numbers(summary_log))
    if (
        missed
        and missed[-1] == max(committed)
        and warehouse.rejected_deliveries.begun() <= committed
    ):
        with warehouse.updating():
            warehouse.history.refresh_metrics()
        publish_reports(missed.pop())
    write_dataset(
        create_local_dataframe(warehouse.spark, schema(batch_no=INT), zip(missed)),
        output,
        "missed_batches",
    )
    if missed:
        warnings.warn(
            f"The deliveries {missed} were applied without reports",
            MissedReports,
            stacklevel=2,
        )

    deliveries.apply_pending_deliveries(
        warehouse, updates, before_recording=publish_reports
    )
    return summary_log.read().orderBy("batch_no", "report")


def _read_batch_numbers(log: BatchLog) -> set[int]:
    return {row.batch_no for row in log.read().select("batch_no").distinct().collect()}
