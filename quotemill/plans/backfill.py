"""Backfill job: fill gaps in the stored price history from landed chart responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.market import Market
from quotemill.operators.cleaning import (
    to_price_rows,
    has_price,
    deduplicate_keep_last,
    last_value_aggregates,
)
from quotemill.quality.audits import find_price_gaps
from quotemill.runtime import cached, checkpoint
from quotemill.schemas import PRICE_KEY, PRICE_VALUE_COLUMNS, PRICES_SCHEMA
from quotemill.sources.responses import (
    CHART,
    fetch_order,
    validate_responses,
    extract_quotes,
    rejected_responses,
)
from quotemill.sources.tables import write_dataset
from quotemill.sources.warehouse import Warehouse, to_initial_load_rows


def backfill(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Insert the latest fetched quote for each missing day, refresh the metrics, and return the missing days.

    A day is missing if it has no price, is after the asset's first price date, and is not after the table's latest
    date. Its `status` is `filled` or `still_missing`. Existing prices are never overwritten and no values are imputed,
    so the job is idempotent. Invalid chart responses are written to `rejected_charts`.
    """
    is_filled = F.col("response_id").isNotNull()
    with warehouse.updating():
        missing_days = _find_missing_days(warehouse, responses)
        new_prices = to_initial_load_rows(
            missing_days.filter(is_filled).select(*PRICES_SCHEMA.names)
        )
        warehouse.history.merge_prices(
            new_prices, last_value_aggregates(new_prices, PRICE_KEY, "is_stored")
        )
        warehouse.history.refresh_metrics()
    status = F.when(is_filled, "filled").otherwise("still_missing")
    return missing_days.select(
        *PRICE_KEY, status.alias("status"), *PRICE_VALUE_COLUMNS, "response_id"
    )


def _find_missing_days(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Return each missing asset and date, with its latest fetched quote if there is one."""
    gaps = find_price_gaps(
        Market(warehouse.assets.read(), warehouse.prices.read_by_bucket()),
        to_latest_date=True,
    )
    missing = gaps.select(
        "crypto_id",
        F.explode(F.sequence("first_missing", "last_missing")).alias("date"),
    )
    with cached(
        validate_responses(responses.filter(F.col("endpoint") == CHART)).drop("info")
    ) as validated:
        write_dataset(
            rejected_responses(validated), warehouse.folder, "rejected_charts"
        )
        quotes = to_price_rows(
            extract_quotes(validated).filter(has_price()),
            "response_id",
            "fetched_at",
            "position",
        )
        return checkpoint(
            missing.join(
                deduplicate_keep_last(quotes, PRICE_KEY, fetch_order(quotes)),
                PRICE_KEY,
                "left",
            )
        )
