"""From raw rows, which repeat and have holes, to one row per asset and one per asset and date.

Raw rows carry their arrival order in `seq`, which may be of any ordered type.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import ColumnOrName
from quotemill.schemas import PRICE_KEY


def deduplicate_keep_last(
    rows: DataFrame, key: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Per `key`, the whole row that is greatest in `order`, nulls included. Rows that tie must be copies.

    This is an aggregation rather than a window, so a key that floods the input is reduced to one row
    per task before the shuffle. One `max_by` per column keeps numeric rows in a hash aggregate.
    """
    return rows.groupBy(*key).agg(*last_value_aggregates(rows, key, order))


def last_value_aggregates(
    rows: DataFrame, key: Sequence[str], order: ColumnOrName
) -> list[Column]:
    """The aggregates of `keep_last`: one for each column of `rows` outside `key`."""
    return [
        F.max_by(name, order).alias(name) for name in rows.columns if name not in key
    ]


def has_price() -> Column:
    """Whether a raw quote can enter the price table."""
    return F.col("price").isNotNull()


def has_symbol_and_name() -> Column:
    """Whether a raw asset description can enter the asset table."""
    return F.col("symbol").isNotNull() & F.col("name").isNotNull()


def to_price_rows(quotes: DataFrame, *carried: ColumnOrName) -> DataFrame:
    """Raw quotes under the price table's column names, followed by the `carried` columns."""
    return quotes.select(
        *PRICE_KEY,
        F.col("price").alias("price_usd"),
        "market_cap",
        F.col("volume").alias("total_volume"),
        *carried,
    )


def deduplicate_quotes(raw_quotes: DataFrame) -> DataFrame:
    """The last quote of each asset and date as a price row, even when that quote has no price."""
    return deduplicate_keep_last(
        to_price_rows(raw_quotes, "seq"), PRICE_KEY, "seq"
    ).drop("seq")


def daily_prices(raw_quotes: DataFrame) -> DataFrame:
    """The price table: per asset and date, the last quote to arrive that has a price."""
    return deduplicate_quotes(raw_quotes.filter(has_price()))


def get_latest_descriptions(raw_assets: DataFrame) -> DataFrame:
    """Per asset, the last description to arrive that has a symbol and a name, with `id` as `crypto_id`."""
    complete = raw_assets.filter(has_symbol_and_name()).withColumnRenamed(
        "id", "crypto_id"
    )
    return deduplicate_keep_last(complete, ["crypto_id"], "seq").drop("seq")


def with_created_at(rows: DataFrame, created_at: datetime | None = None) -> DataFrame:
    """Add the load time, by default now, as `created_at`."""
    return rows.withColumn("created_at", F.lit(created_at or datetime.now(UTC)))
