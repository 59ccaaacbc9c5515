"""Load job: rebuild the asset, price and metric tables from raw rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.market import Market
from quotemill.operators import cleaning
from quotemill.operators.metrics import daily_metrics, history
from quotemill.quality.audits import orphan_facts
from quotemill.quality.constraints import (
    describe_violations,
    raise_on_violations,
    find_market_violations,
)
from quotemill.runtime import (
    cached,
    checkpoint,
    run_with_observation,
    run_concurrently,
    create_local_dataframe,
)
from quotemill.schemas import DATE, LONG, PRICE_KEY, TEXT, schema
from quotemill.sources.tables import has_enough_buckets, bucket_count, write_dataset
from quotemill.sources.warehouse import Warehouse

PROFILES_SCHEMA = schema(
    table_name=TEXT, row_count=LONG, id_count=LONG, min_date=DATE, max_date=DATE
)

# The statistics in `PROFILES_SCHEMA`, keyed by table name.
Profiles = dict[str, dict]


def load(
    raw_assets: DataFrame,
    raw_quotes: DataFrame,
    warehouse: Warehouse,
    created_at: datetime | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Run `store_market` on the cleaned rows. Rows missing a required value go to two quarantine tables."""

    def quarantine(rejected: DataFrame, name: str, id_column: str) -> Profiles:
        written, profile = run_with_observation(
            rejected,
            lambda df: write_dataset(df, warehouse.folder, name),
            **_profile_aggregates(rejected),
        )
        # Spark cannot observe a distinct count, and flagging first rows with a window risks skew on a hot asset id.
        return {
            name: profile
            | {"id_count": written.agg(F.count_distinct(id_column)).first()[0]}
        }

    return store_market(
        warehouse,
        cleaning.get_latest_descriptions(raw_assets),
        cleaning.daily_prices(raw_quotes),
        lambda: quarantine(
            raw_assets.filter(~cleaning.has_symbol_and_name()), "rejected_assets", "id"
        ),
        lambda: quarantine(
            raw_quotes.filter(~cleaning.has_price()), "rejected_quotes", "crypto_id"
        ),
        created_at=created_at,
        buckets=buckets,
    )


def strict_load(
    raw_assets: DataFrame,
    raw_quotes: DataFrame,
    warehouse: Warehouse,
    created_at: datetime | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the tables only if all constraints pass, and return the full validation report either way.

    Every asset row must be valid without cleaning, as must the last quote for each asset and date.
    """
    assets = raw_assets.withColumnRenamed("id", "crypto_id")
    prices = cleaning.deduplicate_quotes(raw_quotes)
    report = checkpoint(find_market_violations(assets, prices))
    is_valid = not describe_violations(report)
    if is_valid:
        load(raw_assets, raw_quotes, warehouse, created_at, buckets)
    return report.withColumn("load_allowed", F.lit(is_valid))


def store_market(
    warehouse: Warehouse,
    assets: DataFrame,
    prices: DataFrame,
    *extra_writes: Callable[[], Profiles | None],
    created_at: datetime | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Validate constraints, overwrite the three tables, and return the profiles observed during the writes.

    Also writes the stored views and `orphan_facts` (a report of ids that have prices but no asset), and runs any
    `extra_writes`. By default, `buckets` is derived from the number of price rows.
    """
    spark, created_at = warehouse.spark, created_at or datetime.now(UTC)

    def store_assets() -> Profiles:
        profile = warehouse.replace_assets(
            assets, created_at, row_count=F.count("*"), id_count=F.count("crypto_id")
        )
        orphans = Market(assets, prices.join(assets, "crypto_id", "left_anti"))
        write_dataset(orphan_facts(orphans), warehouse.folder, "orphan_facts")
        return {warehouse.assets.name: profile}

    buckets = buckets or bucket_count(prices.count())
    with cached(assets) as assets, by_asset(prices, buckets) as prices:
        raise_on_violations(find_market_violations(assets, prices))
        with warehouse.loading(buckets):
            writes = (
                store_assets,
                lambda: store_history(warehouse, prices, created_at),
                *extra_writes,
            )
            profiles = [
                entry
                for result in run_concurrently(spark, *writes)
                if result
                for entry in result.items()
            ]
    return create_local_dataframe(
        spark,
        PROFILES_SCHEMA,
        [
            (name, *map(stats.get, PROFILES_SCHEMA.names[1:]))
            for name, stats in profiles
        ],
    )


@contextmanager
def by_asset(prices: DataFrame, buckets: int) -> Iterator[DataFrame]:
    """Partition prices by asset, sort and cache them, so the key check and metric windows need no shuffle or sort.

    With enough `buckets`, one partition is used per bucket, so writing the tables also avoids a shuffle.
    """
    align_to_buckets = has_enough_buckets(prices.sparkSession, buckets)
    partitioned = (
        prices.repartition(buckets, "crypto_id")
        if align_to_buckets
        else prices.repartition("crypto_id")
    )
    with cached(partitioned.sortWithinPartitions(*PRICE_KEY)) as cached_prices:
        # Spark only knows the partitioning and sort order of cached data once it is materialised.
        cached_prices.count()
        yield cached_prices


def store_history(
    warehouse: Warehouse, prices: DataFrame, created_at: datetime | None = None
) -> Profiles:
    """Overwrite the price table with `prices` and the metric table with the metrics derived from them."""
    created_at = created_at or datetime.now(UTC)
    first_row_flag = {"is_first": F.row_number().over(history()) == 1}
    aggregates = _profile_aggregates(prices) | {"id_count": F.count_if("is_first")}
    metrics = cleaning.with_created_at(daily_metrics(prices), created_at)
    profiles = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_prices(
            prices.withColumns(first_row_flag), created_at, **aggregates
        ),
        lambda: warehouse.metrics.replace(
            metrics.withColumns(first_row_flag), **aggregates
        ),
    )
    return dict(
        zip((warehouse.prices.name, warehouse.metrics.name), profiles, strict=True)
    )


def _profile_aggregates(df: DataFrame) -> dict[str, Column]:
    date_range = (
        {"min_date": F.min("date"), "max_date": F.max("date")}
        if "date" in df.columns
        else {}
    )
    return {"row_count": F.count("*"), **date_range}
