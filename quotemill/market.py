"""The asset, price and metric tables, and the common queries that most reports build on."""

from datetime import UTC, date, datetime
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import percent_difference, percent_of
from quotemill.operators.cleaning import daily_prices, has_price
from quotemill.operators.metrics import daily_metrics, with_metrics
from quotemill.operators.skew import can_broadcast, build_key_filter
from quotemill.runtime import checkpoint
from quotemill.schemas import ASSETS_SCHEMA, METRICS_SCHEMA, PRICE_KEY

# A reporting date: an explicit date, today in UTC, or the latest price date. None is a null date and matches no rows.
AsOf = date | Literal["today", "latest"] | None


def last_date(df: DataFrame) -> date | None:
    return df.agg(F.max("date")).first()[0]


class Market:
    """Assets, daily prices and metrics.

    Reports use two reference dates. Snapshots are taken on `latest_date`, the maximum date in the price
    table. Trailing periods count back from a reporting date, `as_of`, and have no upper bound.

    The asset table grows with the data, so joins to it have no broadcast hint: Spark broadcasts it while
    it is small enough. Beyond that, stored tables use bucketed joins and others are shuffled.
    An asset has at most one price per day, so neither strategy has hot keys.
    """

    def __init__(
        self, assets: DataFrame, prices: DataFrame, metrics: DataFrame | None = None
    ):
        """If `metrics` is omitted, it is derived lazily from `prices`."""
        self.assets = assets
        self.prices = prices
        self._given_metrics = metrics

    @cached_property
    def metrics(self) -> DataFrame:
        return (
            daily_metrics(self.prices)
            if self._given_metrics is None
            else self._given_metrics
        )

    @cached_property
    def prices_with_metrics(self) -> DataFrame:
        """All prices with their metrics. The return and volatility columns are null for prices without a return."""
        if self._given_metrics is None:
            return with_metrics(self.prices)
        return self.prices.join(
            self._given_metrics.select(*METRICS_SCHEMA.names), PRICE_KEY, "left"
        )

    @cached_property
    def latest_date(self) -> date | None:
        """The latest price date, including unknown assets. Collected once, so scans can use it for data skipping."""
        return last_date(self.prices)

    def resolve(self, as_of: AsOf) -> date | None:
        if as_of == "today":
            return datetime.now(UTC).date()
        return self.latest_date if as_of == "latest" else as_of

    def day(self, days_back: int = 0, as_of: AsOf = "latest") -> Column:
        """Return the date `days_back` days before `as_of` as a constant column."""
        return F.date_sub(F.lit(self.resolve(as_of)).cast("date"), days_back)

    def prices_from(self, start_date: Column) -> DataFrame:
        """Return prices on or after `start_date`. The bound is inclusive, so `day(30)` spans 31 dates."""
        return self.prices.filter(F.col("date") >= start_date)

    def metrics_from(self, start_date: Column) -> DataFrame:
        """Return metrics on or after `start_date`. Earlier prices still contribute to their values."""
        return self.metrics.filter(F.col("date") >= start_date)

    def prices_of(self, assets: DataFrame) -> DataFrame:
        """Return the prices for `assets`, joined with its other columns. Expects one row per `crypto_id`."""
        assets = checkpoint(assets)
        return build_key_filter(assets.select("crypto_id"))(self.prices).join(
            assets, "crypto_id"
        )

    def restricted_to(self, asset_ids: DataFrame) -> "Market":
        """Return a market filtered to the assets whose `crypto_id` is in `asset_ids`, with its own latest date."""
        key_filter = build_key_filter(
            checkpoint(
                self.assets.select("crypto_id").join(
                    asset_ids, "crypto_id", "left_semi"
                )
            )
        )
        return Market(
            key_filter(self.assets), key_filter(self.prices), key_filter(self.metrics)
        )

    def named(self, facts: DataFrame) -> DataFrame:
        """Add the asset symbol and name to `facts`, dropping rows for unknown assets."""
        return facts.join(self.assets.select(*ASSETS_SCHEMA.names), "crypto_id")

    def known(self, facts: DataFrame) -> DataFrame:
        """Filter `facts` to rows whose asset is in the asset table."""
        return facts.join(self.assets, "crypto_id", "left_semi")

    def snapshot(self) -> DataFrame:
        """Return the prices on the latest date, with asset symbol and name."""
        return self.named(self.prices_from(self.day()))

    def market_share(self) -> Column:
        """Return each row's `market_cap` as a percentage of the snapshot total."""
        return percent_of(
            "market_cap", self.snapshot().agg(F.sum("market_cap")).scalar()
        )

    def price_changes(self, days: int) -> DataFrame:
        """Return assets priced both on the latest date and exactly `days` earlier, with no nearest-date fallback.

        Includes the symbol, name, `old_price`, `new_price`, `change_pct` and the latest `market_cap`. Both dates
        come from one scan and one aggregation, which avoids a self-join.
        """
        is_start_date = F.col("date") == self.day(days)
        is_end_date = F.col("date") == self.day()
        price_pairs = (
            self.prices_from(self.day(days))
            .filter(is_start_date | is_end_date)
            .groupBy("crypto_id")
            .agg(
                F.max(F.when(is_start_date, F.col("price_usd"))).alias("old_price"),
                F.max(F.when(is_end_date, F.col("price_usd"))).alias("new_price"),
                F.max(F.when(is_end_date, F.col("market_cap"))).alias("market_cap"),
            )
            .dropna(subset=["old_price", "new_price"])
        )
        return self.named(price_pairs).withColumn(
            "change_pct", percent_difference("new_price", "old_price")
        )


class RawMarket(Market):
    """A market whose prices are cleaned from raw quotes on the fly, without being persisted.

    Filters on date or asset are pushed down through the cleaning step to the raw quote scan.
    """

    def __init__(self, assets: DataFrame, raw_quotes: DataFrame):
        super().__init__(assets, daily_prices(raw_quotes))
        self._raw_quotes = raw_quotes

    @cached_property
    def latest_date(self) -> date | None:
        return last_date(self._raw_quotes.filter(has_price()))

    def prices_of(self, assets: DataFrame) -> DataFrame:
        """Return the prices for `assets`, filtering before cleaning only if their ids can be broadcast.

        Shuffling raw quotes by asset would cause skew from hot keys.
        """
        assets = checkpoint(assets)
        asset_ids = assets.select("crypto_id")
        prices = (
            daily_prices(build_key_filter(asset_ids, is_small=True)(self._raw_quotes))
            if can_broadcast(asset_ids)
            else self.prices
        )
        return prices.join(assets, "crypto_id")
