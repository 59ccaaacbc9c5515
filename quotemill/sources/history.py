"""Keep stored prices and metrics in sync by incrementally recomputing the metrics affected by price changes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.operators.metrics import with_metrics
from quotemill.operators.skew import (
    estimate_broadcast_bytes,
    broadcast_within_limit,
    build_key_filter,
)
from quotemill.runtime import checkpoint, run_with_observation, run_concurrently
from quotemill.schemas import DATE, LONG, PRICE_KEY, TEXT, schema
from quotemill.sources import files
from quotemill.sources.tables import Table, create_empty_dataframe

# A metric row depends on `_LOOKBACK_ROWS` earlier prices, which for most assets fall within `_LOOKBACK_DAYS`.
_LOOKBACK_ROWS = 30
_LOOKBACK_DAYS = 45
# Up to this many new dates do not justify a separate pass over the prices.
_FEW_DATES_THRESHOLD = 7

_ASSET_DATES_SCHEMA = schema(crypto_id=TEXT, date=DATE)
_DATE_COUNTS_SCHEMA = schema(date=DATE, count=LONG)


def get_earliest_dates(df: DataFrame, output_col: str = "date") -> DataFrame:
    """Return each asset's earliest date in `df` as `output_col`."""
    return df.groupBy("crypto_id").agg(F.min("date").alias(output_col))


@dataclass(frozen=True)
class History:
    """A price table and its incrementally maintained metrics table.

    Before price changes are published, each affected asset's refresh start date is recorded in the `_owed_metrics`
    table. This lets the next job resume an interrupted refresh, and lets readers detect a pending one. This table
    and the other two auxiliary tables are aggregated by min or max on read, so duplicate appends are harmless.
    """

    prices: Table
    metrics: Table

    def is_in_step(self) -> bool:
        return (
            self.prices.is_whole()
            and self.metrics.is_whole()
            and self._owed.read().isEmpty()
        )

    def forget_changes(self) -> None:
        """Reset the auxiliary tables. Call this when both the price and metrics tables are replaced."""
        for table in (self._owed, self._listings, self._counts):
            if files.exists(table.spark, table.path) or not table.is_whole():
                table.replace(create_empty_dataframe(table.spark, table.schema))

    def recover(self) -> None:
        """Publish any prices or metrics staged by an interrupted job."""
        self._publish_prices(redeal=True)
        self.metrics.recover()

    def merge_prices(self, updates: DataFrame, resolution: Sequence[Column]) -> None:
        """Upsert prices as `Table.merge` does. The affected metrics remain stale until `refresh_metrics` runs."""
        self.recover()
        self._publish_prices(self.prices.stage_merge(updates, PRICE_KEY, resolution))

    def price_count(self) -> int:
        """Return the price table's row count, scanning only date partitions without a stored count."""
        counts = dict(self._counts.read().groupBy("date").agg(F.max("count")).collect())
        if not (uncounted := [day for day in self.prices.dates() if day not in counts]):
            return sum(counts.values())
        _, observed = run_with_observation(
            self.prices.read(uncounted).groupBy("date").count(),
            self._counts.append,
            n=F.sum("count"),
        )
        return sum(counts.values()) + observed["n"]

    def refresh_metrics(self) -> None:
        """Incrementally refresh the metrics to match a full rebuild from the prices.

        Each changed asset's metrics are recomputed from its earliest changed date, which also drops rows whose daily
        return is now null. Only date partitions with differences are rewritten. If more than `_FEW_DATES_THRESHOLD`
        new dates follow the last stored one, they are appended directly, as there are no stored rows to compare.
        """
        self.recover()
        pending = get_earliest_dates(self._owed.read(), "refresh_from")
        pending, observed = run_with_observation(
            pending,
            checkpoint,
            since=F.min("refresh_from"),
            size=estimate_broadcast_bytes(pending.columns),
        )
        if (start_date := observed["since"]) is None:
            return
        use_buckets = self.prices.works_by_bucket
        pending = (
            self.prices.as_lookup(pending)
            if use_buckets
            else broadcast_within_limit(pending, observed["size"])
        )
        prices = self._prices_in_reach(pending, start_date)

        last_stored = max(self.metrics.dates(), default=date.min)
        if (
            len(new_dates := [day for day in self.prices.dates() if day > last_stored])
            <= _FEW_DATES_THRESHOLD
        ):
            self._revise_metrics(prices, pending, start_date)
        else:
            if start_date <= last_stored:
                earlier_prices = prices.filter(
                    (F.col("date") <= last_stored)
                    & (F.col("refresh_from") <= last_stored)
                )
                self._revise_metrics(earlier_prices, pending, start_date)
            self.metrics.add_dates(
                self._owed_metrics(prices).filter(F.col("date") >= new_dates[0]),
                new_dates,
            )
        self._owed.replace(
            create_empty_dataframe(self.prices.spark, _ASSET_DATES_SCHEMA)
        )

    def _owed_metrics(self, prices: DataFrame) -> DataFrame:
        needs_refresh = (F.col("date") >= F.col("refresh_from")) & F.col(
            "daily_return"
        ).isNotNull()
        return (
            with_metrics(prices)
            .filter(needs_refresh)
            .select(*self.metrics.schema.names)
        )

    def _revise_metrics(
        self, prices: DataFrame, pending: DataFrame, start_date: date
    ) -> None:
        """Recompute metrics from each asset's `refresh_from` date and rewrite the date partitions that changed."""
        is_affected = (F.col("date") >= F.col("refresh_from")).eqNullSafe(True)
        columns = self.metrics.schema.names
        recomputed = checkpoint(self._owed_metrics(prices))
        stale = (
            _make_reader(self.metrics)(start_date)
            .join(pending, "crypto_id")
            .filter(is_affected)
            .select(*columns)
        )
        versions = recomputed.withColumn("side", F.lit(1)).union(
            stale.withColumn("side", F.lit(-1))
        )
        diff = (
            versions.groupBy(*columns)
            .agg(F.sum("side").alias("side"))
            .filter(F.col("side") != 0)
        )
        has_upserts_by_date = dict(
            diff.groupBy("date").agg(F.max("side") > 0).collect()
        )

        def apply_changes(stored: DataFrame, dates: list[date]) -> DataFrame:
            unaffected = (
                stored.join(pending, "crypto_id", "left")
                .filter(~is_affected)
                .select(*columns)
            )
            return unaffected.union(recomputed.filter(F.col("date").isin(dates)))

        empty_dates = set()
        if delete_only := [
            day for day, has_upserts in has_upserts_by_date.items() if not has_upserts
        ]:
            remaining = (
                apply_changes(self.metrics.read_by_bucket(delete_only), delete_only)
                .select("date")
                .distinct()
            )
            empty_dates = {*delete_only} - {row.date for row in remaining.collect()}
        if dates := sorted(has_upserts_by_date.keys() - empty_dates):
            self.metrics.rewrite(lambda stored: apply_changes(stored, dates), dates)
        for day in empty_dates:
            self.metrics.clear(day)

    @property
    def _owed(self) -> Table:
        return self._side_table("_owed_metrics", _ASSET_DATES_SCHEMA)

    @property
    def _listings(self) -> Table:
        """First price dates, read as the minimum per asset. Avoids scanning old partitions for newly listed assets."""
        return self._side_table("_listings", _ASSET_DATES_SCHEMA)

    @property
    def _counts(self) -> Table:
        """Price row counts, read as the maximum per date because prices are never deleted."""
        return self._side_table("_price_counts", _DATE_COUNTS_SCHEMA)

    def _side_table(self, name: str, table_schema: StructType) -> Table:
        return Table(self.prices.spark, self.prices.folder, name, table_schema)

    def _publish_prices(self, dates: Sequence[date] = (), redeal: bool = False) -> None:
        if self.prices.is_whole():
            return
        staged = self.prices.staged.read()
        run_concurrently(
            self.prices.spark,
            lambda: self._owed.append(get_earliest_dates(staged.filter("is_changed"))),
            lambda: self._counts.append(staged.groupBy("date").count()),
        )
        self.prices.publish(dates, redeal)

    def _prices_in_reach(self, pending: DataFrame, start_date: date) -> DataFrame:
        """Read each changed asset's prices from `refresh_from` onwards, plus the lookback rows its metrics need.

        `_LOOKBACK_DAYS` is usually enough. Older dates are read only for assets that were listed before the lookback
        window but have too few rows or no volume data within it.
        """
        scan_from = max(start_date, date.min + timedelta(_LOOKBACK_DAYS)) - timedelta(
            _LOOKBACK_DAYS
        )
        read_since = _make_reader(self.prices)
        recent = read_since(scan_from).join(pending, "crypto_id")
        in_range = F.datediff("refresh_from", "date") <= _LOOKBACK_DAYS
        is_lookback = F.col("date") < F.col("refresh_from")
        covered = (
            recent.filter(in_range & is_lookback)
            .groupBy("crypto_id")
            .agg(
                (
                    (F.count("*") >= _LOOKBACK_ROWS) & (F.count("total_volume") > 0)
                ).alias("suffices")
            )
            .filter("suffices")
        )
        older_assets = self._listed(pending).filter(
            F.datediff("refresh_from", "listed_on") > _LOOKBACK_DAYS
        )
        sparse_assets, observed = run_with_observation(
            older_assets.join(covered, "crypto_id", "left_anti"),
            checkpoint,
            since=F.min("listed_on"),
        )
        if observed["since"] is None:
            return recent.filter(in_range)
        if self.prices.works_by_bucket:
            # A single scan preserves bucket partitioning by asset, which a union of two scans would lose.
            sparse_assets = self.prices.as_lookup(
                sparse_assets.select("crypto_id", "listed_on")
            )
            prices = (
                read_since(min(scan_from, observed["since"]))
                .join(pending, "crypto_id")
                .join(sparse_assets, "crypto_id", "left")
            )
            return prices.filter(in_range | F.col("listed_on").isNotNull()).drop(
                "listed_on"
            )
        history = build_key_filter(sparse_assets.select("crypto_id"))(
            read_since(observed["since"])
        ).join(pending, "crypto_id")
        return recent.filter(in_range).unionByName(history.filter(~in_range))

    def _listed(self, pending: DataFrame) -> DataFrame:
        """Update the listings table and return `pending` with each asset's first price date as `listed_on`."""
        listings = self._listings
        listings.recover()
        if listings.read().isEmpty():
            listings.rewrite(lambda _: get_earliest_dates(self.prices.read_by_bucket()))
        else:
            existing = (
                listings.read()
                .join(pending, "crypto_id")
                .filter(F.col("date") <= F.col("refresh_from"))
            )
            listings.append(
                pending.join(existing, "crypto_id", "left_anti").withColumnRenamed(
                    "refresh_from", "date"
                )
            )
        return get_earliest_dates(listings.read(), "listed_on").join(
            pending, "crypto_id"
        )


def _make_reader(table: Table) -> Callable[[date], DataFrame]:
    """Return a function that reads the rows of `table` on or after a given date."""
    if table.works_by_bucket:
        df = table.read_by_bucket()
        return lambda start_date: df.filter(F.col("date") >= start_date)
    return lambda start_date: table.read(
        [day for day in table.dates() if day >= start_date]
    )
