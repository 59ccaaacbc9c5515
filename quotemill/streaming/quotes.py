"""Streaming jobs for raw quotes, which include duplicates, late arrivals and corrections.

The quote with the highest `seq` takes precedence across batches, so results do not depend on arrival order,
batch boundaries or restarts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.dates import week_label
from quotemill.functions.labels import MOVEMENTS
from quotemill.functions.numeric import percent_difference
from quotemill.operators.cleaning import to_price_rows, has_price, deduplicate_keep_last
from quotemill.reports.catalogue import compute_daily_totals
from quotemill.runtime import run_concurrently
from quotemill.schemas import (
    ASSETS_SCHEMA,
    DATE,
    DOUBLE,
    LONG,
    METRICS_SCHEMA,
    PRICE_KEY,
    PRICE_VALUE_COLUMNS,
    PRICES_SCHEMA,
    RAW_QUOTES_SCHEMA,
    TEXT,
    schema,
)
from quotemill.sources.history import History
from quotemill.sources.tables import BatchLog, Table, collect_distinct_dates
from quotemill.sources.warehouse import writing_tables
from quotemill.streaming.job import StreamJob, upsert_running_totals

LIVE_PRICES = schema(PRICES_SCHEMA, last_seq=LONG, quotes_seen=LONG, last_batch=LONG)
MARKET_TOTALS = schema(
    date=DATE,
    total_cryptos_tracked=LONG,
    total_market_cap_billions=DOUBLE,
    total_volume_24h_billions=DOUBLE,
    avg_price=DOUBLE,
)
RECENT_PRICES = schema(crypto_id=TEXT, date=DATE, price=DOUBLE, seq=LONG)
TOP_MOVERS = schema(
    ASSETS_SCHEMA,
    date=DATE,
    price_24h_ago=DOUBLE,
    current_price=DOUBLE,
    change_24h_pct=DOUBLE,
    movement_indicator=TEXT,
)
WEEKLY_CANDLES = schema(
    crypto_id=TEXT,
    week=TEXT,
    week_open=DOUBLE,
    week_high=DOUBLE,
    week_low=DOUBLE,
    week_close=DOUBLE,
    quote_count=LONG,
    date=DATE,
)

# Returns the current asset table. Called once per batch, since an update replaces the table's files.
AssetReader = Callable[[], DataFrame]


class QuoteStream(StreamJob):
    input_schema = RAW_QUOTES_SCHEMA
    arrival_order = "seq"


class DailyPriceStream(QuoteStream):
    """Upserts quotes into `price_history` and quarantines those without a price in `rejected_quotes`.

    The table itself serves as the job's state, so copying every price into a state store would be redundant.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.prices = self.market_table("price_history", LIVE_PRICES)
        self.rejected_quotes = BatchLog(
            spark, folder, "rejected_quotes", RAW_QUOTES_SCHEMA
        )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    def process(self, quotes: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._merge(quotes.filter(has_price()), batch_id),
            lambda: self.rejected_quotes.put(batch_id, quotes.filter(~has_price())),
        )

    def store(self, prices: DataFrame, merge_aggregates: Sequence[Column]) -> None:
        """Merge one batch's prices. Jobs with derived tables also update those here."""
        self.prices.merge(prices, PRICE_KEY, merge_aggregates)

    def result(self) -> DataFrame:
        return self.prices.read().drop("last_batch")

    def _merge(self, quotes: DataFrame, batch_id: int) -> None:
        already_counted = F.when(
            F.col("is_stored") & (F.col("last_batch") >= batch_id), F.col("quotes_seen")
        )
        merge_aggregates = [
            *(F.max_by(name, "last_seq").alias(name) for name in PRICE_VALUE_COLUMNS),
            F.max("last_seq").alias("last_seq"),
            F.coalesce(F.max(already_counted), F.sum("quotes_seen")).alias(
                "quotes_seen"
            ),
            F.max("last_batch").alias("last_batch"),
        ]
        updates = to_price_rows(
            quotes,
            F.col("seq").alias("last_seq"),
            F.lit(1).alias("quotes_seen"),
            F.lit(batch_id).alias("last_batch"),
        )
        self.store(updates, merge_aggregates)


class DailyMetricStream(DailyPriceStream):
    """Maintains `metrics` alongside prices. A late or corrected quote updates or deletes every row it affects.

    If `assets` is given, the asset table is copied too, so reports can read the folder after any completed batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, assets: AssetReader | None = None
    ):
        super().__init__(spark, folder)
        self.assets = assets
        self.metrics = self.market_table("metrics", METRICS_SCHEMA)

    def process(self, quotes: DataFrame, batch_id: int) -> None:
        if self.assets is None:
            super().process(quotes, batch_id)
            return
        with writing_tables(self.spark, self.folder):
            self.market_table("cryptocurrencies", ASSETS_SCHEMA).replace(self.assets())
            super().process(quotes, batch_id)

    def store(self, prices: DataFrame, merge_aggregates: Sequence[Column]) -> None:
        history = History(self.prices, self.metrics)
        history.merge_prices(prices, merge_aggregates)
        history.refresh_metrics()

    def result(self) -> DataFrame:
        return self.metrics.read().drop("market_cap_rank")


class MarketTotalStream(DailyPriceStream):
    """Maintains `market_totals` alongside prices: daily count, market cap, volume and mean price of known `assets`.

    Totals are recomputed for each date in a batch, as subtracting superseded quotes would accumulate rounding error.
    """

    def __init__(self, spark: SparkSession, folder: str, assets: AssetReader):
        super().__init__(spark, folder)
        self.assets = assets
        self.totals = Table(spark, folder, "market_totals", MARKET_TOTALS)

    def store(self, prices: DataFrame, merge_aggregates: Sequence[Column]) -> None:
        super().store(prices, merge_aggregates)
        if dates := collect_distinct_dates(prices):
            totals = compute_daily_totals(
                self.prices.read(dates).join(self.assets(), "crypto_id", "left_semi")
            )
            self.totals.rewrite(
                lambda existing: existing.filter(
                    ~F.col("date").isin(dates)
                ).unionByName(totals)
            )

    def result(self) -> DataFrame:
        return self.totals.read()


class TopMoverStream(QuoteStream):
    """Maintains `top_movers`: each known asset's day-over-day price change as of its own latest date.

    An asset's latest date never decreases, so only its last two days need to be retained.
    """

    def __init__(self, spark: SparkSession, folder: str, assets: AssetReader):
        super().__init__(spark, folder)
        self.assets = assets
        self.recent_prices = Table(spark, folder, "recent_prices", RECENT_PRICES)
        self.board = Table(spark, folder, "top_movers", TOP_MOVERS)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.filter(has_price())
            .select(*RECENT_PRICES.names)
            .writeStream.foreachBatch(self.process)
        )

    def process(self, quotes: DataFrame, batch_id: int) -> None:
        def keep_last_two_days(df: DataFrame) -> DataFrame:
            days_back = F.datediff(
                F.max("date").over(Window.partitionBy("crypto_id")), "date"
            )
            return (
                deduplicate_keep_last(df, PRICE_KEY, "seq")
                .withColumn("days_back", days_back)
                .filter(F.col("days_back") <= 1)
            )

        self.recent_prices.rewrite(
            lambda existing: keep_last_two_days(existing.unionByName(quotes))
        )
        price_changes = (
            self.recent_prices.read()
            .groupBy("crypto_id")
            .agg(
                F.count("*").alias("days"),
                F.max("date").alias("date"),
                F.min_by("price", "date").alias("price_24h_ago"),
                F.max_by("price", "date").alias("current_price"),
            )
            .filter(F.col("days") == 2)
            .withColumn(
                "change_24h_pct", percent_difference("current_price", "price_24h_ago")
            )
            .withColumn("movement_indicator", MOVEMENTS.classify("change_24h_pct"))
        )
        self.board.replace(price_changes.join(self.assets(), "crypto_id"))

    def result(self) -> DataFrame:
        return self.board.read()


class WeeklyCandleStream(QuoteStream):
    """Maintains `weekly_candles`: open, high, low and close over all priced quotes, including intraday quotes.

    Running candles are held in Spark's state store, and only updated ones are emitted. A stored candle's `date`
    is the Monday of its week.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.candles = Table(
            spark, folder, "weekly_candles", WEEKLY_CANDLES, by_date=True
        )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        candles = (
            stream_df.filter(has_price())
            .withColumn("moment", F.struct("date", "seq"))
            .groupBy(
                "crypto_id",
                week_label("date").alias("week"),
                F.trunc("date", "week").alias("date"),
            )
            .agg(
                F.min_by("price", "moment").alias("week_open"),
                F.max("price").alias("week_high"),
                F.min("price").alias("week_low"),
                F.max_by("price", "moment").alias("week_close"),
                F.count("*").alias("quote_count"),
            )
        )
        return upsert_running_totals(
            candles, self.candles, ["crypto_id", "week", "date"]
        )

    def result(self) -> DataFrame:
        return self.candles.read().drop("date")
