"""Streaming jobs for the provider's API responses, which can be duplicated or arrive hours late."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotemill.functions.dates import MICROS_PER_SECOND, utc_hour
from quotemill.operators.cleaning import to_price_rows, has_price, last_value_aggregates
from quotemill.runtime import cached, checkpoint, run_concurrently
from quotemill.schemas import (
    API_RESPONSES_SCHEMA,
    ASSETS_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    METRICS_SCHEMA,
    PRICE_KEY,
    PRICES_SCHEMA,
    TEXT,
    TIMESTAMP,
    schema,
)
from quotemill.sources.history import History
from quotemill.sources.responses import (
    CHART,
    INFO,
    asset_rows,
    fetch_order,
    is_request_successful,
    validate_responses,
    extract_quotes,
    rejected_responses,
)
from quotemill.sources.tables import BatchLog, Table
from quotemill.sources.warehouse import writing_tables
from quotemill.streaming.job import StreamJob

FETCHED_ASSETS = schema(ASSETS_SCHEMA, response_id=LONG, fetched_at=TIMESTAMP)
FETCHED_PRICES = schema(
    PRICES_SCHEMA, response_id=LONG, fetched_at=TIMESTAMP, position=INT
)
HOURLY_REQUESTS = schema(
    hour_start=TIMESTAMP,
    endpoint=TEXT,
    requests=LONG,
    answered=LONG,
    rate_limited=LONG,
    timed_out=LONG,
    other_errors=LONG,
    last_batch=LONG,
)
ENDPOINT_PAIRS = schema(
    info_response_id=LONG,
    chart_response_id=LONG,
    run_id=LONG,
    crypto_id=TEXT,
    gap_seconds=DOUBLE,
)

_TOO_MANY_REQUESTS = 429


class ResponseStream(StreamJob):
    input_schema = API_RESPONSES_SCHEMA
    arrival_order = "response_id"


class ChartIngestStream(ResponseStream):
    """Keeps `price_history` current from chart responses, and quarantines bad ones in `rejected_responses`.

    The newest fetch wins, so an old one that lands late overwrites nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.prices = self.market_table("price_history", FETCHED_PRICES)
        self.rejected_responses = BatchLog(
            spark,
            folder,
            "rejected_responses",
            schema(API_RESPONSES_SCHEMA, reason=TEXT),
        )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.filter(F.col("endpoint") == CHART).writeStream.foreachBatch(
            self.process
        )

    def process(self, responses: DataFrame, batch_id: int) -> None:
        with cached(validate_responses(responses)) as validated_df:
            run_concurrently(
                self.spark,
                lambda: self.store(validated_df),
                lambda: self.rejected_responses.put(
                    batch_id, rejected_responses(validated_df)
                ),
            )

    def store(self, validated_df: DataFrame) -> None:
        prices = _extract_price_rows(validated_df)
        self.prices.merge(prices, PRICE_KEY, _latest_fetch_values(prices, PRICE_KEY))

    def result(self) -> DataFrame:
        return self.prices.read().drop("fetched_at", "position")


class MarketIngestStream(ChartIngestStream):
    """Maintains assets, prices and metrics from both endpoints. Reports can read them after any completed batch.

    Prices that arrive before their asset are still stored, and appear in reports once the asset arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.assets = self.market_table("cryptocurrencies", FETCHED_ASSETS)
        self.history = History(
            self.prices, self.market_table("metrics", METRICS_SCHEMA)
        )

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    def store(self, validated_df: DataFrame) -> None:
        assets = (
            asset_rows(validated_df)
            .withColumnRenamed("id", "crypto_id")
            .select(*FETCHED_ASSETS.names)
        )
        prices = _extract_price_rows(validated_df)
        with writing_tables(self.spark, self.folder):
            run_concurrently(
                self.spark,
                lambda: self.assets.merge(
                    assets, ["crypto_id"], _latest_fetch_values(assets, ["crypto_id"])
                ),
                lambda: self.history.merge_prices(
                    prices, _latest_fetch_values(prices, PRICE_KEY)
                ),
            )
            self.history.refresh_metrics()

    def replay(self, df: DataFrame, deliveries: int = 3) -> DataFrame:
        """Backfill the job from `df`. Empty input still produces a complete set of empty market tables."""
        if df.isEmpty():
            self.store(validate_responses(df))
        return super().replay(df, deliveries)


class CollectionHealthStream(ResponseStream):
    """Maintains `hourly_requests`: the collector's request counts by outcome, per UTC hour and endpoint.

    Duplicate responses count as one request. Deduplication uses a stateful aggregation, which unlike
    `dropDuplicates` combines duplicates before the shuffle. A request is new if no earlier batch contained it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = Table(spark, folder, "hourly_requests", HOURLY_REQUESTS)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        requests = (
            stream_df.withColumn("batch_time", F.current_timestamp())
            .groupBy("run_id", "crypto_id", "endpoint", "fetched_at", "status")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )
        return requests.writeStream.outputMode("update").foreachBatch(self.process)

    def process(self, requests: DataFrame, batch_id: int) -> None:
        status = F.col("status")
        key_columns = ["hour_start", "endpoint"]
        counts = {
            "requests": F.count("*"),
            "answered": F.count_if(is_request_successful()),
            "rate_limited": F.count_if(status == _TOO_MANY_REQUESTS),
            "timed_out": F.count_if(status.isNull()),
            "other_errors": F.count_if(
                ~is_request_successful() & (status != _TOO_MANY_REQUESTS)
            ),
        }
        is_counted = F.col("is_stored") & (F.col("last_batch") >= batch_id)
        totals = [
            F.coalesce(F.max(F.when(is_counted, F.col(name))), F.sum(name)).alias(name)
            for name in counts
        ]

        new_requests = requests.filter("is_new").groupBy(
            utc_hour("fetched_at").alias("hour_start"), "endpoint"
        )
        hourly_counts = new_requests.agg(
            *(count.alias(name) for name, count in counts.items()),
            F.lit(batch_id).alias("last_batch"),
        )
        self.hours.merge(
            checkpoint(hourly_counts),
            key_columns,
            [*totals, F.max("last_batch").alias("last_batch")],
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("last_batch")


class EndpointPairingStream(ResponseStream):
    """Joins successful info and chart responses by run and asset within `max_gap`, appending to `endpoint_pairs`.

    This is a stream-stream join without a watermark, so matching responses may arrive any time apart.
    To reduce skew from bursts, info rows are spread over `salts` salt values and chart rows are replicated to each.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(minutes=10),
        salts: int = 4,
    ):
        super().__init__(spark, folder)
        self.salts = salts
        self.max_gap_micros = max_gap // timedelta(microseconds=1)
        self.pairs = Table(spark, folder, "endpoint_pairs", ENDPOINT_PAIRS)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        def select_successful(endpoint: str, prefix: str) -> DataFrame:
            return stream_df.filter(
                is_request_successful() & (F.col("endpoint") == endpoint)
            ).select(
                "run_id",
                "crypto_id",
                F.col("response_id").alias(f"{prefix}_response_id"),
                F.unix_micros("fetched_at").alias(f"{prefix}_micros"),
            )

        # A time slot in the join key reduces skew for assets polled all day and avoids comparing
        # responses that are far apart. A chart's match window overlaps at most two slots.
        max_gap = self.max_gap_micros
        slot_width = 2 * self.max_gap_micros + MICROS_PER_SECOND
        info_time = F.col("info_micros")
        chart_time = F.col("chart_micros")
        first_slot = F.floor((chart_time - max_gap) / slot_width)
        last_slot = F.floor((chart_time + max_gap) / slot_width)
        info_df = select_successful(INFO, "info").withColumn(
            "slot", F.floor(info_time / slot_width)
        )
        chart_df = select_successful(CHART, "chart").withColumn(
            "slot", F.explode(F.sequence(first_slot, last_slot))
        )
        info_df = info_df.withColumn(
            "salt", F.pmod(F.hash("info_response_id"), F.lit(self.salts))
        )
        chart_df = chart_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1)))
        )

        pairs = (
            info_df.join(chart_df, ["run_id", "crypto_id", "slot", "salt"])
            .filter(F.abs(chart_time - info_time) <= max_gap)
            .withColumn("gap_seconds", (chart_time - info_time) / MICROS_PER_SECOND)
        )
        return (
            pairs.select(*ENDPOINT_PAIRS.names)
            .writeStream.format("parquet")
            .option("path", self.pairs.path)
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def _extract_price_rows(validated_df: DataFrame) -> DataFrame:
    return to_price_rows(
        extract_quotes(validated_df).filter(has_price()),
        "response_id",
        "fetched_at",
        "position",
    )


def _latest_fetch_values(df: DataFrame, key_columns: list[str]) -> list[Column]:
    return last_value_aggregates(df, key_columns, fetch_order(df))
