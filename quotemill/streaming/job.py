"""Shared support for streaming jobs: a Parquet file source, checkpointing, and replay of a stored table."""

from abc import ABC, abstractmethod
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quotemill.operators.cleaning import last_value_aggregates
from quotemill.operators.skew import estimate_scan_tasks
from quotemill.runtime import (
    checkpoint,
    create_scratch_folder,
    settings,
    get_shuffle_partitions,
)
from quotemill.sources.tables import Table, claim
from quotemill.sources.warehouse import Warehouse

# There is no watermark, so state is never evicted. RocksDB keeps it on disk instead of the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A replay chunk spans only a few tasks. Cap the rows per file so that all cores can read the batch in parallel.
_INBOX_FILE_ROWS = 500_000


class StreamJob(ABC):
    """Base class for jobs that maintain tables under `folder` and resume from a checkpoint stored there.

    Spark reprocesses the unfinished batch after a restart, so every job must handle batches idempotently.
    """

    input_schema: ClassVar[StructType]
    arrival_order: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def market_table(self, name: str, table_schema: StructType) -> Table:
        """Return one of the three market tables, using any bucket count set by `Warehouse.reserve_buckets`."""
        buckets = Warehouse(self.spark, self.folder).buckets
        return Table(
            self.spark,
            self.folder,
            name,
            table_schema,
            "date" in table_schema.names,
            buckets,
        )

    def start(
        self,
        input_dir: str,
        poll_every: str | None = None,
        max_files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process new files in `input_dir` at an interval like `5 minutes`, or by default until none remain.

        The number of state partitions is fixed on the job's first start. It defaults to the session's shuffle
        partition count, which reflects the data size rather than the number of cores currently available.
        """
        claim(self.spark, self.folder, f"the stream {type(self).__name__}")
        reader = self.spark.readStream.schema(self.input_schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = self.sink(reader.parquet(input_dir)).option(
            "checkpointLocation", f"{self.folder}/_progress"
        )
        writer = (
            writer.trigger(processingTime=poll_every)
            if poll_every
            else writer.trigger(availableNow=True)
        )
        defaults = {
            key: value
            for key, value in _STATE_STORE_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        partitions = state_partitions or get_shuffle_partitions(self.spark)
        with settings(
            self.spark, {**defaults, "spark.sql.shuffle.partitions": str(partitions)}
        ):
            return writer.start()

    def catch_up(self, input_dir: str, state_partitions: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir, state_partitions=state_partitions).awaitTermination()

    def replay(self, df: DataFrame, deliveries: int = 3) -> DataFrame:
        """Backfill a new job from a stored table, and return its result.

        Rows are written to an input directory in arrival order, in up to `deliveries` chunks. The job stops after
        each chunk and resumes from its checkpoint, as it does under a scheduler. Every state partition costs
        a commit per batch, so a small table gets no more partitions than there are cores.
        """
        partitions = max(
            estimate_scan_tasks(df, get_shuffle_partitions(self.spark)),
            self.spark.sparkContext.defaultParallelism,
        )
        input_dir = create_scratch_folder(self.spark, "inbox")
        order_col = F.col(self.arrival_order)
        first, last = df.agg(F.min(order_col), F.max(order_col)).first()
        if first is not None:
            bounds = (
                first + (last + 1 - first) * step // deliveries
                for step in range(deliveries + 1)
            )
            for start, end in pairwise(sorted(set(bounds))):
                chunk_df = df.filter(order_col.between(start, end - 1))
                chunk_df.write.option("maxRecordsPerFile", _INBOX_FILE_ROWS).mode(
                    "append"
                ).parquet(input_dir)
                self.catch_up(input_dir, partitions)
        return self.result()


def upsert_running_totals(
    totals: DataFrame, table: Table, key_columns: list[str]
) -> DataStreamWriter:
    """Build a sink that upserts a streaming aggregation's updated rows into `table` on `key_columns`."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            checkpoint(batch_df),
            key_columns,
            last_value_aggregates(batch_df, key_columns, ~F.col("is_stored")),
        )

    return totals.writeStream.outputMode("update").foreachBatch(upsert)
