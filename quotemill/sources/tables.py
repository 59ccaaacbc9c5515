"""Tables stored as plain Parquet directories that any tool can read and jobs can safely rewrite."""

import math
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.runtime import (
    run_with_observation,
    run_concurrently,
    clone_session,
    settings,
    get_shuffle_partitions,
    create_local_dataframe,
)
from quotemill.schemas import BOOLEAN, TABLE_NAMES, schema
from quotemill.sources import files
from quotemill.sources.sql_text import quote_literal

LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Assumed number of dates when repartitioning a full table, which avoids an extra pass to count them.
_TYPICAL_DATE_COUNT = 64
# A table with fewer buckets is so small that shuffling it costs less than opening it through the catalog.
_MIN_PARALLEL_BUCKETS = 8
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}
_listing_lock = threading.Lock()


class ForeignFolder(RuntimeError):
    """Raised when a folder holds another job type's tables, which have a different schema and layout."""


def read_folder_owner(spark: SparkSession, folder: str) -> str:
    return files.read_marker(spark, f"{folder}/_owner")


def get_bucket_count(spark: SparkSession, folder: str) -> int | None:
    """Return the bucket count shared by the three market tables in `folder`, or None if they are not bucketed."""
    return int(files.read_marker(spark, f"{folder}/_buckets") or 0) or None


def claim(spark: SparkSession, folder: str, owner: str) -> None:
    """Reserve `folder` for one job type. Call this before writing any table there."""
    if not (current_owner := read_folder_owner(spark, folder)):
        files.write_marker(spark, f"{folder}/_owner", owner)
    elif current_owner != owner:
        raise ForeignFolder(
            f"{folder} holds the tables of {current_owner}; choose another folder for those of {owner}"
        )


def create_empty_dataframe(spark: SparkSession, table_schema: StructType) -> DataFrame:
    return create_local_dataframe(spark, table_schema, [])


def write_dataset(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite `<folder>/<name>` with `rows` and return a DataFrame that reads the written files."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def collect_distinct_dates(rows: DataFrame) -> list[date]:
    """Return the distinct dates in ascending order. Dates have low cardinality, so collecting them is safe."""
    return sorted(row.date for row in rows.select("date").distinct().collect())


def bucket_count(rows: int) -> int:
    """Choose the bucket count for a date-partitioned table: 8 for four million rows, 8,192 for four trillion.

    A join runs one task per bucket, and each bucket has one file per date. Scaling with the square root of the row
    count makes task count and file size grow at the same rate.
    """
    return 2 ** max(0, round(math.log2(math.sqrt(max(rows, 1)) / 256)))


def has_enough_buckets(spark: SparkSession, buckets: int | None) -> bool:
    """Return whether one task per bucket gives the cluster enough parallelism to skip a shuffle."""
    return (buckets or 0) >= max(
        _MIN_PARALLEL_BUCKETS, spark.sparkContext.defaultParallelism / 2
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table at `<folder>/<name>`. Concurrent writers are not supported.

    With `by_date`, the table is partitioned by date, e.g. `date=2025-01-31`. Filters on `date` then prune partitions,
    and a change rewrites only the partitions with modified rows. With `buckets`, it is also bucketed by its first
    column, so readers that register it using `definition` get cheap joins and lookups on that column.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    by_date: bool = False
    buckets: int | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @cached_property
    def works_by_bucket(self) -> bool:
        """Whether the table is date-partitioned and updated per bucket, which avoids shuffling unaffected rows."""
        return self.by_date and has_enough_buckets(self.spark, self.buckets)

    def definition(self, name: str, overwrite: str = "static") -> str:
        """Return the DDL that registers this table in the catalog. It is external, so dropping it keeps the files."""
        clauses = [
            f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet OPTIONS (partitionOverwriteMode '{overwrite}')",
            self.by_date and "PARTITIONED BY (date)",
            self.buckets and f"{self._clustering} INTO {self.buckets} BUCKETS",
            f"LOCATION {quote_literal(files.qualify_path(self.spark, self.path))}",
        ]
        return " ".join(filter(None, clauses))

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the whole table or only the given dates. Returns an empty DataFrame if it was never written."""
        if dates is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = [
                f"{self.path}/date={day}" for day in sorted({*dates} & {*self.dates()})
            ]
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        # By default, Spark launches one task per date partition just to list its files.
        with _listing_lock, settings(
            self.spark,
            {
                LISTING_PARALLELISM_SETTING: str(
                    self.spark.sparkContext.defaultParallelism
                )
            },
        ):
            return reader.parquet(*paths).select(*self.schema.names)

    def read_by_bucket(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Like `read`, but if `works_by_bucket`, joins, aggregations and windows on the bucket column need no shuffle."""
        if not self.works_by_bucket or not self.dates():
            return self.read(dates)
        listing_settings = {
            LISTING_PARALLELISM_SETTING: str(self.spark.sparkContext.defaultParallelism)
        }
        # With these settings the files are listed eagerly, so the DataFrame stays valid after the table is dropped.
        with self._entered(
            clone_session(self.spark, _PARTITION_DISCOVERY_SETTINGS | listing_settings)
        ) as table_name:
            with _listing_lock, settings(self.spark, listing_settings):
                rows = self.spark.table(table_name).select(*self.schema.names)
        return rows if dates is None else rows.filter(F.col("date").isin(*dates))

    def as_lookup(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` (one per bucket key) so that a join with `read_by_bucket` shuffles only the lookup side."""
        if not self.works_by_bucket:
            return rows
        return rows.repartition(self.buckets, self.schema.names[0]).hint("shuffle_hash")

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return sorted(
            date.fromisoformat(name.removeprefix("date="))
            for name in files.list_names(self.spark, self.path)
        )

    def as_stored(self) -> "Table":
        """Return this table with the schema inferred from its files, whichever job type wrote them."""
        source = self if self.is_whole() else self.staged
        if source.read().isEmpty():
            return self
        return replace(
            self, schema=self.spark.read.parquet(source.path).drop("is_changed").schema
        )

    def replace(self, rows: DataFrame, /, **aggregates: Column) -> dict:
        """Overwrite the whole table with `rows`, which must not read from it. Rerun if interrupted.

        Returns the values of `aggregates`, observed during the write. They may reference extra columns of `rows`.
        """
        self._mark_staged(False)
        return run_with_observation(
            self._dealt(rows), lambda df: self._write(df, "static"), **aggregates
        )[1]

    def append(self, rows: DataFrame) -> None:
        """Append rows to an unpartitioned, unbucketed table."""
        rows.select(*self.schema.names).write.parquet(self.path, mode="append")

    def add_dates(self, rows: DataFrame, dates: Sequence[date]) -> None:
        """Write `rows` to the new partitions `dates`. Staging is skipped because a failure cannot lose existing data."""
        self._write(self._dealt(rows, dates), "dynamic")

    def clear(self, partition_date: date) -> None:
        """Truncate one date partition. A rewrite skips partitions for which it has no rows."""
        # Without `partitionBy`, an empty write would leave a file that belongs to no bucket.
        writer = (
            create_empty_dataframe(self.spark, self.schema)
            .write.partitionBy("date")
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(f"{self.path}/date={partition_date}", mode="overwrite")

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        dates: Sequence[date] | None = None,
    ) -> None:
        """Apply `transform` to the given date partitions, or to the whole table, and write the result back."""
        self.recover()
        rows = transform(self.read_by_bucket(dates))
        self._stage(
            (rows if self.works_by_bucket else self._dealt(rows, dates)).withColumn(
                "is_changed", F.lit(True)
            )
        )
        self._mark_staged(True)
        self.publish()

    def merge(
        self, rows: DataFrame, key_columns: list[str], merge_exprs: Sequence[Column]
    ) -> list[date]:
        """Upsert `rows` as described in `stage_merge` and return the changed dates."""
        self.recover()
        changed_dates = self.stage_merge(rows, key_columns, merge_exprs)
        self.publish(changed_dates)
        return changed_dates

    def stage_merge(
        self, rows: DataFrame, key_columns: list[str], merge_exprs: Sequence[Column]
    ) -> list[date]:
        """Stage the result of upserting `rows` into their partitions and return the dates with changed rows.

        `merge_exprs` has one aggregate per non-key column, which resolves conflicts among a key's existing and incoming
        rows; `is_stored` distinguishes them. Incoming rows are pre-aggregated, so a hot key's duplicates are never
        shuffled. The expressions must be idempotent: replaying the same rows must give the same result.
        """
        dates = collect_distinct_dates(rows) if self.by_date else None
        if dates == []:
            return []
        value_columns = [name for name in self.schema.names if name not in key_columns]
        stored_values = F.struct(
            *(
                F.max(F.when(F.col("is_stored"), F.col(name))).alias(name)
                for name in value_columns
            )
        )
        incoming_df = rows.withColumn("is_stored", F.lit(False))
        if self.works_by_bucket:
            matched_df, unmatched_df = self._split_by(rows, dates)
            combined_df = matched_df.withColumn("is_stored", F.lit(True)).unionByName(
                incoming_df, allowMissingColumns=True
            )
            grouped = combined_df.groupBy(*key_columns)
        else:
            incoming_df = incoming_df.groupBy(*key_columns, "is_stored").agg(
                *merge_exprs
            )
            combined_df = (
                self.read(dates)
                .withColumn("is_stored", F.lit(True))
                .unionByName(incoming_df)
            )
            grouped = self._dealt(combined_df, dates).groupBy(*key_columns, "slice")
            unmatched_df = None
        merged_df = grouped.agg(
            *merge_exprs, F.when(F.bool_or("is_stored"), stored_values).alias("before")
        )
        merged_df = merged_df.withColumn(
            "is_changed", ~F.struct(*value_columns).eqNullSafe(F.col("before"))
        ).drop("before")
        merge_stats = self._stage(
            (
                merged_df
                if unmatched_df is None
                else unmatched_df.withColumn("is_changed", F.lit(False)).unionByName(
                    merged_df
                )
            ),
            changes=F.count_if("is_changed"),
            dates=F.collect_set(
                F.when(
                    F.col("is_changed"), F.col("date") if self.by_date else None
                ).cast("string")
            ),
        )
        self._mark_staged(merge_stats["changes"] > 0)
        return sorted(map(date.fromisoformat, merge_stats["dates"]))

    @staticmethod
    def stage_unchanged(*tables: "Table", buckets: int) -> list["Table"]:
        """Stage a full copy of `tables` and return them with the new bucket count, ready to publish.

        The tables must have no unpublished changes. None is marked as staged until all are copied.
        """

        def copy_to_staging(source: Table, target: Table) -> None:
            rows = source._whole_buckets() if source.works_by_bucket else source.read()
            target.staged.replace(rows.withColumn("is_changed", F.lit(False)))

        targets = [replace(table, buckets=buckets) for table in tables]
        run_concurrently(
            tables[0].spark,
            *(
                partial(copy_to_staging, *pair)
                for pair in zip(tables, targets, strict=True)
            ),
        )
        for table in targets:
            table._mark_staged(True)
        return targets

    @property
    def staged(self) -> "Table":
        """The staging table of the last rewrite or merge, where `is_changed` flags rows that differ from stored ones.

        An interrupted overwrite would lose the only copy of some rows, so all rows are written here first.
        """
        staging_schema = schema(self.schema, is_changed=BOOLEAN)
        buckets = self.buckets if self.works_by_bucket else None
        return _StagedWrite(
            self.spark,
            f"{self.folder}/_staging",
            self.name,
            staging_schema,
            buckets=buckets,
        )

    def publish(self, dates: Sequence[date] = (), redeal: bool = False) -> None:
        """Overwrite partitions with any pending staged data, optionally limited to `dates`. Idempotent.

        `redeal` repartitions rows that may have been staged in a different layout, to keep the file count low.
        """
        if state := self._state():
            has_target_layout = state == self._staged_state and not redeal
            rows = (
                self.staged._whole_buckets()
                if has_target_layout
                else self._dealt(self.staged.read())
            )
            self._write(
                rows.filter(F.col("date").isin(dates)) if dates else rows, "dynamic"
            )
            self._mark_staged(False)

    def recover(self) -> None:
        """Publish data that an interrupted job had fully staged. If staging was incomplete, existing rows are kept."""
        if not self.is_whole():
            self.publish(redeal=True)

    def is_whole(self) -> bool:
        """Return False while staged rows are waiting to be published."""
        return not self._state()

    def _state(self) -> str:
        return files.read_marker(self.spark, f"{self.staged.path}.state")

    @property
    def _staged_state(self) -> str:
        return f"staged in {self.buckets} buckets" if self.works_by_bucket else "staged"

    def _mark_staged(self, is_staged: bool) -> None:
        if is_staged or not self.is_whole():
            files.write_marker(
                self.spark,
                f"{self.staged.path}.state",
                self._staged_state if is_staged else "",
            )

    def _stage(self, rows: DataFrame, **aggregates: Column) -> dict:
        # Each bucket gets its own files, or else each slice is stored contiguously, so publishing needs no shuffle.
        if not self.works_by_bucket:
            rows = rows.sortWithinPartitions(*self._partition_columns, "slice")
        return self.staged.replace(rows.to(self.staged.schema), **aggregates)

    def _split_by(
        self, rows: DataFrame, dates: Sequence[date]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the stored rows for `dates` into those that may match `rows` on bucket column and date, and the rest."""
        bucket_column = self.schema.names[0]
        # Bucketing only helps a join on the bucket column alone. Dates have low cardinality, so each set stays small.
        dates_by_key_df = rows.groupBy(bucket_column).agg(
            F.collect_set("date").alias("named_dates")
        )
        stored_df = self.read_by_bucket(dates).join(
            self.as_lookup(dates_by_key_df), bucket_column, "left"
        )
        may_match = F.col(bucket_column).isNull() | F.array_contains(
            "named_dates", F.col("date")
        ).eqNullSafe(True)
        return stored_df.filter(may_match).drop("named_dates"), stored_df.filter(
            ~may_match
        ).drop("named_dates")

    def _whole_buckets(self) -> DataFrame:
        """Read all rows for copying. By default, Spark splits a bucket across tasks that each write their own files."""
        if not self.buckets:
            return self.read()
        return replace(
            self, spark=clone_session(self.spark, _BUCKETED_SCAN_SETTINGS)
        ).read_by_bucket()

    @contextmanager
    def _entered(self, spark: SparkSession, overwrite: str = "static") -> Iterator[str]:
        """Temporarily register the table and yield its name. Bucketed reads and writes must go through the catalog."""
        temp_name = f"quotemill_working_{uuid.uuid4().hex}"
        spark.sql(
            self.definition(
                qualified_name := f"`{spark.catalog.currentDatabase()}`.{temp_name}",
                overwrite,
            )
        )
        try:
            yield qualified_name
        finally:
            spark.sql(f"DROP TABLE {qualified_name}")

    @property
    def _clustering(self) -> str:
        return (
            f"CLUSTERED BY ({self.schema.names[0]}) SORTED BY ({self.schema.names[0]})"
        )

    @property
    def _partition_columns(self) -> list[str]:
        return ["date"] if self.by_date else []

    def _dealt(self, rows: DataFrame, dates: Sequence[date] | None = None) -> DataFrame:
        """Repartition `rows` for one file per date and `slice`, scaling tasks to the fraction of the table in `dates`.

        If `works_by_bucket`, use one task per bucket instead, so rows already distributed that way are not shuffled.
        """
        if self.works_by_bucket:
            return rows.repartition(self.buckets, self.schema.names[0])
        if not (self.by_date or self.buckets):
            return rows.withColumn("slice", F.lit(0))
        date_fraction = len(dates) / len({*dates, *self.dates()}) if dates else 1
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(get_shuffle_partitions(self.spark) * date_fraction),
        )
        num_slices = self.buckets or math.ceil(
            2 * num_tasks / (len(dates) if dates else _TYPICAL_DATE_COUNT)
        )
        # Use the same hash that Spark uses to assign buckets.
        sliced_df = rows.withColumn(
            "slice", F.pmod(F.hash(self.schema.names[0]), F.lit(num_slices))
        )
        return sliced_df.repartition(
            num_tasks if self.by_date else num_slices, *self._partition_columns, "slice"
        )

    def _write(self, rows: DataFrame, overwrite: str) -> None:
        # Rows in the wrong bucket would silently drop out of joins and lookups.
        if self.name in TABLE_NAMES and get_bucket_count(
            self.spark, self.folder
        ) not in (None, self.buckets):
            raise RuntimeError(
                f"{self.folder} was given other buckets after this job began; start the job again"
            )
        partition_columns = self._partition_columns
        rows = rows.select(
            *(name for name in self.schema.names if name not in partition_columns),
            *partition_columns,
        )
        if not self.buckets:
            writer = (
                rows.sortWithinPartitions(
                    *partition_columns, rows.columns[0]
                ).write.partitionBy(*partition_columns)
                if partition_columns
                else rows.write
            )
            writer.option("partitionOverwriteMode", overwrite).parquet(
                self.path, mode="overwrite"
            )
            return
        with self._entered(rows.sparkSession, overwrite) as table_name:
            rows.write.insertInto(table_name, overwrite=True)


class _StagedWrite(Table):
    """A staging table for unpublished rows. Writes are not repartitioned: each task writes one file per bucket it holds."""

    def read_by_bucket(self, dates: Sequence[date] | None = None) -> DataFrame:
        with self._entered(self.spark) as table_name:
            return self.spark.table(table_name)

    @property
    def _clustering(self) -> str:
        return f"CLUSTERED BY ({self.schema.names[0]})"

    def _dealt(self, rows: DataFrame, dates: Sequence[date] | None = None) -> DataFrame:
        return rows


@dataclass(frozen=True)
class BatchLog:
    """A table at `<folder>/<name>`, partitioned by batch number. Replaying a batch overwrites its partition."""

    spark: SparkSession
    folder: str
    name: str
    schema: StructType

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def put(self, batch_no: int, rows: DataFrame) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_no}"
        )

    def begun(self) -> set[int]:
        """Return the batch numbers that `put` was called for, whether or not the write completed."""
        return {
            int(name.removeprefix("batch="))
            for name in files.list_names(self.spark, self.path)
        }

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
