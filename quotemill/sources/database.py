"""Register a storage location's tables and views as a database in the Spark catalog."""

import hashlib
import json
import threading
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.dates import WEEK_LABEL_FUNCTION
from quotemill.market import AsOf, Market
from quotemill.runtime import (
    run_concurrently,
    create_scratch_folder,
    clone_session,
    settings,
    create_local_dataframe,
)
from quotemill.schemas import BOOLEAN, INT, LONG, TABLE_NAMES, TEXT, schema
from quotemill.sources.sql_text import quote_literal, split_statements
from quotemill.sources.tables import LISTING_PARALLELISM_SETTING, Table

OBJECTS_SCHEMA = schema(
    object_name=TEXT,
    kind=TEXT,
    buckets=INT,
    row_count=LONG,
    size_bytes=LONG,
    comment=TEXT,
)
COLUMNS_SCHEMA = schema(
    object_name=TEXT,
    column_no=INT,
    column_name=TEXT,
    data_type=TEXT,
    is_partition=BOOLEAN,
    is_bucket=BOOLEAN,
)

_READER_SETTINGS = {
    # Allow bucketed joins on asset and date when tables are bucketed by asset only.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # If an update has replaced a file, fail the query instead of returning partial results.
    "spark.sql.files.ignoreMissingFiles": "false",
    "spark.sql.hive.gatherFastStats": "false",
    "spark.sql.hive.manageFilesourcePartitions": "true",
}
_definition_locks: dict[str, threading.Lock] = {}


class Database:
    """A snapshot of the `tables` and `views` at `location`, identified by `state`, with a dedicated `spark` session.

    The session caches each table's file listing, so its queries either read the same rows or fail. Its current
    database, settings and temporary views are isolated from the caller's.

    The database `name` is derived from the location. Catalog entries are recreated only when the state or view
    definitions change, so a metastore lets later applications and other tools reuse the entries and statistics.
    Without a metastore, everything is rebuilt from the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        state: str,
        tables: Mapping[str, Table],
        views: str,
        analyse: bool,
    ):
        listing_settings = {
            LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)
        }
        self.spark = clone_session(spark, _READER_SETTINGS | listing_settings)
        self.name = f"quotemill_{_digest(location)}"
        self.state = state
        catalog = self.spark.catalog
        tag = f"{location}, version {_digest(state + views)}"
        with _definition_locks.setdefault(self.name, threading.Lock()):
            if not catalog.databaseExists(self.name):
                self.spark.sql(
                    f"CREATE DATABASE {self.name} LOCATION {quote_literal(create_scratch_folder(spark, 'database'))}"
                )
            catalog.setCurrentDatabase(self.name)
            stored_tag = catalog.getDatabase(self.name).description or ""
            is_stale = not stored_tag.startswith(tag)
            analysed_tag = f"{tag}, with statistics"
            analyse = analyse and stored_tag != analysed_tag
            run_concurrently(
                self.spark,
                *(
                    partial(self._enter, *entry, is_stale, analyse)
                    for entry in tables.items()
                ),
            )
            # Catalog-managed date partitions would be listed again on every query.
            with settings(
                self.spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
            ):
                run_concurrently(
                    self.spark, *(partial(self.spark.table, name) for name in tables)
                )
            for statement in split_statements(views) if is_stale else ():
                self.spark.sql(statement)
            if is_stale or analyse:
                self.spark.sql(
                    f"COMMENT ON DATABASE {self.name} IS {quote_literal(analysed_tag if analyse else tag)}"
                )
        column_order = {name: table.schema.names for name, table in tables.items()}
        self.market = Market(
            *(
                self.spark.table(name).select(column_order.get(name, "*"))
                for name in TABLE_NAMES
            )
        )

    def sql_session(self, as_of: AsOf = "latest") -> SparkSession:
        """Return the session with `week_label(date)`, `latest_date` and `as_of` defined for use in SQL.

        Both dates are session variables, so filters on them support partition pruning.
        """
        self.spark.sql(WEEK_LABEL_FUNCTION)
        for name, day in {
            "latest_date": self.market.latest_date,
            "as_of": self.market.resolve(as_of),
        }.items():
            self.spark.sql(
                f"DECLARE OR REPLACE VARIABLE {name} DATE DEFAULT {_date_literal(day)}"
            )
        return self.spark

    def kinds(self) -> dict[str, str]:
        """Map each non-temporary object's name to its kind, `table` or `view`."""
        views = {row.viewName for row in self.spark.sql("SHOW VIEWS").collect()}
        names = sorted(
            row.tableName
            for row in self.spark.sql("SHOW TABLES").collect()
            if not row.isTemporary
        )
        return {name: "view" if name in views else "table" for name in names}

    def objects(self) -> DataFrame:
        """List the stored tables and views with their bucket counts and catalog statistics."""

        def describe_object(name: str, kind: str) -> tuple:
            metadata = json.loads(
                self.spark.sql(f"DESCRIBE EXTENDED `{name}` AS JSON").first()[0]
            )
            stats = metadata.get("statistics", {})
            counts = (
                metadata.get("num_buckets"),
                stats.get("num_rows"),
                stats.get("size_in_bytes"),
            )
            return name, kind, *counts, metadata.get("comment")

        return create_local_dataframe(
            self.spark,
            OBJECTS_SCHEMA,
            [describe_object(*entry) for entry in self.kinds().items()],
        )

    def columns(self, names: Sequence[str] = ()) -> DataFrame:
        """List the columns and types of the named tables and views, or of all of them if `names` is empty."""
        rows = [
            (
                name,
                position,
                column.name,
                column.dataType,
                column.isPartition,
                column.isBucket,
            )
            for name in names or self.kinds()
            for position, column in enumerate(self.spark.catalog.listColumns(name), 1)
        ]
        return create_local_dataframe(self.spark, COLUMNS_SCHEMA, rows)

    def _enter(self, name: str, table: Table, is_stale: bool, analyse: bool) -> None:
        if is_stale:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(table.definition(name))
            if table.by_date and table.dates():
                self.spark.sql(f"REPAIR TABLE {name}")
        if analyse:
            self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
        self.spark.catalog.refreshTable(name)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _date_literal(day: date | None) -> str:
    return f"DATE '{day}'" if day else "NULL"
