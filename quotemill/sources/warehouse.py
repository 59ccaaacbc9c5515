"""Read and write the market tables stored at one warehouse location."""

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.market import Market
from quotemill.operators.cleaning import with_created_at
from quotemill.runtime import checkpoint, run_concurrently
from quotemill.schemas import (
    ASSETS_SCHEMA,
    DATE,
    INT,
    LONG,
    METRICS_SCHEMA,
    PRICES_SCHEMA,
    QUOTE_UPDATES_SCHEMA,
    TABLE_NAMES,
    TIMESTAMP,
    schema,
)
from quotemill.sources import files
from quotemill.sources.database import Database
from quotemill.sources.history import History
from quotemill.sources.sql_text import read_packaged_script, quote_literal
from quotemill.sources.tables import (
    BatchLog,
    ForeignFolder,
    Table,
    bucket_count,
    get_bucket_count,
    claim,
    read_folder_owner,
)

TIMESTAMPED_ASSETS_SCHEMA = schema(ASSETS_SCHEMA, created_at=TIMESTAMP)
TIMESTAMPED_PRICES_SCHEMA = schema(PRICES_SCHEMA, created_at=TIMESTAMP)
STORED_METRICS_SCHEMA = schema(METRICS_SCHEMA, created_at=TIMESTAMP)
# Internal columns, hidden from readers. `fetched_at` and `update_seq` version a row so that a stale update cannot
# overwrite it. `first_batch_no` is the delivery that inserted its key. The last two are null in rows from a full load.
STORED_ASSETS_SCHEMA = schema(TIMESTAMPED_ASSETS_SCHEMA, fetched_at=TIMESTAMP)
STORED_PRICES_SCHEMA = schema(
    TIMESTAMPED_PRICES_SCHEMA, update_seq=LONG, first_batch_no=INT
)
DELIVERY_LEDGER_SCHEMA = schema(
    batch_no=INT,
    rows_received=LONG,
    rows_rejected=LONG,
    keys_inserted=LONG,
    table_rows=LONG,
    max_date=DATE,
)
VIEWS_FILE = "views.sql"

LOADING = "loading"
UPDATING = "updating"
_COMPLETE = "complete"
_BATCH_JOBS = "the load and update jobs"
_FOLDER_LOAD = "a load of many folders"


class IncompleteLoad(RuntimeError):
    """Raised when the tables were never loaded, or a load or update is incomplete or started during a read."""


@contextmanager
def writing_tables(
    spark: SparkSession, folder: str, activity: str = UPDATING
) -> Iterator[None]:
    """Wrap every write to a location's tables. On success, the state marker gets a new unique value.

    Until the block completes, readers reject the partially written tables. Only a load can follow an incomplete load.
    """
    if activity != LOADING and _read_load_state(spark, folder) == LOADING:
        raise IncompleteLoad(
            f"The last load of {folder} has not finished; run it again before any update"
        )
    files.write_marker(spark, f"{folder}/_load_state", activity)
    yield
    if not files.read_marker(spark, f"{folder}/{VIEWS_FILE}"):
        files.write_marker(
            spark, f"{folder}/{VIEWS_FILE}", read_packaged_script("views")
        )
    files.write_marker(
        spark, f"{folder}/_load_state", f"{_COMPLETE} {uuid.uuid4().hex}"
    )


class MarketTables(ABC):
    """Base class for stored tables used in reports, with the views defined by `views.sql` in the same folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def database(self, analyse: bool = False) -> Database:
        """Return a snapshot of the tables and views. With `analyse`, add size and row count statistics to the catalog.

        The state marker is read before and after listing the files to detect concurrent writes.
        """
        with self._unchanged() as state:
            views_sql = files.read_marker(
                self.spark, f"{self.folder}/{VIEWS_FILE}"
            ) or read_packaged_script("views")
            return self._open(state, views_sql, analyse)

    def market(self) -> Market:
        """Return a snapshot of the three tables. Their files are listed once, so all reports see the same state."""
        return self.database().market

    @contextmanager
    def reading(self, analyse: bool = False) -> Iterator[Database]:
        """Yield `database` for a job. Raises `IncompleteLoad` if it fails because a write removed its files."""
        database = self.database(analyse)
        try:
            yield database
        except Exception:
            self.require_state(database.state)
            raise

    def require_state(self, expected_state: str) -> None:
        if _read_load_state(self.spark, self.folder) != expected_state:
            raise IncompleteLoad(
                f"A load or update of {self.folder} began while it was read; read it again"
            )

    @abstractmethod
    def _open(self, state: str, views_sql: str, analyse: bool) -> Database:
        """Register the tables in the catalog and list their files."""

    @contextmanager
    def _unchanged(self) -> Iterator[str]:
        if not (state := _read_load_state(self.spark, self.folder)).startswith(
            _COMPLETE
        ):
            raise IncompleteLoad(
                f"No finished load or update in {self.folder}; wait for its job or run it again"
            )
        try:
            yield state
        finally:
            self.require_state(state)


class Warehouse(MarketTables):
    """The tables under `folder`, written by the load and update jobs or by a stream.

    Prices and metrics are partitioned by date. All three tables are bucketed identically by asset, so joins between
    them need no shuffle.
    """

    @property
    def buckets(self) -> int | None:
        return get_bucket_count(self.spark, self.folder)

    def reserve_buckets(self, count: int) -> None:
        """Set the bucket count before a stream's first run, since a stream cannot predict the size of its tables."""
        if count != self.buckets and any(
            files.exists(self.spark, f"{self.folder}/{name}") for name in TABLE_NAMES
        ):
            raise ValueError(
                f"The tables in {self.folder} were written with {self.buckets or 'no'} buckets"
            )
        files.write_marker(self.spark, f"{self.folder}/_buckets", str(count))

    def rebucket(self, count: int | None = None) -> None:
        """Rewrite the same rows into `count` buckets, by default as many as a full load of the prices would use.

        Unlike a reload, this preserves all updates, the ledger and streaming progress; the stream must be stopped.
        The count changes only once all tables are staged, so after a failure any writer publishes them in one layout.
        """
        if count is not None and count < 1:
            raise ValueError(f"Tables cannot have {count} buckets")
        self._require_one_market()
        if not _read_load_state(self.spark, self.folder):
            raise IncompleteLoad(f"No market tables were ever written to {self.folder}")
        with writing_tables(self.spark, self.folder):
            assets, prices, metrics = tables = [
                table.as_stored() for table in (self.assets, self.prices, self.metrics)
            ]
            assets.recover()
            History(prices, metrics).recover()
            if (count := count or bucket_count(prices.read().count())) != self.buckets:
                tables = Table.stage_unchanged(*tables, buckets=count)
                files.write_marker(self.spark, f"{self.folder}/_buckets", str(count))
                run_concurrently(
                    self.spark,
                    *(
                        partial(table.publish, redeal=not table.works_by_bucket)
                        for table in tables
                    ),
                )

    @property
    def assets(self) -> Table:
        return Table(
            self.spark,
            self.folder,
            "cryptocurrencies",
            STORED_ASSETS_SCHEMA,
            buckets=self.buckets,
        )

    @property
    def prices(self) -> Table:
        return Table(
            self.spark,
            self.folder,
            "price_history",
            STORED_PRICES_SCHEMA,
            by_date=True,
            buckets=self.buckets,
        )

    @property
    def metrics(self) -> Table:
        return Table(
            self.spark,
            self.folder,
            "metrics",
            STORED_METRICS_SCHEMA,
            by_date=True,
            buckets=self.buckets,
        )

    @property
    def history(self) -> History:
        return History(self.prices, self.metrics)

    @property
    def delivery_ledger(self) -> BatchLog:
        """The log of deliveries completed since the last full load. Earlier loads keep their own ledgers."""
        return BatchLog(
            self.spark, self._deliveries_folder(), "ledger", DELIVERY_LEDGER_SCHEMA
        )

    @property
    def rejected_deliveries(self) -> BatchLog:
        """Delivery rows rejected for a missing price since the last full load."""
        return BatchLog(
            self.spark, self._deliveries_folder(), "rejected", QUOTE_UPDATES_SCHEMA
        )

    @contextmanager
    def loading(self, num_buckets: int) -> Iterator[None]:
        """Wrap a full load and set the tables' bucket count."""
        claim(self.spark, self.folder, _BATCH_JOBS)
        with writing_tables(self.spark, self.folder, LOADING):
            files.write_marker(self.spark, f"{self.folder}/_buckets", str(num_buckets))
            yield

    @contextmanager
    def updating(self) -> Iterator[None]:
        """Wrap an update, first publishing any data staged by an interrupted one."""
        claim(self.spark, self.folder, _BATCH_JOBS)
        with writing_tables(self.spark, self.folder):
            self.assets.recover()
            self.history.recover()
            yield

    def replace_assets(
        self,
        assets: DataFrame,
        created_at: datetime | None = None,
        **aggregates: Column,
    ) -> dict:
        """Overwrite the asset table with `assets`. If `fetched_at` is missing, any later document counts as newer."""
        if "fetched_at" not in assets.columns:
            assets = assets.withColumn("fetched_at", F.lit(None).cast(TIMESTAMP))
        return self.assets.replace(with_created_at(assets, created_at), **aggregates)

    def replace_prices(
        self,
        prices: DataFrame,
        created_at: datetime | None = None,
        **aggregates: Column,
    ) -> dict:
        """Overwrite the price table with `prices`. Deliveries applied to the old table become pending again."""
        files.write_marker(
            self.spark,
            f"{self.folder}/_load_id",
            datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f"),
        )
        self.history.forget_changes()
        return self.prices.replace(
            to_initial_load_rows(prices, created_at), **aggregates
        )

    def current_assets(self, patience: timedelta = timedelta(minutes=10)) -> DataFrame:
        """Checkpoint the asset table to isolate it from later updates, waiting up to `patience` for a running one."""
        deadline = datetime.now(UTC) + patience
        while True:
            try:
                with self._unchanged():
                    return checkpoint(self.assets.read().select(*ASSETS_SCHEMA.names))
            except IncompleteLoad:
                if datetime.now(UTC) >= deadline or not read_folder_owner(
                    self.spark, self.folder
                ):
                    raise
                time.sleep(1)

    def _open(self, state: str, views_sql: str, analyse: bool) -> Database:
        self._require_one_market()
        if not self.history.is_in_step():
            raise IncompleteLoad(
                f"The metrics in {self.folder} lag behind its prices; any update will finish them"
            )
        public_tables = (
            replace(self.assets, schema=TIMESTAMPED_ASSETS_SCHEMA),
            replace(self.prices, schema=TIMESTAMPED_PRICES_SCHEMA),
            self.metrics,
        )
        location = files.qualify_path(self.spark, self.folder)
        database = Database(
            self.spark,
            location,
            state,
            {table.name: table for table in public_tables},
            views_sql,
            analyse,
        )
        database.market.latest_date = max(self.prices.dates(), default=None)
        return database

    def _require_one_market(self) -> None:
        if read_folder_owner(self.spark, self.folder) == _FOLDER_LOAD:
            raise ForeignFolder(
                f"{self.folder} holds the tables of many landing folders; name the one to read"
            )

    def _deliveries_folder(self) -> str:
        return f"{self.folder}/deliveries/load-{files.read_marker(self.spark, f'{self.folder}/_load_id')}"


class FolderTables(MarketTables):
    """The three tables under `folder`, holding data from multiple landing folders identified by `folder_id`.

    Reports and SQL see the selected landing folder as a standalone market. SQL can also query all folders through
    `all_price_history` and the other `all_*` tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, folder_id: str | int | None = None
    ):
        super().__init__(spark, folder)
        self.chosen = folder_id

    def claim(self) -> None:
        claim(self.spark, self.folder, _FOLDER_LOAD)

    def read(self) -> list[DataFrame]:
        """Read the assets, prices and metrics of all loaded folders."""
        with self._unchanged():
            return [
                self.spark.read.parquet(f"{self.folder}/{name}") for name in TABLE_NAMES
            ]

    def _open(self, state: str, views_sql: str, analyse: bool) -> Database:
        table_dfs = dict(zip(TABLE_NAMES, self.read(), strict=True))
        tables = {
            f"all_{name}": Table(self.spark, self.folder, name, df.schema)
            for name, df in table_dfs.items()
        }
        view_statements = (
            f"CREATE OR REPLACE VIEW {name} AS "
            f"SELECT * EXCEPT (folder_id) FROM all_{name} WHERE folder_id = {quote_literal(self.chosen)};"
            for name in TABLE_NAMES
        )
        location = (
            f"{files.qualify_path(self.spark, self.folder)}, folder {self.chosen}"
        )
        database = Database(
            self.spark,
            location,
            state,
            tables,
            "\n".join([*view_statements, views_sql]),
            analyse,
        )
        if database.market.assets.isEmpty() and database.market.prices.isEmpty():
            raise IncompleteLoad(
                f"{self.folder} has no rows of a landing folder {self.chosen!r}; see its refusals"
            )
        return database


def to_initial_load_rows(
    prices: DataFrame, created_at: datetime | None = None
) -> DataFrame:
    """Convert prices to the stored schema with null delivery metadata, so that any update supersedes them."""
    null_metadata = {
        "update_seq": F.lit(None).cast(LONG),
        "first_batch_no": F.lit(None).cast(INT),
    }
    return with_created_at(prices, created_at).withColumns(null_metadata)


def _read_load_state(spark: SparkSession, folder: str) -> str:
    return files.read_marker(spark, f"{folder}/_load_state")
