"""Read a feed folder, which holds the raw Parquet tables written by the collector."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.market import Market, RawMarket
from quotemill.operators.cleaning import daily_prices, get_latest_descriptions


@dataclass(frozen=True)
class Feed:
    """Reads `<folder>/<table>.parquet`, a file or a folder of files, with the table's declared schema."""

    spark: SparkSession
    folder: str

    def raw_quotes(self) -> DataFrame:
        """Read all collected quotes, including duplicates, corrections and missing prices."""
        return self._read("raw_quotes", schemas.RAW_QUOTES_SCHEMA)

    def raw_assets(self) -> DataFrame:
        """Read all collected asset descriptions, including duplicates and outdated or missing names."""
        return self._read("raw_assets", schemas.RAW_ASSETS_SCHEMA)

    def quote_updates(self) -> DataFrame:
        """Read the numbered batches of updates that arrived after all the raw quotes."""
        return self._read("quote_updates", schemas.QUOTE_UPDATES_SCHEMA)

    def collection_runs(self) -> DataFrame:
        """Read the request parameters of each collector run."""
        return self._read("collection_runs", schemas.COLLECTION_RUNS_SCHEMA)

    def api_responses(self) -> DataFrame:
        """Read the provider's raw API responses."""
        return self._read("api_responses", schemas.API_RESPONSES_SCHEMA)

    def landing_lines(self) -> DataFrame:
        """Read the CSV landing files of multiple collection runs, one row per line."""
        return self._read("landing_lines", schemas.LANDING_LINES_SCHEMA)

    def assets(self) -> DataFrame:
        """Derive the asset table from the raw descriptions without persisting it."""
        return get_latest_descriptions(self.raw_assets()).select(
            *schemas.ASSETS_SCHEMA.names
        )

    def prices(self) -> DataFrame:
        """Derive the daily price table from the raw quotes without persisting it."""
        return daily_prices(self.raw_quotes())

    def market(self) -> Market:
        """Return a `Market` whose three tables are derived from the raw feed on demand."""
        return RawMarket(self.assets(), self.raw_quotes())

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
