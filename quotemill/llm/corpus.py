"""Read the raw source tables of a training corpus, each stored as `<name>.parquet` in one folder."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.classifier import is_held_out


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the web pages: `page_id`, `url` and `html`."""
        return self._read("pages")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
        return self._read("benchmark")

    def conversations(self) -> DataFrame:
        """Read the conversations, one row per turn: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of the documents: `doc_id`, plus `quality` and `toxic` as 0 or 1."""
        return self._read("labels")

    def training_labels(self) -> DataFrame:
        """Return the labels, excluding the 20% held out for evaluation."""
        return self.labels().filter(~is_held_out(F.col("doc_id")))

    def version(self, *tables: str) -> str:
        """Return a digest of the tables' file metadata, without reading any text.

        The digest changes when a non-empty data file is added, removed or rewritten.
        """

        def hash_file_metadata(table: str) -> DataFrame:
            df = self._read(table)
            metadata = df.metadataColumn("_metadata")
            return df.select(
                F.xxhash64(
                    F.lit(table),
                    metadata.file_name,
                    metadata.file_size,
                    metadata.file_modification_time,
                )
            )

        hashes = (
            reduce(DataFrame.union, map(hash_file_metadata, tables))
            .toDF("hash")
            .distinct()
        )
        return hashes.agg(F.hex(F.zeroifnull(F.bit_xor("hash")))).first()[0]

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
