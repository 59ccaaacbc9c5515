"""Inspect the bucket and file layout of stored tables, and rebucket them.

A join runs one task per bucket and a lookup scans a whole bucket, so tables need more buckets as updates grow them.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.runtime import create_local_dataframe
from quotemill.schemas import INT, LONG, TABLE_NAMES, TEXT, schema
from quotemill.sources.warehouse import Warehouse

LAYOUT_SCHEMA = schema(
    table_name=TEXT,
    buckets=INT,
    row_count=LONG,
    file_count=LONG,
    size_bytes=LONG,
    largest_bucket_rows=LONG,
)


def describe_table_layout(warehouse: Warehouse) -> DataFrame:
    """Return each non-empty table's bucket, row and file counts, size in bytes, and largest bucket's row count.

    An unbucketed table is treated as a single bucket. Only the id column is read, and tasks emit one count per file.
    """
    with warehouse.reading() as database:
        buckets = warehouse.buckets

        def describe_table(name: str) -> DataFrame:
            df = database.spark.table(name)
            file = df.metadataColumn("_metadata")
            bucket = F.pmod(F.hash("crypto_id"), F.lit(buckets or 1))
            by_file = df.groupBy(
                file.file_path, file.file_size.alias("bytes"), bucket.alias("bucket")
            ).count()
            by_bucket = by_file.groupBy("bucket").agg(
                F.sum("count").alias("rows"),
                F.count("*").alias("files"),
                F.sum("bytes").alias("bytes"),
            )
            return by_bucket.agg(
                F.lit(name),
                F.lit(buckets),
                *map(F.sum, ("rows", "files", "bytes")),
                F.max("rows")
            )

        layouts = reduce(DataFrame.union, map(describe_table, TABLE_NAMES)).toDF(
            *LAYOUT_SCHEMA.names
        )
        return create_local_dataframe(
            warehouse.spark,
            LAYOUT_SCHEMA,
            layouts.dropna(subset=["row_count"]).collect(),
        )


def rebucket(warehouse: Warehouse, buckets: int | None = None) -> DataFrame:
    """Run `Warehouse.rebucket` and return the resulting layout."""
    warehouse.rebucket(buckets)
    return describe_table_layout(warehouse)
