"""Helpers for passing a caller's columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.skew import broadcast_if_small


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns of `rows` into a `row` struct to avoid name collisions, and add `extra_cols` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash `text` to distinguish rows with duplicate or null ids."""
    return F.xxhash64("text").alias("text_hash")


def null_safe_anti_join(
    rows: DataFrame, exclude_df: DataFrame, **join_keys: Column
) -> DataFrame:
    """Return the `rows` whose `join_keys` have no match in the same-named columns of `exclude_df`. Nulls compare equal."""
    exclude_keys_df = broadcast_if_small(
        exclude_df.select(
            *(F.col(name).alias(f"unwanted_{name}") for name in join_keys)
        )
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"unwanted_{name}")) for name in join_keys
    ]
    return (
        pack_rows(rows, **join_keys)
        .join(exclude_keys_df, join_conditions, "left_anti")
        .select("row.*")
    )
