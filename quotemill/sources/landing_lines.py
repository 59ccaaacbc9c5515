"""Parse CSV landing files from multiple folders line by line, matching columns by header name.

Input rows are `(line_id, folder_id, file_name, line)`. Every file has its own header, so one pass can
read thousands of folders with different column orders. For part files, each with its own header, an
additional `part` column holds the part's name, and `line_id` restarts at 1 in each part.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.csv_fields import (
    split_fields,
    to_day,
    to_decimal,
    to_whole_number,
)
from quotemill.operators.skew import can_broadcast, salted_join
from quotemill.runtime import checkpoint
from quotemill.schemas import (
    ASSET_DESCRIPTION_SCHEMA,
    DATE,
    DOUBLE,
    INT,
    LONG,
    QUOTE_SCHEMA,
    TEXT,
    TIMESTAMP,
    schema,
)
from quotemill.sources.csv_records import scan_records


@dataclass(frozen=True)
class LandingFile:
    """A landing file specification: its file name and required columns."""

    name: str
    schema: StructType


ASSET_FILE = LandingFile("crypto_info.csv", ASSET_DESCRIPTION_SCHEMA)
QUOTE_FILE = LandingFile("price_history.csv", QUOTE_SCHEMA)

# Optional columns after the required ones that record each row's source and arrival order.
PROVENANCE_SCHEMA = schema(
    run_id=LONG, fetched_at=TIMESTAMP, response_id=LONG, position=INT, seq=LONG
)
_ORDER_COLUMNS = ("seq", "fetched_at", "response_id", "position")


@dataclass(frozen=True)
class _FieldReader:
    read: Callable[[Column], Column]
    null_texts: tuple[str, ...]
    problem: str | None


_FIELD_READERS = {
    TEXT: _FieldReader(lambda field: F.when(field != "", field), ("",), None),
    DATE: _FieldReader(to_day, ("",), "date"),
    INT: _FieldReader(to_whole_number, ("", "NaN"), "number"),
    DOUBLE: _FieldReader(to_decimal, ("", "NaN"), "number"),
}

# Consecutive lines per salt value. Salting spreads a very large file across tasks to avoid join skew.
_LINES_PER_SALT = 4096


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the landing files at or below `root`, one `line` per record, with the folder path as `folder_id`.

    A landing file is either a single file, for which `part` is empty, or a folder of part files.
    """
    names = ASSET_FILE.name, QUOTE_FILE.name
    pattern = f"^(.*)/({'|'.join(map(re.escape, names))})(?:/([^/]*))?$"
    folder, name, part = (
        F.regexp_extract("path", pattern, group) for group in (1, 2, 3)
    )
    return scan_records(
        spark, root, names, folder_id=folder, file_name=name, part=part
    ).filter("file_name != ''")


def scan_folders(spark: SparkSession, root: str) -> DataFrame:
    """Run `scan_files`, raising `FileNotFoundError` if no landing files are found."""
    if (lines := scan_files(spark, root)).isEmpty():
        raise FileNotFoundError(
            f"No {ASSET_FILE.name} or {QUOTE_FILE.name} below {root}"
        )
    return lines


def read_headers(lines: DataFrame, spec: LandingFile) -> DataFrame:
    """Validate each file's header against the declared schema.

    Return one row per file or part with its `header_id`, column `names`, 1-based `positions` of the required
    columns, `header_ok` (false if a required column is missing), and the positions of any `provenance` columns.
    """
    first_lines = (
        _filter_lines_by_kind(
            lines.filter("line_id = 1") if "part" in lines.columns else lines, spec
        )
        .groupBy(*_file_key(lines))
        .agg(
            F.min("line_id").alias("header_id"),
            split_fields(F.min_by("line", "line_id")).alias("names"),
        )
    )
    positions = F.array(
        *(F.array_position("names", name).cast("int") for name in spec.schema.names)
    )
    # Without `response_id`, columns such as `position` come from another tool and are ignored. Only `seq` is used.
    has_response_id = F.array_contains("names", "response_id")
    provenance = (
        F.when(
            has_response_id | F.lit(name == "seq"),
            F.array_position("names", name).cast("int"),
        ).alias(name)
        for name in PROVENANCE_SCHEMA.names
    )
    header_ok = F.coalesce(F.array_min(positions) > 0, F.lit(False))
    return first_lines.withColumns(
        {
            "positions": positions,
            "header_ok": header_ok,
            "provenance": F.struct(*provenance),
        }
    )


def read_lines(
    lines: DataFrame,
    spec: LandingFile,
    headers: DataFrame | None = None,
    provenance: Sequence[str] = PROVENANCE_SCHEMA.names,
) -> DataFrame:
    """Parse each non-empty line after the header into a typed row with its `problem` and original `line`.

    `problem` is the first failed check among `header`, `field_count`, `date` and `number`. Malformed rows have null
    values. Fields are never trimmed; empty fields, and `NaN` in numeric fields, become null.

    If `lines` has a `part` column, `arrival` orders rows by the file's `seq`, falling back to fetch order and then
    part and line number. Pass `headers` to reuse a checkpointed `read_headers` result, and `provenance` to parse
    only the provenance columns known to be present; the others are null.
    """
    headers = checkpoint(read_headers(lines, spec)) if headers is None else headers
    join_keys = _file_key(lines)
    if can_broadcast(headers):
        records = _filter_lines_by_kind(lines, spec).join(
            F.broadcast(headers), join_keys
        )
    else:
        records = salted_join(
            _filter_lines_by_kind(lines, spec),
            headers,
            join_keys,
            F.floor(F.col("line_id") / _LINES_PER_SALT),
        )
    records = records.filter(
        (F.col("line_id") != F.col("header_id")) & (F.col("line") != "")
    )

    readers = {field.name: _FIELD_READERS[field.dataType] for field in spec.schema}
    raw_values = {
        name: F.get("fields", F.col("positions")[index] - 1)
        for index, name in enumerate(readers)
    }
    raw_values |= {
        name: F.get("fields", F.col("provenance")[name] - 1) for name in provenance
    }
    parsed = records.withColumn("fields", split_fields("line")).withColumns(
        {name: reader.read(raw_values[name]) for name, reader in readers.items()}
    )

    error = F.when(~F.col("header_ok"), "header").when(
        ~F.size("fields").eqNullSafe(F.size("names")), "field_count"
    )
    for error_type in ("date", "number"):
        parse_failures = [
            F.col(name).isNull() & ~raw_values[name].isin(*reader.null_texts)
            for name, reader in readers.items()
            if reader.problem == error_type
        ]
        error = error.when(reduce(or_, parse_failures, F.lit(False)), error_type)

    values = {name: F.col(name) for name in readers}
    if "part" in join_keys:
        # Valid responses have no null strings, so an empty field in collector output is an empty string.
        has_response_id = F.col("provenance.response_id") > 0
        for name in (field.name for field in spec.schema if field.dataType == TEXT):
            values[name] = F.when(has_response_id, raw_values[name]).otherwise(
                values[name]
            )
        provenance_cols = {
            f.name: raw_values.get(f.name, F.lit(None))
            .try_cast(f.dataType)
            .alias(f.name)
            for f in PROVENANCE_SCHEMA
        }
        values["arrival"] = F.struct(
            *map(provenance_cols.get, _ORDER_COLUMNS),
            "part",
            "line_id",
            provenance_cols["run_id"],
        )
    data_cols = (
        F.when(F.col("problem").isNull(), value).alias(name)
        for name, value in values.items()
    )
    return parsed.withColumn("problem", error).select(
        "line_id", "folder_id", *data_cols, "problem", "file_name", "line"
    )


def filter_malformed_lines(df: DataFrame) -> DataFrame:
    """Return the malformed rows from `read_lines`, with their original text, for quarantining."""
    return df.filter(F.col("problem").isNotNull()).select(
        "folder_id", "file_name", "line_id", "problem", "line"
    )


def _filter_lines_by_kind(lines: DataFrame, spec: LandingFile) -> DataFrame:
    return lines.filter(F.col("file_name") == spec.name)


def _file_key(lines: DataFrame) -> list[str]:
    return [name for name in ("folder_id", "part") if name in lines.columns]
