"""Parallel detection of CSV record boundaries, with support for multiline quoted fields.

A task that starts in the middle of a file cannot know whether it is inside quotes, so it computes each line's ending
quote state for both possible starting states. A prefix scan composes these transitions, first over the lines of a
split and then over the splits of a file, to determine each split's actual starting state. Unlike counting quotes,
this correctly handles a quote inside an unquoted field.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.csv_fields import has_unclosed_quote
from quotemill.operators.skew import estimate_broadcast_bytes, is_within_broadcast_limit
from quotemill.runtime import checkpoint, run_with_observation, create_scratch_folder
from quotemill.sources.tables import write_dataset

# Without a limit, one unmatched quote would turn the rest of a file into a single value.
MAX_RECORD_BYTES = 16 << 20

_SPLIT_KEY = ["path", "split"]


def scan_records(
    spark: SparkSession, root: str, names: Sequence[str] = ("",), **of_path: Column
) -> DataFrame:
    """Read CSV records into a `line` column from files at or below `root` whose path contains one of `names`.

    `of_path` defines extra columns derived from the file's `path`, evaluated once per split.

    `line_id` is the 1-based number of the record's first line in its file. Lines end in LF, CR or CRLF, and line
    endings inside quotes are preserved. An unterminated record, or a multiline record over `MAX_RECORD_BYTES`, is
    returned as separate lines, the first with its unclosed quote. Within each split, only the lines from the first
    quoted line break to the last are shuffled.
    """
    # Materialise the lines once, because two scans of a file may produce different splits.
    lines = write_dataset(
        _scan_lines(spark, root, names),
        create_scratch_folder(spark, "records"),
        "lines",
    )
    splits = _summarise_splits(lines).withColumns(of_path)
    bounds = {"first": F.min("first_broken"), "last": F.max("last_broken")}
    splits, observed = run_with_observation(
        splits, checkpoint, size=estimate_broadcast_bytes(splits.columns), **bounds
    )
    if is_within_broadcast_limit(observed["size"]):
        lines = lines.join(F.broadcast(splits), _SPLIT_KEY)
    else:
        lines = checkpoint(lines.join(splits, _SPLIT_KEY))
    lines = lines.withColumn("line_id", F.col("scanned") + F.col("id_offset"))
    needs_assembly = F.coalesce(
        F.col("scanned").between(F.col("first_broken"), F.col("last_broken")),
        F.lit(False),
    )
    records = lines.filter(~needs_assembly).select("line_id", *of_path, "line")
    if observed["first"] is None:
        return records
    # Unlike the per-split bounds, the global bounds are pushed down to the scan, which skips pages outside them.
    lines_to_assemble = lines.filter(
        F.col("scanned").between(observed["first"], observed["last"]) & needs_assembly
    )
    return records.union(
        checkpoint(_assemble_records(lines_to_assemble, list(of_path)))
    )


def _scan_lines(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """Read each physical `line` with its `ending` and quote state transition.

    `if_outside` and `if_inside` indicate whether the line ends inside quotes, given that starting state.
    """
    path = F.col("_metadata.file_path")
    value = F.col("value")
    line = F.col("line")
    segments = F.when(value.contains("\r"), F.split(value, "\r")).otherwise(
        F.array(value)
    )
    # The last segment is followed by LF. If it is empty, the preceding CR is part of a CRLF ending.
    remaining_segments = (
        F.size("pieces") - 1 - F.col("piece") - F.col("ends_in_both").cast("int")
    )
    return (
        spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
        .filter(reduce(or_, map(path.contains, names)))
        .select(path, "_metadata.file_block_start", segments, value.endswith("\r"))
        .toDF(*_SPLIT_KEY, "pieces", "ends_in_both")
        .select("*", F.posexplode_outer("pieces").alias("piece", "line"))
        .filter(remaining_segments >= 0)
        .select(
            *_SPLIT_KEY,
            line,
            F.when(remaining_segments > 0, "\r")
            .when(F.col("ends_in_both"), "\r\n")
            .otherwise("\n")
            .alias("ending"),
            F.monotonically_increasing_id().alias("scanned"),
            (line.contains('"') & has_unclosed_quote(line)).alias("if_outside"),
            (
                ~line.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), line))
            ).alias("if_inside"),
        )
    )


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's starting quote state (`starts_inside`) and line number offset (`id_offset`).

    `first_broken` and `last_broken` identify its first and last lines that start or end inside quotes, and are null
    if there are none.
    """
    file_window = Window.partitionBy("path").orderBy("split")
    cases = {"if_outside": False, "if_inside": True}
    scan_id = F.col("scanned")
    line_states = _accumulate_quote_state(
        lines.filter("if_outside OR NOT if_inside"), _split_window()
    ).withColumns(
        {
            f"continues_{case}": F.lag(case, 1, initial).over(_split_window())
            for case, initial in cases.items()
        }
    )
    transitions = line_states.groupBy(*_SPLIT_KEY).agg(
        *(F.max_by(case, scan_id).alias(case) for case in cases),
        *(
            F.max(F.when(F.col(f"continues_{case}"), scan_id)).alias(f"closing_{case}")
            for case in cases
        ),
    )
    bounds = lines.groupBy(*_SPLIT_KEY).agg(
        F.min(scan_id).alias("first"),
        F.max(scan_id).alias("last"),
        F.min(F.when(F.col("if_outside"), scan_id)).alias("opening"),
    )
    splits = _accumulate_quote_state(
        bounds.join(transitions, _SPLIT_KEY, "left").fillna(cases), file_window
    )
    starts_inside = F.lag("if_outside", 1, False).over(file_window)
    ends_inside = F.col("if_outside")
    closing_id = F.when(starts_inside, F.col("closing_if_inside")).otherwise(
        F.col("closing_if_outside")
    )
    return splits.select(
        *_SPLIT_KEY,
        starts_inside.alias("starts_inside"),
        F.when(starts_inside, F.col("first"))
        .otherwise(F.col("opening"))
        .alias("first_broken"),
        F.when(ends_inside, F.col("last")).otherwise(closing_id).alias("last_broken"),
        (
            F.sum(F.col("last") - F.col("first") + 1).over(file_window) - F.col("last")
        ).alias("id_offset"),
    )


def _accumulate_quote_state(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition up to and including that row.

    A row either preserves the state, toggles it, or resets it to a fixed value. The cumulative state therefore
    depends on the last reset and the parity of the toggles since.
    """
    outside = F.col("if_outside")
    inside = F.col("if_inside")
    is_odd = F.col("is_odd")
    last_reset = F.last(F.when(outside == inside, outside != is_odd), True).over(order)
    base_states = {
        "if_outside": F.coalesce(last_reset, F.lit(False)),
        "if_inside": F.coalesce(last_reset, F.lit(True)),
    }
    with_parity = rows.withColumn(
        "is_odd", F.count_if(outside & ~inside).over(order) % 2 == 1
    )
    return with_parity.withColumns(
        {name: state != is_odd for name, state in base_states.items()}
    )


def _assemble_records(lines: DataFrame, of_path: list[str]) -> DataFrame:
    ends_inside = F.col("ends_inside")
    is_continuation = F.col("continues")
    lines = checkpoint(
        _accumulate_quote_state(lines, _split_window())
        .withColumn(
            "ends_inside",
            F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
                F.col("if_outside")
            ),
        )
        .withColumn(
            "continues",
            F.coalesce(F.lag(ends_inside).over(_split_window()), "starts_inside"),
        )
        .withColumn(
            "start",
            F.zeroifnull(
                F.max(F.when(~is_continuation, F.col("line_id"))).over(_split_window())
            ),
        )
    )
    fragments = lines.filter(is_continuation | ends_inside).withColumn(
        "text", F.concat("line", "ending")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", "text"))).text, ""
    )
    merged = (
        fragments.join(_assign_record_ids(fragments), [*_SPLIT_KEY, "start"])
        .groupBy("path", F.coalesce("record_id", "line_id"), *of_path)
        .agg(F.rtrim(text, F.lit("\r\n")))
    )
    return (
        lines.filter(~is_continuation & ~ends_inside)
        .select("line_id", *of_path, "line")
        .union(merged.drop("path"))
    )


def _assign_record_ids(fragments: DataFrame) -> DataFrame:
    """Assign a `record_id` to each group of lines that share a split and `start`.

    `start` is 0 when the record begins in an earlier split. Unterminated and oversized records get a null ID.
    """
    groups = fragments.groupBy(*_SPLIT_KEY, "start").agg(
        F.sum(F.octet_length("text")).alias("bytes"),
        F.bool_or(~F.col("ends_inside")).alias("closes"),
    )
    # Only a split's first and last groups can cross its boundary, so only those need a per-file window partition.
    is_within_split = (F.col("start") > 0) & F.col("closes")
    boundary_window = Window.partitionBy(
        "path", F.when(is_within_split, F.col("start"))
    ).orderBy("split", "start")
    record_window = Window.partitionBy("path", "record_id")
    is_valid = F.bool_or("closes").over(record_window) & (
        F.sum("bytes").over(record_window) <= MAX_RECORD_BYTES
    )
    with_record_id = groups.withColumn(
        "record_id", F.max("start").over(boundary_window)
    )
    return with_record_id.select(
        *_SPLIT_KEY, "start", F.when(is_valid, F.col("record_id")).alias("record_id")
    )


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEY).orderBy("scanned")
