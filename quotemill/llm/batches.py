"""Helpers for running NumPy kernels on Arrow batches of text in size-bounded slices."""

import io
import threading
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.runtime import create_scratch_folder
from quotemill.sources import files

# Kernels use tens of bytes per byte of text, so the slice size bounds their memory usage. See `words.pieces`.
SLICE_BYTES = 1 << 20

_ARCHIVE = "quotemill-kernels.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def map_slices(
    rows: DataFrame,
    payload_col: str,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Slice `rows` by the size of the data in `payload_col` and return the columns `kernel` produces per slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return map(kernel, iter_slices(batches, payload_col))

    return map_partitions(rows, run, schema)


def map_partitions(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a kernel that yields dicts mapping column names to values."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(run, schema)


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` to slices of a text column."""
    ship_package(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in _slice_bounds(texts):
                yield kernel(texts[start:stop])

    return F.arrow_udf(run, returns)


def iter_slices(
    batches: Iterable[pa.RecordBatch], payload_col: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in _slice_bounds(batch[payload_col]):
            yield batch[start:stop]


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from `values`, with one list per pair of consecutive `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `data`, with one value per pair of consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip archive so executors can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    with _SHIP_PACKAGE_LOCK:
        # If the package is not a directory, it was loaded from an archive already submitted with the job.
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        with ZipFile(buffer := io.BytesIO(), "w", ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def _slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1))
    return pairwise([*slice_starts.tolist(), len(values)])
