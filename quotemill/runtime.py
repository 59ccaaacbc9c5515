"""Spark runtime helpers for shared scratch storage, checkpointing, caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage for the lifetime of the application and return its path."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result is not recomputed and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_with_observation(
    rows: DataFrame, action: Callable[[DataFrame], Result], /, **metrics: Column
) -> tuple[Result, dict]:
    """Run `action` on `rows` and return its result with the aggregate `metrics` observed in the same pass.

    `action` must read every row without shuffling: Spark deduplicates retried tasks' metrics only in the final stage.
    """
    if not metrics:
        return action(rows), {}
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def create_local_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that no Python worker is needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Create a session in the same application, with the config of `spark` overridden by `values`."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **values,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, for plans and streams that capture their config when they start."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    # Without this, a cached plan keeps all its shuffle partitions and writes that many files even for small data.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
