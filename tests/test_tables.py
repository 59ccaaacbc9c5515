"""Tests for table merges, idempotent writes and crash recovery."""

import re
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill.operators.cleaning import last_value_aggregates
from quotemill.schemas import PRICE_KEY, PRICES_SCHEMA
from quotemill.sources.tables import BatchLog, Table, bucket_count
from tests.compare import assert_same_rows
from tests.feeds import day, make_df
from tests.spying import list_data_files, recorded_plans
from tests.stops import Stopped, stop_at


def price(crypto_id: str, day_offset: int, value: float | None) -> tuple:
    return crypto_id, day(day_offset), value, None, None


STORED = [price("a", 1, 1.0), price("a", 2, 2.0), price("b", 2, 3.0)]
CHANGES = [price("a", 2, 20.0), price("a", 3, None)]
MERGED = [STORED[0], STORED[2], *CHANGES]


@pytest.fixture(params=[None, 4], ids=["plain", "bucketed"])
def table(request, spark, tmp_path) -> Table:
    table = Table(
        spark,
        str(tmp_path),
        "prices",
        PRICES_SCHEMA,
        by_date=True,
        buckets=request.param,
    )
    table.replace(make_df(spark, PRICES_SCHEMA, STORED))
    return table


def merge(table: Table, rows: list[tuple]) -> list[date]:
    changes_df = make_df(table.spark, PRICES_SCHEMA, rows)
    return table.merge(
        changes_df,
        PRICE_KEY,
        last_value_aggregates(changes_df, PRICE_KEY, ~F.col("is_stored")),
    )


def simulate_crash_before_publish(table: Table) -> None:
    with stop_at(Table, "stage_merge", after=True), pytest.raises(Stopped):
        merge(table, CHANGES)
    assert not table.is_whole()


def test_merge_rewrites_only_changed_partitions(table):
    files_before = list_data_files(table)
    with recorded_plans() as plans:
        assert merge(table, [STORED[0], *CHANGES]) == [day(2), day(3)]
    assert_same_rows(table.read(), MERGED)
    assert (files_after := list_data_files(table))[day(1)] == files_before[day(1)]
    assert merge(table, CHANGES) == [] and list_data_files(table) == files_after

    _, staging_plan, publish_plan = plans
    assert staging_plan.text.count("FileScan") == 1 and "Join" not in staging_plan.text
    assert "Exchange" not in publish_plan.text


def test_recover_restores_partition_lost_in_interrupted_overwrite(table):
    simulate_crash_before_publish(table)
    # Spark deletes each partition before moving its replacement into place; simulate a crash between the two steps.
    shutil.rmtree(Path(table.path, f"date={day(2)}"))
    table.recover()
    assert table.is_whole()
    assert_same_rows(table.read(), MERGED)


def test_recover_ignores_partially_staged_merge(table):
    with stop_at(Table, "_stage", after=True), pytest.raises(Stopped):
        merge(table, CHANGES)
    table.recover()
    assert_same_rows(table.read(), STORED)


@pytest.mark.parametrize("buckets", [None, 2])
def test_merge_recovers_unpartitioned_table_after_crash(spark, tmp_path, buckets):
    table = Table(spark, str(tmp_path), "prices", PRICES_SCHEMA, buckets=buckets)
    table.replace(make_df(spark, PRICES_SCHEMA, STORED))
    simulate_crash_before_publish(table)
    shutil.rmtree(table.path)
    merge(table, CHANGES)
    assert_same_rows(table.read(), MERGED)


def test_replace_discards_interrupted_merge_and_old_partitions(table, session_settings):
    session_settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    simulate_crash_before_publish(table)
    write_metrics = table.replace(
        make_df(table.spark, PRICES_SCHEMA, STORED[:1]),
        rows=F.count("*"),
        last=F.max("date"),
    )
    assert table.is_whole() and write_metrics == {"rows": 1, "last": day(1)}
    assert_same_rows(table.read(), STORED[:1])


def test_merge_keeps_one_sorted_file_per_bucket_in_each_partition(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), "prices", PRICES_SCHEMA, by_date=True, buckets=4
    )
    table.replace(
        make_df(
            spark, PRICES_SCHEMA, [price(f"asset-{i}", i % 2, 1.0) for i in range(200)]
        ).repartition(5)
    )
    merge(table, [price(f"asset-{i}", 1 + i % 2, 2.0) for i in range(100, 300)])
    for paths in list_data_files(table).values():
        assert sorted(
            int(re.search(r"_(\d+)\.c000", path.name)[1]) for path in paths
        ) == [0, 1, 2, 3]
        ids_per_file = [
            pq.ParquetFile(path).read()["crypto_id"].to_pylist() for path in paths
        ]
        assert ids_per_file == [sorted(ids) for ids in ids_per_file]
    assert not spark.sql("SHOW TABLES LIKE 'quotemill*'").collect()


def test_bucket_count_scales_with_square_root_of_row_count():
    assert [
        bucket_count(n_rows) for n_rows in (0, 30_000, 4 * 10**6, 4 * 10**9, 4 * 10**12)
    ] == [1, 1, 8, 256, 8192]


def test_batch_log_put_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "log", PRICES_SCHEMA)
    assert log.read().isEmpty()
    for batch_id, rows in [(1, STORED), (2, CHANGES), (2, CHANGES)]:
        log.put(batch_id, make_df(spark, PRICES_SCHEMA, rows))
    assert_same_rows(log.read(), STORED + CHANGES)
