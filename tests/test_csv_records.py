"""Test CSV record parsing across file splits. The unbalanced quotes and malformed lines are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from quotemill import Warehouse
from quotemill.functions.csv_fields import split_fields
from quotemill.operators import skew
from quotemill.operators.metrics import daily_metrics
from quotemill.plans.consolidate import consolidate, read_prices_with_lineage
from quotemill.plans.load_folders import read_folders
from quotemill.schemas import METRICS_SCHEMA
from quotemill.sources import csv_records
from quotemill.sources.landing_files import LandingFolder, MalformedFileError
from quotemill.sources.landing_lines import ASSET_FILE, QUOTE_FILE, scan_folders
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import ASSET_HEADER, QUOTE_HEADER, day


def write_csv_folder(folder, asset_lines: list[str], quote_lines: list[str]) -> None:
    folder.mkdir(parents=True)
    (folder / ASSET_FILE.name).write_bytes(
        "\n".join([ASSET_HEADER, *asset_lines]).encode()
    )
    (folder / QUOTE_FILE.name).write_bytes(
        "\n".join([QUOTE_HEADER, *quote_lines]).encode()
    )


def reference_records(text: str) -> list[tuple]:
    """Return each record's starting line number and fields, as parsed by Python's `csv.reader`."""
    reader = csv.reader(io.StringIO(text, newline=""))
    records = []
    first_line = 1
    for fields in reader:
        records.append((first_line, fields or [""]))
        first_line = reader.line_num + 1
    return records


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_limit"),
    [(150, 0), (1 << 20, skew.BROADCAST_LIMIT_BYTES)],
)
def test_records_match_sequential_reader_regardless_of_file_splits(
    spark, tmp_path, session_settings, monkeypatch, split_bytes, broadcast_limit
):
    rng = random.Random(3)
    fragments = ['"', '"', '""', ",", ",", ',"', "\n", "\n", "\r\n", "\r", "a", "é"]
    # The last line ends outside quotes regardless of the parser state it starts in.
    texts = ["".join(rng.choices(fragments, k=700)) + '\nz"' for _ in range(3)]
    texts.append('a,"' + "a field over many splits\n" * 30 + '",b\nc,d\n')
    for file_index, text in enumerate(texts):
        (tmp_path / str(file_index)).write_bytes(text.encode())
    session_settings({"spark.sql.files.minPartitionNum": str(4000 // split_bytes + 1)})
    session_settings({"spark.sql.files.openCostInBytes": str(split_bytes)})
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)

    records_df = csv_records.scan_records(
        spark, str(tmp_path), number=F.substring_index("path", "/", -1).cast("int")
    )
    expected = [
        (file_index, *record)
        for file_index, text in enumerate(texts)
        for record in reference_records(text)
    ]
    assert (
        sorted(
            collect_rows(records_df.select("number", "line_id", split_fields("line")))
        )
        == expected
    )


def test_unterminated_or_oversized_record_falls_back_to_separate_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 20)
    records = [
        '"short\nenough"',
        '"far too long for',
        'the limit"',
        "plain",
        '"never',
        "closed",
    ]
    (tmp_path / "file").write_text("﻿" + "\n".join(records))
    assert sorted(collect_rows(csv_records.scan_records(spark, str(tmp_path)))) == list(
        zip([1, 3, 4, 5, 6, 7], records)
    )


def test_file_with_quoted_newline_stays_splittable_and_preserves_line_order(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.openCostInBytes": "500"})
    ids = ['"two\nlines"' if i == 150 else ("a", '"a,b"')[i % 2] for i in range(300)]
    write_csv_folder(
        tmp_path / "in",
        [],
        [f"{crypto_id},2025-01-01,{n},1,1" for n, crypto_id in enumerate(ids)],
    )
    splits = csv_records._summarise_splits(
        csv_records._scan_lines(spark, f"{tmp_path}/in/{QUOTE_FILE.name}", [""])
    ).collect()
    assert len(splits) >= spark.sparkContext.defaultParallelism
    assert (
        sum(
            split.last_broken - split.first_broken + 1
            for split in splits
            if split.first_broken is not None
        )
        == 2
    )
    quotes_df = LandingFolder(spark, f"{tmp_path}/in").read(QUOTE_FILE).orderBy("seq")
    assert collect_rows(quotes_df.select("crypto_id", "price")) == [
        (raw_id.strip('"'), n) for n, raw_id in enumerate(ids)
    ]


def test_order_is_preserved_when_only_some_part_files_have_seq_column(spark, tmp_path):
    (parts_dir := tmp_path / QUOTE_FILE.name).mkdir()
    (parts_dir / "1.csv").write_text(
        f'{QUOTE_HEADER},seq\na,2025-01-01,"3",1,1,"9"\na,"2025-01-01",2,1,1,8\n'
    )
    (parts_dir / "2.csv").write_text(f"{QUOTE_HEADER}\na,2025-01-01,1,1,1\n")
    quotes_df = LandingFolder(spark, str(tmp_path)).read(QUOTE_FILE)
    assert collect_rows(quotes_df.orderBy("seq").select("price")) == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]


def test_single_folder_and_multi_folder_loads_match(spark, tmp_path):
    write_csv_folder(tmp_path / "broken-name", ['a,A,"Alpha\nCoin",12.0,1,2,3'], [])
    write_csv_folder(
        tmp_path / "broken-rank", ["b,B,Beta,1,1,2,3", "a,A,Alpha,12.7,1,2,3"], []
    )
    folders = read_folders(scan_folders(spark, str(tmp_path)))

    assert collect_rows(folders.refusals) == [
        (f"file:{tmp_path}/broken-rank", "unreadable", ASSET_FILE.name, "number")
    ]
    with pytest.raises(MalformedFileError, match=r"line 3 \(number\): a,A,Alpha,12.7"):
        LandingFolder(spark, f"{tmp_path}/broken-rank").read(ASSET_FILE)
    single_folder_df = (
        LandingFolder(spark, f"{tmp_path}/broken-name")
        .read(ASSET_FILE)
        .select("id", "symbol", "name")
    )
    assert collect_rows(single_folder_df) == collect_rows(
        folders.assets.filter("crypto_id = 'a'").drop("folder_id")
    )
    assert collect_rows(single_folder_df) == [("a", "A", "Alpha\nCoin")]


def test_consolidation_prefers_folder_with_latest_end_date_and_overwrites_tables(
    loaded, tmp_path
):
    landing = tmp_path / "landing"
    write_csv_folder(
        landing / "1", ["a,NEW,A,,,,"], [f"a,{day(1)},4,,", f"a,{day(2)},2,1,1"]
    )
    write_csv_folder(
        landing / "2",
        ["a,OLD,A,,,,"],
        [f"a,{day(0)},1,1,1", f"a,{day(1)},3,1,1", f"b,{day(0)},0,1,1"],
    )
    write_csv_folder(landing / "3", [], [f"a,{day(1)},3,1,1", f"b,{day(0)},-0,5,5"])
    write_csv_folder(landing / "4", ["a,UNDATED,A,,,,", "c,C,C,,,,"], [])
    write_csv_folder(landing / "5", ["a,REFUSED,A,,,,"], [f"a,{day(9)},,1,1"])
    consolidate(scan_folders(loaded.spark, str(landing)), loaded)

    lineage_df = read_prices_with_lineage(loaded).withColumn(
        "folder_id", F.substring_index("folder_id", "/", -1)
    )
    assert sorted(collect_rows(lineage_df)) == [
        ("a", day(0), "NEW", 1.0, 1.0, 1.0, None, "2", 1, 1),
        ("a", day(1), "NEW", 4.0, None, None, 300.0, "1", 3, 2),
        ("a", day(2), "NEW", 2.0, 1.0, 1.0, -50.0, "1", 1, 1),
        ("b", day(0), None, 0.0, 5.0, 5.0, None, "3", 2, 1),
    ]
    market = Warehouse(loaded.spark, loaded.folder).market()
    assert sorted(collect_rows(market.assets.select("symbol"))) == [("C",), ("NEW",)]
    assert_same_rows(
        market.metrics.select(METRICS_SCHEMA.names), daily_metrics(market.prices)
    )
    rejected_df = loaded.spark.read.parquet(f"{loaded.folder}/refusals")
    assert collect_rows(rejected_df) == [
        (f"file:{landing}/5", "constraint", "price_history", "price_not_null")
    ]
