"""Tests for the physical plan properties that determine whether a query scales to 1000x the data."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from types import SimpleNamespace
from unittest import mock

import pytest

from quotemill import runtime
from quotemill.named_queries import named_queries
from quotemill.operators import skew
from quotemill.operators.cleaning import to_price_rows, deduplicate_quotes
from quotemill.operators.versions import price_versions
from quotemill.quality.audits import find_frozen_prices
from quotemill.quality.constraints import PRICE_RULES
from quotemill.schemas import RAW_QUOTES_SCHEMA
from tests.compare import assert_same_rows, physical_plan, run_sql_definition
from tests.feeds import (
    make_edge_case_tables,
    make_chart_body,
    day,
    make_df,
    make_info_body,
    moment,
    prices_of,
    write_feed,
)
from tests.spying import LABEL_CONFIG_KEY, recorded_plans

QUERIES = named_queries()
# These queries may use a single-partition window because its input has only one row per date or month.
GLOBAL_WINDOW_QUERIES = {
    "market_cap_history",
    "cap_weighted_index",
    "walk_forward_return_model",
}
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(awkward_feed, session_settings):
    session_settings(NO_BROADCASTS)
    return lambda name: physical_plan(
        QUERIES[name](awkward_feed.spark, awkward_feed.folder)
    )


@pytest.fixture(scope="module")
def short_feed(spark, tmp_path_factory):
    """Minimal feed that exercises every step of a job: a few days, one delivery and one batch of responses."""
    tables = make_edge_case_tables()
    tables["raw_quotes"] = [
        (*row[:5], 1, row[6])
        for row in tables["raw_quotes"]
        if row[1] in (day(125), day(127))
    ]
    tables["quote_updates"] = [("hot", day(128), 1.0, None, None, 1, 1, moment(130))]
    bodies = {
        "info": make_info_body("hot"),
        "market_chart": make_chart_body([1, 2], 125),
    }
    tables["api_responses"] = [
        (1, 1, "hot", endpoint, 200, moment(130), body)
        for endpoint, body in bodies.items()
    ]
    return write_feed(spark, tmp_path_factory.mktemp("short"), **tables)


@pytest.fixture(scope="module")
def all_plans(request, spark, awkward_feed, short_feed) -> dict[str, str]:
    """Final and intermediate plans of each selected query, with size-based broadcasts disabled."""

    def get_final_plan(name: str) -> str:
        session = spark.newSession()
        is_job = QUERIES[name].__module__.split(".")[1] in ("plans", "streaming")
        with runtime.settings(session, {**NO_BROADCASTS, LABEL_CONFIG_KEY: name}):
            return physical_plan(
                QUERIES[name](session, (short_feed if is_job else awkward_feed).folder)
            )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "all_plans" in item.fixturenames
    ]
    patched_limits = mock.patch.multiple(
        skew, BROADCAST_LIMIT_BYTES=-1, PUSHED_KEYS_LIMIT=0
    )
    with patched_limits, recorded_plans() as plans, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        final_plans = dict(zip(names, pool.map(get_final_plan, names), strict=True))
    return {
        name: "\n".join(
            [final_plans[name], *(plan.text for plan in plans if plan.label == name)]
        )
        for name in names
    }


@pytest.mark.parametrize("name", QUERIES)
def test_plans_avoid_unscalable_operators(all_plans, name):
    plans = all_plans[name]
    assert (
        re.findall(
            "(?:CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython).*", plans
        )
        == []
    )
    assert name in GLOBAL_WINDOW_QUERIES or not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plans
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#\d+", plans)) <= {"date"}


def test_lookup_pushes_down_ids_and_falls_back_to_semi_join(
    plan_of, awkward_feed, monkeypatch
):
    assert re.search(
        r"raw_quotes.*PushedFilters: .*In\(crypto_id, \[hot,wrapped-hot\]\)",
        plan_of("select_series"),
    )
    monkeypatch.setattr(skew, "PUSHED_KEYS_LIMIT", 1)
    series_df = QUERIES["select_series"](awkward_feed.spark, awkward_feed.folder)
    assert "LeftSemi" in physical_plan(series_df)
    assert_same_rows(
        series_df, run_sql_definition("select_series", awkward_feed.folder)
    )


def test_repartitions_only_scans_with_few_partitions(awkward_feed, session_settings):
    assert "Exchange" in physical_plan(
        skew.repartition_small_scan(awkward_feed.api_responses(), "response_id")
    )
    session_settings({"spark.sql.files.maxPartitionBytes": "10"})
    assert "Exchange" not in physical_plan(
        skew.repartition_small_scan(awkward_feed.api_responses(), "response_id")
    )


def test_daily_metrics_aggregates_before_shuffle_and_sorts_once(plan_of):
    operators = re.findall(
        r"- (Sort|Exchange|HashAggregate|FileScan)\b", plan_of("daily_metrics")
    )
    assert operators == [
        "Sort",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "FileScan",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "volatility_ranking",
        "volume_ranking",
        "return_distribution",
        "weekly_trends",
        "risk_return",
    ],
)
def test_report_aggregates_by_asset_before_joining_names(plan_of, name):
    assert re.search(r"HashAggregate\(keys=\[crypto_id#.*partial_sum\(", plan_of(name))


@pytest.mark.parametrize("min_rows", [1, 2, 3])
def test_find_frozen_prices_uses_one_sort_and_no_aggregation(spark, min_rows):
    frozen_df = find_frozen_prices(
        prices_of(spark, a=[1, 1, None, 1, 2, 3, 3, 1, 1], pegged=[1, 1, 1], once=[4]),
        min_rows,
    )
    assert re.findall(r"- (Sort|\w*Aggregate)\b", physical_plan(frozen_df)) == ["Sort"]
    runs = [(0, 3, 3, 1.0), (4, 4, 1, 2.0), (5, 6, 2, 3.0), (7, 8, 2, 1.0)]
    assert_same_rows(
        frozen_df,
        [
            ("a", day(start), day(end), n, price)
            for start, end, n, price in runs
            if n >= min_rows
        ],
    )


def test_validating_deduplicated_quotes_aggregates_by_key_once_per_stage(spark):
    keys = [("a", day(0)), ("a", day(0)), ("a", day(1)), (None, day(0)), (None, day(0))]
    quotes_df = make_df(
        spark,
        RAW_QUOTES_SCHEMA,
        [(*key, None, None, None, seq) for seq, key in enumerate(keys)],
    )
    for df, counts in [
        (to_price_rows(quotes_df), (1, 2, 5)),
        (deduplicate_quotes(quotes_df), (0, 1, 3)),
    ]:
        expected = zip(
            ("key_unique", "key_not_null", "price_not_null"), counts, strict=True
        )
        assert_same_rows(
            PRICE_RULES.violations(df).select("rule", "violations"), expected
        )
    stages = re.split(
        "Exchange|Scan",
        physical_plan(PRICE_RULES.violations(deduplicate_quotes(quotes_df))),
    )
    assert max(stage.count("HashAggregate(keys=[crypto_id") for stage in stages) == 1


def test_price_versions_uses_one_shuffle_and_one_sort_without_skew(awkward_feed):
    plan = physical_plan(price_versions(awkward_feed.raw_quotes()))
    assert re.findall(r"- (Sort|Exchange)\b", plan) == ["Sort", "Exchange"]


@pytest.mark.parametrize("slot_hours", [1, 2, 24])
def test_splitting_skewed_date_into_time_slots_preserves_versions(spark, slot_hours):
    quotes = [
        (0, 1, 7.0),
        (0, 2, 1.0),
        (1, 3, 1.0),
        (2, 6, 2.0),
        (3, 4, 9.0),
        (4, 7, None),
        (5, 8, 1.0),
    ]
    rows = [
        ("busy", day(0), price, None, None, seq, moment(hours=hour))
        for hour, seq, price in quotes
    ]
    rows += [("quiet", day(0), 3.0, None, None, 9, moment())]
    versions_df = price_versions(
        make_df(spark, RAW_QUOTES_SCHEMA, rows),
        timedelta(hours=slot_hours),
        window_quotes=2,
    )
    boundaries = [moment(hours=0), moment(hours=2), moment(hours=5), None]
    expected = [
        ("busy", day(0), i + 1, price, None, None, *boundaries[i : i + 2])
        for i, price in enumerate([1, 2, 1])
    ]
    assert "slot#" in physical_plan(versions_df)
    assert_same_rows(
        versions_df, [*expected, ("quiet", day(0), 1, 3.0, None, None, moment(), None)]
    )


def test_snapshot_pushes_down_date_filter_and_prunes_columns(plan_of):
    (scan,) = re.findall(r"FileScan.*raw_quotes.*", plan_of("top_movers"))
    assert "Or(EqualTo(date,2025-02-06),EqualTo(date,2025-02-07))" in scan
    assert "struct<crypto_id:string,date:date,price:double,seq:bigint>" in scan


def test_response_body_is_parsed_with_schema_only_once(plan_of):
    assert plan_of("parse_market_chart").count("StructField(total_volumes") == 1


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.create_scratch_folder(
        spark, "trial"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
