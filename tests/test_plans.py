"""Tests for physical plan properties that jobs need in order to scale on a large cluster."""

import contextlib
import io
import re

import pytest

from quoteloom.catalog import JOBS
from quoteloom.operators.closes import PRICE_COLUMNS
from quoteloom.operators.parsing import (
    accounted_quotes,
    detail_documents,
    snapshot_quotes,
    drop_null_ids,
)
from quoteloom.operators.series import SLICE
from quoteloom.schemas import LATEST_QUOTE, QUOTE_ORDER
from quoteloom.sinks.state import UpsertTable
from quoteloom.sources.datasets import read_table
from quoteloom.streaming.topic.consumers import object_view
from tests.builders import history, prices, quote, state
from tests.sessions import STRESS_SETTINGS, create_session

# Every parse starts by decoding the payload, so the number of matches in a plan is the number of parses.
PAYLOAD_DECODE_PATTERN = re.compile(r"tryValidateUTF8String\((?!cast\(msg_key)")


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.fixture
def verbose(spark):
    return create_session(
        spark, {**STRESS_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"}
    )


@pytest.mark.parametrize("parse", [snapshot_quotes, accounted_quotes, detail_documents])
def test_filter_on_parsed_fields_does_not_reparse_payload(spark, awkward_dir, parse):
    plan = get_query_plan(
        drop_null_ids(parse(read_table(spark, awkward_dir, "topic_messages")))
    )
    assert len(PAYLOAD_DECODE_PATTERN.findall(plan)) == 1 and "Exchange" not in plan


def test_object_view_parses_payload_once(spark, awkward_dir):
    plan = get_query_plan(object_view(read_table(spark, awkward_dir, "topic_messages")))
    assert len(PAYLOAD_DECODE_PATTERN.findall(plan)) == 1


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        ("parse_snapshot_quotes", "EqualTo(msg_key", "topic"),
        ("price_trend_candles", "GreaterThan(current_price,0.0)", "name"),
        ("consumer_group_lag", "", "msg_value"),
        ("api_health_hourly", "", "body"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    verbose, awkward_dir, job, pushed, unread
):
    scans = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)",
        get_query_plan(JOBS[job](verbose, awkward_dir)),
    )
    assert scans and all(
        pushed in filters and f"{unread}:" not in columns for filters, columns in scans
    )


@pytest.mark.parametrize(
    "job",
    [
        "quote_price_changes",
        "rolling_24h_range",
        "asset_price_statistics",
        "consumer_group_lag",
    ],
)
def test_windows_over_raw_rows_are_partitioned_by_slice(verbose, awkward_dir, job):
    plan = get_query_plan(JOBS[job](verbose, awkward_dir))
    raw_rows_plan, _, slice_totals_plan = plan.partition(" AS carried")
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", raw_rows_plan
    )
    assert windows and all(re.search(r"slice_no#\d+,", window) for window in windows)
    assert re.search(r"Aggregate\(keys?=\[[^]]*slice_no", slice_totals_plan)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


def test_rolling_24h_range_shuffles_only_price_columns_and_slice_totals(
    verbose, awkward_dir
):
    plan = get_query_plan(JOBS["rolling_24h_range"](verbose, awkward_dir), "formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)",
        plan,
    )
    quote_shuffles = [
        [set(re.findall(r"(\w+)#", part)) for part in shuffle]
        for shuffle in shuffles
        if "quoted_at" in shuffle[0]
    ]
    price_columns = set(PRICE_COLUMNS)
    assert [
        shuffle
        for shuffle in quote_shuffles
        if shuffle != [price_columns, price_columns]
    ] == [[price_columns | {"kind", SLICE}, {"id", SLICE}]]
    sort_inputs = [
        columns
        for columns, order in re.findall(r"\) Sort\n(.*)\n(.*)", plan)
        if "quoted_at" in order
    ]
    assert len(sort_inputs) == 2 and not any(
        "entered_" in columns for columns in sort_inputs
    )


@pytest.mark.parametrize(
    "job", ["daily_top_100", "top_100_price_index", "top_movers_24h"]
)
def test_window_group_limit_is_applied_before_shuffle(
    verbose, awkward_dir, monkeypatch, job
):
    # Checkpointing truncates lineage, which would hide upstream operators from the plan.
    monkeypatch.setattr("quoteloom.plans.market.daily.materialize", lambda df: df)
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(JOBS[job](verbose, awkward_dir))
    )


def test_top_movers_scans_only_last_two_days(verbose, awkward_dir):
    scans = re.findall(
        r"PushedFilters: (.*), ReadSchema",
        get_query_plan(JOBS["top_movers_24h"](verbose, awkward_dir)),
    )
    assert len(scans) == 1 and "GreaterThan(quoted_at," in scans[0]


def test_compacting_many_changes_scans_changes_and_base_once(verbose, target):
    table = UpsertTable(
        verbose, target, LATEST_QUOTE, QUOTE_ORDER, state(verbose, a=1.0, z=9.0)
    )
    table.write(history(verbose, [quote("a", 2.0), quote("b", 3.0)]), 0)
    captured_writes = []
    table.base.write = lambda df, *_: captured_writes.append(df)
    table.fold()
    [compacted_df] = captured_writes
    assert sorted(
        (row.id, row.current_price) for row in compacted_df.collect()
    ) == prices(table.read())
    plan = get_query_plan(compacted_df).partition("Initial Plan")[0]
    assert (
        plan.count("FileScan") == 2
        and plan.count("- Exchange") == plan.count("- ReusedExchange") == 1
    )
