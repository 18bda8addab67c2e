"""Tests for loaders and writers, checking output after every micro-batch and restarting the job between batches."""

import json
import logging

import pytest
from pyspark.errors import StreamingQueryException

from quoteloom.schemas import API_RESPONSE
from quoteloom.sources.responses import land_responses, stream_landed_responses
from quoteloom.streaming.arrivals import ROCKSDB_STATE_SETTINGS
from quoteloom.streaming.drills import FailOnceSink, replay_with_recovery
from quoteloom.streaming.loaders.audited import AuditedLoader
from quoteloom.streaming.loaders.current_market import CurrentMarketLoader
from quoteloom.streaming.loaders.monitor import LoaderMonitor, monitor_running_loaders
from quoteloom.streaming.loaders.policies import (
    DistinctHistoryLoader,
    FirstSeenLoader,
    MatchedOverwriteLoader,
)
from quoteloom.streaming.loaders.scheduled import MarketRefresh
from quoteloom.streaming.writers.parquet import AppendWriter, OverwriteWriter
from tests.builders import (
    at,
    frame,
    message,
    prices,
    quote,
    quote_replay,
    snapshot,
    state,
    topic_replay,
)
from tests.comparison import assert_same_rows, connect_duckdb, to_tuples
from tests.sessions import create_session

POLLS = [{"a": 1, "b": 2}, {"a": 3, "c": 4}, {"a": 1}]


def create_poll_replay(spark):
    return topic_replay(
        spark, *[[snapshot(at(minutes=n), **poll)] for n, poll in enumerate(POLLS)]
    )


def format_prices(df) -> str:
    return " ".join(f"{asset}{price:.0f}" for asset, price in prices(df))


@pytest.mark.parametrize(
    ("loader", "table", "expected"),
    [
        (CurrentMarketLoader, "state", ["a1 b2", "a3 b2 c4", "a1 b2 c4"]),
        (FirstSeenLoader, "table", ["a1 b2", "c4", ""]),
        (DistinctHistoryLoader, "table", ["a1 b2", "a1 a3 b2 c4", "a1 a3 b2 c4"]),
        (MatchedOverwriteLoader, "table", ["a1 b2", "a3 c4", "a1"]),
    ],
)
def test_table_contents_after_each_batch(spark, target, loader, table, expected):
    replay = create_poll_replay(spark)
    for expected_prices in expected:
        restarted_loader = loader(spark, target)
        restarted_loader.play(replay, deliveries=1)
        assert format_prices(getattr(restarted_loader, table).read()) == expected_prices


def test_current_market_loader_ignores_late_quotes_and_details_and_counts_dropped_records(
    spark, target, eager_upkeep
):
    late_batch = [
        snapshot(a=1),
        message({"id": "d"}, key="d_data"),
        message("not json"),
        message([None, {"id": "b"}]),
    ]
    loader = CurrentMarketLoader(spark, target, state(spark, a=0.0, b=7.0, z=9.0))
    loader.play(topic_replay(spark, [snapshot(at(hours=1), a=2)], late_batch))
    top_assets_df = loader.top_assets().select(
        "cap_rank", "id", "current_price", "quoted_at"
    )
    assert to_tuples(top_assets_df) == [
        (1, "a", 2.0, at(hours=1)),
        (2, "b", None, at()),
        (3, "z", 9.0, None),
    ]
    assert to_tuples(loader.top_assets().where("id = 'z'").select("processed_at")) == [
        (at(),)
    ]
    assert to_tuples(loader.intake.read_commit(1)) == [(3, 1, 3, 1)]


@pytest.mark.parametrize("after_writing", [False, True])
def test_deduplication_state_survives_a_failed_batch(spark, target, after_writing):
    loader = DistinctHistoryLoader(spark, target)
    loader.table = FailOnceSink(loader.table, commit_no=0, after_writing=after_writing)
    replay_with_recovery(loader, create_poll_replay(spark))
    assert format_prices(loader.table.read()) == "a1 a3 b2 c4"
    assert [spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS] == [
        None
    ] * len(ROCKSDB_STATE_SETTINGS)


def test_failed_write_stops_the_job_preserves_the_table_and_is_logged(
    spark, target, caplog
):
    caplog.set_level(logging.INFO, "quoteloom")
    writer = OverwriteWriter(spark, target)
    writer.table = FailOnceSink(writer.table, commit_no=1)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        writer.play(quote_replay(spark, [quote("a", 1.0)], [quote("b", 2.0)]))
    assert format_prices(writer.table.read()) == "a1"
    assert "batch 0 written" in caplog.text and "batch 1 failed" in caplog.text


def test_each_batch_has_one_processing_time(spark, target):
    writer = AppendWriter(spark, target)
    writer.play(quote_replay(spark, [quote("a", 1.0)] * 20, [quote("b", 2.0)] * 20))
    first_batch, second_batch = sorted(
        writer.table.read().select("batch_no", "processed_at").distinct().collect()
    )
    assert first_batch.processed_at < second_batch.processed_at


def test_audit_records_the_error_and_never_counts_a_batch_twice(spark, target):
    class DoubleWriteLoader(AuditedLoader):
        def write_batch(self, batch_df, batch_no):
            super().write_batch(batch_df, batch_no)
            super().write_batch(batch_df, batch_no)

    loader = DoubleWriteLoader(spark, target)
    loader.table = FailOnceSink(loader.table, commit_no=1, after_writing=True)
    replay_with_recovery(loader, create_poll_replay(spark))
    audit_df = loader.audit.read().select(
        "batch_no", "attempt", "rows_written", "error"
    )
    failed_attempt = (1, 1, 0, "planned failure of commit 1")
    assert_same_rows(
        audit_df, [(0, 1, 2, None), failed_attempt, (1, 2, 2, None), (2, 1, 1, None)]
    )
    assert loader.table.read().count() == 5


def test_scheduled_runs_process_only_new_responses_and_retry_once(
    spark, tmp_path, target
):
    landing_dir = str(tmp_path / "landing")
    for response_id, price in enumerate([1, 2]):
        body = json.dumps([{"id": "a", "current_price": price}])
        response = {
            "response_id": response_id,
            "fetched_at": at(),
            "endpoint": "markets",
            "status": 200,
            "body": body,
        }
        land_responses(frame(spark, API_RESPONSE, [response, response]), landing_dir)
        refresh = MarketRefresh(spark, target, state(spark, z=9.0))
        refresh.loader.state = FailOnceSink(refresh.loader.state, commit_no=1)
        refresh.run(stream_landed_responses(spark, landing_dir))
        assert format_prices(refresh.report.read()) == f"a{price} z9"
    assert format_prices(refresh.loader.history.read()) == "a1 a2"
    runs_df = refresh.runs.read().select("run_no", "attempt", "status")
    assert_same_rows(
        runs_df, [(1, 1, "succeeded"), (2, 1, "failed"), (2, 2, "succeeded")]
    )


def test_monitor_shows_a_backlog_only_while_a_loader_is_paused(spark, awkward_dir):
    [(published_count,)] = (
        connect_duckdb(awkward_dir)
        .sql("SELECT count(*) FROM topic_messages")
        .fetchall()
    )
    status_rows = (
        monitor_running_loaders(spark, awkward_dir).orderBy("observation_no").collect()
    )
    paused_loader_states = [
        (row.state, row.backlog > 0)
        for row in status_rows
        if row.loader == "distinct_history"
    ]
    assert paused_loader_states == [
        ("running", False),
        ("stopped", True),
        ("stopped", True),
        ("stopped", False),
    ]
    assert all(
        row.backlog == 0 for row in status_rows if row.loader == "current_market"
    )
    assert [row.messages_read for row in status_rows[-2:]] == [
        published_count,
        published_count,
    ]
    assert all(row.messages_per_second > 0 for row in status_rows)


def test_monitor_reports_a_failed_loader(spark, target):
    replay = create_poll_replay(spark)
    loader = AuditedLoader(spark, f"{target}/loader")
    loader.table = FailOnceSink(loader.table, commit_no=0)
    monitor = LoaderMonitor(spark, f"{target}/status")
    replay.deliver()
    monitor.start("audited", loader, replay.stream())
    with pytest.raises(StreamingQueryException):
        monitor.catch_up()
    monitor.observe(published=1)
    (status,) = monitor.status.read().collect()
    assert (status.state, status.backlog) == ("failed", 1)
    assert "planned failure" in status.error


def test_monitor_totals_survive_restart_and_recent_progress_eviction(spark, target):
    session = create_session(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "1"}
    )
    replay = create_poll_replay(session)
    for _ in range(2):
        monitor = LoaderMonitor(session, f"{target}/status")
        monitor.start(
            "main", CurrentMarketLoader(session, f"{target}/loader"), replay.stream()
        )
        while replay.pending:
            replay.deliver()
            monitor.catch_up()
        monitor.observe(published=3)
        monitor.stop()
    assert (
        to_tuples(monitor.status.read().select("batches", "messages_read", "backlog"))
        == [(3, 3, 0)] * 2
    )
