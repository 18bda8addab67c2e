"""Tests for streaming analytics with late data, varying batch boundaries, restarts and batch retries."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from quoteloom.catalog import JOBS
from quoteloom.sources.datasets import read_table
from quoteloom.sources.replay import Replay
from quoteloom.streaming.live.alerts import PriceAlerts
from quoteloom.streaming.live.displays import ChangeFeed, LiveLeaderboard
from quoteloom.streaming.live.frequent import FrequentAssets, approx_most_quoted_assets
from quoteloom.streaming.live.periods import CoverageSessions, HourlyCandles
from quoteloom.streaming.live.price_check import DetailPriceCheck
from quoteloom.streaming.live.resends import ResendFilter
from tests.builders import (
    at,
    message,
    quote,
    quote_replay,
    snapshot,
    state,
    topic_replay,
)
from tests.comparison import (
    assert_matches_statement,
    assert_same_rows,
    connect_duckdb,
    to_tuples,
)


def replay_with_restarts_and_retries(job_cls, spark, target, replay, **options):
    """Restart the job for every micro-batch and write each batch twice to simulate a crash before the commit."""

    class DoubleWriteJob(job_cls):
        def write_batch(self, batch_df, batch_no):
            super().write_batch(batch_df, batch_no)
            super().write_batch(batch_df, batch_no)

    while replay.pending:
        DoubleWriteJob(spark, target, **options).play(replay, deliveries=1)
    return job_cls(spark, target, **options)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (HourlyCandles, "quote_batches", "stream_hourly_candles"),
        (CoverageSessions, "quote_batches", "stream_coverage_sessions"),
        (DetailPriceCheck, "topic_messages", "stream_detail_price_check"),
    ],
)
def test_results_are_independent_of_batch_boundaries(
    spark, awkward_dir, target, job, table, statement
):
    replay = Replay(
        read_table(spark, awkward_dir, table), (F.rand(seed=0) * 3).cast("int")
    )
    assert_matches_statement(
        replay_with_restarts_and_retries(job, spark, target, replay).read(),
        statement,
        awkward_dir,
    )


@pytest.mark.parametrize("name", ["stream_price_alerts", "stream_top_100_by_batch"])
def test_compacting_state_after_every_batch_preserves_results(
    spark, awkward_dir, eager_upkeep, name
):
    assert_matches_statement(JOBS[name](spark, awkward_dir), name, awkward_dir)


def test_late_quote_merges_two_sessions_across_midnight(spark, target):
    on_time_quotes = [quote("a", 1.0, at(minutes=-30)), quote("a", 1.0, at(minutes=30))]
    sessions = replay_with_restarts_and_retries(
        CoverageSessions,
        spark,
        target,
        quote_replay(spark, on_time_quotes, [quote("a", None, at())]),
    )
    assert to_tuples(sessions.read()) == [("a", at(minutes=-30), at(minutes=30), 3)]


@pytest.mark.parametrize("job", [HourlyCandles, CoverageSessions])
def test_very_late_quote_is_counted_and_updates_only_the_affected_row(
    spark, target, job
):
    on_time_quotes = [
        quote(asset, 1.0, at(days=days, minutes=5))
        for asset in "abc"
        for days in (0, 1, 9)
    ]
    job = job(spark, target)
    job.play(quote_replay(spark, on_time_quotes, [quote("a", 3.0, at(days=1))]))
    assert to_tuples(job.read().agg(F.count("*"), F.sum("quotes"))) == [(9, 10)]
    assert to_tuples(job.table.changes.read_commit(1).select("id", "quotes")) == [
        ("a", 2)
    ]


def test_late_snapshot_joins_with_next_day_detail_document(spark, target):
    detail_message = message(
        {"id": "a", "market_data": {"current_price": {"usd": 3}}},
        at(seconds=30),
        "a_data",
    )
    replay = topic_replay(
        spark,
        [detail_message],
        [snapshot(at(seconds=-30), a=2)],
        [snapshot(at(hours=5), a=9)],
    )
    joined_df = replay_with_restarts_and_retries(
        DetailPriceCheck, spark, target, replay
    ).read()
    assert to_tuples(joined_df.select("snapshot_ts", "price_ratio")) == [
        (at(seconds=-30), 1.5)
    ]


def test_resend_filter_evicts_state_older_than_the_watermark(spark, target):
    first_batch = [quote("a", 1.0, at(hours=hour)) for hour in (0, 4, 10)]
    second_batch = [
        quote("a", 1.0),
        quote("a", 2.0, at(hours=4)),
        quote("a", 1.0, at(hours=4), poll_id=1),
    ]
    job = replay_with_restarts_and_retries(
        ResendFilter, spark, target, quote_replay(spark, first_batch, second_batch)
    )
    assert sorted(row.quote_id for row in job.history.read().collect()) == [0, 1, 2, 5]
    assert_same_rows(
        job.set_aside.read().select("quote_id", "verdict"), [(3, "late"), (4, "resent")]
    )
    assert to_tuples(job.remembered.read().select(F.min("quoted_at"))) == [
        (at(hours=4),)
    ]


def test_anchors_persist_across_restarts_and_ignore_late_quotes(spark, target):
    first_batch = [quote("a", 100.0), quote("a", 109.0, at(hours=2))]
    second_batch = [
        quote("a", 500.0, at(hours=1)),
        quote("a", 111.0, at(hours=2)),
        quote("a", 112.0, at(hours=3)),
    ]
    job = replay_with_restarts_and_retries(
        PriceAlerts,
        spark,
        target,
        quote_replay(spark, first_batch, second_batch),
        threshold=0.1,
    )
    assert to_tuples(job.alerts.read().select("current_price", "anchor_price")) == [
        (111.0, 100.0)
    ]
    assert to_tuples(job.anchors.read().select("anchor_price", "handled_until")) == [
        (111.0, at(hours=3))
    ]


def test_unchanged_quote_emits_no_change_but_supersedes_late_quote(
    spark, target, eager_upkeep
):
    replay = quote_replay(
        spark,
        [quote("a", 1.0, at(hours=2)), quote("b", 5.0)],
        [quote("a", 2.0), quote("b", 6.0)],
    )
    feed = replay_with_restarts_and_retries(
        ChangeFeed, spark, target, replay, initial=state(spark, a=1.0)
    ).feed
    changes_df = feed.read().select("change_type", "id", "current_price", "old_price")
    assert_same_rows(
        changes_df, [("insert", "b", 5.0, None), ("update", "b", 6.0, 5.0)]
    )


def test_asset_enters_leaderboard_when_another_drops_out(spark, target):
    initial_quotes = [
        quote(f"coin-{rank}", 1.0, market_cap=1000.0 - rank) for rank in range(1, 102)
    ]
    job = replay_with_restarts_and_retries(
        LiveLeaderboard,
        spark,
        target,
        quote_replay(spark, initial_quotes, [quote("coin-1", 1.0, at(hours=1))]),
    )
    leaderboard = to_tuples(
        job.boards.read_commit(1).orderBy("cap_rank").select("id", "previous_rank")
    )
    assert (leaderboard[0], leaderboard[-1], len(leaderboard)) == (
        ("coin-2", 2),
        ("coin-101", None),
        100,
    )


def assert_frequent_items(result_df, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    rows = result_df.collect()
    assert {
        asset for asset, count in exact_counts.items() if count >= 0.01 * total
    } <= {row.id for row in rows}
    for row in rows:
        assert row.total_rows == total
        assert exact_counts[row.id] >= 0.008 * total
        assert abs(row.estimated_rows - exact_counts[row.id]) <= 0.002 * total


def test_finds_frequent_assets_when_cardinality_exceeds_sketch_capacity(spark, target):
    ids = (
        ["hot"] * 9000
        + [""] * 400
        + ["almost"] * 310
        + [f"rare-{i}" for i in range(30_290)]
    )
    Random(0).shuffle(ids)
    replay = quote_replay(
        spark,
        *[
            [quote(asset, None) for asset in [None, *ids[batch_no::3]]]
            for batch_no in range(3)
        ],
    )
    assert_frequent_items(
        replay_with_restarts_and_retries(
            FrequentAssets, spark, target, replay
        ).table.read(),
        Counter(ids),
    )


def test_frequent_assets_in_sample_data_are_within_error_bounds(spark, sample_dir):
    exact_counts = (
        connect_duckdb(sample_dir)
        .sql("SELECT id, count(*) FROM quote_batches WHERE id IS NOT NULL GROUP BY id")
        .fetchall()
    )
    assert_frequent_items(
        approx_most_quoted_assets(spark, sample_dir), dict(exact_counts)
    )
