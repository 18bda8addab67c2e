"""Tests for the quote history pipeline: ingestion, reporting and table maintenance."""

import json
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quoteloom.catalog import JOBS
from quoteloom.cli import main
from quoteloom.plans.history.backfill import DAILY_HISTORY, open_history
from quoteloom.plans.history.upkeep import (
    compact_small_files,
    open_existing_history,
    downsample_expired,
)
from quoteloom.schemas import API_RESPONSE
from quoteloom.sinks.tables import AppendTable
from quoteloom.streaming.drills import FailOnceSink, replay_with_recovery
from quoteloom.streaming.launch import StreamSettings, launch
from quoteloom.streaming.loaders.dashboard import ReportingLoader
from quoteloom.streaming.loaders.history import HistoryLoader, QuoteIdLayout
from tests.builders import (
    at,
    frame,
    history,
    message,
    prices,
    quote,
    snapshot,
    topic_replay,
)
from tests.comparison import assert_same_rows, to_tuples

MONDAY, TUESDAY = at().date(), at(days=1).date()


def make_response(response_id: int, hours: int, **asset_prices: float) -> dict:
    body = json.dumps(
        [
            {"id": asset, "current_price": price, "market_cap": price}
            for asset, price in asset_prices.items()
        ]
    )
    return {
        "response_id": response_id,
        "fetched_at": at(hours=hours),
        "endpoint": "markets",
        "status": 200,
        "body": body,
    }


def list_partition_files(path: str, day) -> set[Path]:
    return set(Path(path).glob(f"quote_day={day}/*/*.parquet"))


def test_reports_share_a_single_read_of_each_stored_quote(spark, target):
    loader = ReportingLoader(spark, target)
    read_count = spark.sparkContext.accumulator(0)
    read_commit = loader.history.read_commit

    @F.udf("boolean")
    def count_read(_):
        read_count.add(1)
        return True

    loader.history.read_commit = lambda commit_no: read_commit(commit_no).where(
        count_read("quote_id")
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    loader.play(
        topic_replay(spark, [snapshot(a=100, b=1)], [snapshot(at(hours=1), a=110)])
    )
    assert read_count.value == 3 and prices(loader.state.read()) == [
        ("a", 110.0),
        ("b", 1.0),
    ]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_retry_computes_only_missing_reports_with_malformed_quotes(spark, target):
    loader = ReportingLoader(spark, target)
    loader.state = FailOnceSink(loader.state, commit_no=0)
    write_spies = Mock(wraps=loader.candles.write), Mock(
        wraps=loader.alerting.write_batch
    )
    loader.candles.write, loader.alerting.write_batch = write_spies
    # The incomplete quotes and the malformed payload are synthetic test data.
    incomplete_message = message(
        [None, {"current_price": 1}, {"id": "", "current_price": 2}, {"id": "unpriced"}]
    )
    first_batch = [
        snapshot(a=100),
        snapshot(a=100),
        incomplete_message,
        snapshot(at(hours=1), a=110),
    ]
    replay_with_recovery(loader, topic_replay(spark, first_batch, [message("oops")]))
    assert_same_rows(
        loader.candles.read().select("id", "high_price", "quotes"),
        [("a", 110.0, 3), ("", 2.0, 1)],
    )
    assert prices(loader.alerting.alerts.read()) == [("a", 110.0)]
    assert prices(loader.state.read()) == [("", 2.0), ("a", 110.0), ("unpriced", None)]
    assert [[call.args[1] for call in spy.call_args_list] for spy in write_spies] == [
        [0, 1],
        [0, 1],
    ]


def test_loaded_history_supports_reports_streaming_jobs_and_compaction(
    spark, tmp_path, target
):
    partition_0_message = snapshot(a=100, b=1)
    partition_1_message = snapshot(a=200) | {"partition_id": 1}
    replay = topic_replay(
        spark,
        [partition_1_message, partition_0_message],
        [partition_0_message, message("oops"), message([None])],
        [snapshot(at(hours=1), b=2)],
    )
    for _ in range(2):
        loader = HistoryLoader(spark, target)
        loader.play(replay, deliveries=1)
    rows = loader.history.read().orderBy("quote_id").collect()
    source_positions = [
        (row.partition_id, row.msg_offset, row.pos, row.batch_no) for row in rows
    ]
    assert source_positions == [
        (0, 1, 0, 0),
        (0, 1, 1, 0),
        (0, 2, 0, 1),
        (0, 2, 1, 1),
        (1, 0, 0, 0),
    ]
    assert [row.poll_id == rows[0].poll_id for row in rows] == [True] * 4 + [False]
    assert to_tuples(loader.intake.read_commit(1)) == [(3, 1, 3, 1)]
    assert prices(JOBS["latest_quote_per_asset"](spark, target)) == [
        ("a", 200.0),
        ("b", 1.0),
    ]
    path = loader.history.folder.path
    assert prices(
        launch(
            "alerts", StreamSettings(spark, path, str(tmp_path / "alerts"))
        ).alerts.read()
    ) == [("a", 200.0)]

    main(["maintain", path])
    assert (
        len(list_partition_files(path, MONDAY)) == 1
        and loader.history.read().orderBy("quote_id").collect() == rows
    )
    loader.play(replay)
    assert spark.read.parquet(path).count() == 6


def test_quote_id_overflow_fails_the_batch(spark, target):
    with pytest.raises(StreamingQueryException, match="pos does not fit"):
        HistoryLoader(spark, target, QuoteIdLayout(position_bits=1)).play(
            topic_replay(spark, [snapshot(a=1, b=1, c=1)])
        )


def test_compaction_fills_files_despite_duplicate_rows_and_is_idempotent(spark, target):
    table = AppendTable(spark, target, DAILY_HISTORY, "quote_day")
    duplicates_df = history(
        spark, [quote("a", float("nan"), quote_id=1)] * 7
    ).withColumn("quote_day", F.lit(MONDAY))
    for batch_no in range(3):
        table.write(duplicates_df, batch_no)
    table.write(duplicates_df.coalesce(1).withColumn("quote_day", F.lit(TUESDAY)), 3)
    expected_rows = to_tuples(table.read())
    tuesday_files = list_partition_files(target, TUESDAY)

    assert compact_small_files(
        open_existing_history(spark, target), rows_per_file=8
    ) == [MONDAY]
    assert sorted(
        spark.read.parquet(str(file)).count()
        for file in list_partition_files(target, MONDAY)
    ) == [5, 8, 8]
    assert (
        list_partition_files(target, TUESDAY) == tuesday_files
        and compact_small_files(table, rows_per_file=8) == []
    )
    table.write(duplicates_df, 1)
    assert_same_rows(spark.read.parquet(target).drop("commit_no"), expected_rows)


def test_sample_history_compacts_to_one_file_per_day(spark, awkward_dir):
    file_counts = to_tuples(
        JOBS["merge_small_history_files"](spark, awkward_dir)
        .select("files_before", "files_after")
        .distinct()
    )
    assert {files_after for _, files_after in file_counts} == {1} and max(file_counts)[
        0
    ] > 1


def test_downsampling_keeps_hourly_ohlc_quotes_and_deletes_old_files(spark, target):
    first_hour_quotes = [
        quote("a", price, at(minutes=minute))
        for minute, price in enumerate([None, 5.0, 1.0, 9.0, 1.0, 9.0, 4.0, 0.0, None])
    ]
    table = open_history(
        target,
        history(
            spark,
            [
                *first_hour_quotes,
                *[quote("a", 1.0, at(days=days)) for days in (1, 1, 1, 2)],
            ],
        ),
    )
    expired_files = list_partition_files(target, MONDAY)
    retained_files = list_partition_files(target, TUESDAY)
    assert downsample_expired(table, retention_days=2) == [MONDAY]
    assert sorted(row.quote_id for row in table.read().collect()) == [
        1,
        2,
        3,
        6,
        8,
        9,
        10,
        11,
        12,
    ]
    assert not {file.name for file in expired_files} & {
        file.name for file in Path(target).glob("_*/**/*.parquet")
    }
    assert (
        list_partition_files(target, TUESDAY) == retained_files
        and downsample_expired(table, retention_days=2) == []
    )
    assert downsample_expired(table, retention_days=1) == [MONDAY + timedelta(days=1)]
