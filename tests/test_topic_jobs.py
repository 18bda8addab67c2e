"""Tests for topic producers and consumers. All invalid responses and messages are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from quoteloom.catalog import JOBS
from quoteloom.plans.ingest.responses import load_market_responses
from quoteloom.plans.operations.topic import group_lag
from quoteloom.schemas import (
    API_RESPONSE,
    BIGINT,
    BINARY,
    CONSUMER_OFFSET,
    INT,
    MESSAGE,
    STRING,
    TIMESTAMP,
    struct_schema,
)
from quoteloom.sinks import tables
from quoteloom.sources import datasets
from quoteloom.sources.responses import land_responses, stream_landed_responses
from quoteloom.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from quoteloom.streaming.launch import open_topic
from quoteloom.streaming.topic.consumers import (
    FanOut,
    GroupConsumer,
    TailInspector,
    TopicArchive,
)
from quoteloom.streaming.topic.producers import SnapshotProducer, WatchedAssetProducer
from quoteloom.streaming.topic.routing import MessageRouter, Quarantine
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
from tests.comparison import assert_matches_statement, assert_same_rows, to_tuples


def make_response(
    response_id: int,
    body: str | None = "[]",
    status: int | None = 200,
    endpoint: str = "markets",
) -> dict:
    request = {"response_id": response_id, "fetched_at": at(), "endpoint": endpoint}
    return request | {
        "status": status,
        "body": body,
        "requested_ids": ["a"] if endpoint == "detail" else None,
    }


def restart_for_each_batch(job_cls, spark, target, replay):
    while replay.pending:
        job_cls(spark, target).play(replay, deliveries=1)
    return job_cls(spark, target)


def test_producers_sharing_topic_deduplicate_redelivered_responses(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    shared_topic = FolderTopic(spark, str(tmp_path / "topic"))
    responses = [
        make_response(1),
        make_response(2, status=503),
        make_response(3, status=None),
        make_response(4, "<html>"),
        make_response(5, "{}", 429, "detail"),
    ]
    for batch in (responses, [*responses, make_response(6)]):
        land_responses(frame(spark, API_RESPONSE, batch), landing_dir)
        producer = SnapshotProducer(spark, str(tmp_path / "snapshots"), shared_topic)
        producer.run(stream_landed_responses(spark, landing_dir))
        WatchedAssetProducer(spark, str(tmp_path / "watched"), shared_topic).run(
            stream_landed_responses(spark, landing_dir)
        )
    published_df = shared_topic.read().select(
        "source_id", "msg_key", "partition_id", "msg_offset"
    )
    assert_same_rows(
        published_df,
        [(1, b"market_data", 0, 0), (5, b"a_data", 1, 0), (6, b"market_data", 0, 1)],
    )
    skipped_df = (
        producer.ledger.read()
        .dropna(subset="skip_reason")
        .select("response_id", "status", "skip_reason")
    )
    assert_same_rows(
        skipped_df,
        [(2, 503, "bad_status"), (3, None, "timed_out"), (4, 200, "not_json")],
    )


def test_rejected_responses_include_status_body_and_reason(spark):
    responses = [
        make_response(1),
        make_response(2, '[{"id": "a"}]', 503),
        make_response(3, "42"),
        make_response(3, "42"),
        make_response(4, None, None),
    ]
    quotes_df, rejected_df = load_market_responses(
        frame(spark, API_RESPONSE, responses)
    )
    assert quotes_df.isEmpty()
    expected = [
        (503, '[{"id": "a"}]', "bad_status"),
        (200, "42", "malformed_body"),
        (None, None, "timed_out"),
    ]
    assert_same_rows(rejected_df.select("status", "body", "reason"), expected)


def test_tail_inspector_resumes_after_restart(spark, target):
    replay = topic_replay(
        spark, *[[message({"id": asset, "current_price": 1})] for asset in "abc"]
    )
    replay.deliver()
    TailInspector(spark, target, replay.read()).play(replay, deliveries=1)
    replay.deliver()
    inspector = TailInspector(spark, target, replay.read())
    inspector.play(replay)
    assert prices(inspector.read()) == [("b", 1.0), ("c", 1.0)]


def test_consumer_group_commits_new_offsets(spark, target):
    commits = [(1, "g", 0, 3), (2, "g", 0, 1), (3, "G", 0, 0), (4, "g", 9, 50)]
    commits = frame(
        spark,
        CONSUMER_OFFSET,
        [dict(zip(CONSUMER_OFFSET.names, commit)) for commit in commits],
    )
    replay = topic_replay(
        spark,
        [message("read"), message("one"), message("other", partition_id=1)],
        [message("two")],
    )
    for expected_offset in (2, 4):
        consumer = GroupConsumer(spark, target, commits, "g")
        consumer.play(replay, deliveries=1)
        assert_same_rows(
            consumer.positions.read(),
            [("g", 0, expected_offset), ("g", 1, 3), ("g", 9, 50)],
        )
    assert_same_rows(
        consumer.delivered.read().select("raw_text"), [("one",), ("other",), ("two",)]
    )
    commit_log_df = consumer.log.read().drop("committed_at")
    assert_same_rows(
        commit_log_df,
        [
            *to_tuples(commits.drop("committed_at")),
            (5, "g", 0, 2),
            (6, "g", 1, 3),
            (7, "g", 0, 4),
        ],
    )
    lag_df = group_lag(
        replay.read(), datasets.read_table(spark, target, "consumer_offsets")
    )
    assert_same_rows(
        lag_df.select("group_name", "unread"), [("g", 0), ("g", 0), ("G", 3), ("G", 1)]
    )


def test_previously_started_tail_inspector_receives_late_response(
    spark, tmp_path, target
):
    landing_dir = str(tmp_path / "landing")
    producer = SnapshotProducer(spark, str(tmp_path / "producer"))
    for response_id in (9, 1):
        land_responses(
            frame(
                spark,
                API_RESPONSE,
                [
                    make_response(
                        response_id,
                        json.dumps({"id": "a", "current_price": response_id}),
                    )
                ],
            ),
            landing_dir,
        )
        producer.run(stream_landed_responses(spark, landing_dir))
        inspector = TailInspector(spark, target, producer.topic.read())
        inspector.run(producer.topic.stream())
    assert prices(inspector.read()) == [("a", 1.0)]


def test_producer_processes_backlog_in_bounded_batches_and_compacts_ledger(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(datasets, "MICRO_BATCH_BYTES", 1)
    monkeypatch.setattr(tables, "COMMITS_PER_PARTITION", 1)
    landing_dir = str(tmp_path / "landing")
    producer = SnapshotProducer(spark, target)
    land_responses(
        frame(
            spark, API_RESPONSE, [make_response(1), make_response(2), make_response(3)]
        ),
        landing_dir,
    )
    producer.run(stream_landed_responses(spark, landing_dir))
    assert (
        tables.list_commits(producer.ledger.place_of(at().date())) == [2]
        and producer.ledger.read().count() == 3
    )
    assert_same_rows(producer.topic.read().select("msg_offset"), [(0,), (1,), (2,)])


def test_republishing_history_adds_each_new_poll_once(spark, tmp_path, target):
    for poll_ids in ([5], [5, 2, 8], [5, 2, 8]):
        quotes_df = history(
            spark, [quote("a", 1.0, poll_id=poll_id) for poll_id in poll_ids]
        )
        quotes_df.write.parquet(
            datasets.table_path(tmp_path, "quote_history"), mode="overwrite"
        )
        published_df = JOBS["pack_poll_snapshots"](spark, str(tmp_path), target)
        assert_same_rows(
            published_df.select("poll_id"), [(poll_id,) for poll_id in poll_ids]
        )


@pytest.mark.parametrize("sink_format", ["memory", "console"])
@pytest.mark.parametrize("job", ["inspect_topic_tail", "fan_out_raw_and_parsed"])
def test_memory_and_console_sinks_return_expected_rows(
    spark, awkward_dir, target, job, sink_format
):
    for _ in range(2):
        assert_matches_statement(
            JOBS[job](spark, awkward_dir, target, sink_format), job, awkward_dir
        )


def test_fan_out_resumes_with_json_sink(spark, target):
    replay = topic_replay(spark, [message('{"id": "a"}')], [message("[]")])
    for _ in range(2):
        replay.deliver()
        fan_out = FanOut(spark, target, "json")
        fan_out.run(replay.stream())
    assert_same_rows(fan_out.raw.read().select("raw_text"), [('{"id": "a"}',), ("[]",)])
    assert_same_rows(fan_out.parsed.read().select("id"), [("a",), (None,)])


def test_archive_preserves_raw_bytes(spark, target):
    replay = topic_replay(
        spark,
        [message(b"\xff\x00", at(days=1)), message(None, key=None)],
        [message("", key="k")],
    )
    archive = restart_for_each_batch(TopicArchive, spark, target, replay)
    assert_same_rows(archive.read().drop("msg_day"), to_tuples(replay.read()))


def test_router_writes_each_route_to_separate_sink(spark, target):
    detail_message = message("""b'{"id": "a"}'""", key="a_data")
    replay = topic_replay(
        spark, [snapshot(a=1), detail_message], [message(b"\xff", key="x")]
    )
    router = restart_for_each_batch(MessageRouter, spark, target, replay)
    assert prices(router.quotes.read()) == [("a", 1.0)]
    assert to_tuples(router.details.read().select("key_asset", "document")) == [
        ("a", '{"id": "a"}')
    ]
    assert to_tuples(router.unrouted.read()) == to_tuples(
        replay.read().where("msg_offset = 2")
    )


def test_quarantine_preserves_raw_bytes(spark, target):
    replay = topic_replay(
        spark,
        [message(b"\xff", key="k"), message([{"id": ""}])],
        [message("[1] and more")],
    )
    quarantined_df = (
        restart_for_each_batch(Quarantine, spark, target, replay)
        .read()
        .select("msg_key", "msg_value", "reason")
    )
    assert_same_rows(
        quarantined_df,
        [
            (b"k", b"\xff", "bad_encoding"),
            (b"market_data", b"[1] and more", "not_json"),
        ],
    )


def test_kafka_record_conversion_and_read_options(spark):
    connector_schema = struct_schema(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=INT,
        offset=BIGINT,
        timestamp=TIMESTAMP,
    )
    kafka_df = frame(
        spark,
        connector_schema,
        [dict(zip(connector_schema.names, [b"k", b"v", "t", 1, 2**33, at()]))],
    )
    assert to_tuples(from_kafka(kafka_df).select(*MESSAGE.names)) == [
        (1, 2**33, at(), "t", b"k", b"v")
    ]
    produced_df = to_kafka(from_kafka(kafka_df).withColumn("source_id", F.lit(7)))
    consumed_df = produced_df.withColumns(
        {"partition": F.lit(0), "offset": F.lit(5), "timestamp": F.current_timestamp()}
    )
    assert to_tuples(from_kafka(consumed_df)) == [(0, 5, at(), "t", b"k", b"v", 7)]
    # The broker addresses are placeholders; no connection is opened.
    options = open_topic(
        spark, "kafka://a.invalid:9092,b.invalid:9092/quotes?minPartitions=64"
    ).read_options()
    assert options == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "subscribe": "quotes",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "500000",
        "includeHeaders": "true",
    }
    topic_with_offsets = KafkaTopic(spark, "a.invalid:9092", "quotes", starting={0: 7})
    assert json.loads(topic_with_offsets.read_options()["startingOffsets"]) == {
        "quotes": {"0": 7}
    }
