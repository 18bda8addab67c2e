"""Consumers that display or store raw messages for inspection and archiving."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quoteloom.functions.payloads import decode_utf8
from quoteloom.functions.times import utc_day
from quoteloom.operators.joins import broadcast_if_small
from quoteloom.operators.offsets import (
    OFFSET_POSITION,
    committed_positions,
    end_offsets,
    filter_from_positions,
)
from quoteloom.operators.parsing import flatten_objects, add_processing_time
from quoteloom.schemas import (
    CONSUMER_OFFSET,
    MESSAGE_ADDRESS,
    STRING,
    TIMESTAMP,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.state import SnapshotTable
from quoteloom.sinks.tables import INITIAL_COMMIT, AppendTable
from quoteloom.sources.datasets import read_table, stream_table
from quoteloom.sources.replay import Replay
from quoteloom.streaming.job import MessageView, MicroBatchJob

DEFAULT_GROUP = "etl_group"
DELIVERED_MESSAGE = struct_schema(MESSAGE_ADDRESS, msg_ts=TIMESTAMP, raw_text=STRING)


def _raw_text() -> Column:
    return decode_utf8(F.col("msg_value"))


def raw_view(messages: DataFrame) -> DataFrame:
    """Return each message's raw text, including any envelope."""
    return messages.select(*MESSAGE_ADDRESS.names, _raw_text().alias("raw_text"))


def object_view(messages: DataFrame) -> DataFrame:
    """Parse each message as a single quote object. Arrays and enveloped or malformed payloads yield null fields."""
    return flatten_objects(messages, _raw_text(), MESSAGE_ADDRESS.names)


class TailInspector(MessageView):
    """Tails the topic, applying `object_view` to messages after those already `retained` at its first start.

    The starting offsets are persisted, so a restart resumes where the job stopped instead of skipping
    to the latest offsets. A source that already starts at the latest offsets does not need `retained`.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        retained: DataFrame | None,
        sink_format: str = "parquet",
    ):
        super().__init__(spark, target, object_view, sink_format)
        self.first_positions = AppendTable(
            spark, f"{target}/first_positions", OFFSET_POSITION
        )
        if retained is not None:
            self.first_positions.write(end_offsets(retained), INITIAL_COMMIT)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(
            filter_from_positions(stream, self.first_positions.read())
        )


class FanOut:
    """Writes `raw_view` and `object_view` to two sinks, each with its own query and checkpoint."""

    def __init__(self, spark: SparkSession, target: str, sink_format: str = "parquet"):
        self.raw = MessageView(spark, f"{target}/raw", raw_view, sink_format)
        self.parsed = MessageView(spark, f"{target}/parsed", object_view, sink_format)

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        return [self.raw.start(stream, **trigger), self.parsed.start(stream, **trigger)]

    def run(self, stream: DataFrame) -> None:
        for query in self.start(stream, availableNow=True):
            query.awaitTermination()


class GroupConsumer(MicroBatchJob):
    """Consumes messages from a group's committed offsets in `commits` and stores its new offsets in `positions`.

    `log` is seeded with `commits`. After a micro-batch's messages are written, an offset commit is
    appended for each partition in the batch. The lag report can read the log directly.
    """

    cache_batches = True

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        commits: DataFrame | None = None,
        group: str = DEFAULT_GROUP,
    ):
        super().__init__(spark, target)
        self.group = group
        self.delivered = AppendTable(spark, f"{target}/delivered", DELIVERED_MESSAGE)
        self.first_positions = AppendTable(
            spark, f"{target}/first_positions", OFFSET_POSITION
        )
        self.positions = SnapshotTable(
            spark,
            f"{target}/positions",
            struct_schema(struct_schema(group_name=STRING), OFFSET_POSITION),
        )
        self.log = AppendTable(
            spark, f"{target}/consumer_offsets.parquet", CONSUMER_OFFSET
        )
        if commits is not None:
            self.log.write(commits, INITIAL_COMMIT)
            committed_offsets_df = committed_positions(
                commits.where(F.col("group_name") == group)
            )
            self.first_positions.write(committed_offsets_df, INITIAL_COMMIT)

    def transform(self, stream: DataFrame) -> DataFrame:
        unread_df = filter_from_positions(stream, self.first_positions.read())
        return unread_df.withColumn("raw_text", _raw_text()).select(
            *DELIVERED_MESSAGE.names
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.delivered.write(batch_df, batch_id)
        offsets_df = (
            self.first_positions.read()
            .union(self.positions.read().drop("group_name"))
            .union(end_offsets(batch_df))
        )
        max_offsets_df = offsets_df.groupBy("partition_id").agg(
            F.max("next_offset").alias("next_offset")
        )
        self.positions.write(
            max_offsets_df.withColumn("group_name", F.lit(self.group)), batch_id
        )
        # Skip empty batches so that the log's latest commit always contains the highest commit_id.
        if not batch_df.isEmpty():
            updated_offsets_df = self.positions.read().join(
                end_offsets(batch_df), "partition_id", "semi"
            )
            self.log.write(self._as_commits(updated_offsets_df), batch_id)

    def _as_commits(self, offsets_df: DataFrame) -> DataFrame:
        max_commit_id = (
            self.log.read_commit(self.log.next_commit() - 1)
            .select(F.max("commit_id"))
            .scalar()
        )
        row_number = F.row_number().over(
            Window.partitionBy("group_name").orderBy("partition_id")
        )
        return add_processing_time(
            offsets_df.withColumn(
                "commit_id", F.coalesce(max_commit_id, F.lit(0)) + row_number
            ),
            "committed_at",
        )


class TopicArchive(MessageView):
    """Archives every record byte for byte, partitioned by the UTC date of its message timestamp."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target, _with_day, partition_by="msg_day")

    def manifest(self) -> DataFrame:
        """Return the archive's message counts, offset ranges and byte sizes per day and partition."""
        return (
            self.read()
            .groupBy("msg_day", "partition_id")
            .agg(
                F.count("*").alias("messages"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                F.count_if(F.isnull("msg_value")).alias("null_values"),
                F.coalesce(F.sum(F.octet_length("msg_key")), F.lit(0)).alias(
                    "key_bytes"
                ),
                F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).alias(
                    "value_bytes"
                ),
            )
        )


def _with_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn("msg_day", utc_day("msg_ts"))


def inspect_topic_tail(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sink_format: str = "parquet",
) -> DataFrame:
    """Tail the topic from the end of its first day and return the parsed messages."""
    messages = read_table(spark, data_dir, "topic_messages")
    retained = messages.where(
        utc_day("msg_ts") == messages.select(utc_day(F.min("msg_ts"))).scalar()
    )
    inspector = TailInspector(
        spark, target or new_work_dir(spark, "tail"), retained, sink_format
    )
    inspector.run(stream_table(spark, data_dir, "topic_messages"))
    # The console sink cannot be read back, so rerun with a Parquet sink to return the same rows.
    return (
        inspect_topic_tail(spark, data_dir)
        if sink_format == "console"
        else inspector.read()
    )


def fan_out_raw_and_parsed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sink_format: str = "parquet",
) -> DataFrame:
    """Return each message's raw text alongside its fields parsed as a single object, for debugging a payload format."""
    fan_out = FanOut(spark, target or new_work_dir(spark, "fan-out"), sink_format)
    fan_out.run(stream_table(spark, data_dir, "topic_messages"))
    if sink_format == "console":
        return fan_out_raw_and_parsed(spark, data_dir)
    return fan_out.raw.read().join(fan_out.parsed.read(), MESSAGE_ADDRESS.names, "full")


def resume_consumer_group(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Consume and return all of a group's unread messages, restarting the consumer halfway through the topic."""
    messages = read_table(spark, data_dir, "topic_messages")
    midpoints_df = messages.groupBy("partition_id").agg(
        F.avg("msg_offset").alias("middle")
    )
    is_second_half = (F.col("msg_offset") > F.col("middle")).cast("int")
    target = new_work_dir(spark, "consumer-group")
    commits = read_table(spark, data_dir, "consumer_offsets")
    with Replay(
        messages.join(broadcast_if_small(midpoints_df), "partition_id"), is_second_half
    ) as replay:
        GroupConsumer(spark, target, commits, group).play(replay, deliveries=1)
        restarted_consumer = GroupConsumer(spark, target, commits, group)
        restarted_consumer.play(replay)
    return restarted_consumer.delivered.read()


def archive_topic_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the topic from its earliest retained record and return the archive's manifest."""
    archive = TopicArchive(spark, target or new_work_dir(spark, "archive"))
    archive.run(stream_table(spark, data_dir, "topic_messages"))
    return archive.manifest()
