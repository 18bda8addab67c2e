"""Track a consumer group's lag as it processes its backlog."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import epoch_day
from quoteloom.operators.joins import broadcast_if_small
from quoteloom.operators.offsets import committed_positions
from quoteloom.schemas import BIGINT, DATE, MESSAGE, TIMESTAMP, struct_schema
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.tables import COMMIT, AppendTable, distinct_values
from quoteloom.sources.datasets import read_table
from quoteloom.sources.replay import Replay
from quoteloom.streaming.topic.consumers import DEFAULT_GROUP, GroupConsumer

LAG = struct_schema(
    round_day=DATE,
    partition_id=BIGINT,
    delivered=BIGINT,
    next_offset=BIGINT,
    unread=BIGINT,
    oldest_unread_at=TIMESTAMP,
    next_batch=BIGINT,
)


class TrackedConsumer(GroupConsumer):
    """A consumer that can record its lag, computed from its own offset commit log, in the `lag` table."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        commits: DataFrame | None = None,
        group: str = DEFAULT_GROUP,
    ):
        super().__init__(spark, target, commits, group)
        self.lag = AppendTable(spark, f"{target}/lag", LAG)

    def report_lag(self, messages: DataFrame, report_date: date) -> None:
        """Record the committed offset, lag and count delivered since the last report, per partition of `messages`."""
        start_batch_id = (
            self.lag.read_commit(self.lag.next_commit() - 1)
            .select(F.max("next_batch"))
            .first()[0]
            or 0
        )
        newly_delivered_df = self.delivered.read_with_commits().where(
            F.col(COMMIT) >= start_batch_id
        )
        committed_offsets_df = committed_positions(
            self.log.read().where(F.col("group_name") == self.group)
        )
        is_unread = F.coalesce(F.col("msg_offset") >= F.col("next_offset"), F.lit(True))
        lag_df = (
            messages.join(
                broadcast_if_small(committed_offsets_df), "partition_id", "left"
            )
            .groupBy("partition_id", "next_offset")
            .agg(
                F.count_if(is_unread).alias("unread"),
                F.min(F.when(is_unread, F.col("msg_ts"))).alias("oldest_unread_at"),
            )
            .join(
                newly_delivered_df.groupBy("partition_id").agg(
                    F.count("*").alias("delivered")
                ),
                "partition_id",
                "left",
            )
            .fillna({"delivered": 0})
        )
        self.lag.append(
            lag_df.withColumns(
                {
                    "round_day": F.lit(report_date),
                    "next_batch": F.lit(self.delivered.next_commit()),
                }
            )
        )


def track_consumer_catch_up(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Return a group's lag as it catches up day by day, consuming each partition up to that day's highest offset."""
    messages = read_table(spark, data_dir, "topic_messages")
    daily_max_offsets_df = materialize(
        messages.groupBy("partition_id", epoch_day("msg_ts").alias("day")).agg(
            F.max("msg_offset").alias("end")
        )
    )
    offset_bounds_df = daily_max_offsets_df.groupBy("partition_id").agg(
        F.collect_list(F.struct("day", "end")).alias("ends")
    )
    delivery_day = F.array_min(
        F.filter("ends", lambda bound: bound["end"] >= F.col("msg_offset"))
    )["day"]
    joined_df = messages.join(broadcast_if_small(offset_bounds_df), "partition_id")
    scheduled_df = joined_df.select(*MESSAGE.names, delivery_day.alias("day"))

    consumer = TrackedConsumer(
        spark,
        new_work_dir(spark, "catch-up"),
        read_table(spark, data_dir, "consumer_offsets"),
        group,
    )
    with Replay(scheduled_df, F.col("day")) as replay:
        for day in distinct_values(daily_max_offsets_df, "day"):
            if day in replay.pending:
                consumer.play(replay, deliveries=1)
            consumer.report_lag(messages, date(1970, 1, 1) + timedelta(days=day))
    return consumer.lag.read().drop("next_batch")
