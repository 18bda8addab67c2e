"""Topic offset positions: tables of `partition_id` and the `next_offset` to read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import broadcast_if_small
from quoteloom.schemas import BIGINT, struct_schema

OFFSET_POSITION = struct_schema(partition_id=BIGINT, next_offset=BIGINT)


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition, even if it rewinds an earlier commit."""
    return commits.groupBy("group_name", "partition_id").agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset: its highest offset in `messages` plus one."""
    return messages.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def filter_from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's position, or all if it has none. Supports streaming."""
    joined = messages.join(
        broadcast_if_small(positions.select(*OFFSET_POSITION.names)),
        "partition_id",
        "left",
    )
    return joined.where(
        F.isnull("next_offset") | (F.col("msg_offset") >= F.col("next_offset"))
    ).drop("next_offset")
