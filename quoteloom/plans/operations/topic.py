"""Topic partition health and consumer lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.offsets import committed_positions, end_offsets
from quoteloom.operators.series import SlicedSeries, agg_preceding, agg_following
from quoteloom.sources.datasets import read_table


def group_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the retained records at or after the committed offset, per consumer group and partition.

    Offsets have gaps, so records must be counted. Committed offsets are unioned with the records
    as marker rows, and a single reverse scan computes the lag for all groups.
    """
    partition_ends = end_offsets(messages).withColumnRenamed(
        "next_offset", "end_offset"
    )
    # The partition list is topic metadata; it does not grow with message volume.
    partitions = partition_ends.select(
        F.collect_list(F.struct("partition_id", "end_offset"))
    ).scalar()
    groups = (
        commits.select("group_name").distinct().withColumn("partitions", partitions)
    )
    offset_markers = (
        groups.select("group_name", F.inline("partitions"))
        .join(committed_positions(commits), ["group_name", "partition_id"], "left")
        .withColumns({"msg_offset": F.col("next_offset"), "is_record": F.lit(0)})
    )
    records = messages.select(
        "partition_id", "msg_offset", F.lit(1).alias("is_record"), "msg_ts"
    )
    series = SlicedSeries(["partition_id"], ["msg_offset", "is_record"], like=records)
    with_lag = series.scan(
        records.unionByName(offset_markers, allowMissingColumns=True),
        unread=agg_following("sum", "is_record"),
        oldest_unread_at=agg_following("min", "msg_ts"),
    )
    return with_lag.where(F.col("is_record") == 0).select(
        "group_name",
        "partition_id",
        "next_offset",
        "end_offset",
        "unread",
        "oldest_unread_at",
    )


def partition_health(messages: DataFrame) -> DataFrame:
    """Compute each partition's offset range and its counts of offset gaps, out-of-order records and duplicates."""
    records = messages.select("partition_id", "msg_offset", "msg_ts")
    scanned = SlicedSeries(["partition_id"], ["msg_offset"], like=records).scan(
        records,
        previous_offset=agg_preceding("max", "msg_offset"),
        latest_so_far=agg_preceding("max", "msg_ts"),
    )
    health = scanned.groupBy("partition_id").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.col("msg_offset") - F.col("previous_offset") > 1).alias("gaps"),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - F.count("*")).alias(
            "missing_offsets"
        ),
        F.count_if(F.col("msg_ts") < F.col("latest_so_far")).alias("out_of_order"),
    )
    # Deduplicate on the SHA-256 digest of each value to avoid shuffling payloads.
    deduplicated = messages.select(
        "partition_id", "msg_ts", "msg_key", F.unhex(F.sha2("msg_value", 256))
    ).distinct()
    distinct_counts = deduplicated.groupBy("partition_id").agg(
        F.count("*").alias("originals")
    )
    duplicate_count = F.col("messages") - F.col("originals")
    return (
        health.join(distinct_counts, "partition_id")
        .withColumn("resends", duplicate_count)
        .drop("originals")
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and age of each consumer group's backlog per partition."""
    return group_lag(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "consumer_offsets"),
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness, ordering and duplicate metrics for each topic partition."""
    return partition_health(read_table(spark, data_dir, "topic_messages"))
