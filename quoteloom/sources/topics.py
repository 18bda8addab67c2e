"""Kafka and file-backed topics. Both read and write rows of `schemas.MESSAGE`."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import count
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.folders import Folder
from quoteloom.operators.series import SlicedSeries, agg_preceding
from quoteloom.schemas import BIGINT, MESSAGE, struct_schema
from quoteloom.sinks.tables import AppendTable
from quoteloom.sources.datasets import file_stream_reader

DEFAULT_TOPIC = "etl_topic"

# `source_id` identifies a message's origin, such as an API response or a poll. Kafka stores it in a header.
TRACED_MESSAGE = struct_schema(MESSAGE, source_id=BIGINT)

# Larger Kafka backlogs are split into multiple micro-batches.
MAX_MESSAGES_PER_BATCH = 500_000


class Topic(Protocol):
    """Topic interface for producers and consumers."""

    name: str

    def stream(self) -> DataFrame:
        """Stream messages as they arrive."""

    def read(self) -> DataFrame:
        """Read all currently retained messages, including their `source_id`."""

    def publish(self, messages_df: DataFrame, producer: str, batch_no: int) -> None:
        """Publish a producer's micro-batch of `as_messages` rows. The topic assigns partitions and offsets."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent per producer and micro-batch.

    Each producer has a dedicated partition, with offsets increasing in publish order.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC

    def create(self) -> "FolderTopic":
        """Create the directory so that the topic can be read before anything is published."""
        Folder(self.spark, self.path).create()
        return self

    def stream(self) -> DataFrame:
        return file_stream_reader(self.spark, MESSAGE).parquet(self.path)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(TRACED_MESSAGE)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def publish(self, messages_df: DataFrame, producer: str, batch_no: int) -> None:
        producer_log = self._log_of(producer)
        # Skip empty batches so that the latest commit always contains the highest offset.
        if producer_log.has(batch_no) or messages_df.isEmpty():
            return
        next_offset = (
            producer_log.read_commit(producer_log.next_commit() - 1)
            .select(F.max("msg_offset") + 1)
            .scalar()
        )
        assigned_df = messages_df.withColumn(
            "partition_id", F.lit(self._partition_of(producer))
        )
        indexed_df = SlicedSeries(
            ["partition_id"], ["source_id"], like=assigned_df
        ).scan(assigned_df, ahead=agg_preceding("sum", F.lit(1)))
        producer_log.write(
            indexed_df.withColumn(
                "msg_offset", F.coalesce(next_offset, F.lit(0)) + F.col("ahead")
            ),
            batch_no,
        )

    def read_from(self, producer: str) -> DataFrame:
        """Read the messages published by one producer."""
        return self._log_of(producer).read()

    def next_batch(self, producer: str) -> int:
        """Return the next batch number for a producer that has no checkpoint to track it."""
        return self._log_of(producer).next_commit()

    def _log_of(self, producer: str) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/producer={producer}", TRACED_MESSAGE
        )

    def _partition_of(self, producer: str) -> int:
        """Return the producer's partition ID. A new producer claims the first free one with an atomic rename."""
        claims_root = Folder(self.spark, f"{self.path}/_partitions")
        for partition_id in count():
            claim_dir = claims_root / str(partition_id)
            if not claim_dir.exists():
                temp_dir = claims_root / f"draft-{uuid.uuid4().hex}"
                (temp_dir / f"producer={producer}").create()
                temp_dir.move_to(claim_dir)
            if claim_dir.values_of("producer") == [producer]:
                return partition_id


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the `spark-sql-kafka` package.

    `starting` is `earliest`, `latest` or a starting offset for every partition; it is ignored once
    a job has a checkpoint. `options` are passed to the connector, for example for authentication.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    starting: str | Mapping[int, int] = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        starting_offsets = (
            self.starting
            if isinstance(self.starting, str)
            else json.dumps({self.name: dict(self.starting)})
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            # All snapshots share one key and therefore one partition; this lets multiple tasks read it in parallel.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
            "includeHeaders": "true",
            **self.options,
        }

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        ).drop("source_id")

    def read(self) -> DataFrame:
        options = {**self.read_options(), "startingOffsets": "earliest"}
        return from_kafka(self.spark.read.format("kafka").options(**options).load())

    def publish(self, messages_df: DataFrame, producer: str, batch_no: int) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        to_kafka(messages_df).write.format("kafka").options(**options).save()


def as_messages(
    df: DataFrame, topic: str, *, source: str, time: str, key: Column, payload: Column
) -> DataFrame:
    """Convert rows to messages with no payload envelope. The unique `source` column defines their order."""
    return df.select(
        F.col(source).alias("source_id"),
        F.col(time).alias("msg_ts"),
        F.lit(topic).alias("topic"),
        key.cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka connector columns to the message schema, preferring the header timestamp over the broker's."""

    def get_header(name: str) -> Column:
        values = F.filter("headers", lambda entry: entry["key"] == name)["value"]
        return F.try_element_at(values, F.lit(-1)).cast("string").try_cast("long")

    if "headers" not in kafka_df.columns:
        kafka_df = kafka_df.withColumn(
            "headers", F.lit(None).cast("array<struct<key string, value binary>>")
        )
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.coalesce(F.timestamp_micros(get_header("msg_ts")), "timestamp").alias(
            "msg_ts"
        ),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        get_header("source_id").alias("source_id"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink schema. The broker sets its own timestamp, so `msg_ts` is sent as a header."""
    header_cols = {"msg_ts": F.unix_micros("msg_ts")}
    if "source_id" in messages_df.columns:
        header_cols["source_id"] = F.col("source_id")
    headers = (
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_cols.items()
    )
    return messages_df.sortWithinPartitions(*header_cols).select(
        "topic",
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(*headers).alias("headers"),
    )
