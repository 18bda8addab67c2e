"""Producers that publish landed API responses as keyed messages with plain JSON payloads."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.json_values import is_json, json_array_size
from quoteloom.functions.payloads import DETAIL_KEY_SUFFIX, SNAPSHOT_KEY
from quoteloom.functions.replies import (
    DETAIL_ENDPOINT,
    MARKETS_ENDPOINT,
    request_failure_reason,
)
from quoteloom.functions.times import utc_day
from quoteloom.schemas import BIGINT, DATE, INT, STRING, TIMESTAMP, struct_schema
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.tables import AppendTable, distinct_values
from quoteloom.sources.datasets import stream_table
from quoteloom.sources.topics import FolderTopic, Topic, as_messages
from quoteloom.streaming.job import MicroBatchJob, writer_name

LEDGER = struct_schema(
    response_id=BIGINT,
    fetched_at=TIMESTAMP,
    status=INT,
    skip_reason=STRING,
    fetch_day=DATE,
)


class ResponseProducer(MicroBatchJob):
    """Publishes the selected responses, deduplicating on `response_id` and skipping non-JSON bodies.

    The `ledger` records every processed response, with a `skip_reason` if it was not published.
    Duplicates share a `fetch_day`, so a batch is only checked against the ledger partitions for its days.
    """

    cache_batches = True

    def __init__(self, spark: SparkSession, target: str, topic: Topic | None = None):
        super().__init__(spark, target)
        self.topic = topic or FolderTopic(spark, f"{target}/topic").create()
        self.ledger = AppendTable(spark, f"{target}/ledger", LEDGER, "fetch_day")

    @abstractmethod
    def choose(self, responses: DataFrame) -> DataFrame:
        """Select the responses this producer handles, adding `msg_key` and a nullable `skip_reason`."""

    def transform(self, stream: DataFrame) -> DataFrame:
        selected_df = self.choose(stream).withColumn("fetch_day", utc_day("fetched_at"))
        return selected_df.select(*LEDGER.names, "msg_key", "body")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        fetch_days = distinct_values(batch_df, "fetch_day")
        self.ledger.recover()
        processed_df = self.ledger.read(fetch_days)
        unprocessed_df = batch_df.join(
            processed_df, "response_id", "anti"
        ).dropDuplicates(["response_id"])
        skip_reason = F.coalesce(
            "skip_reason", F.when(~is_json(F.col("body")), "not_json")
        )
        validated_df = materialize(
            unprocessed_df.withColumn("skip_reason", skip_reason)
        )
        messages = as_messages(
            validated_df.where(F.isnull("skip_reason")),
            self.topic.name,
            source="response_id",
            time="fetched_at",
            key=F.col("msg_key"),
            payload=F.col("body"),
        )
        self.topic.publish(messages, writer_name(self.target), batch_id)
        self.ledger.write(validated_df, batch_id)
        self.ledger.merge_commits(fetch_days)


class SnapshotProducer(ResponseProducer):
    """Publishes every successful response from the markets endpoint as a snapshot."""

    def choose(self, responses: DataFrame) -> DataFrame:
        markets_df = responses.where(F.col("endpoint") == MARKETS_ENDPOINT)
        return markets_df.withColumns(
            {"msg_key": F.lit(SNAPSHOT_KEY), "skip_reason": request_failure_reason()}
        )


class WatchedAssetProducer(ResponseProducer):
    """Publishes snapshot and detail responses for explicitly requested assets, regardless of HTTP status."""

    def choose(self, responses: DataFrame) -> DataFrame:
        asset_id = F.get("requested_ids", 0)
        endpoint = F.col("endpoint")
        msg_key = F.when(endpoint == MARKETS_ENDPOINT, SNAPSHOT_KEY).otherwise(
            F.concat(asset_id, F.lit(DETAIL_KEY_SUFFIX))
        )
        watched_df = responses.where(
            asset_id.isNotNull() & endpoint.isin(MARKETS_ENDPOINT, DETAIL_ENDPOINT)
        )
        return watched_df.withColumns(
            {"msg_key": msg_key, "skip_reason": F.lit(None).cast("string")}
        )


def _publish_responses(producer: ResponseProducer, data_dir: str) -> DataFrame:
    producer.run(stream_table(producer.spark, data_dir, "api_responses"))
    return producer.topic.read().select(
        F.col("source_id").alias("response_id"),
        "topic",
        F.col("msg_key").cast("string"),
        "msg_ts",
        F.col("msg_value").cast("string").alias("payload"),
    )


def publish_market_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each successful market response as one message and return the topic's contents."""
    published_df = _publish_responses(
        SnapshotProducer(spark, target or new_work_dir(spark, "snapshots")), data_dir
    )
    return published_df.withColumn("elements", json_array_size(F.col("payload")))


def publish_watched_and_details(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish responses for assets requested by id, keyed so consumers can distinguish snapshots from details."""
    return _publish_responses(
        WatchedAssetProducer(spark, target or new_work_dir(spark, "watched")), data_dir
    )
