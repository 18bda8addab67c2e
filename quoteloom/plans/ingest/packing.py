"""Serialization of stored quotes into snapshot messages for republishing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.amounts import is_finite
from quoteloom.functions.payloads import SNAPSHOT_KEY
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.parsing import parse_quote_array
from quoteloom.schemas import AMOUNT_FIELDS, QUOTE_FIELDS, STRING, struct_schema
from quoteloom.session import materialize, new_work_dir
from quoteloom.sources.datasets import read_table
from quoteloom.sources.topics import DEFAULT_TOPIC, FolderTopic, as_messages

_PRODUCER = "history"


def snapshot_messages(history: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Build one message per poll: a JSON array of its quotes in arrival order, with `poll_id` as the source.

    NaN and infinite amounts are omitted because JSON cannot represent them. Each poll arrived as one
    message and is republished as one, so its distinct quotes are the only group collected in full.
    """
    fields = [
        (
            F.when(is_finite(name), F.col(name)).alias(name)
            if name in AMOUNT_FIELDS
            else name
        )
        for name in QUOTE_FIELDS
    ]
    quotes = history.select(
        "poll_id", "quote_id", "quoted_at", *QUOTE_FIELDS
    ).distinct()
    polls = quotes.groupBy("poll_id").agg(
        F.max("quoted_at").alias("quoted_at"),
        F.sort_array(
            F.collect_list(F.struct("quote_id", F.struct(*fields).alias("quote")))
        ).alias("in_order"),
    )
    payload = F.to_json("in_order.quote")
    return as_messages(
        polls,
        topic,
        source="poll_id",
        time="quoted_at",
        key=F.lit(SNAPSHOT_KEY),
        payload=payload,
    )


def pack_poll_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one message for each historical poll not yet in the topic, and return all republished messages."""
    topic = FolderTopic(spark, target or new_work_dir(spark, "republished")).create()
    unpublished = read_table(spark, data_dir, "quote_history")
    batch_no = topic.next_batch(_PRODUCER)
    if batch_no:
        published_polls = topic.read_from(_PRODUCER).select(
            F.col("source_id").alias("poll_id")
        )
        unpublished = lookup_join(unpublished, published_polls, ["poll_id"], "anti")
    topic.publish(
        materialize(snapshot_messages(unpublished, topic.name)), _PRODUCER, batch_no
    )
    payload = F.col("msg_value").cast("string")
    published = topic.read_from(_PRODUCER).withColumn(
        "ids", parse_quote_array(payload, struct_schema(id=STRING))["id"]
    )
    return published.select(
        F.col("source_id").alias("poll_id"),
        F.col("msg_key").cast("string"),
        "msg_ts",
        F.array_size("ids").cast("long").alias("quotes"),
        payload.alias("payload"),
        F.array_join("ids", ",").alias("id_list"),
    )
