"""Route the shared topic's messages by key into snapshots and details, and quarantine invalid payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.json_values import is_json
from quoteloom.functions.payloads import (
    asset_id_from_detail_key,
    has_snapshot_key,
    message_payload,
)
from quoteloom.functions.planning import pushdown_barrier
from quoteloom.operators.parsing import explode_quotes, count_with_id, parse_quote_array
from quoteloom.schemas import (
    INT,
    MESSAGE,
    MESSAGE_ADDRESS,
    MESSAGE_ORDER,
    QUOTE,
    STRING,
    TIMESTAMP,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import AppendTable
from quoteloom.sources.datasets import stream_table
from quoteloom.streaming.job import MessageView, MicroBatchJob

ROUTE = struct_schema(MESSAGE_ADDRESS, route=STRING, key_asset=STRING, records=INT)
ROUTED_QUOTE = struct_schema(
    MESSAGE_ADDRESS, struct_schema(pos=INT, msg_ts=TIMESTAMP), QUOTE
)
ROUTED_DETAIL = struct_schema(
    MESSAGE_ADDRESS, msg_ts=TIMESTAMP, key_asset=STRING, document=STRING
)


class MessageRouter(MicroBatchJob):
    """Routes each message by key to `quotes`, `details` or `unrouted`, and records the decision in `routes`."""

    cache_batches = True

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.quotes = AppendTable(spark, f"{target}/quotes", ROUTED_QUOTE)
        self.details = AppendTable(spark, f"{target}/details", ROUTED_DETAIL)
        self.unrouted = AppendTable(spark, f"{target}/unrouted", MESSAGE)
        self.routes = AppendTable(spark, f"{target}/routes", ROUTE)

    def transform(self, stream: DataFrame) -> DataFrame:
        route = (
            F.when(has_snapshot_key(), "snapshot")
            .when(F.isnotnull("key_asset"), "detail")
            .otherwise("unrouted")
        )
        return (
            stream.withColumn("key_asset", asset_id_from_detail_key())
            .withColumn("route", route)
            .withColumn(
                "elements",
                F.when(
                    F.col("route") != "unrouted", parse_quote_array(message_payload())
                ),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        route = F.col("route")
        record_count = F.when(route != "unrouted", count_with_id(F.col("elements")))
        self.quotes.write(
            explode_quotes(
                batch_df.where(route == "snapshot"), F.col("elements"), MESSAGE_ORDER
            ),
            batch_id,
        )
        self.details.write(
            batch_df.where(route == "detail").withColumn("document", message_payload()),
            batch_id,
        )
        self.unrouted.write(batch_df.where(route == "unrouted"), batch_id)
        self.routes.write(batch_df.withColumn("records", record_count), batch_id)


def useless_messages(messages: DataFrame) -> DataFrame:
    """Return the original messages that contain no quote with an id, tagged with the first matching `reason`."""
    parsed_ids = pushdown_barrier(
        parse_quote_array(message_payload(), struct_schema(id=STRING))
    )
    invalid_df = messages.withColumn("elements", parsed_ids).where(
        count_with_id(F.col("elements")) == 0
    )
    reason = (
        F.when(F.isnull("msg_value"), "null_value")
        .when(F.isnull("payload"), "bad_encoding")
        .when(~is_json(F.col("payload")), "not_json")
        .when(F.isnull("elements"), "wrong_shape")
        .when(F.array_size("elements") == 0, "empty_snapshot")
        .otherwise("no_id")
    )
    return invalid_df.withColumn("payload", message_payload()).select(
        *messages.columns, reason.alias("reason")
    )


class Quarantine(MessageView):
    """Dead-letter sink that stores messages the loaders would silently drop, for repair and replay."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target, useless_messages)


def route_messages_by_key(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Separate snapshots from detail documents and return the route assigned to each message."""
    router = MessageRouter(spark, target or new_work_dir(spark, "routed"))
    router.run(stream_table(spark, data_dir, "topic_messages"))
    return router.routes.read()


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine messages with no valid quote and return them with their payload size and rejection reason."""
    quarantine = Quarantine(spark, target or new_work_dir(spark, "quarantine"))
    quarantine.run(stream_table(spark, data_dir, "topic_messages"))
    value_bytes = F.octet_length("msg_value").cast("long").alias("value_bytes")
    return quarantine.read().select(
        "partition_id", "msg_offset", "msg_ts", value_bytes, "reason"
    )
