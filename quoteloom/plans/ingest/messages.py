"""Decoding of retained topic messages into text and typed quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.functions.payloads import (
    has_snapshot_key,
    is_wrapped,
    message_payload,
    strip_wrapper,
    unwrap_payload,
    decode_utf8,
)
from quoteloom.functions.planning import pushdown_barrier
from quoteloom.functions.times import utc_day
from quoteloom.operators.parsing import (
    parse_quote_array,
    snapshot_quotes,
    add_processing_time,
    drop_null_ids,
)
from quoteloom.schemas import EXTENDED_QUOTE, QUOTE_FIELDS, STRING, struct_schema
from quoteloom.sources.datasets import read_table


def compare_unwrappings(messages: DataFrame) -> DataFrame:
    """Return each message's `wrapped` flag, lossy `stripped` text and correctly unwrapped `payload`."""
    text = F.col("text")
    return messages.withColumn("text", decode_utf8(F.col("msg_value"))).select(
        "partition_id",
        "msg_offset",
        F.coalesce(is_wrapped(text), F.lit(False)).alias("wrapped"),
        strip_wrapper(text).alias("stripped"),
        unwrap_payload(text).alias("payload"),
    )


def unwrapping_loss_report(messages: DataFrame) -> DataFrame:
    """Report daily counts of well-formed snapshots and of the data that lossy unwrapping drops or corrupts.

    Lossy unwrapping leaves text double-escaped, so one quotation mark in a name makes the whole snapshot
    unparseable, and every accented letter becomes a literal escape sequence.
    """
    name_schema = struct_schema(name=STRING)
    parsed = messages.where(has_snapshot_key()).select(
        utc_day("msg_ts").alias("msg_day"),
        pushdown_barrier(parse_quote_array(message_payload(), name_schema)).alias(
            "right"
        ),
        parse_quote_array(
            strip_wrapper(decode_utf8(F.col("msg_value"))), name_schema
        ).alias("lossy"),
    )
    quote_count = F.array_size("right")
    is_lost = F.isnull("lossy")
    corrupted_count = F.array_size(
        F.array_remove(F.zip_with("right.name", "lossy.name", F.equal_null), True)
    )
    return (
        parsed.where(F.isnotnull("right"))
        .groupBy("msg_day")
        .agg(
            F.count("*").alias("snapshots"),
            F.sum(quote_count).alias("quotes"),
            F.count_if(is_lost).alias("lost_snapshots"),
            F.sum(F.when(is_lost, quote_count).otherwise(0)).alias("lost_quotes"),
            F.sum(F.when(is_lost, 0).otherwise(corrupted_count)).alias("garbled_names"),
        )
    )


def measure_unwrapping_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes dropped or corrupted by lossy unwrapping per day, to identify what needs reloading."""
    return unwrapping_loss_report(read_table(spark, data_dir, "topic_messages"))


def unwrap_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap every message with both the lossy and the correct method for comparison."""
    return compare_unwrappings(read_table(spark, data_dir, "topic_messages"))


def parse_snapshot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every snapshot element into a typed row with its arrival order, without filtering."""
    quotes = snapshot_quotes(read_table(spark, data_dir, "topic_messages"))
    return add_processing_time(
        quotes.select("partition_id", "msg_offset", "pos", "msg_ts", *QUOTE_FIELDS)
    )


def parse_extended_quotes(
    spark: SparkSession, data_dir: str, schema: StructType = EXTENDED_QUOTE
) -> DataFrame:
    """Parse each quote's id, price and the extended fields in `schema`, which are null for older messages."""
    quotes = drop_null_ids(
        snapshot_quotes(read_table(spark, data_dir, "topic_messages"), schema)
    )
    return quotes.drop("msg_ts", "symbol", "name", "market_cap", "total_volume")
