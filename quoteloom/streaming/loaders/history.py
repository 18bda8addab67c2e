"""Loader that ingests snapshot messages from the topic into the quote history used by the reports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.payloads import has_snapshot_key
from quoteloom.functions.times import utc_day
from quoteloom.operators.parsing import (
    INGEST_METRICS,
    accounted_quotes,
    ingest_metric_aggregates,
    add_processing_time,
    drop_null_ids,
)
from quoteloom.schemas import (
    BATCHED_QUOTE,
    DATE,
    INT,
    MESSAGE_ADDRESS,
    MESSAGE_ORDER,
    TIMESTAMP,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import AppendTable
from quoteloom.sources.datasets import table_path
from quoteloom.sources.replay import replay_topic_by_day
from quoteloom.streaming.job import MicroBatchJob

LOADED_QUOTE = struct_schema(
    MESSAGE_ADDRESS,
    struct_schema(pos=INT),
    BATCHED_QUOTE,
    processed_at=TIMESTAMP,
    quote_day=DATE,
)


@dataclass(frozen=True)
class QuoteIdLayout:
    """Bit layout that packs the partition, offset and array position into a 63-bit `quote_id`.

    The id is derived from the quote's position in the topic, so it needs no counter, sorts in topic
    order and is deterministic across replays. The defaults allow 1,024 partitions, 10^12 offsets
    and 8,192 quotes per message. An out-of-range value fails the batch to prevent id collisions.
    """

    partition_bits: int = 10
    position_bits: int = 13

    def quote_id(self) -> Column:
        offset_bits = 63 - self.partition_bits - self.position_bits
        bit_widths = {
            "partition_id": self.partition_bits,
            "msg_offset": offset_bits,
            "pos": self.position_bits,
        }
        packed_id = F.lit(0).cast("long")
        for name, bits in bit_widths.items():
            overflow_error = F.raise_error(
                f"{name} does not fit the {bits} bits that the quote numbering gives it"
            )
            packed_id = packed_id * 2**bits + F.when(
                ~F.col(name).between(0, 2**bits - 1), overflow_error
            ).otherwise(F.col(name))
        return packed_id


class HistoryLoader(MicroBatchJob):
    """Appends snapshot quotes with a non-null id to `history`, partitioned by day, and counts drops in `intake`.

    The target can be used as the data directory for jobs that read `quote_history`, and the history directory
    as a streaming source for the live jobs. A redelivered message gets the same `poll_id` as the original.
    """

    cache_batches = True

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        id_layout: QuoteIdLayout = QuoteIdLayout(),
    ):
        super().__init__(spark, target)
        self.numbering = id_layout
        self.history = AppendTable(
            spark, table_path(target, "quote_history"), LOADED_QUOTE, "quote_day"
        )
        self.intake = AppendTable(spark, f"{target}/intake", INGEST_METRICS)

    def transform(self, stream: DataFrame) -> DataFrame:
        poll_id = F.xxhash64("partition_id", "msg_ts", "msg_value")
        snapshots_df = stream.where(has_snapshot_key()).withColumn("poll_id", poll_id)
        quotes_df = accounted_quotes(
            snapshots_df, [*MESSAGE_ORDER, "poll_id"]
        ).withColumnRenamed("msg_ts", "quoted_at")
        return add_processing_time(
            quotes_df.withColumns(
                {
                    "quote_id": self.numbering.quote_id(),
                    "quote_day": utc_day("quoted_at"),
                }
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.write(
            drop_null_ids(batch_df).withColumn("batch_no", F.lit(batch_id)), batch_id
        )
        self.intake.write(batch_df.agg(*ingest_metric_aggregates()), batch_id)


def load_topic_into_history(
    spark: SparkSession, data_dir: str, days_at_once: int = 2
) -> DataFrame:
    """Load the topic into the history used by reports and live jobs, restarting the loader once mid-replay."""
    target = new_work_dir(spark, "loaded-history")
    with replay_topic_by_day(spark, data_dir, days_at_once) as replay:
        HistoryLoader(spark, target).play(replay, deliveries=1)
        restarted_loader = HistoryLoader(spark, target)
        restarted_loader.play(replay)
    return restarted_loader.history.read().drop("quote_day")
