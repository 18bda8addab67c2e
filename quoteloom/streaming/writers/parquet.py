"""Overwrite, append and upsert writers for micro-batches of parsed quotes. Each is safe to restart at any point."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.functions.times import utc_day
from quoteloom.operators.parsing import add_processing_time, drop_null_ids
from quoteloom.schemas import (
    BIGINT,
    DATE,
    INT,
    LATEST_QUOTE,
    QUOTE,
    QUOTE_ORDER,
    TIMESTAMP,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.state import SnapshotTable, UpsertTable
from quoteloom.sinks.tables import AppendTable, Sink
from quoteloom.sources.datasets import read_table
from quoteloom.sources.replay import replay_quote_batches
from quoteloom.streaming.drills import FailOnceSink, replay_with_recovery
from quoteloom.streaming.job import MicroBatchJob

_ARRIVAL = struct_schema(batch_no=INT, quote_id=BIGINT, quoted_at=TIMESTAMP)


class OverwriteWriter(MicroBatchJob):
    """Overwrites `table` with each micro-batch, without filtering."""

    schema = struct_schema(_ARRIVAL, QUOTE)

    def __init__(self, spark: SparkSession, target: str, table: Sink | None = None):
        super().__init__(spark, target)
        self.table = table or SnapshotTable(spark, f"{target}/last_batch", self.schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)


class AppendWriter(MicroBatchJob):
    """Appends quotes with a non-null id to `table`, partitioned by event date even if they arrive late."""

    schema = struct_schema(
        _ARRIVAL, struct_schema(quote_day=DATE), QUOTE, processed_at=TIMESTAMP
    )

    def __init__(self, spark: SparkSession, target: str, table: Sink | None = None):
        super().__init__(spark, target)
        self.table = table or AppendTable(
            spark, f"{target}/history", self.schema, "quote_day"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return add_processing_time(
            drop_null_ids(stream).withColumn("quote_day", utc_day("quoted_at"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)


class UpsertWriter(MicroBatchJob):
    """Upserts each asset's latest quote into `table`. A late-arriving quote never overwrites a newer one."""

    def __init__(
        self, spark: SparkSession, target: str, initial: DataFrame | None = None
    ):
        super().__init__(spark, target)
        self.table = UpsertTable(
            spark, f"{target}/state", LATEST_QUOTE, QUOTE_ORDER, initial
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return add_processing_time(drop_null_ids(stream)).select(*LATEST_QUOTE.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def finish(self) -> None:
        self.table.fold_if_cheap()


def overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the batches, overwriting the table with each one, and return its final contents."""
    writer = OverwriteWriter(spark, new_work_dir(spark, "overwritten"))
    with replay_quote_batches(spark, data_dir) as replay:
        writer.play(replay)
    return writer.table.read()


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the batches into a history table, injecting one failure just after a batch write to exercise recovery."""
    writer = AppendWriter(spark, new_work_dir(spark, "appended"))
    with replay_quote_batches(spark, data_dir) as replay:
        writer.table = FailOnceSink(
            writer.table, commit_no=len(replay.pending) // 2, after_writing=True
        )
        replay_with_recovery(writer, replay)
    return writer.table.read()


def upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the replayed batches into the current state: update existing assets, insert new ones, keep the rest."""
    writer = UpsertWriter(
        spark,
        new_work_dir(spark, "upserted"),
        read_table(spark, data_dir, "market_state"),
    )
    with replay_quote_batches(spark, data_dir) as replay:
        writer.play(replay)
    return writer.table.read()
