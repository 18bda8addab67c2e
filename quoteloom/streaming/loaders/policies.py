"""Loaders with write policies other than upsert. They ignore message keys, so detail messages are parsed as quotes.

Each writes to a Parquet table under its target by default, or to any `table` matching its `schema`, such as a
`DatabaseSink`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import utc_day
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.parsing import (
    parse_message_quotes,
    add_processing_time,
    drop_null_ids,
)
from quoteloom.schemas import (
    BOOLEAN,
    DATE,
    INT,
    MESSAGE_ADDRESS,
    MESSAGE_ORDER,
    QUOTE,
    QUOTE_FIELDS,
    TIMESTAMP,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.state import SnapshotTable
from quoteloom.sinks.tables import INITIAL_COMMIT, AppendTable, Sink
from quoteloom.sources.datasets import read_table, stream_table
from quoteloom.sources.replay import replay_topic_by_day
from quoteloom.streaming.arrivals import DeduplicatingJob, deduplicate_stream
from quoteloom.streaming.job import MicroBatchJob

MATCHED_QUOTE = struct_schema(
    MESSAGE_ADDRESS,
    struct_schema(pos=INT),
    QUOTE,
    was_stored=BOOLEAN,
    last_updated=TIMESTAMP,
)


class DistinctHistoryLoader(DeduplicatingJob):
    """Appends quotes deduplicated on all six quote fields. A quote that reverts to earlier values is a duplicate."""

    schema = QUOTE

    def __init__(self, spark: SparkSession, target: str, table: Sink | None = None):
        super().__init__(spark, target)
        self.table = table or AppendTable(spark, f"{target}/history", self.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            drop_null_ids(parse_message_quotes(stream)).select(*QUOTE_FIELDS)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)


class FirstSeenLoader(DeduplicatingJob):
    """Overwrites the table with the assets first seen in each micro-batch, even if there are none."""

    schema = struct_schema(QUOTE, batch_day=DATE, processed_at=TIMESTAMP)

    def __init__(self, spark: SparkSession, target: str, table: Sink | None = None):
        super().__init__(spark, target)
        self.table = table or SnapshotTable(spark, f"{target}/first_seen", self.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        first_seen_df = deduplicate_stream(
            drop_null_ids(parse_message_quotes(stream)),
            keys=["id"],
            order=[*MESSAGE_ORDER, "pos"],
        )
        return add_processing_time(
            first_seen_df.select(*QUOTE_FIELDS, utc_day("msg_ts").alias("batch_day"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)


class MatchedOverwriteLoader(MicroBatchJob):
    """Flags each quote whose id already exists in the table, then overwrites the table with the micro-batch.

    This is not an upsert: ids missing from a batch are lost. Column names are stored in upper case.
    """

    schema = struct_schema(
        **{field.name.upper(): field.dataType for field in MATCHED_QUOTE}
    )
    cache_batches = True

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        initial: DataFrame | None = None,
        table: Sink | None = None,
    ):
        super().__init__(spark, target)
        self.table = table or SnapshotTable(spark, f"{target}/last_batch", self.schema)
        if initial is not None:
            self.table.write(
                initial.withColumnRenamed("processed_at", "last_updated"),
                INITIAL_COMMIT,
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return add_processing_time(
            drop_null_ids(parse_message_quotes(stream)), "last_updated"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_ids_df = (
            self.table.read()
            .select(F.col("ID").alias("id"), F.lit(True).alias("was_stored"))
            .distinct()
        )
        self.table.write(
            lookup_join(batch_df, existing_ids_df, ["id"]).fillna(
                {"was_stored": False}
            ),
            batch_id,
        )


def load_distinct_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a quote history without the duplicates caused by polling faster than prices change."""
    loader = DistinctHistoryLoader(
        spark, target or new_work_dir(spark, "distinct-history")
    )
    loader.run(stream_table(spark, data_dir, "topic_messages"))
    return loader.table.read()


def load_first_seen_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic day by day and return the assets first seen on the last day."""
    loader = FirstSeenLoader(spark, new_work_dir(spark, "first-seen"))
    with replay_topic_by_day(spark, data_dir) as replay:
        loader.play(replay)
    return loader.table.read()


def load_matched_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic day by day and return the last day's quotes, flagging ids found in the previous snapshot."""
    loader = MatchedOverwriteLoader(
        spark,
        new_work_dir(spark, "matched"),
        read_table(spark, data_dir, "market_state"),
    )
    with replay_topic_by_day(spark, data_dir) as replay:
        loader.play(replay)
    return loader.table.read().toDF(*MATCHED_QUOTE.names)
