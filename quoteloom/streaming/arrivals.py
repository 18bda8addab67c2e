"""Stateful deduplication over the entire lifetime of a stream."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.parsing import add_processing_time
from quoteloom.session import is_local_mode
from quoteloom.streaming.job import MicroBatchJob

# State grows with the input, and the default state store would hold all of it on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None, order: Sequence[str] = ()
) -> DataFrame:
    """Emit one row per key: the first by `order` in the first micro-batch containing that key.

    Without `keys`, deduplicate on all columns. Streaming `dropDuplicates` would send every row of a
    hot key to one task, whereas an aggregation reduces them before the shuffle. In update mode it emits
    the keys in the current batch, and a key is new if its minimum and maximum batch times are equal.
    """
    keys = list(keys or stream_df.columns)
    value_cols = [name for name in stream_df.columns if name not in keys]
    first_row = (
        [F.min_by(F.struct(*value_cols), F.struct(*order)).alias("first")]
        if value_cols
        else []
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    first_seen_df = (
        add_processing_time(stream_df, "batch_time")
        .groupBy(*keys)
        .agg(is_new, *first_row)
        .where("is_new")
    )
    return first_seen_df.select(
        *[name if name in keys else f"first.{name}" for name in stream_df.columns]
    )


class DeduplicatingJob(MicroBatchJob):
    """Base class for jobs whose `transform` uses `deduplicate_stream`."""

    output_mode = "update"

    def settings(self) -> Mapping[str, str]:
        if not is_local_mode(self.spark):
            return ROCKSDB_STATE_SETTINGS
        # Each shuffle partition has its own state store, so the default of 200 only adds overhead in local mode.
        return {
            **ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
        }
