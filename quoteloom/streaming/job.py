"""Base classes for streaming jobs, providing checkpointing, three run modes and micro-batch logging."""

import hashlib
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quoteloom.schemas import MESSAGE, empty_df
from quoteloom.session import new_work_dir
from quoteloom.sources.replay import Replay

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A restartable job that stores its checkpoint and tables under the `target` directory.

    A job created with the same target resumes from that checkpoint.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer configured for the job's sink."""

    def settings(self) -> Mapping[str, str]:
        """Return default Spark settings for the query. Values set on the session take precedence."""
        return {}

    def checkpoint(self) -> str:
        """Return the job's checkpoint location."""
        return f"{self.target}/checkpoint"

    def finish(self) -> None:
        """Clean up after `run` or `play`, since the job may then be idle for a while."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = self.writer(stream_df).option("checkpointLocation", self.checkpoint())
        with _session_defaults(self.spark, self.settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then return."""
        self.start(stream_df, availableNow=True).awaitTermination()
        self.finish()

    def play(self, replay: Replay, deliveries: int | None = None) -> None:
        """Process a replay's pending batches as one micro-batch each, stopping after `deliveries` if given."""
        query = self.start(replay.stream())
        try:
            catch_up(query)
            for _ in replay.pending[:deliveries]:
                replay.deliver()
                catch_up(query)
        finally:
            query.stop()
        self.finish()


class MicroBatchJob(StreamJob):
    """A job that writes each micro-batch through `foreachBatch`.

    An error fails the batch and stops the job, and Spark reprocesses the same batch after a
    restart. `write_batch` must therefore be idempotent, as writes to the tables in `sinks` are.
    """

    # Set to "update" or "complete" by jobs whose `transform` aggregates.
    output_mode = "append"
    # Set by jobs that read a batch more than once.
    cache_batches = False

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the transformed stream."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )

    def _process(self, batch_df: DataFrame, batch_no: int) -> None:
        job_name = type(self).__name__
        log.info("%s: batch %d started", job_name, batch_no)
        try:
            if self.output_mode != "append":
                # Materialize the batch: Spark commits aggregation state only once it is fully
                # consumed, and a sink that already committed this batch would skip reading it.
                batch_df.persist().count()
            elif self.cache_batches:
                batch_df.persist()
            self.write_batch(batch_df, batch_no)
        except Exception as error:
            log.error("%s: batch %d failed: %s", job_name, batch_no, error)
            raise
        finally:
            batch_df.unpersist()
        log.info("%s: batch %d written", job_name, batch_no)


class MessageView(StreamJob):
    """Appends a stateless view of the topic to a built-in Spark sink: a file format, `memory` or `console`."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        view: Callable[[DataFrame], DataFrame],
        sink_format: str = "parquet",
        partition_by: str | None = None,
    ):
        super().__init__(spark, target)
        self.view = view
        self.sink_format = sink_format
        self.partition_by = partition_by
        self._memory_table = f"quoteloom_{writer_name(target)}"

    def checkpoint(self) -> str:
        """Return the checkpoint location. A memory sink starts empty, so it gets a new one to reprocess the input."""
        return (
            new_work_dir(self.spark, "memory-sink")
            if self.sink_format == "memory"
            else super().checkpoint()
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.view(stream_df).writeStream.format(self.sink_format)
        if self.sink_format == "console":
            return writer.option("truncate", "false")
        if self.sink_format == "memory":
            return writer.queryName(self._memory_table)
        writer = writer.option("path", f"{self.target}/rows")
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def read(self) -> DataFrame:
        """Read the rows written to a file or memory sink."""
        if self.sink_format == "console":
            raise ValueError("what went to the console cannot be read back")
        if self.sink_format == "memory":
            return self.spark.table(self._memory_table)
        schema = self.view(empty_df(self.spark, MESSAGE)).schema
        return (
            self.spark.read.format(self.sink_format)
            .schema(schema)
            .load(f"{self.target}/rows")
        )


def writer_name(target: str) -> str:
    """Derive a stable writer ID from `target` to scope the job's batch numbers in a shared topic or table."""
    return hashlib.sha256(target.rstrip("/").encode()).hexdigest()[:16]


def catch_up(query: StreamingQuery) -> None:
    """Wait until a running query has processed everything that arrived before this call."""
    # The first call can return early if a source poll started before the data arrived.
    query.processAllAvailable()
    query.processAllAvailable()


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a starting query inherits them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
