"""Start, stop and monitor loaders for a management view."""

from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent, StreamingQueryProgress

from quoteloom.folders import Folder
from quoteloom.operators.parsing import add_processing_time
from quoteloom.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    TIMESTAMP,
    empty_df,
    single_row_df,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import AppendTable
from quoteloom.sources.replay import replay_topic_by_day
from quoteloom.streaming.job import StreamJob, catch_up
from quoteloom.streaming.loaders.current_market import CurrentMarketLoader
from quoteloom.streaming.loaders.policies import DistinctHistoryLoader

LOADER_STATUS = struct_schema(
    observation_no=BIGINT,
    loader=STRING,
    state=STRING,
    batches=BIGINT,
    messages_read=BIGINT,
    messages_per_second=DOUBLE,
    backlog=BIGINT,
    error=STRING,
    observed_at=TIMESTAMP,
)
_TOTALS = struct_schema(batches=BIGINT, messages=BIGINT, seconds=DOUBLE)
_METRIC = "monitored_input"
_EVENT_SECONDS = 10


class _MonitoredLoader(StreamingQueryListener):
    """Listens to a loader's current query and persists its running totals, keyed by batch id."""

    def __init__(
        self, query: StreamingQuery, checkpoint: Folder, progress_table: AppendTable
    ):
        self.query = query
        self.checkpoint = checkpoint
        self.progress = progress_table
        self._unstored = progress_table.next_commit()
        self._storing = Condition()
        self.totals = tuple(
            progress_table.read_commit(self._unstored - 1).first() or (0, 0, 0.0)
        )

    def onQueryStarted(self, event: object) -> None:
        """No-op: nothing has been read yet."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.id) == self.query.id:
            missed_updates = (
                self.query.recentProgress
                if event.progress.batchId > self._unstored
                else []
            )
            self._store(
                [
                    *(
                        update
                        for update in missed_updates
                        if update.batchId < event.progress.batchId
                    ),
                    event.progress,
                ]
            )

    def onQueryTerminated(self, event: object) -> None:
        """No-op: the last batch has already emitted its own progress event."""

    def tally(self) -> None:
        """Wait for the progress events of batches committed in the checkpoint, then update the totals.

        A batch that ran without the listener attached has no event, so the wait has a timeout.
        """
        with self._storing:
            self._storing.wait_for(
                lambda: not (self.checkpoint / f"commits/{self._unstored}").exists(),
                _EVENT_SECONDS,
            )
        self._store(self.query.recentProgress)

    def _store(self, progress_updates: list[StreamingQueryProgress]) -> None:
        with self._storing:
            for update in progress_updates:
                if (
                    update.batchId >= self._unstored
                    and _METRIC in update.observedMetrics
                ):
                    deltas = (
                        1,
                        update.observedMetrics[_METRIC].messages,
                        update.batchDuration / 1000,
                    )
                    totals = {
                        name: total + delta
                        for name, total, delta in zip(
                            _TOTALS.names, self.totals, deltas
                        )
                    }
                    self.progress.write(
                        single_row_df(self.progress.spark, _TOTALS, **totals),
                        update.batchId,
                    )
                    self.totals, self._unstored = (
                        tuple(totals.values()),
                        update.batchId + 1,
                    )
            self._storing.notify_all()

    def status(self, published: int) -> dict[str, object]:
        self.tally()
        (batch_count, message_count, duration_seconds), error = (
            self.totals,
            self.query.exception(),
        )
        return {
            "state": (
                "running" if self.query.isActive else "failed" if error else "stopped"
            ),
            "batches": batch_count,
            "messages_read": message_count,
            "messages_per_second": (
                message_count / duration_seconds if duration_seconds else None
            ),
            "backlog": max(published - message_count, 0),
            "error": str(error) if error else None,
        }


class LoaderMonitor:
    """Runs named loaders in the background and records their progress in the `status` table.

    Totals are persisted after every batch, so they survive a monitor restart and do not depend on the polling interval.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.status = AppendTable(spark, path, LOADER_STATUS)
        self._loaders: dict[str, _MonitoredLoader] = {}

    def start(
        self, name: str, loader: StreamJob, messages: DataFrame, **trigger: str | bool
    ) -> None:
        """Start or restart a loader."""
        if name in self._loaders:
            self.stop(name)
        query = loader.start(
            messages.observe(_METRIC, F.count("*").alias("messages")), **trigger
        )
        progress_table = AppendTable(
            self.spark, f"{self.status.folder.path}/_progress/{query.id}", _TOTALS
        )
        self._loaders[name] = _MonitoredLoader(
            query, Folder(self.spark, loader.checkpoint()), progress_table
        )
        self.spark.streams.addListener(self._loaders[name])

    def stop(self, *names: str) -> None:
        """Stop the named loaders, or all loaders if no names are given."""
        for listener in map(self._loaders.__getitem__, names or self._loaders):
            listener.query.stop()
            self.spark.streams.removeListener(listener)
            listener.tally()

    def catch_up(self) -> None:
        """Block until the running loaders have processed all published messages."""
        for listener in self._loaders.values():
            if listener.query.isActive:
                catch_up(listener.query)

    def observe(self, published: int) -> None:
        """Record each loader's status. Backlog is the `published` message count minus the messages read."""
        commit_no = self.status.next_commit()
        status_df = empty_df(self.spark, LOADER_STATUS)
        for name, listener in self._loaders.items():
            status = listener.status(published)
            status_df = status_df.union(
                single_row_df(
                    self.spark,
                    LOADER_STATUS,
                    observation_no=commit_no,
                    loader=name,
                    **status,
                )
            )
        self.status.write(add_processing_time(status_df, "observed_at"), commit_no)


def monitor_running_loaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, throughput and backlog of two loaders during a replay in which one is paused and resumed."""
    target = new_work_dir(spark, "monitored")
    replay = replay_topic_by_day(spark, data_dir, days_at_once=2)
    history_loader = DistinctHistoryLoader(spark, f"{target}/distinct_history")
    monitor = LoaderMonitor(spark, f"{target}/status")

    def deliver_and_observe(num_deliveries: int) -> None:
        for _ in replay.pending[:num_deliveries]:
            replay.deliver()
            monitor.catch_up()
            monitor.observe(replay.read().count())

    with replay:
        try:
            monitor.start(
                "current_market",
                CurrentMarketLoader(spark, f"{target}/current_market"),
                replay.stream(),
            )
            monitor.start("distinct_history", history_loader, replay.stream())
            deliver_and_observe(1)
            monitor.stop("distinct_history")
            deliver_and_observe(len(replay.pending))
            monitor.start("distinct_history", history_loader, replay.stream())
            monitor.catch_up()
        finally:
            monitor.stop()
        monitor.observe(replay.read().count())
    return monitor.status.read()
