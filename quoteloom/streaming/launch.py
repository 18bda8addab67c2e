"""Launch a streaming job by name, using the source and target from the caller's settings."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from quoteloom.schemas import BATCHED_QUOTE, CONSUMER_OFFSET, MARKET_STATE
from quoteloom.sinks.database import Database
from quoteloom.sinks.relational import MARKET_TABLE, DatabaseSink
from quoteloom.sources.datasets import file_stream_reader
from quoteloom.sources.responses import stream_landed_responses
from quoteloom.sources.topics import FolderTopic, KafkaTopic, Topic
from quoteloom.streaming.job import StreamJob, writer_name
from quoteloom.streaming.live.alerts import ALERT_THRESHOLD, PriceAlerts
from quoteloom.streaming.live.displays import ChangeFeed, LiveLeaderboard
from quoteloom.streaming.live.frequent import FrequentAssets
from quoteloom.streaming.live.periods import CoverageSessions, HourlyCandles
from quoteloom.streaming.live.price_check import DetailPriceCheck
from quoteloom.streaming.live.resends import ResendFilter
from quoteloom.streaming.loaders.audited import AuditedLoader
from quoteloom.streaming.loaders.current_market import CurrentMarketLoader
from quoteloom.streaming.loaders.dashboard import DashboardRefresh
from quoteloom.streaming.loaders.history import HistoryLoader
from quoteloom.streaming.loaders.policies import (
    DistinctHistoryLoader,
    FirstSeenLoader,
    MatchedOverwriteLoader,
)
from quoteloom.streaming.loaders.scheduled import MarketRefresh, ScheduledFlow
from quoteloom.streaming.topic.consumers import (
    DEFAULT_GROUP,
    FanOut,
    GroupConsumer,
    TailInspector,
    TopicArchive,
)
from quoteloom.streaming.topic.producers import SnapshotProducer, WatchedAssetProducer
from quoteloom.streaming.topic.routing import MessageRouter, Quarantine
from quoteloom.streaming.writers.database import DatabaseWriter, TopicDatabaseWriter
from quoteloom.streaming.writers.parquet import (
    AppendWriter,
    OverwriteWriter,
    UpsertWriter,
)

Job = StreamJob | FanOut | ScheduledFlow


def open_topic(spark: SparkSession, uri: str, starting: str = "earliest") -> Topic:
    """Return the topic at `uri`, either `kafka://servers/name?connector-option=value` or a directory path."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(spark, uri)
    return KafkaTopic(
        spark,
        parts.netloc,
        parts.path.lstrip("/"),
        starting,
        dict(parse_qsl(parts.query)),
    )


@dataclass(frozen=True)
class StreamSettings:
    """Source and sink settings. Each job uses only those that apply to it; see `cli` for descriptions."""

    spark: SparkSession
    source: str
    target: str
    initial: str | None = None
    jdbc_table: str | None = None
    publish_to: str | None = None
    sink_format: str = "parquet"
    group: str = DEFAULT_GROUP
    commits: str | None = None
    threshold: float = ALERT_THRESHOLD

    def stream(self, source_type: str) -> DataFrame:
        """Read the source as a stream of all `messages`, `new messages`, landed `replies` or parsed `quotes`."""
        if source_type == "new messages":
            return open_topic(self.spark, self.source, starting="latest").stream()
        if source_type == "messages":
            return open_topic(self.spark, self.source).stream()
        if source_type == "replies":
            return stream_landed_responses(self.spark, self.source)
        return file_stream_reader(self.spark, BATCHED_QUOTE).parquet(self.source)

    def open(self, job: type[Job], **options: object) -> Job:
        return job(self.spark, self.target, **options)

    def open_with_state(self, job: type[Job]) -> Job:
        return self.open(job, initial=self.initial_state())

    def open_with_database(self, job: type[Job]) -> Job:
        database = Database.configured(self.spark)
        table_name = self.jdbc_table or MARKET_TABLE
        return self.open(
            job, initial=self.initial_state(), database=database, table_name=table_name
        )

    def open_with_table(
        self, job: type[Job], *, overwrite: bool, **options: object
    ) -> Job:
        if self.jdbc_table:
            database = Database.configured(self.spark)
            writer = writer_name(self.target)
            options["table"] = DatabaseSink(
                database,
                self.jdbc_table,
                job.schema,
                overwrite=overwrite,
                writer=writer,
            )
        return self.open(job, **options)

    def open_with_topic(self, job: type[Job], **options: object) -> Job:
        topic = open_topic(self.spark, self.publish_to) if self.publish_to else None
        return self.open(
            job,
            topic=topic.create() if isinstance(topic, FolderTopic) else topic,
            **options
        )

    def open_flow(
        self, job: type[ScheduledFlow], table_option: str, **options: object
    ) -> Job:
        if self.jdbc_table:
            options |= {
                "database": Database.configured(self.spark),
                table_option: self.jdbc_table,
            }
        return self.open_with_topic(job, **options)

    def initial_state(self) -> DataFrame | None:
        return (
            self.spark.read.schema(MARKET_STATE).parquet(self.initial)
            if self.initial
            else None
        )

    def group_commits(self) -> DataFrame | None:
        return (
            self.spark.read.schema(CONSUMER_OFFSET).parquet(self.commits)
            if self.commits
            else None
        )

    def retained(self) -> DataFrame | None:
        """Return a folder topic's existing messages. Unlike Kafka, it cannot start from the latest offsets."""
        topic = open_topic(self.spark, self.source)
        return topic.read() if isinstance(topic, FolderTopic) else None


# Maps each job name to its source type and factory function.
STREAM_JOBS: dict[str, tuple[str, Callable[[StreamSettings], Job]]] = {
    "publish-snapshots": ("replies", lambda s: s.open_with_topic(SnapshotProducer)),
    "publish-watched": ("replies", lambda s: s.open_with_topic(WatchedAssetProducer)),
    "refresh": (
        "replies",
        lambda s: s.open_flow(MarketRefresh, "table_name", initial=s.initial_state()),
    ),
    "dashboard": (
        "replies",
        lambda s: s.open_flow(DashboardRefresh, "prefix", threshold=s.threshold),
    ),
    "history": ("messages", lambda s: s.open(HistoryLoader)),
    "current-market": ("messages", lambda s: s.open_with_state(CurrentMarketLoader)),
    "current-market-database": (
        "messages",
        lambda s: s.open_with_database(TopicDatabaseWriter),
    ),
    "distinct-history": (
        "messages",
        lambda s: s.open_with_table(DistinctHistoryLoader, overwrite=False),
    ),
    "first-seen": (
        "messages",
        lambda s: s.open_with_table(FirstSeenLoader, overwrite=True),
    ),
    "matched-overwrite": (
        "messages",
        lambda s: s.open_with_table(
            MatchedOverwriteLoader, overwrite=True, initial=s.initial_state()
        ),
    ),
    "audited": (
        "messages",
        lambda s: s.open_with_table(AuditedLoader, overwrite=False),
    ),
    "tail": (
        "new messages",
        lambda s: s.open(
            TailInspector, retained=s.retained(), sink_format=s.sink_format
        ),
    ),
    "fan-out": ("messages", lambda s: s.open(FanOut, sink_format=s.sink_format)),
    "consume": (
        "messages",
        lambda s: s.open(GroupConsumer, commits=s.group_commits(), group=s.group),
    ),
    "archive": ("messages", lambda s: s.open(TopicArchive)),
    "route": ("messages", lambda s: s.open(MessageRouter)),
    "quarantine": ("messages", lambda s: s.open(Quarantine)),
    "price-check": ("messages", lambda s: s.open(DetailPriceCheck)),
    "overwrite": (
        "quotes",
        lambda s: s.open_with_table(OverwriteWriter, overwrite=True),
    ),
    "append": ("quotes", lambda s: s.open_with_table(AppendWriter, overwrite=False)),
    "upsert": ("quotes", lambda s: s.open_with_state(UpsertWriter)),
    "upsert-database": ("quotes", lambda s: s.open_with_database(DatabaseWriter)),
    "change-feed": ("quotes", lambda s: s.open_with_state(ChangeFeed)),
    "live-board": ("quotes", lambda s: s.open_with_state(LiveLeaderboard)),
    "candles": ("quotes", lambda s: s.open(HourlyCandles)),
    "sessions": ("quotes", lambda s: s.open(CoverageSessions)),
    "resend-filter": ("quotes", lambda s: s.open(ResendFilter)),
    "alerts": ("quotes", lambda s: s.open(PriceAlerts, threshold=s.threshold)),
    "frequent-assets": ("quotes", lambda s: s.open(FrequentAssets)),
}


def launch(
    job_name: str, settings: StreamSettings, trigger_interval: str | None = None
) -> Job:
    """Process the available data and return the job, or keep running given a `trigger_interval` like `2 seconds`."""
    source_type, job_factory = STREAM_JOBS[job_name]
    job = job_factory(settings)
    stream_df = settings.stream(source_type)
    if trigger_interval is None:
        job.run(stream_df)
    elif isinstance(job, ScheduledFlow):
        raise ValueError("a refresh is one run; let a scheduler repeat it")
    else:
        settings.spark.streams.resetTerminated()
        job.start(stream_df, processingTime=trigger_interval)
        settings.spark.streams.awaitAnyTermination()
    return job
