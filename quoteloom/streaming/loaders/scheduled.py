"""End-to-end pipeline from landed API responses to the top-100 report, with a single entry point for a scheduler."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import epoch_day, utc_day
from quoteloom.operators.parsing import drop_null_ids
from quoteloom.schemas import (
    BIGINT,
    DATE,
    INT,
    QUOTE,
    QUOTE_FIELDS,
    STRING,
    TIMESTAMP,
    single_row_df,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.database import Database
from quoteloom.sinks.relational import ReportTable, publish_reports
from quoteloom.sinks.state import SnapshotTable
from quoteloom.sinks.tables import AppendTable
from quoteloom.sources.datasets import read_table
from quoteloom.sources.replay import Replay
from quoteloom.sources.topics import Topic
from quoteloom.streaming.drills import FailOnceSink
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.loaders.current_market import (
    CURRENT_MARKET,
    CurrentMarketLoader,
)
from quoteloom.streaming.topic.producers import SnapshotProducer

REPORT = struct_schema(
    struct_schema(cap_rank=INT), QUOTE, quoted_at=TIMESTAMP, processed_at=TIMESTAMP
)
RUN_STATUS = struct_schema(
    run_no=BIGINT, attempt=INT, status=STRING, error=STRING, finished_at=TIMESTAMP
)
MAX_ATTEMPTS_PER_RUN = 2


class HistoryAndStateLoader(CurrentMarketLoader):
    """Extends `CurrentMarketLoader` to also append quotes to a `history` table partitioned by day."""

    cache_batches = True

    def __init__(
        self, spark: SparkSession, target: str, initial: DataFrame | None = None
    ):
        super().__init__(spark, target, initial)
        self.history = AppendTable(
            spark,
            f"{target}/history",
            struct_schema(CURRENT_MARKET, quote_day=DATE),
            "quote_day",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.write(
            drop_null_ids(batch_df).withColumn("quote_day", utc_day("quoted_at")),
            batch_id,
        )
        super().write_batch(batch_df, batch_id)


class ScheduledFlow(ABC):
    """Publishes new responses to a topic, loads it and writes reports. `runs` records each attempt's outcome.

    Every step resumes from its own checkpoint, so a retry does not repeat completed work.
    If no `topic` is given, a file-based topic under the target is used.
    """

    def __init__(
        self, spark: SparkSession, target: str, loader: StreamJob, topic: Topic | None
    ):
        self.spark = spark
        self.producer = SnapshotProducer(spark, f"{target}/producer", topic)
        self.loader = loader
        self.runs = AppendTable(spark, f"{target}/runs", RUN_STATUS)

    @abstractmethod
    def write_reports(self, run_no: int) -> None:
        """Refresh the reports from the loader's output. Called again on retry."""

    def run(self, responses: DataFrame) -> None:
        """Execute one scheduled run over a stream of responses, retrying once before re-raising the error."""
        last_run = self.runs.read_commit(self.runs.next_commit() - 1).first()
        run_no = last_run.run_no + 1 if last_run else 1
        for attempt in range(1, MAX_ATTEMPTS_PER_RUN + 1):
            try:
                self.producer.run(responses)
                self.loader.run(self.producer.topic.stream())
                self.write_reports(run_no)
            except Exception as error:
                self._record(
                    run_no=run_no, attempt=attempt, status="failed", error=str(error)
                )
                if attempt == MAX_ATTEMPTS_PER_RUN:
                    raise
            else:
                self._record(run_no=run_no, attempt=attempt, status="succeeded")
                return

    def _record(self, **status: object) -> None:
        self.runs.append(
            single_row_df(
                self.spark, RUN_STATUS, **status, finished_at=F.current_timestamp()
            )
        )


class MarketRefresh(ScheduledFlow):
    """Maintains the history, current state and top-100 `report`, also publishing the report to `database` if given."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        initial: DataFrame | None = None,
        topic: Topic | None = None,
        database: Database | None = None,
        table_name: str = "market_board",
    ):
        super().__init__(
            spark,
            target,
            HistoryAndStateLoader(spark, f"{target}/loader", initial),
            topic,
        )
        self.report = SnapshotTable(spark, f"{target}/top_100", REPORT)
        self.relational_report = (
            ReportTable(database, table_name, REPORT) if database else None
        )

    def write_reports(self, run_no: int) -> None:
        self.report.replace(self.loader.top_assets())
        if self.relational_report:
            publish_reports({self.relational_report: self.report.read()})


def scheduled_market_refresh(
    spark: SparkSession, data_dir: str, num_runs: int = 3
) -> DataFrame:
    """Return each asset's current state and history row count after several scheduled runs over the responses.

    To exercise recovery, the first run hits an injected failure between the history and state writes and is retried.
    """
    pipeline = MarketRefresh(
        spark,
        new_work_dir(spark, "refresh"),
        read_table(spark, data_dir, "market_state"),
    )
    pipeline.loader.state = FailOnceSink(pipeline.loader.state, commit_no=0)
    with Replay(
        read_table(spark, data_dir, "api_responses"), epoch_day("fetched_at")
    ) as replay:
        for remaining_runs in range(num_runs, 0, -1):
            for _ in range(math.ceil(len(replay.pending) / remaining_runs)):
                replay.deliver()
            pipeline.run(replay.stream())
    history_counts_df = (
        pipeline.loader.history.read()
        .groupBy("id")
        .agg(F.count("*").alias("history_rows"))
    )
    state_df = pipeline.loader.state.read().select(*QUOTE_FIELDS, "quoted_at")
    return state_df.join(history_counts_df, "id", "left").fillna({"history_rows": 0})
