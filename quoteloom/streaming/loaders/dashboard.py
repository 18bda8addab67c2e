"""End-to-end scheduled pipeline from API responses through the topic and history to dashboard reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import epoch_day, utc_day
from quoteloom.operators.candles import (
    CANDLE_SCHEMA,
    candles_to_ohlc,
    merge_candles,
    quotes_to_candles,
)
from quoteloom.operators.closes import select_priced_quotes
from quoteloom.operators.ranking import top_by_cap
from quoteloom.schemas import (
    DATE,
    LATEST_QUOTE,
    QUOTE_ORDER,
    STRING,
    empty_df,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.database import Database
from quoteloom.sinks.relational import ReportTable, publish_reports
from quoteloom.sinks.state import UpsertTable
from quoteloom.sinks.tables import COMMIT, AppendTable, distinct_values
from quoteloom.sources.datasets import read_table
from quoteloom.sources.replay import Replay
from quoteloom.sources.topics import Topic
from quoteloom.streaming.drills import FailOnceSink
from quoteloom.streaming.live.alerts import ALERT_THRESHOLD, PriceAlerts
from quoteloom.streaming.loaders.history import HistoryLoader
from quoteloom.streaming.loaders.scheduled import REPORT, ScheduledFlow

_DAY_KEY = struct_schema(id=STRING, report_day=DATE)


class ReportingLoader(HistoryLoader):
    """Loads each batch into the history, then updates daily `candles`, price alerts and the current `state`."""

    def __init__(
        self, spark: SparkSession, target: str, threshold: float = ALERT_THRESHOLD
    ):
        super().__init__(spark, target)
        schema = struct_schema(_DAY_KEY, CANDLE_SCHEMA)
        self.candles = UpsertTable(
            spark,
            f"{target}/candles",
            schema,
            keys=_DAY_KEY.names,
            partition_by="report_day",
        )
        self.alerting = PriceAlerts(spark, target, threshold)
        self.state = UpsertTable(spark, f"{target}/state", LATEST_QUOTE, QUOTE_ORDER)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        super().write_batch(batch_df, batch_no)
        # Cache the stored quotes in place of the parsed batch so all reports share a single read.
        batch_df.unpersist()
        quotes_df = (
            self.history.read_commit(batch_no)
            .select(*LATEST_QUOTE.names, "quote_day")
            .persist()
        )
        try:
            # On a retry, skip tables that already committed this batch, as they would discard the result.
            if not self.candles.has(batch_no):
                self._write_candles(quotes_df, batch_no)
            if not self.alerting.anchors.has(batch_no):
                self.alerting.write_batch(self.alerting.transform(quotes_df), batch_no)
            self.state.write(quotes_df, batch_no)
        finally:
            quotes_df.unpersist()

    def finish(self) -> None:
        self.candles.fold()

    def _write_candles(self, quotes_df: DataFrame, batch_no: int) -> None:
        ticks_df = quotes_to_candles(select_priced_quotes(quotes_df))
        new_df = ticks_df.withColumn("report_day", utc_day("hour_start")).drop(
            "hour_start"
        )
        stored_df = self.candles.read_near(
            new_df, partitions=distinct_values(quotes_df, "quote_day")
        )
        self.candles.write(
            merge_candles(stored_df.unionByName(new_df), _DAY_KEY.names), batch_no
        )


class DashboardRefresh(ScheduledFlow):
    """Maintains candles and alerts, and commits each run's top 100 assets to `boards` under the run number.

    If `database` is set, the reports are also published to `<prefix>_candles`, `<prefix>_alerts` and
    `<prefix>_board` in a single transaction that writes only from the earliest changed day onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        topic: Topic | None = None,
        database: Database | None = None,
        prefix: str = "dashboard",
        threshold: float = ALERT_THRESHOLD,
    ):
        super().__init__(
            spark, target, ReportingLoader(spark, f"{target}/loader", threshold), topic
        )
        self.database, self.prefix = database, prefix
        self.boards = AppendTable(spark, f"{target}/boards", REPORT)
        # High-water mark: this table's latest commit number is the last history commit published to the database.
        self.sent = AppendTable(spark, f"{target}/sent", _DAY_KEY)

    def write_reports(self, run_no: int) -> None:
        self.boards.write(top_by_cap(self.loader.state.read()), run_no)
        if self.database:
            reports = {
                "candles": self.candles(),
                "alerts": self.alerts(),
                "board": self.boards.read_commit(run_no),
            }
            tables = {
                ReportTable(self.database, f"{self.prefix}_{name}", df.schema): df
                for name, df in reports.items()
            }
            publish_reports(
                tables,
                (
                    None
                    if any(table.is_empty() for table in tables)
                    else self._oldest_unsent_day()
                ),
            )
            self.sent.write(
                empty_df(self.spark, _DAY_KEY), self.loader.history.next_commit() - 1
            )

    def candles(self) -> DataFrame:
        """Return one candle per asset and `report_day`."""
        return candles_to_ohlc(self.loader.candles.read(), _DAY_KEY.names)

    def alerts(self) -> DataFrame:
        """Return all alerts raised so far, each with its `report_day`."""
        return self.loader.alerting.alerts.read().withColumn(
            "report_day", utc_day("quoted_at")
        )

    def _oldest_unsent_day(self) -> date:
        unpublished_df = self.loader.history.read_with_commits().where(
            F.col(COMMIT) >= self.sent.next_commit()
        )
        return min(distinct_values(unpublished_df, "quote_day"), default=date.max)


def refresh_dashboard_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one refresh per day of API responses and return each asset's daily candle, alert count and leaderboard rank.

    A failure is injected into the first run between the alert and state writes, and the run is retried.
    """
    refresh = DashboardRefresh(spark, new_work_dir(spark, "dashboard"))
    refresh.loader.state = FailOnceSink(refresh.loader.state, commit_no=0)
    with Replay(
        read_table(spark, data_dir, "api_responses"), epoch_day("fetched_at")
    ) as replay:
        run_days = F.lit(replay.pending).cast("array<int>")
        while replay.pending:
            replay.deliver()
            refresh.run(replay.stream())
    run_day = F.date_from_unix_date(
        F.get(run_days, F.col(COMMIT).cast("int") - 1)
    ).alias("report_day")
    ranks_df = refresh.boards.read_with_commits().select("id", run_day, "cap_rank")
    alerts_df = (
        refresh.alerts().groupBy(*_DAY_KEY.names).agg(F.count("*").alias("alerts"))
    )
    ohlc_df = refresh.candles().withColumnRenamed("quotes", "prices")
    return (
        ohlc_df.join(alerts_df, _DAY_KEY.names, "left")
        .fillna({"alerts": 0})
        .join(ranks_df, _DAY_KEY.names, "left")
    )
