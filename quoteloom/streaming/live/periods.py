"""Hourly candles and coverage sessions that late-arriving quotes can update at any time.

Each micro-batch's new quotes are merged into the stored results for the affected assets, and only
changed rows are written. To count every quote once, the jobs keep deduplication state for all quotes on disk.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import to_micros, add_micros, utc_day
from quoteloom.operators.candles import (
    CANDLE_SCHEMA,
    candles_to_ohlc,
    merge_candles,
    quotes_to_candles,
)
from quoteloom.operators.closes import PRICE_COLUMNS, select_priced_quotes
from quoteloom.operators.parsing import drop_null_ids
from quoteloom.operators.sessions import SESSION, merge_sessions, partial_sessions
from quoteloom.schemas import DATE, STRING, TIMESTAMP, struct_schema
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.state import PRESENT, UpsertTable
from quoteloom.sinks.tables import distinct_values
from quoteloom.sources.replay import replay_quote_batches
from quoteloom.streaming.arrivals import DeduplicatingJob, deduplicate_stream

SESSION_GAP = timedelta(minutes=30)
_SESSION_INPUT = ("quote_id", "id", "quoted_at")
_HOUR_KEY = struct_schema(id=STRING, hour_start=TIMESTAMP)


class HourlyCandles(DeduplicatingJob):
    """Maintains one candle per asset and UTC hour. Quotes are deduplicated by `quote_id` across batches."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        schema = struct_schema(_HOUR_KEY, CANDLE_SCHEMA, quote_day=DATE)
        self.table = UpsertTable(
            spark,
            f"{target}/candles",
            schema,
            keys=_HOUR_KEY.names,
            partition_by="quote_day",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(select_priced_quotes(stream_df))

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        new_df = quotes_to_candles(batch_df)
        stored_df = self.table.read_near(
            new_df, partitions=distinct_values(batch_df, utc_day("quoted_at"))
        ).drop("quote_day")
        merged_df = merge_candles(stored_df.unionByName(new_df), _HOUR_KEY.names)
        self.table.write(
            merged_df.withColumn("quote_day", utc_day("hour_start")), batch_no
        )

    def finish(self) -> None:
        self.table.fold_if_cheap()

    def read(self) -> DataFrame:
        return candles_to_ohlc(self.table.read(), _HOUR_KEY.names)


class CoverageSessions(DeduplicatingJob):
    """Maintains per-asset sessions of quotes at most `gap` apart, partitioned by the date of the last quote."""

    def __init__(self, spark: SparkSession, target: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, target)
        self.gap_micros = to_micros(gap)
        schema = struct_schema(SESSION, last_day=DATE)
        keys = ["id", "last_quoted_at"]
        self.table = UpsertTable(
            spark, f"{target}/sessions", schema, keys=keys, partition_by="last_day"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(drop_null_ids(stream_df).select(*_SESSION_INPUT))

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        earliest_day = batch_df.select(
            utc_day(add_micros(F.min("quoted_at"), -self.gap_micros))
        ).first()[0]
        if earliest_day is None:
            return
        stored_df = materialize(self._open_sessions(batch_df, earliest_day))
        merged_df = merge_sessions(
            stored_df.unionByName(partial_sessions(batch_df, self.gap_micros)),
            self.gap_micros,
        )
        union_df = merged_df.withColumn(PRESENT, F.lit(True)).unionByName(
            stored_df.withColumn(PRESENT, F.lit(False))
        )
        counts_df = union_df.groupBy(*SESSION.names).agg(
            F.max(PRESENT).alias(PRESENT), F.count("*").alias("sides")
        )
        changed_df = counts_df.where(F.col("sides") == 1)
        self.table.write(
            changed_df.withColumn("last_day", utc_day("last_quoted_at")), batch_no
        )

    def finish(self) -> None:
        self.table.fold_if_cheap()

    def read(self) -> DataFrame:
        return self.table.read().drop("last_day")

    def _open_sessions(self, batch_df: DataFrame, reach: date) -> DataFrame:
        days = [
            day
            for day in map(date.fromisoformat, self.table.partitions())
            if day >= reach
        ]
        return self.table.read_near(batch_df, on=["id"], partitions=days).drop(
            "last_day"
        )


def stream_hourly_candles(
    spark: SparkSession, data_dir: str, batches_per_trigger: int = 3
) -> DataFrame:
    """Replay the quote batches and return the hourly candles, including late-arriving quotes."""
    job = HourlyCandles(spark, new_work_dir(spark, "hourly-candles"))
    with replay_quote_batches(
        spark, data_dir, batches_per_trigger, PRICE_COLUMNS
    ) as replay:
        job.play(replay)
    return job.read()


def stream_coverage_sessions(
    spark: SparkSession, data_dir: str, batches_per_trigger: int = 3
) -> DataFrame:
    """Return each asset's coverage sessions, so a chart can distinguish missing data from a flat price."""
    job = CoverageSessions(spark, new_work_dir(spark, "coverage"))
    with replay_quote_batches(
        spark, data_dir, batches_per_trigger, _SESSION_INPUT
    ) as replay:
        job.play(replay)
    return job.read()
