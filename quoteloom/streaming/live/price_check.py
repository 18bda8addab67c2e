"""Reconcile detail document prices against snapshot prices."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.amounts import is_positive
from quoteloom.functions.times import to_micros, add_micros, utc_day
from quoteloom.operators.asof import asof_join
from quoteloom.operators.parsing import detail_documents, snapshot_quotes, drop_null_ids
from quoteloom.schemas import (
    DATE,
    DOUBLE,
    INT,
    MESSAGE_ADDRESS,
    MESSAGE_ORDER,
    STRING,
    TIMESTAMP,
    conform_to_schema,
    struct_schema,
)
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.state import UpsertTable
from quoteloom.sinks.tables import AppendTable
from quoteloom.sources.datasets import stream_table
from quoteloom.streaming.job import MicroBatchJob

_PRICE_ONLY_QUOTE = struct_schema(id=STRING, current_price=DOUBLE)
_PRICE_ONLY_DOCUMENT = struct_schema(
    id=STRING, market_data=struct_schema(current_price=struct_schema(usd=DOUBLE))
)

SNAPSHOT_PRICE = struct_schema(
    MESSAGE_ADDRESS, _PRICE_ONLY_QUOTE, pos=INT, msg_ts=TIMESTAMP, msg_day=DATE
)
DETAIL_PRICE = struct_schema(
    MESSAGE_ADDRESS, msg_ts=TIMESTAMP, id=STRING, detail_price=DOUBLE
)
PRICE_PAIR = struct_schema(
    DETAIL_PRICE,
    snapshot_ts=TIMESTAMP,
    snapshot_price=DOUBLE,
    price_ratio=DOUBLE,
    msg_day=DATE,
)


class DetailPriceCheck(MicroBatchJob):
    """Maintains `pairs`: each detail document joined to the asset's latest preceding snapshot price within `tolerance`.

    Either side can arrive first and be arbitrarily late, which rules out a watermarked stream-stream join.
    Both sides are stored, and each micro-batch recomputes the as-of join for the time range it can affect.
    """

    cache_batches = True

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        tolerance: timedelta = timedelta(seconds=60),
    ):
        super().__init__(spark, target)
        if not timedelta(0) <= tolerance <= timedelta(days=1):
            raise ValueError("the tolerance must be between zero and one day")
        self.tolerance_micros = to_micros(tolerance)
        self.prices = AppendTable(
            spark, f"{target}/snapshot_prices", SNAPSHOT_PRICE, "msg_day"
        )
        self.pairs = UpsertTable(
            spark,
            f"{target}/pairs",
            PRICE_PAIR,
            keys=MESSAGE_ORDER,
            partition_by="msg_day",
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        prices_df = drop_null_ids(snapshot_quotes(batch_df, _PRICE_ONLY_QUOTE)).where(
            is_positive("current_price")
        )
        self.prices.write(prices_df.withColumn("msg_day", utc_day("msg_ts")), batch_no)
        start, end, days = self._affected(batch_df)
        if not days:
            return
        stored_df = self.pairs.read(days)
        details_df = conform_to_schema(
            stored_df.where(_msg_ts_between(start, end)), DETAIL_PRICE
        ).union(_detail_prices(batch_df))
        candidates_df = self.prices.read(
            [*days, *[day - timedelta(days=1) for day in days]]
        )
        pairs_df = self._pair(
            materialize(details_df),
            candidates_df.where(_msg_ts_between(start - self.tolerance_micros, end)),
        )
        self.pairs.write(pairs_df, batch_no)
        self.prices.merge_commits(days)

    def finish(self) -> None:
        self.pairs.fold_if_cheap()

    def read(self) -> DataFrame:
        return self.pairs.read().drop("msg_day")

    def _affected(self, batch_df: DataFrame) -> tuple[int, int, list[date]]:
        """Return the time range (in epoch microseconds) and the days in which a batch can add or update a pair."""
        window_end = add_micros("msg_ts", self.tolerance_micros)
        days = F.array_union(
            F.collect_set(utc_day("msg_ts")), F.collect_set(utc_day(window_end))
        )
        return batch_df.select(
            F.min(F.unix_micros("msg_ts")), F.max(F.unix_micros(window_end)), days
        ).first()

    def _pair(self, details_df: DataFrame, prices_df: DataFrame) -> DataFrame:
        joined_df = asof_join(
            details_df,
            prices_df,
            ["id"],
            [*MESSAGE_ORDER, "pos"],
            self.tolerance_micros,
        )
        return joined_df.select(
            *DETAIL_PRICE.names,
            F.col("event.msg_ts").alias("snapshot_ts"),
            F.col("event.current_price").alias("snapshot_price"),
            (F.col("detail_price") / F.col("event.current_price")).alias("price_ratio"),
            utc_day("msg_ts").alias("msg_day"),
        )


def _detail_prices(messages_df: DataFrame) -> DataFrame:
    details_df = detail_documents(messages_df, _PRICE_ONLY_DOCUMENT)
    return conform_to_schema(
        details_df.withColumn("detail_price", F.col("market_data.current_price.usd")),
        DETAIL_PRICE,
    )


def _msg_ts_between(start_micros: int, end_micros: int) -> Column:
    return F.col("msg_ts").between(
        F.timestamp_micros(F.lit(start_micros)), F.timestamp_micros(F.lit(end_micros))
    )


def stream_detail_price_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each detail document's price alongside the latest preceding snapshot price."""
    job = DetailPriceCheck(spark, target or new_work_dir(spark, "price-check"))
    job.run(stream_table(spark, data_dir, "topic_messages"))
    return job.read()
