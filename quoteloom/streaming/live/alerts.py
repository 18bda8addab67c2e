"""Price alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.anchors import find_anchor_moves
from quoteloom.operators.closes import PRICE_COLUMNS, select_priced_quotes
from quoteloom.operators.joins import lookup_join
from quoteloom.schemas import (
    BIGINT,
    DOUBLE,
    QUOTE_ORDER,
    STRING,
    TIMESTAMP,
    struct_schema,
)
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.state import UpsertTable
from quoteloom.sinks.tables import AppendTable
from quoteloom.sources.replay import replay_quote_batches
from quoteloom.streaming.job import MicroBatchJob

ALERT_THRESHOLD = 0.05
ALERT = struct_schema(
    quote_id=BIGINT,
    id=STRING,
    quoted_at=TIMESTAMP,
    current_price=DOUBLE,
    anchor_price=DOUBLE,
    relative_change=DOUBLE,
)
ANCHOR_PRICE = struct_schema(id=STRING, anchor_price=DOUBLE, handled_until=TIMESTAMP)


class PriceAlerts(MicroBatchJob):
    """Appends to `alerts` whenever a price has moved by `threshold` since the asset's last alert.

    An asset's first quote only initializes its anchor price. Quotes older than one already processed are ignored.
    """

    def __init__(
        self, spark: SparkSession, target: str, threshold: float = ALERT_THRESHOLD
    ):
        super().__init__(spark, target)
        self.threshold = threshold
        self.alerts = AppendTable(spark, f"{target}/alerts", ALERT)
        self.anchors = UpsertTable(spark, f"{target}/anchors", ANCHOR_PRICE)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_priced_quotes(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        joined_df = lookup_join(
            batch_df, materialize(self.anchors.read_near(batch_df)), ["id"]
        )
        on_time_df = joined_df.where(
            F.isnull("handled_until") | (F.col("quoted_at") >= F.col("handled_until"))
        )
        quotes_df = materialize(
            on_time_df.select(*batch_df.columns, "anchor_price").distinct()
        )
        moves_df = find_anchor_moves(quotes_df, self.threshold)
        change = F.col("current_price") / F.col("anchor_price") - 1
        # Write alerts first so a retry never computes them from anchors this batch has already updated.
        self.alerts.write(
            moves_df.where(F.isnotnull("anchor_price")).withColumn(
                "relative_change", change
            ),
            batch_no,
        )
        self.anchors.write(
            _updated_anchors(quotes_df, self.alerts.read_commit(batch_no)), batch_no
        )

    def finish(self) -> None:
        self.anchors.fold_if_cheap()


def _updated_anchors(quotes_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Return each asset's anchor: its latest alert price, falling back to its existing anchor, then its first price."""
    combined_df = quotes_df.unionByName(alerts_df, allowMissingColumns=True)
    sort_key = F.struct(*QUOTE_ORDER)
    last_alert_price = F.max_by(
        "current_price", F.when(F.isnotnull("relative_change"), sort_key)
    )
    anchor_price = F.coalesce(
        last_alert_price, F.max("anchor_price"), F.min_by("current_price", sort_key)
    )
    return combined_df.groupBy("id").agg(
        anchor_price.alias("anchor_price"), F.max("quoted_at").alias("handled_until")
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Replay the quote batches and return the resulting price alerts."""
    job = PriceAlerts(spark, new_work_dir(spark, "price-alerts"), threshold)
    with replay_quote_batches(spark, data_dir, columns=PRICE_COLUMNS) as replay:
        job.play(replay)
    return job.alerts.read()
