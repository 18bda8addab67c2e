"""The main loader, which upserts snapshots from the topic into the current state of every asset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.payloads import has_snapshot_key
from quoteloom.operators.parsing import (
    INGEST_METRICS,
    accounted_quotes,
    ingest_metric_aggregates,
    add_processing_time,
    drop_null_ids,
)
from quoteloom.operators.ranking import LEADERBOARD_SIZE, top_by_cap
from quoteloom.schemas import (
    INT,
    MARKET_STATE,
    MESSAGE_ADDRESS,
    QUOTE_FIELDS,
    TIMESTAMP,
    TOPIC_QUOTE_ORDER,
    struct_schema,
)
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.state import UpsertTable
from quoteloom.sinks.tables import AppendTable
from quoteloom.sources.datasets import read_table, stream_table
from quoteloom.streaming.job import MicroBatchJob

CURRENT_MARKET = struct_schema(
    MARKET_STATE, MESSAGE_ADDRESS, pos=INT, quoted_at=TIMESTAMP
)


class CurrentMarketLoader(MicroBatchJob):
    """Upserts each asset's latest quote into `state` and records per-batch ingest and drop counts in `intake`.

    Each row stores its source position in the topic, so late and duplicate messages leave the state unchanged.
    """

    def __init__(
        self, spark: SparkSession, target: str, initial: DataFrame | None = None
    ):
        super().__init__(spark, target)
        self.state = UpsertTable(
            spark, f"{target}/state", CURRENT_MARKET, TOPIC_QUOTE_ORDER, initial
        )
        self.intake = AppendTable(spark, f"{target}/intake", INGEST_METRICS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return add_processing_time(
            accounted_quotes(stream_df.where(has_snapshot_key()))
        ).withColumnRenamed("msg_ts", "quoted_at")

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        # Aggregate for both tables in a single pass over the payloads, materializing only one row per id.
        latest_quote = F.max_by(
            F.struct(*batch_df.drop("id").columns), F.struct(*TOPIC_QUOTE_ORDER)
        )
        agg_df = materialize(
            batch_df.groupBy("id").agg(
                latest_quote.alias("newest"), *ingest_metric_aggregates()
            )
        )
        self.state.write(drop_null_ids(agg_df).select("id", "newest.*"), batch_no)
        self.intake.write(
            agg_df.agg(
                *[F.sum(name).alias(name) for name in INGEST_METRICS.names]
            ).fillna(0),
            batch_no,
        )

    def finish(self) -> None:
        self.state.fold_if_cheap()

    def top_assets(self, limit: int = LEADERBOARD_SIZE) -> DataFrame:
        """Return the current top assets by market cap. `quoted_at` is null for initial rows that were never updated."""
        return top_by_cap(self.state.read(), limit).select(
            "cap_rank", *QUOTE_FIELDS, "quoted_at", "processed_at"
        )


def load_current_market(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each asset's latest snapshot quote and return the top 100 assets by market cap."""
    initial = read_table(spark, data_dir, "market_state")
    loader = CurrentMarketLoader(
        spark, target or new_work_dir(spark, "current-market"), initial
    )
    loader.run(stream_table(spark, data_dir, "topic_messages"))
    return loader.top_assets()
