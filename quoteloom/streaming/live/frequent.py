"""Find the most frequently quoted assets (heavy hitters) using a fixed-size sketch."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.parsing import drop_null_ids
from quoteloom.schemas import BIGINT, STRING, struct_schema
from quoteloom.session import new_work_dir
from quoteloom.sinks.state import SnapshotTable
from quoteloom.sources.replay import replay_quote_batches
from quoteloom.streaming.job import MicroBatchJob

FREQUENT_ASSET = struct_schema(id=STRING, estimated_rows=BIGINT, total_rows=BIGINT)


class FrequentAssets(MicroBatchJob):
    """Maintains `table` with every id that accounts for at least `share` of all rows, and none below `0.8 * share`.

    The query's only state is one frequent-items sketch. With `n` counters, the count error is at
    most 3.5 / n of the total rows; the sketch is sized to keep that under a tenth of `share`.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, target: str, share: float = 0.01):
        super().__init__(spark, target)
        self.share = share
        self.table = SnapshotTable(spark, f"{target}/frequent", FREQUENT_ASSET)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        num_candidates = math.ceil(1 / (0.8 * self.share))
        num_counters = math.ceil(3.5 / (0.1 * self.share))
        top_k = F.call_function(
            "approx_top_k", "id", F.lit(num_candidates), F.lit(num_counters)
        )
        return drop_null_ids(stream_df).agg(
            top_k.alias("leaders"), F.count("*").alias("total_rows")
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        top_k_df = batch_df.select(
            F.inline("leaders").alias("id", "estimated_rows"), "total_rows"
        )
        self.table.write(
            top_k_df.where(
                F.col("estimated_rows") >= 0.9 * self.share * F.col("total_rows")
            ),
            batch_no,
        )


def approx_most_quoted_assets(
    spark: SparkSession, data_dir: str, batches_per_trigger: int = 3
) -> DataFrame:
    """Replay the quote batches and return estimated counts for assets with at least 1% of all quotes."""
    job = FrequentAssets(spark, new_work_dir(spark, "frequent-assets"))
    with replay_quote_batches(
        spark, data_dir, batches_per_trigger, columns=["id"]
    ) as replay:
        job.play(replay)
    return job.table.read()
