"""Deduplicate resent quotes in an unbounded stream using bounded state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import HOUR_MICROS, floor_div, to_micros, add_micros
from quoteloom.operators.parsing import drop_null_ids
from quoteloom.schemas import BATCHED_QUOTE, BIGINT, STRING, TIMESTAMP, struct_schema
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.tables import AppendTable
from quoteloom.sources.replay import replay_quote_batches
from quoteloom.streaming.job import MicroBatchJob

# Deduplication key: quotes matching on these columns are duplicates, regardless of amounts and quote ids.
OBSERVATION = struct_schema(poll_id=BIGINT, id=STRING, quoted_at=TIMESTAMP)
CLASSIFIED_QUOTE = struct_schema(BATCHED_QUOTE, verdict=STRING)


class ResendFilter(MicroBatchJob):
    """Appends `kept` quotes to `history`, and `resent` and `late` quotes to `set_aside`.

    Deduplication keys are retained only for `allowed_lateness`, so older quotes cannot be checked.
    Spark's built-in deduplication within a watermark would silently drop both duplicate and late quotes.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        allowed_lateness: timedelta = timedelta(hours=6),
    ):
        super().__init__(spark, target)
        self.lateness = allowed_lateness
        self.history = AppendTable(spark, f"{target}/history", CLASSIFIED_QUOTE)
        self.set_aside = AppendTable(spark, f"{target}/set_aside", CLASSIFIED_QUOTE)
        self.remembered = AppendTable(
            spark,
            f"{target}/remembered",
            struct_schema(OBSERVATION, hour_no=BIGINT),
            "hour_no",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_ids(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.remembered.recover()
        seen_df = self.remembered.read()
        first_quote_id = F.min_by("quote_id", F.struct("batch_no", "quote_id")).alias(
            "quote_id"
        )
        originals_df = (
            batch_df.groupBy(*OBSERVATION.names)
            .agg(first_quote_id)
            .join(seen_df, OBSERVATION.names, "anti")
        )
        flags_df = originals_df.select("quote_id", F.lit(True).alias("original"))
        flagged_df = batch_df.dropDuplicates(["quote_id"]).join(
            flags_df, "quote_id", "left"
        )
        verdict = F.when(F.col("quoted_at") < self._horizon(seen_df), "late").when(
            F.col("original"), "kept"
        )
        classified_df = materialize(
            flagged_df.withColumn("verdict", verdict.otherwise("resent"))
        )
        accepted_df = classified_df.where(F.col("verdict") == "kept")
        self.history.write(accepted_df, batch_no)
        self.set_aside.write(classified_df.where(F.col("verdict") != "kept"), batch_no)
        # Update the deduplication state last so a retry never treats a batch as a duplicate of itself.
        self._remember(
            accepted_df.where(F.col("quoted_at") >= self._horizon(accepted_df)),
            batch_no,
        )

    def _remember(self, observations_df: DataFrame, batch_no: int) -> None:
        """Append deduplication keys to hourly partitions and expire partitions entirely before the watermark."""
        keys_df = observations_df.select(
            *OBSERVATION.names,
            floor_div(F.unix_micros("quoted_at"), HOUR_MICROS).alias("hour_no"),
        )
        self.remembered.write(keys_df.hint("rebalance", "hour_no"), batch_no)
        hours = sorted(map(int, self.remembered.partitions()))
        for hour in hours:
            if timedelta(hours=hours[-1] - hour - 1) >= self.lateness:
                self.remembered.retire(self.remembered.place_of(hour))
        self.remembered.merge_commits(hours)

    def _horizon(self, observations_df: DataFrame) -> Column:
        """Return the watermark, before which quotes are late. The state always includes the latest observation."""
        return observations_df.select(
            add_micros(F.max("quoted_at"), -to_micros(self.lateness))
        ).scalar()


def stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote batches and classify each quote as `kept`, `resent` or `late` (too old to deduplicate)."""
    job = ResendFilter(spark, new_work_dir(spark, "resends"))
    with replay_quote_batches(spark, data_dir) as replay:
        job.play(replay)
    return (
        job.history.read()
        .union(job.set_aside.read())
        .select("quote_id", "batch_no", "id", "quoted_at", "verdict")
    )
