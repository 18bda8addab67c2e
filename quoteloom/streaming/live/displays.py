"""Outputs for live displays: a change feed of the current state and a market cap leaderboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.keyed import latest_by_key, join_old_and_new
from quoteloom.operators.ranking import top_by_cap
from quoteloom.schemas import (
    DOUBLE,
    INT,
    QUOTE,
    QUOTE_ORDER,
    QUOTE_VALUES,
    STRING,
    TIMESTAMP,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import COMMIT, AppendTable
from quoteloom.sources.datasets import read_table
from quoteloom.sources.replay import replay_quote_batches
from quoteloom.streaming.writers.parquet import UpsertWriter

CHANGE = struct_schema(
    struct_schema(change_type=STRING),
    QUOTE,
    quoted_at=TIMESTAMP,
    old_price=DOUBLE,
    old_market_cap=DOUBLE,
)
LEADERBOARD_ENTRY = struct_schema(
    cap_rank=INT,
    id=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    previous_rank=INT,
)


def state_changes(state_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Return the inserts and updates from upserting `quotes_df` into `state_df`, ignoring late and unchanged quotes."""
    old, new = F.col("old"), F.col("new")
    is_newer = F.struct(*[new[name] for name in QUOTE_ORDER]) > F.struct(
        *[old[name] for name in QUOTE_ORDER]
    )
    has_changed = F.struct(*[new[name] for name in QUOTE_VALUES]) != F.struct(
        *[old[name] for name in QUOTE_VALUES]
    )
    return (
        join_old_and_new(state_df, latest_by_key(quotes_df), "right")
        .where(old.isNull() | (is_newer & has_changed))
        .select(
            F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            "id",
            "new.*",
            old["current_price"].alias("old_price"),
            old["market_cap"].alias("old_market_cap"),
        )
    )


class ChangeFeed(UpsertWriter):
    """Upserts quotes and appends the resulting changes to `feed`, one commit per micro-batch."""

    def __init__(
        self, spark: SparkSession, target: str, initial: DataFrame | None = None
    ):
        super().__init__(spark, target, initial)
        self.feed = AppendTable(spark, f"{target}/feed", CHANGE)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        # Write the feed first so a retry never diffs a batch against state that already includes it.
        self.feed.write(
            state_changes(self.table.read_near(batch_df), batch_df), batch_no
        )
        super().write_batch(batch_df, batch_no)


class LiveLeaderboard(UpsertWriter):
    """Upserts quotes and appends the top 100 assets to `boards`, one commit per micro-batch.

    The full state is retained because an asset can enter the leaderboard without a new quote.
    """

    def __init__(
        self, spark: SparkSession, target: str, initial: DataFrame | None = None
    ):
        super().__init__(spark, target, initial)
        self.boards = AppendTable(spark, f"{target}/boards", LEADERBOARD_ENTRY)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        super().write_batch(batch_df, batch_no)
        previous_ranks_df = self.boards.read_commit(batch_no - 1).select(
            "id", F.col("cap_rank").alias("previous_rank")
        )
        self.boards.write(
            top_by_cap(self.table.read()).join(previous_ranks_df, "id", "left"),
            batch_no,
        )


def _replay_into(
    job: UpsertWriter, output_table: AppendTable, data_dir: str
) -> DataFrame:
    """Replay the quote batches and return the rows of `output_table`, each labeled with its source `batch_no`."""
    with replay_quote_batches(job.spark, data_dir) as replay:
        batch_numbers = F.lit(replay.pending).cast("array<int>")
        job.play(replay)
    batch_no = F.get(batch_numbers, F.col(COMMIT).cast("int")).alias("batch_no")
    return output_table.read_with_commits().select(batch_no, *output_table.schema.names)


def stream_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows changed by each batch, so a display can update without reloading the full state."""
    job = ChangeFeed(
        spark,
        new_work_dir(spark, "change-feed"),
        read_table(spark, data_dir, "market_state"),
    )
    return _replay_into(job, job.feed, data_dir)


def stream_top_100_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one leaderboard per batch; `previous_rank` lets a display show rank changes and new entries."""
    job = LiveLeaderboard(spark, new_work_dir(spark, "live-board"))
    return _replay_into(job, job.boards, data_dir)
