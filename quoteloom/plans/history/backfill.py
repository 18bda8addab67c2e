"""Backfill late-arriving and replayed quotes into the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import utc_day
from quoteloom.operators.parsing import add_processing_time, drop_null_ids
from quoteloom.schemas import DATE, QUOTE_FIELDS, STORED_QUOTE, struct_schema
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import (
    COMMIT,
    INITIAL_COMMIT,
    AppendTable,
    cluster_for_write,
)
from quoteloom.sources.datasets import read_table

DAILY_HISTORY = struct_schema(STORED_QUOTE, quote_day=DATE)


def open_history(path: str, initial_quotes: DataFrame) -> AppendTable:
    """Open the day-partitioned history table at `path`. A new table is seeded with deduplicated `initial_quotes`."""
    table = AppendTable(
        initial_quotes.sparkSession, path, DAILY_HISTORY, partition_by="quote_day"
    )
    table.write(_cluster_by_day(initial_quotes.distinct()), INITIAL_COMMIT)
    return table


def backfill(history: AppendTable, quotes: DataFrame) -> DataFrame:
    """Append the quotes whose `quote_id` is not stored yet, and return a per-day manifest.

    The append is atomic and idempotent: new files go into a single commit and existing files are
    untouched, so an interrupted backfill leaves no partial data and a rerun adds no rows.
    """
    incoming = (
        drop_null_ids(quotes)
        .select("quote_id", "poll_id", "quoted_at", *QUOTE_FIELDS)
        .dropDuplicates(["quote_id"])
    )
    # Quote ids increase in arrival order, so this lower bound usually skips most of the history.
    existing = history.read().where(
        F.col("quote_id") >= quotes.select(F.min("quote_id")).first()[0]
    )
    new_quotes = incoming.join(existing, "quote_id", "anti")
    commit_no = history.next_commit()
    history.append(_cluster_by_day(add_processing_time(new_quotes)))
    return (
        history.read_with_commits()
        .groupBy("quote_day")
        .agg(
            F.count_if(F.col(COMMIT) < commit_no).alias("stored_rows"),
            F.count_if(F.col(COMMIT) == commit_no).alias("added_rows"),
            F.count("*").alias("total_rows"),
            F.count_distinct("id").alias("assets"),
        )
    )


def _cluster_by_day(quotes: DataFrame) -> DataFrame:
    return cluster_for_write(
        quotes.withColumn("quote_day", utc_day("quoted_at")), "quote_day", "quote_id"
    )


def backfill_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate incoming quotes and append those missing from the history to their day partitions."""
    history = open_history(
        target or new_work_dir(spark, "history"),
        read_table(spark, data_dir, "quote_history"),
    )
    return backfill(history, read_table(spark, data_dir, "quote_batches"))
