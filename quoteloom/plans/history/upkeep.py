"""History table maintenance: small-file compaction and downsampling of expired partitions.

Both operations replace whole daily partitions, each atomically, and leave other partitions untouched.
Neither allocates a commit number, so a loader resumes where it stopped. A streaming reader of the
table directory would treat rewritten files as new quotes, so only run them on tables without one.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.functions.amounts import is_positive
from quoteloom.functions.times import HOUR_MICROS, floor_div, utc_day, utc_hour
from quoteloom.operators.joins import lookup_join
from quoteloom.plans.history.backfill import DAILY_HISTORY, open_history
from quoteloom.schemas import QUOTE_ORDER, STORED_QUOTE
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.tables import (
    COMMIT,
    AppendTable,
    cluster_for_write,
    distinct_values,
)
from quoteloom.sources.datasets import read_table

ROWS_PER_FILE = 1_000_000
RETENTION_DAYS = 30


def open_existing_history(spark: SparkSession, path: str) -> AppendTable:
    """Open the history table at `path`, partitioned by `quote_day`, inferring the schema from any existing files."""
    table = AppendTable(spark, path, DAILY_HISTORY, "quote_day")
    table.recover()
    schema = (
        spark.read.parquet(path).drop(COMMIT).schema
        if table.partitions()
        else DAILY_HISTORY
    )
    return AppendTable(spark, path, schema, "quote_day")


def compact_small_files(
    history: AppendTable, rows_per_file: int = ROWS_PER_FILE
) -> list[date]:
    """Compact partitions that have more files than their row count requires, and return their dates."""
    max_commit = history.next_commit() - 1
    files = materialize(_files(history, max_commit))
    days = files.groupBy("quote_day").agg(
        (F.count("*") > F.ceil(F.sum("rows") / rows_per_file)).alias("scattered")
    )
    if fragmented_days := distinct_values(days.where("scattered"), "quote_day"):
        # Number each day's rows by file offset plus row index, so identical rows are also distributed evenly.
        row_offset = F.sum("rows").over(
            Window.partitionBy("quote_day").orderBy("file")
        ) - F.col("rows")
        file_offsets = files.where(F.col("quote_day").isin(fragmented_days)).select(
            "file", row_offset.alias("rows_before")
        )
        rows = lookup_join(
            _read_with_file_metadata(history, fragmented_days, max_commit),
            file_offsets,
            ["file"],
            "inner",
        )
        file_index = floor_div(F.col("rows_before") + F.col("row_index"), rows_per_file)
        history.rewrite(
            rows.repartition("quote_day", file_index),
            fragmented_days,
            max_commit,
            rows_per_file,
        )
    return fragmented_days


def downsample_expired(
    history: AppendTable, retention_days: int = RETENTION_DAYS
) -> list[date]:
    """Downsample expired partitions with `select_rows_to_retain`, and return the dates that had rows removed."""
    max_commit = history.next_commit() - 1
    expired = history.read_with_commits(expired_days(history, retention_days)).where(
        F.col(COMMIT) <= max_commit
    )
    hourly = materialize(select_rows_to_retain(expired.drop(COMMIT)))
    if downsampled_days := distinct_values(
        hourly.where(F.size("kept") < F.col("rows")), "quote_day"
    ):
        retained = hourly.where(F.col("quote_day").isin(downsampled_days)).select(
            F.inline("kept")
        )
        history.rewrite(
            cluster_for_write(retained, "quote_day", "quote_id"),
            downsampled_days,
            max_commit,
        )
    return downsampled_days


def expired_days(history: AppendTable, retention_days: int) -> list[date]:
    """Return partition dates outside the retention period, measured from the latest partition rather than today."""
    days = list(map(date.fromisoformat, history.partitions()))
    return [day for day in days if days[-1] - day >= timedelta(days=retention_days)]


def select_rows_to_retain(quotes: DataFrame) -> DataFrame:
    """Return, per asset and hour, the row count (`rows`) and the rows needed for candles and current state (`kept`).

    Retains the latest row, plus the first, last, lowest and highest with a valid price. Price ties go to the earliest row.
    """
    row = F.struct(*quotes.columns)
    price = F.col("current_price")
    by_time, by_low, by_high = (
        F.when(is_positive("current_price"), F.struct(*sort_prefix, *QUOTE_ORDER))
        for sort_prefix in ([], [price], [-price])
    )
    agg_exprs = [F.max_by(row, F.struct(*QUOTE_ORDER)), F.max_by(row, by_time)]
    agg_exprs += [F.min_by(row, order) for order in (by_time, by_low, by_high)]
    hourly = quotes.groupBy("quote_day", "id", utc_hour("quoted_at")).agg(
        F.array(*agg_exprs).alias("picks"), F.count("*").alias("rows")
    )
    deduplicated = F.filter(
        "picks",
        lambda quote, i: F.array_position(F.col("picks.quote_id"), quote["quote_id"])
        == i + 1,
    )
    return hourly.select("quote_day", "rows", deduplicated.alias("kept"))


def _read_with_file_metadata(
    history: AppendTable, days: list, max_commit: int
) -> DataFrame:
    rows = history.scan([history.place_of(day) for day in days])
    metadata = (
        (F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        if days
        else (F.lit(""), F.lit(0))
    )
    return rows.withColumns(dict(zip(("file", "row_index"), metadata))).where(
        F.col(COMMIT) <= max_commit
    )


def _files(history: AppendTable, max_commit: int) -> DataFrame:
    return (
        _read_with_file_metadata(history, history.partitions(), max_commit)
        .groupBy("quote_day", "file")
        .agg(F.count("*").alias("rows"))
    )


def merge_small_history_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact each day's micro-batch files and return the rows with that day's file counts before and after.

    Operates on the table at `target`. A new table is seeded from `quote_history` with the file layout of hourly batches.
    """
    target = target or new_work_dir(spark, "merged-history")
    quotes = read_table(spark, data_dir, "quote_history")
    hour = floor_div(F.unix_micros("processed_at"), HOUR_MICROS)
    AppendTable(spark, target, DAILY_HISTORY, "quote_day").start_from(
        quotes.withColumn("quote_day", utc_day("quoted_at")),
        quotes.select(F.max(hour)).scalar() - hour,
    )
    history = open_existing_history(spark, target)

    def count_files(alias: str) -> DataFrame:
        return materialize(
            _files(history, history.last_commit())
            .groupBy("quote_day")
            .agg(F.count("*").alias(alias))
        )

    counts_before = count_files("files_before")
    compact_small_files(history, rows_per_file)
    file_counts = F.broadcast(
        counts_before.join(count_files("files_after"), "quote_day")
    )  # One row per calendar day.
    return (
        history.read()
        .join(file_counts, "quote_day")
        .select(*DAILY_HISTORY.names, "files_before", "files_after")
    )


def thin_expired_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Downsample expired days to the quotes needed for hourly candles and current state, leaving recent days intact.

    Operates on the table at `target`. A new table is seeded with the distinct rows of `quote_history`.
    """
    target = target or new_work_dir(spark, "thinned-history")
    open_history(target, read_table(spark, data_dir, "quote_history"))
    history = open_existing_history(spark, target)
    downsample_expired(history, retention_days)
    is_expired = F.col("quote_day").isin(expired_days(history, retention_days))
    return history.read().select(*STORED_QUOTE.names, is_expired.alias("expired"))
