"""Parsing of loader logs into a run status table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.sources.datasets import read_table

# Matches batch events. Capture groups: batch number, rows written, failure marker, reason (any length).
_BATCH_LINE = (
    r"(?s)\Abatch ([0-9]{1,9}) (?:started|written rows=([0-9]{1,9})|(failed): (.*))\z"
)
_STOP_LINE = "run stopped"


def run_status(logs: DataFrame) -> DataFrame:
    """Summarize each run: total, written and lost batch counts, last error, and whether it stopped.

    A batch is lost if it failed and was never written. A batch written twice uses its last logged row count.
    """

    def extract_group(group: int) -> Column:
        return F.regexp_extract("line", _BATCH_LINE, group)

    events = logs.select(
        "run_id",
        "line_no",
        "logged_at",
        extract_group(1).try_cast("int").alias("batch"),
        extract_group(2).try_cast("long").alias("rows"),
        F.when(
            extract_group(3) == "failed",
            F.struct("line_no", extract_group(4).alias("reason")),
        ).alias("failure"),
        F.col("line").eqNullSafe(_STOP_LINE).alias("stops"),
    ).distinct()
    # Non-batch lines are grouped under a null batch so that their timestamps still count.
    batches = events.groupBy("run_id", "batch").agg(
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.max_by("rows", F.when(F.isnotnull("rows"), F.col("line_no"))).alias("rows"),
        F.count("failure").alias("failures"),
        F.max("failure").alias("last_failure"),
        F.max("stops").alias("stops"),
    )
    return batches.groupBy("run_id").agg(
        F.min("first_logged_at").alias("first_logged_at"),
        F.max("last_logged_at").alias("last_logged_at"),
        F.count("batch").alias("batches"),
        F.count("rows").alias("written_batches"),
        F.count_if((F.col("failures") > 0) & F.isnull("rows")).alias("lost_batches"),
        F.sum("failures").alias("failures"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_written"),
        F.max("last_failure")["reason"].alias("last_error"),
        F.max("stops").alias("stopped"),
    )


def run_status_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows written and batches lost by each loader run."""
    return run_status(read_table(spark, data_dir, "job_logs"))
