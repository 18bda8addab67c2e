"""Repair names stored with literal escape sequences by a loader that decoded payloads lossily."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.text import decode_escapes
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table


def with_repaired_names(history: DataFrame) -> DataFrame:
    """Decode the escape sequences in the `name` column."""
    return history.withColumn("name", decode_escapes(F.col("name")))


def name_repairs(history: DataFrame) -> DataFrame:
    """Return each distinct quote whose name the repair changes, with its `old_name` and `new_name`."""
    candidates = history.where(F.col("name").contains("\\")).select(
        "quote_id", "id", F.col("name").alias("old_name")
    )
    repaired = candidates.withColumn("new_name", decode_escapes(F.col("old_name")))
    return repaired.where(F.col("new_name") != F.col("old_name")).distinct()


def repair_escaped_names(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save a copy of the history with escaped names decoded, and return the changes."""
    history = read_table(spark, data_dir, "quote_history")
    save_table(
        with_repaired_names(history), target or new_work_dir(spark, "repaired-history")
    )
    return name_repairs(history)
