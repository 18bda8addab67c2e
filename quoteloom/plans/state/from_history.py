"""First quote, latest quote and data freshness per asset, derived from the quote history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import SECOND_MICROS, floor_div, micros_between
from quoteloom.operators.keyed import first_by_key, latest_by_key
from quoteloom.schemas import QUOTE_FIELDS
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table

REFRESH_INTERVAL_SECONDS = 120


def freshness(
    history_df: DataFrame,
    as_of: datetime | None = None,
    stale_after_seconds: int = REFRESH_INTERVAL_SECONDS,
) -> DataFrame:
    """Return each asset's last quote and load times, and its age at `as_of` (default: the latest quote overall)."""
    latest_df = history_df.groupBy("id").agg(
        F.max("quoted_at").alias("last_quoted_at"),
        F.max("processed_at").alias("last_processed_at"),
    )
    reference_time = (
        history_df.select(F.max("quoted_at")).scalar()
        if as_of is None
        else F.lit(as_of)
    )
    with_age_df = latest_df.withColumn(
        "age_seconds",
        floor_div(micros_between("last_quoted_at", reference_time), SECOND_MICROS),
    )
    return with_age_df.withColumn("stale", F.col("age_seconds") > stale_after_seconds)


def first_quote_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's earliest quote, the baseline for performance since listing."""
    return first_by_key(
        read_table(spark, data_dir, "quote_history").select(
            *QUOTE_FIELDS, "quote_id", "quoted_at"
        )
    )


def latest_quote_per_asset(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the current-state table from the history. A late-arriving quote never replaces a newer one."""
    history_df = read_table(spark, data_dir, "quote_history")
    state_df = latest_by_key(
        history_df.select(*QUOTE_FIELDS, "quote_id", "quoted_at", "processed_at")
    )
    return save_table(state_df, target or new_work_dir(spark, "rebuilt-state"))


def asset_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report the age of each asset's data and whether it has missed a scheduled refresh."""
    return freshness(read_table(spark, data_dir, "quote_history"), as_of)
