"""Approximate distinct counts of assets and quotes per day, week and month, from stored daily sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import utc_day, week_start
from quoteloom.schemas import QUOTE_FIELDS
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table

# A theta sketch of 2^14 hashes is exact up to that many values and has about 0.8% error above that.
SKETCH_BITS = 14


def daily_sketches(history: DataFrame) -> DataFrame:
    """Return the exact row count and theta sketches of the ids and quotes for each UTC day."""
    # xxhash64 ignores nulls, so the null flags distinguish (null, 1) from (1, null).
    quote_hash = F.xxhash64(*QUOTE_FIELDS, *map(F.isnull, QUOTE_FIELDS))
    return history.groupBy(utc_day("quoted_at").alias("quote_day")).agg(
        F.count("*").alias("quote_rows"),
        # Hash the id because the sketch ignores empty strings.
        F.theta_sketch_agg(F.xxhash64("id"), SKETCH_BITS).alias("assets"),
        F.theta_sketch_agg(quote_hash, SKETCH_BITS).alias("distinct_quotes"),
    )


def period_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, week and month using only the output of `daily_sketches`."""
    period_starts = {
        "day": F.col("quote_day"),
        "week": week_start("quote_day"),
        "month": F.trunc("quote_day", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]

    def estimate_distinct(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_col, SKETCH_BITS)
        ).alias(sketch_col)

    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("quote_rows").alias("quote_rows"),
            estimate_distinct("assets"),
            estimate_distinct("distinct_quotes"),
        )
    )


def approx_distinct_assets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save daily sketches and use them to estimate the distinct assets and quotes per period."""
    sketches = daily_sketches(read_table(spark, data_dir, "quote_history"))
    return period_estimates(
        save_table(sketches, target or new_work_dir(spark, "daily-sketches"))
    )
