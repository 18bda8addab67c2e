"""Approximate percentiles. Each task summarizes its rows, and only the summaries are shuffled.

An accuracy of `n` means that an estimate's relative rank error is at most 1/n.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.amounts import is_finite
from quoteloom.functions.times import SECOND_MICROS, micros_between, utc_day
from quoteloom.sources.datasets import read_table

PRICE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
DELAY_QUANTILES = {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}


def price_quantiles(history: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return the exact count, min and max, and five approximate percentiles of each asset's finite prices."""
    return (
        history.where(is_finite("current_price"))
        .groupBy("id")
        .agg(
            F.count("*").alias("prices"),
            F.min("current_price").alias("min_price"),
            *_approx_quantile_columns(
                F.col("current_price"), PRICE_QUANTILES, accuracy
            ),
            F.max("current_price").alias("max_price"),
        )
    )


def processing_delays(history: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Return percentiles of the quote-to-processing delay in seconds, per processing day.

    Negative delays indicate clock skew: the processing clock is behind.
    """
    delay_seconds = micros_between("quoted_at", "processed_at") / SECOND_MICROS
    return history.groupBy(utc_day("processed_at").alias("processed_day")).agg(
        F.count("*").alias("quote_rows"),
        F.count_if(delay_seconds < 0).alias("negative_delays"),
        *_approx_quantile_columns(delay_seconds, DELAY_QUANTILES, accuracy),
        F.max(delay_seconds).alias("max_delay"),
    )


def _approx_quantile_columns(
    value: Column, quantiles: dict[str, float], accuracy: int
) -> list[Column]:
    percentiles = F.percentile_approx(value, list(quantiles.values()), accuracy)
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles for every asset in one pass over the history."""
    return price_quantiles(read_table(spark, data_dir, "quote_history"))


def approx_processing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ingestion latency percentiles for each day."""
    return processing_delays(read_table(spark, data_dir, "quote_history"))
