"""Descriptive price statistics and outlier detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.amounts import is_finite
from quoteloom.functions.times import epoch_day
from quoteloom.operators.closes import select_priced_quotes
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.medians import exact_medians
from quoteloom.operators.parsing import drop_null_ids
from quoteloom.session import materialize
from quoteloom.sources.datasets import read_table

SPIKE_FACTOR = 1.5
MIN_QUOTES_FOR_SPIKE = 3


def price_statistics(
    history_df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Compute per-asset statistics of finite prices over the distinct quotes in [`start`, `end`)."""
    if start is not None:
        history_df = history_df.where(F.col("quoted_at") >= start)
    if end is not None:
        history_df = history_df.where(F.col("quoted_at") < end)
    finite_price = F.when(is_finite("current_price"), F.col("current_price"))
    quotes_df = drop_null_ids(history_df).select(
        "id", "quote_id", finite_price.alias("price")
    )
    deduped_df = quotes_df.distinct()
    is_constant = (F.count("price") > 1) & (F.min("price") == F.max("price"))
    stats_df = deduped_df.groupBy("id").agg(
        F.count("*").alias("quotes"),
        F.count("price").alias("prices"),
        F.avg("price").alias("mean_price"),
        F.when(is_constant, 0.0)
        .otherwise(F.stddev_samp("price"))
        .alias("stddev_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    medians_df = exact_medians(
        deduped_df, ["id"], "price", like=quotes_df
    ).withColumnRenamed("median", "median_price")
    return stats_df.join(medians_df, "id").select(
        "id",
        "quotes",
        "prices",
        "mean_price",
        "stddev_price",
        "min_price",
        "median_price",
        "max_price",
    )


def detect_spikes(history_df: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return distinct quotes whose ratio to the asset's daily median price is outside [1 / `factor`, `factor`]."""
    quotes_df = select_priced_quotes(history_df).withColumn(
        "day", epoch_day("quoted_at")
    )
    medians_df = exact_medians(
        quotes_df.distinct(), ["id", "day"], "current_price", like=quotes_df
    )
    baselines_df = materialize(
        medians_df.where(F.col("value_count") >= MIN_QUOTES_FOR_SPIKE)
    )
    ratios_df = lookup_join(quotes_df, baselines_df, ["id", "day"], "inner").select(
        "quote_id",
        "id",
        "quoted_at",
        "current_price",
        F.col("median").alias("day_median"),
        (F.col("current_price") / F.col("median")).alias("ratio"),
        F.col("value_count").alias("day_quotes"),
    )
    return ratios_df.where(~F.col("ratio").between(1 / factor, factor)).distinct()


def asset_price_statistics(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Summarize each asset's price level and dispersion over the full history or from `start` to `end`."""
    return price_statistics(read_table(spark, data_dir, "quote_history"), start, end)


def price_spikes(
    spark: SparkSession, data_dir: str, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return likely feed errors, such as a price that doubles for one poll, to inspect or exclude from plots."""
    return detect_spikes(read_table(spark, data_dir, "quote_history"), factor)
