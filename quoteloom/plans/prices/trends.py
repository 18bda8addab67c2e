"""Trend lines and risk metrics computed from each asset's closing prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.functions.times import utc_hour
from quoteloom.operators.closes import (
    asset_day_window,
    closing_prices,
    daily_closes,
    daily_returns,
)
from quoteloom.operators.smoothing import add_exponential_smoothing
from quoteloom.sources.datasets import read_table


def moving_averages(history_df: DataFrame) -> DataFrame:
    """Return each asset's daily closes with moving averages. Gaps are forward-filled and flagged as `carried`."""
    day_before_next_close = F.date_sub(F.lead("report_day").over(asset_day_window()), 1)
    intervals_df = daily_closes(history_df).withColumn(
        "until", F.coalesce(day_before_next_close, "report_day")
    )
    filled_df = intervals_df.select(
        "id",
        "close_price",
        F.posexplode(F.sequence("report_day", "until")).alias("age", "report_day"),
    )

    def moving_average(window_days: int) -> Column:
        mean = F.avg("close_price").over(
            asset_day_window().rowsBetween(1 - window_days, Window.currentRow)
        )
        return F.when(
            F.row_number().over(asset_day_window()) >= window_days, mean
        ).alias(f"mean_{window_days}d")

    is_filled = (F.col("age") > 0).alias("carried")
    return filled_df.select(
        "id",
        "report_day",
        "close_price",
        is_filled,
        moving_average(7),
        moving_average(30),
    )


def volatility_and_drawdown(history_df: DataFrame) -> DataFrame:
    """Compute each asset's volatility (standard deviation of daily log returns) and maximum drawdown."""
    running_peak = F.max("close_price").over(asset_day_window())
    daily_df = daily_returns(history_df).withColumn(
        "drawdown", 1 - F.col("close_price") / running_peak
    )
    trough_sort_key = F.when(
        F.col("drawdown") > 0, F.struct(-F.col("drawdown"), "report_day")
    )
    return daily_df.groupBy("id").agg(
        F.count("*").alias("close_days"),
        F.count("log_return").alias("return_days"),
        F.stddev_samp("log_return").alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
        F.min_by("report_day", trough_sort_key).alias("trough_day"),
    )


def smoothed_trends(
    history_df: DataFrame, fast_weight: float, slow_weight: float
) -> DataFrame:
    """Return each asset's hourly closes with fast and slow exponential moving averages, skipping empty hours."""
    hourly_df = closing_prices(history_df, utc_hour("quoted_at").alias("hour_start"))
    weights = {"fast_trend": fast_weight, "slow_trend": slow_weight}
    return add_exponential_smoothing(
        hourly_df, key="id", order="hour_start", value="close_price", weights=weights
    )


def daily_price_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled daily closes with 7-day and 30-day moving averages for charting."""
    return moving_averages(read_table(spark, data_dir, "quote_history"))


def asset_volatility_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's daily volatility and maximum drawdown over the quote history."""
    return volatility_and_drawdown(read_table(spark, data_dir, "quote_history"))


def smoothed_price_trend(
    spark: SparkSession,
    data_dir: str,
    fast_weight: float = 0.2,
    slow_weight: float = 0.02,
) -> DataFrame:
    """Return fast and slow hourly trend lines per asset. A crossover signals a trend reversal."""
    return smoothed_trends(
        read_table(spark, data_dir, "quote_history"), fast_weight, slow_weight
    )
