"""Walk-forward backtest of a log-linear trend, refitted per asset and day over a rolling window.

A least-squares line needs only rolling moments, so one window over daily closes computes all the fits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.closes import asset_day_window, daily_closes
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table


def trend_forecasts(
    history: DataFrame, lookback_days: int = 14, min_closes: int = 5
) -> DataFrame:
    """Predict each close from a log-linear fit over its lookback window, requiring at least `min_closes` closes."""
    lookback_window = asset_day_window().rangeBetween(-lookback_days, -1)
    day = F.unix_date("report_day")
    log_close = F.log("close_price")
    fits = daily_closes(history).select(
        "id",
        F.col("report_day").alias("target_day"),
        F.count("*").over(lookback_window).cast("int").alias("training_days"),
        F.lag("close_price").over(asset_day_window()).alias("previous_close"),
        F.col("close_price").alias("actual_close"),
        F.regr_slope(log_close, day).over(lookback_window).alias("slope"),
        F.avg(log_close).over(lookback_window).alias("level"),
        (day - F.avg(day).over(lookback_window)).alias("days_ahead"),
    )
    predicted_close = F.exp(F.col("level") + F.col("slope") * F.col("days_ahead"))
    return (
        fits.where(F.col("training_days") >= min_closes)
        .withColumns(
            {"predicted_close": predicted_close, "daily_growth": F.exp("slope")}
        )
        .drop("slope", "level", "days_ahead")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute each asset's mean absolute log error for the trend forecast and a no-change baseline."""

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log(F.col(prediction_col) / F.col("actual_close"))))

    return forecasts.groupBy("id").agg(
        F.count("*").alias("forecasts"),
        mean_abs_log_error("predicted_close").alias("trend_error"),
        mean_abs_log_error("previous_close").alias("unchanged_error"),
    )


def backtest_asset_forecasts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backtest each asset's trend forecasts against its closes. Writes the `forecasts` and `errors` tables."""
    target = target or new_work_dir(spark, "backtest")
    forecasts = save_table(
        trend_forecasts(read_table(spark, data_dir, "quote_history")),
        f"{target}/forecasts",
    )
    save_table(forecast_errors(forecasts), f"{target}/errors")
    return forecasts
