"""OHLC candles for trend charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import day_start, utc_day, week_start
from quoteloom.operators.candles import (
    candles_to_ohlc,
    merge_candles,
    quotes_to_candles,
)
from quoteloom.operators.closes import select_priced_quotes
from quoteloom.sources.datasets import read_table


def trend_candles(history: DataFrame) -> DataFrame:
    """Build each asset's candles by UTC hour, day and week. Daily and weekly candles are rolled up from hourly ones."""
    hourly = merge_candles(
        quotes_to_candles(select_priced_quotes(history).distinct()),
        ["id", "hour_start"],
    )
    day = utc_day("hour_start")
    bucket_starts = {
        "hour": F.col("hour_start"),
        "day": day_start(day),
        "week": day_start(week_start(day)),
    }
    buckets = [
        F.struct(F.lit(grain).alias("grain"), start.alias("bucket_start"))
        for grain, start in bucket_starts.items()
    ]
    keys = ["id", "grain", "bucket_start"]
    # Repartition by asset before exploding into three grains, so each hourly candle is shuffled only once.
    exploded = hourly.repartition("id").select("*", F.inline(F.array(*buckets)))
    return candles_to_ohlc(merge_candles(exploded, keys), keys)


def price_trend_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate hourly, daily and weekly candles so that charts never need to read raw quotes."""
    return trend_candles(read_table(spark, data_dir, "quote_history"))
