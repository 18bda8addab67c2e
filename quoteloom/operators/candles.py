"""OHLC candles that can be merged across micro-batches or rolled up from hours into days and weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.times import utc_hour
from quoteloom.schemas import BIGINT, DOUBLE, QUOTE_ORDER, TIMESTAMP, struct_schema

# The opening and closing ticks retain their sort keys, which makes candles mergeable.
_TICK_SCHEMA = struct_schema(quoted_at=TIMESTAMP, quote_id=BIGINT, current_price=DOUBLE)
CANDLE_SCHEMA = struct_schema(
    opening=_TICK_SCHEMA,
    low_price=DOUBLE,
    high_price=DOUBLE,
    closing=_TICK_SCHEMA,
    quotes=BIGINT,
)


def quotes_to_candles(quotes: DataFrame) -> DataFrame:
    """Convert each priced quote to a single-quote candle with its `id` and `hour_start`."""
    tick = F.struct(*QUOTE_ORDER, "current_price")
    return quotes.select(
        "id",
        utc_hour("quoted_at").alias("hour_start"),
        tick.alias("opening"),
        F.col("current_price").alias("low_price"),
        F.col("current_price").alias("high_price"),
        tick.alias("closing"),
        F.lit(1).cast("long").alias("quotes"),
    )


def merge_candles(candles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge candles into one per key. The input candles must not share any quotes."""
    return candles.groupBy(*keys).agg(
        F.min("opening").alias("opening"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.max("closing").alias("closing"),
        F.sum("quotes").alias("quotes"),
    )


def candles_to_ohlc(candles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten candles into open, low, high and close prices and a quote count for charting."""
    return candles.select(
        *keys,
        F.col("opening.current_price").alias("open_price"),
        "low_price",
        "high_price",
        F.col("closing.current_price").alias("close_price"),
        "quotes",
    )
