"""Consolidation of multiple feeds into one hourly price per asset."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.amounts import is_positive
from quoteloom.functions.replies import HTTP_OK, MARKETS_ENDPOINT
from quoteloom.functions.times import utc_hour
from quoteloom.operators.parsing import (
    explode_quotes,
    parse_quote_array,
    snapshot_quotes,
    drop_null_ids,
)
from quoteloom.schemas import DOUBLE, MESSAGE_ORDER, QUOTE_ORDER, STRING, struct_schema
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table

_PRICE_ONLY_QUOTE = struct_schema(id=STRING, current_price=DOUBLE)


def hourly_prices(quotes_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return each asset's last valid `price` per UTC hour. `order_cols` must start with the timestamp column."""
    valid_df = drop_null_ids(quotes_df).where(is_positive("current_price"))
    last_price = F.max_by("current_price", F.struct(*order_cols)).alias("price")
    return valid_df.groupBy("id", utc_hour(order_cols[0]).alias("hour_start")).agg(
        last_price
    )


def consolidate_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot any number of `hourly_prices` results into one column per feed and add their median and spread.

    The median is robust to one faulty feed out of three; `price_ratio` (max / min) exposes the outlier.
    """
    combined_df = reduce(
        DataFrame.union,
        (feed_df.withColumn("feed", F.lit(name)) for name, feed_df in feeds.items()),
    )
    pivot_cols = (
        F.max(F.when(F.col("feed") == name, F.col("price"))).alias(name)
        for name in feeds
    )
    sorted_prices = F.sort_array(F.array_compact(F.array(*feeds)))
    median_low, median_high = (
        sorted_prices[((F.size(sorted_prices) - offset) / 2).cast("int")]
        for offset in (1, 0)
    )
    summary_cols = {
        "feeds": F.size(sorted_prices),
        "consensus_price": median_low / 2 + median_high / 2,
        "price_ratio": F.array_max(sorted_prices) / sorted_prices[0],
    }
    return (
        combined_df.groupBy("id", "hour_start")
        .agg(*pivot_cols)
        .withColumns(summary_cols)
    )


def consolidate_market_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each asset's hourly consensus price and spread across API responses, topic messages and batches."""
    responses_df = read_table(spark, data_dir, "api_responses")
    markets_df = responses_df.where(
        (F.col("endpoint") == MARKETS_ENDPOINT) & (F.col("status") == HTTP_OK)
    )
    response_order = ["fetched_at", "response_id"]
    api_quotes_df = explode_quotes(
        markets_df,
        parse_quote_array(F.col("body"), _PRICE_ONLY_QUOTE),
        response_order,
        _PRICE_ONLY_QUOTE,
    )
    topic_quotes_df = snapshot_quotes(
        read_table(spark, data_dir, "topic_messages"), _PRICE_ONLY_QUOTE
    )
    feeds = {
        "reply_price": hourly_prices(api_quotes_df, [*response_order, "pos"]),
        "topic_price": hourly_prices(topic_quotes_df, [*MESSAGE_ORDER, "pos"]),
        "batch_price": hourly_prices(
            read_table(spark, data_dir, "quote_batches"), QUOTE_ORDER
        ),
    }
    return save_table(
        consolidate_feeds(feeds), target or new_work_dir(spark, "consolidated-prices")
    )
