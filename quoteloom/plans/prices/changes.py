"""Quote-to-quote price changes and 24-hour top movers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.functions.amounts import is_finite
from quoteloom.functions.times import DAY_MICROS
from quoteloom.operators.closes import select_priced_quotes
from quoteloom.operators.parsing import drop_null_ids
from quoteloom.operators.series import SlicedSeries, agg_preceding
from quoteloom.schemas import QUOTE_ORDER
from quoteloom.sources.datasets import read_table


def price_changes(history_df: DataFrame) -> DataFrame:
    """Compute the change between each asset's consecutive quotes, ignoring duplicates and non-finite prices."""
    quotes_df = (
        drop_null_ids(history_df)
        .where(is_finite("current_price"))
        .select("quote_id", "id", "quoted_at", "current_price")
    )
    series = SlicedSeries(["id"], QUOTE_ORDER, like=quotes_df)
    return (
        series.scan(
            quotes_df.distinct(), previous_price=agg_preceding("last", "current_price")
        )
        .withColumn("price_change", F.col("current_price") - F.col("previous_price"))
        .withColumn("relative_change", F.try_divide("price_change", "previous_price"))
    )


def top_movers(history_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers, comparing the last prices of the two latest 24-hour windows."""
    quotes_df = select_priced_quotes(history_df)
    # Collect the latest timestamp first: only a literal bound can be pushed down to skip older history.
    end_micros = quotes_df.select(F.unix_micros(F.max("quoted_at"))).first()[0] or 0

    def days_before_end(days: int) -> Column:
        return F.timestamp_micros(F.lit(end_micros - days * DAY_MICROS))

    def last_price_where(condition: Column) -> Column:
        return F.max_by("current_price", F.when(condition, F.struct(*QUOTE_ORDER)))

    relative_change = F.col("relative_change")
    changes_df = (
        quotes_df.where(F.col("quoted_at") > days_before_end(2))
        .withColumn("recent", F.col("quoted_at") > days_before_end(1))
        .groupBy("id")
        .agg(
            last_price_where(~F.col("recent")).alias("base_price"),
            last_price_where(F.col("recent")).alias("last_price"),
        )
        .withColumn("relative_change", F.col("last_price") / F.col("base_price") - 1)
        .where(relative_change != 0)
        .withColumn("side", F.when(relative_change > 0, "gainer").otherwise("loser"))
    )
    move_rank = F.row_number().over(
        Window.partitionBy("side").orderBy(F.abs(relative_change).desc(), "id")
    )
    ranked_df = changes_df.select(
        "side",
        move_rank.alias("move_rank"),
        "id",
        "base_price",
        "last_price",
        "relative_change",
    )
    return ranked_df.where(F.col("move_rank") <= top_n)


def quote_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick-by-tick price changes, in dollars and as a fraction, for up/down indicators."""
    return price_changes(read_table(spark, data_dir, "quote_history"))


def top_movers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten 24-hour gainers and top ten losers as of the latest quote, not wall-clock time."""
    return top_movers(read_table(spark, data_dir, "quote_history"))
