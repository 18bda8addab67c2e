"""Rolling 24-hour statistics for every quote, computed in linear time.

Spark recomputes a sliding window frame for each row, which is quadratic in the quotes per day.
Instead, each price is expanded into two events: an entry into the window and an exit 24
hours later. Every price in a quote's window either entered earlier on the same day or
exits later that day, so both parts can be computed with running aggregates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import DAY_MICROS, epoch_day, add_micros
from quoteloom.operators.closes import select_priced_quotes
from quoteloom.operators.series import SlicedSeries, agg_preceding, agg_following
from quoteloom.sources.datasets import read_table

# Event types, in sort order for events with the same timestamp.
_LEAVES, _ENTERS, _QUOTE = range(3)


def rolling_24h_stats(history_df: DataFrame) -> DataFrame:
    """Return each priced quote with its trailing 24-hour low, high and count, and the last price before that window."""
    quotes_df = select_priced_quotes(history_df)
    series = SlicedSeries(
        ["id"], ["quoted_at", "kind", "quote_id"], like=_as_events(quotes_df)
    )
    is_entry = F.col("kind") == _ENTERS
    is_exit = F.col("kind") == _LEAVES
    event_day = epoch_day("quoted_at")
    price = F.col("current_price")

    def tag_with_day(condition: Column, value: Column) -> Column:
        """Build a (day, price) struct. The day sorts first, so a running min or max resets each day."""
        return F.when(condition, F.struct(event_day.alias("day"), value.alias("price")))

    def get_same_day_price(col_name: str) -> Column:
        return F.when(F.col(col_name)["day"] == event_day, F.col(col_name)["price"])

    running_stats_df = series.scan(
        _as_events(quotes_df.distinct()),
        shuffle_first=True,
        entered_high=agg_preceding("max", tag_with_day(is_entry, price)),
        entered_minus_low=agg_preceding("max", tag_with_day(is_entry, -price)),
        leaving_low=agg_following("min", tag_with_day(is_exit, price)),
        leaving_minus_high=agg_following("min", tag_with_day(is_exit, -price)),
        quotes_24h=agg_preceding("sum", F.when(is_entry, 1).when(is_exit, -1)),
        price_24h_ago=agg_preceding("last", F.when(is_exit, price)),
    )
    return running_stats_df.where(F.col("kind") == _QUOTE).select(
        "quote_id",
        "id",
        "quoted_at",
        "current_price",
        F.least(
            -get_same_day_price("entered_minus_low"), get_same_day_price("leaving_low")
        ).alias("low_24h"),
        F.greatest(
            get_same_day_price("entered_high"),
            -get_same_day_price("leaving_minus_high"),
        ).alias("high_24h"),
        "quotes_24h",
        "price_24h_ago",
    )


def _as_events(quotes_df: DataFrame) -> DataFrame:
    """Explode each quote into one row per event type. Entries sort before quotes, so tied quotes get the same stats."""
    events_df = quotes_df.withColumn(
        "kind", F.explode(F.lit([_ENTERS, _QUOTE, _LEAVES]))
    )
    exit_time = F.when(F.col("kind") == _LEAVES, add_micros("quoted_at", DAY_MICROS))
    return events_df.withColumn("quoted_at", F.coalesce(exit_time, "quoted_at"))


def rolling_24h_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time 24-hour ticker statistics for each quote."""
    return rolling_24h_stats(read_table(spark, data_dir, "quote_history"))
