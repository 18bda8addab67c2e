"""Closing prices and returns.

Once quotes are aggregated to closes, an asset has at most one row per calendar period, however often
it was quoted. Windows partitioned by asset are safe from skew only on these aggregated rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions.amounts import is_positive
from quoteloom.functions.times import utc_day
from quoteloom.schemas import QUOTE_ORDER

PRICE_COLUMNS = ("quote_id", "id", "quoted_at", "current_price")


def select_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Select `PRICE_COLUMNS` from quotes with a non-null id and a finite, positive price."""
    valid_quotes = quotes.where(F.isnotnull("id") & is_positive("current_price"))
    return valid_quotes.select(*PRICE_COLUMNS)


def closing_prices(quotes: DataFrame, period: Column) -> DataFrame:
    """Return each asset's last valid price as `close_price` for every period in which it has one."""
    close_price = F.max_by("current_price", F.struct(*QUOTE_ORDER))
    return (
        select_priced_quotes(quotes)
        .groupBy("id", period)
        .agg(close_price.alias("close_price"))
    )


def daily_closes(quotes: DataFrame) -> DataFrame:
    """Return `closing_prices` by UTC `report_day`."""
    return closing_prices(quotes, utc_day("quoted_at").alias("report_day"))


def asset_day_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by day. Range frames are measured in calendar days."""
    return Window.partitionBy("id").orderBy(F.unix_date("report_day"))


def previous_day_value(value_col: str) -> Column:
    """Return the asset's `value_col` on the previous calendar day, or null if it has no row for that day."""
    is_consecutive = (
        F.datediff("report_day", F.lag("report_day").over(asset_day_window())) == 1
    )
    return F.when(is_consecutive, F.lag(value_col).over(asset_day_window()))


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Return `daily_closes` with a day-over-day `log_return`, null if the previous calendar day has no close."""
    return daily_closes(quotes).withColumn(
        "log_return", F.log(F.col("close_price") / previous_day_value("close_price"))
    )
