"""Daily market reports: leaderboards, entries and exits, market totals and a price index.

Report days are the UTC days that have valid quotes. Report-day tables hold at most one row per
calendar day, which bounds the size of their broadcasts and unpartitioned windows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.functions.amounts import all_positive, is_finite, is_positive
from quoteloom.functions.times import utc_day
from quoteloom.operators.closes import asset_day_window
from quoteloom.operators.keyed import latest_by_key
from quoteloom.operators.ranking import LEADERBOARD_SIZE, top_by_cap
from quoteloom.schemas import QUOTE_ORDER
from quoteloom.session import materialize
from quoteloom.sources.datasets import read_table

INDEX_BASE_LEVEL = 100


def daily_leaderboards(history: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Rank the top assets by closing market cap per report day, forward-filling each last quote regardless of age."""
    closes = _last_quote_of_day(
        history.where(is_finite("market_cap")), "name", "current_price", "market_cap"
    )
    intervals = closes.withColumn(
        "replaced_on", F.lead("report_day").over(asset_day_window())
    )
    # Among rows with the same validity interval, only the top `size` can reach a leaderboard.
    # Pruning first means the number of rows exploded per day does not grow with the number of assets.
    candidates = materialize(
        top_by_cap(intervals, size, per=["report_day", "replaced_on"])
    )
    days = _report_days(candidates)
    last_day = candidates.select(F.max("report_day")).scalar()
    with_end_day = candidates.withColumn(
        "until", F.coalesce(F.date_sub("replaced_on", 1), last_day)
    )
    forward_filled = with_end_day.withColumn(
        "report_day", F.explode(F.sequence("report_day", "until"))
    )
    leaderboards = top_by_cap(
        forward_filled.join(F.broadcast(days), "report_day", "semi"),
        size,
        per=["report_day"],
    )
    return leaderboards.select(
        "report_day",
        "cap_rank",
        "id",
        "name",
        "current_price",
        "market_cap",
        "quoted_at",
    )


def leaderboard_changes(history: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the ids that `entered` or `exited` each day's top quoted assets since the previous report day."""
    closes = _last_quote_of_day(history.where(is_finite("market_cap")), "market_cap")
    leaderboards = materialize(
        top_by_cap(closes, size, per=["report_day"]).drop(*QUOTE_ORDER)
    )
    day_pairs = F.broadcast(_report_days(leaderboards).dropna())
    current = leaderboards.join(day_pairs, "report_day")
    previous = leaderboards.withColumnRenamed("report_day", "previous_day").join(
        day_pairs, "previous_day"
    )
    entered = current.join(previous, ["report_day", "id"], "anti").withColumn(
        "movement", F.lit("entered")
    )
    exited = previous.join(current, ["report_day", "id"], "anti").withColumn(
        "movement", F.lit("exited")
    )
    return entered.unionByName(exited).select(
        "report_day", "id", "previous_day", "movement", "cap_rank", "market_cap"
    )


def market_totals(history: DataFrame) -> DataFrame:
    """Compute daily total market cap and volume, and the market cap share of the top 1, 10 and 100 assets."""
    quotes = history.where(is_positive("market_cap"))
    closes = materialize(
        _last_quote_of_day(quotes, "market_cap", "total_volume").drop(*QUOTE_ORDER)
    )
    totals = closes.groupBy("report_day").agg(
        F.count("*").alias("assets"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum(
            F.when(is_positive("total_volume"), F.col("total_volume")).otherwise(0.0)
        ).alias("total_volume"),
    )
    rank_cutoffs = {"leader_share": 1, "top_10_share": 10, "top_100_share": 100}
    top_caps = [
        F.sum(F.when(F.col("cap_rank") <= n, F.col("market_cap"))).alias(name)
        for name, n in rank_cutoffs.items()
    ]
    top_assets = top_by_cap(closes, max(rank_cutoffs.values()), per=["report_day"])
    top_totals = top_assets.groupBy("report_day").agg(
        F.min_by("id", "cap_rank").alias("leader_id"), *top_caps
    )
    shares = {name: F.col(name) / F.col("total_market_cap") for name in rank_cutoffs}
    return totals.join(top_totals, "report_day").withColumns(shares)


def price_index(history: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Compute a chain-linked price index of the largest assets, weighted by market cap on the previous report day."""
    quotes = history.where(all_positive("current_price", "market_cap"))
    price_ratios = _last_quote_of_day(quotes, "current_price", "market_cap").select(
        "id",
        "report_day",
        F.lag("report_day").over(asset_day_window()).alias("previous_day"),
        F.lag("market_cap").over(asset_day_window()).alias("market_cap"),
        (
            F.col("current_price") / F.lag("current_price").over(asset_day_window())
        ).alias("price_ratio"),
    )
    # Ratios use each asset's own previous close. Constituents are the largest with that close on the previous report day.
    candidates = materialize(
        top_by_cap(price_ratios, size, per=["report_day", "previous_day"])
    )
    days = _report_days(candidates)
    constituents = candidates.join(
        F.broadcast(days), ["report_day", "previous_day"], "semi"
    )
    growth = F.sum(F.col("price_ratio") * F.col("market_cap")) / F.sum("market_cap")
    daily_growth = constituents.groupBy("report_day").agg(
        F.count("*").cast("int").alias("members"), growth.alias("growth")
    )
    all_days = (
        days.select("report_day")
        .join(daily_growth, "report_day", "left")
        .fillna({"members": 0, "growth": 1.0})
    )
    cumulative_growth = F.product("growth").over(Window.orderBy("report_day"))
    return all_days.withColumn("index_level", INDEX_BASE_LEVEL * cumulative_growth)


def _report_days(df: DataFrame) -> DataFrame:
    """Return the distinct report days, each with the preceding report day as `previous_day`."""
    days = df.select("report_day").distinct()
    return days.withColumn(
        "previous_day", F.lag("report_day").over(Window.orderBy("report_day"))
    )


def _last_quote_of_day(quotes: DataFrame, *columns: str) -> DataFrame:
    with_day = quotes.select(
        "id", utc_day("quoted_at").alias("report_day"), *QUOTE_ORDER, *columns
    )
    return latest_by_key(with_day, ["id", "report_day"])


def daily_top_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical top 100 leaderboard as of the end of each report day."""
    return daily_leaderboards(read_table(spark, data_dir, "quote_history"))


def top_100_entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the assets that entered or exited the top 100 between consecutive report days."""
    return leaderboard_changes(read_table(spark, data_dir, "quote_history"))


def daily_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report market size and concentration, with one row per day."""
    return market_totals(read_table(spark, data_dir, "quote_history"))


def top_100_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a base-100 benchmark index that tracks prices only, unaffected by constituent changes."""
    return price_index(read_table(spark, data_dir, "quote_history"))
