"""Correlations between the daily returns of the largest assets by market cap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.closes import daily_returns
from quoteloom.operators.components import connected_components
from quoteloom.operators.ranking import top_by_cap
from quoteloom.sources.datasets import read_table

MIN_COMMON_DAYS = 10
STRONG_CORRELATION = 0.8


def return_correlations(history_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Compute the correlation of each pair of top-100 assets over the days on which both have a return.

    Filtering to the top 100 before the self-join caps each day at 4,950 pairs regardless of input size.
    The correlation is null if either asset's return is constant.
    """
    quotes_df = history_df.join(
        F.broadcast(top_by_cap(state_df).select("id")), "id", "semi"
    )
    returns_df = (
        daily_returns(quotes_df).select("report_day", "id", "log_return").dropna()
    )
    left_df = returns_df.toDF("report_day", "id_a", "a")
    right_df = returns_df.toDF("report_day", "id_b", "b")
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # Computed manually because `corr` raises an error on a constant column in ANSI mode.
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        left_df.join(right_df, "report_day")
        .where(F.col("id_a") < F.col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(
            F.count("*").alias("common_days"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .where(F.col("common_days") >= MIN_COMMON_DAYS)
    )


def comoving_groups(
    history_df: DataFrame, state_df: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Group the top 100 assets into connected components, linking pairs with correlation >= `threshold`."""
    edges_df = return_correlations(history_df, state_df).where(
        F.col("correlation") >= threshold
    )
    return connected_components(top_by_cap(state_df).select("id"), edges_df)


def top_100_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations of the top 100 assets for a diversification heat map."""
    history_df = read_table(spark, data_dir, "quote_history")
    return return_correlations(history_df, read_table(spark, data_dir, "market_state"))


def comoving_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of top-100 assets linked directly or transitively by strong correlations."""
    return comoving_groups(
        read_table(spark, data_dir, "quote_history"),
        read_table(spark, data_dir, "market_state"),
    )
