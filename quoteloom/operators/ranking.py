"""Rank assets by descending market cap. Null and NaN sort last together, and ties are broken by id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.amounts import nan_as_null
from quoteloom.operators.series import SlicedSeries, agg_preceding

LEADERBOARD_SIZE = 100
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def cap_order() -> list[Column]:
    """Return the sort order shared by all market cap rankings."""
    return [nan_as_null("market_cap").desc_nulls_last(), F.asc("id")]


def id_with_largest_cap() -> Column:
    """Return an aggregate for the top-ranked id among rows with a market cap, or null if there are none."""
    return F.min_by(
        "id", F.when(F.isnotnull("market_cap"), F.struct(-F.col("market_cap"), "id"))
    )


def top_n_per_group(
    df: DataFrame,
    per: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    place: str,
    spread_by: str,
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1 in the `place` column. No task receives a whole group.

    For `n` up to `GROUP_LIMIT_SETTING`, Spark applies the limit in each task before the shuffle. For larger `n`,
    each group is first salted with a hash of the `spread_by` column and the limit is applied per salt bucket.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        ranked = candidates.withColumn(
            place,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )
        return ranked.where(F.col(place) <= n)

    conf = df.sparkSession.conf
    if not per:
        df = df.orderBy(*order).limit(n)
    elif n > int(conf.get(GROUP_LIMIT_SETTING)):
        num_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        df = rank_and_limit(df, *per, F.pmod(F.xxhash64(spread_by), F.lit(num_buckets)))
    return rank_and_limit(df, *per)


def top_by_cap(
    assets: DataFrame, n: int = LEADERBOARD_SIZE, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` assets by market cap, overall or per group, with a 1-based `cap_rank`."""
    return top_n_per_group(
        assets, per, cap_order(), n, place="cap_rank", spread_by="id"
    )


def rank_all_by_cap(assets: DataFrame) -> DataFrame:
    """Add a 1-based `cap_rank` to every row, avoiding a single-partition sort."""
    market_cap = nan_as_null("market_cap")
    with_sort_keys = assets.withColumns(
        {"lacks_cap": market_cap.isNull(), "minus_cap": -market_cap}
    )
    series = SlicedSeries(["lacks_cap"], ["minus_cap", "id"], like=with_sort_keys)
    ranked = series.scan(with_sort_keys, ahead=agg_preceding("sum", F.lit(1)))
    rank_offset = F.when(
        F.col("lacks_cap"), assets.select(F.count(market_cap)).scalar()
    ).otherwise(0)
    return ranked.select(
        *assets.columns, (rank_offset + F.col("ahead") + 1).alias("cap_rank")
    )
