"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.series import SlicedSeries, agg_preceding, agg_overall


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, like: DataFrame | None = None
) -> DataFrame:
    """Return each group's `median` and `value_count`. Nulls are ignored; two middle values are averaged.

    Spark's built-in exact percentile holds all values of a group in one task's memory. This instead counts
    each distinct value and finds the middle with a sliced running total. See `SlicedSeries` for `like`.
    """
    frequencies = df.groupBy(*keys, value_col).agg(F.count(value_col).alias("copies"))
    series = SlicedSeries(keys, [value_col], like=df if like is None else like)
    cumulative = series.scan(
        frequencies,
        below=agg_preceding("sum", "copies"),
        value_count=agg_overall("sum", "copies"),
    )
    is_middle_value = F.col("value_count").between(
        2 * F.col("below"), 2 * (F.col("below") + F.col("copies"))
    )
    return (
        cumulative.where(is_middle_value)
        .groupBy(*keys)
        .agg(
            (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"),
            F.max("value_count").alias("value_count"),
        )
    )
