"""Deduplicate to one complete row per key.

These operators use aggregates rather than ranking windows: each task reduces its input to one row
per key before the shuffle, so a skewed key with a third of all rows costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.schemas import QUOTE_ORDER


def latest_by_key(
    df: DataFrame, keys: Sequence[str] = ("id",), order: Sequence[str] = QUOTE_ORDER
) -> DataFrame:
    """Return the last row per key by `order`, preserving its null fields. Null order values sort first."""
    return _select_by_key(F.max_by, df, keys, order)


def first_by_key(
    df: DataFrame, keys: Sequence[str] = ("id",), order: Sequence[str] = QUOTE_ORDER
) -> DataFrame:
    """Return the first row per key by `order`."""
    return _select_by_key(F.min_by, df, keys, order)


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, how: str = "full"
) -> DataFrame:
    """Join two tables with one row per `id` into the structs `old` and `new`; an unmatched side is null."""

    def to_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("id", F.struct(*df.drop("id").columns).alias(alias))

    return to_struct(old_df, "old").join(to_struct(new_df, "new"), "id", how)


def _select_by_key(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("chosen")
    )
    return deduplicated.select(
        *[name if name in keys else f"chosen.{name}" for name in df.columns]
    )
