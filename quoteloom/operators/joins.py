"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

BROADCAST_BYTES_SETTING = "spark.quoteloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Once the n most frequent keys are isolated as hot keys, no other key can hold more than 1/n of the rows.
HOT_KEYS_PER_PARTITION = 4
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated size is within `spark.quoteloom.broadcastBytes`."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum((_field_bytes(field) for field in df.schema), F.lit(8).cast("long"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if it is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key. `how` is left, inner, semi or anti.

    A small lookup table is broadcast in full. Otherwise only its rows for the hot keys of `df` are
    broadcast, and the remaining, evenly distributed keys use a sort-merge join. Both inputs are
    evaluated more than once, so materialize them first if they are expensive to compute.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    is_hot = _has_hot_key(df, join_keys)
    broadcast_joined = df.where(is_hot).join(
        F.broadcast(lookup_df.where(is_hot)), join_keys, how
    )
    shuffle_joined = df.where(~is_hot).join(
        lookup_df.where(~is_hot).hint("merge"), join_keys, how
    )
    return broadcast_joined.unionByName(shuffle_joined)


def _has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for the most frequent keys of `df`. It compares hashes, so a null key can be hot too."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("key_hash")).count().orderBy(F.desc("count"))
    hot_keys = key_counts.take(
        min(HOT_KEYS_PER_PARTITION * num_partitions, MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys])


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
    if isinstance(field.dataType, AtomicType):
        return F.lit(8)
    return F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)) + 8
