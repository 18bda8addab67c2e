"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is needed.
Adding a shard moves a proportional fraction of the rows to it and leaves all other rows in place.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType

from quoteloom.llm.tables import read_corpus_table, unique_column_name
from quoteloom.llm.workers import prepare_workers, utf8_bytes
from quoteloom.session import materialize

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key, using about ln(num_shards) jumps per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active):
        states = states * _LCG_MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active] + 1) * (
            2.0**31 / ((states >> np.uint64(33)) + 1)
        )
        in_range = next_shards < num_shards
        active = active[in_range]
        states = states[in_range]
        shard_ids[active] = next_shards[in_range]
    return shard_ids


def compute_shard_id(df: DataFrame, num_shards: int, key: str = "doc_id") -> Column:
    """Return each row's zero-based shard ID. Integer keys are used as is, others are hashed, and null counts as 0."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_workers(df.sparkSession)

    @F.arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    numeric_key = F.col(key).cast("long") if is_integer else F.xxhash64(key)
    return jump_hash_udf(F.when(F.col(key).isNull(), 0).otherwise(numeric_key))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row number within the shard, ordered by key.

    Rows with the same key, including null, share a shard and get consecutive slots, ordered by the hash of
    their atomic columns. Other columns are preserved; existing `shard` and `slot` columns are overwritten.
    The sort uses balanced range partitions, so neither a shard nor a hot key has to fit in one task.
    Intermediate rows are checkpointed, so pass only manifest columns here and use `write_shards` for the texts.
    """
    id_col, tiebreak_col, partition_col, offset_col = (
        unique_column_name(df, name) for name in ("position", "tie", "run", "shift")
    )
    atomic_cols = [
        f"`{field.name.replace('`', '``')}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    sharded_df = df.withColumns(
        {
            "shard": compute_shard_id(df, num_shards, key),
            tiebreak_col: F.xxhash64(*atomic_cols),
            id_col: F.monotonically_increasing_id(),
        }
    )
    sorted_df = (
        materialize(sharded_df)
        .orderBy("shard", key, tiebreak_col, id_col)
        .drop(tiebreak_col)
    )
    indexed_df = materialize(
        sorted_df.withColumn(id_col, F.monotonically_increasing_id())
    )

    # Rows are sorted by shard, so there are fewer (shard, partition) groups than shards plus partitions.
    indexed_df = indexed_df.withColumn(
        partition_col, F.shiftright(id_col, _ROW_NUMBER_BITS)
    )
    groups_df = indexed_df.groupBy("shard", partition_col).agg(
        F.count("*").alias("length"), F.min(id_col).alias("first")
    )
    preceding_count = F.sum("length").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - F.col("length")
    offsets_df = groups_df.select(
        "shard", partition_col, (preceding_count - F.col("first")).alias(offset_col)
    )
    result_df = indexed_df.join(
        F.broadcast(offsets_df), ["shard", partition_col]
    ).withColumn("slot", F.col(id_col) + F.col(offset_col))
    return result_df.drop(id_col, partition_col, offset_col)


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when scaling up from `num_shards` to `new_num_shards`, with their new `shard`."""
    return df.withColumn("shard", compute_shard_id(df, new_num_shards, key)).where(
        F.col("shard") >= num_shards
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned into new `shard=N` directories. Large shards are split across several files."""
    sharded_df = df.withColumn("shard", compute_shard_id(df, num_shards, key))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Build the shard manifest: each document's size, checksum, shard, slot, and shard after one more is added.

    `size` is the text's byte length plus a separator. `law` records the sharding strategy: by key only.
    """
    text_bytes = utf8_bytes("text")
    manifest_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(manifest_df, num_shards)
    new_shard = compute_shard_id(sharded_df, num_shards + 1).alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard,
    )
