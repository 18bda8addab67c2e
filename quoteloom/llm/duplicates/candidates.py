"""Generate candidate groups so that every near-duplicate pair shares at least one group.

Groups are LSH band buckets. A passage shared by many documents can fill a bucket with dissimilar
shingle sets, which would take quadratic time to compare. Oversized buckets are pruned without loss of
recall by prefix filtering (Chaudhuri et al., 2006): with shingles sorted by ascending frequency, two
sets that meet the similarity threshold must share a shingle in a short prefix of each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.duplicates import spanning
from quoteloom.llm.duplicates.minhash import MinHash
from quoteloom.llm.workers import map_text
from quoteloom.operators.joins import lookup_join
from quoteloom.session import materialize


def build_candidate_groups(
    sketches_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return (`group`, `id`) rows for sketches with `id` and `bands`. Reads `texts_df` only for oversized buckets."""
    is_oversized = F.col("size") > spanning.BLOCK_ROWS
    members_df = sketches_df.select(F.explode("bands").alias("group"), "id")
    buckets_df = materialize(
        lookup_join(members_df, _deduplicate_groups(members_df), ["group"], "inner")
    )
    if buckets_df.where(is_oversized).isEmpty():
        return buckets_df.drop("size")

    oversized_ids_df = materialize(
        buckets_df.where(is_oversized).select("id").distinct()
    )
    prefixes_df = materialize(
        _prefix_filter_groups(
            lookup_join(texts_df, oversized_ids_df, ["id"], "semi"), minhash
        )
    )
    prefix_groups_df = lookup_join(
        prefixes_df, _deduplicate_groups(prefixes_df), ["group"], "inner"
    )
    # Keep only sets whose rarest shingles are also frequent: they are near duplicates of much of the oversized bucket.
    similar_ids_df = materialize(
        prefix_groups_df.where(is_oversized).select("id").distinct()
    )
    pruned_buckets_df = lookup_join(
        buckets_df.where(is_oversized), similar_ids_df, ["id"], "semi"
    )
    return (
        buckets_df.unionByName(prefix_groups_df)
        .where(~is_oversized)
        .unionByName(pruned_buckets_df)
        .drop("size")
    )


def _deduplicate_groups(members_df: DataFrame) -> DataFrame:
    """Return one `group` and its `size` per distinct set of two or more members. Similar texts share many groups."""
    fingerprint = [
        F.count("*").alias("size"),
        F.min("id").alias("least"),
        F.bit_xor(F.xxhash64("id")).alias("mixed"),
    ]
    groups_df = members_df.groupBy("group").agg(*fingerprint).where(F.col("size") > 1)
    distinct_df = groups_df.groupBy("size", "least", "mixed").agg(
        F.min("group").alias("group")
    )
    return materialize(distinct_df.select("group", "size"))


def _prefix_filter_groups(texts_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (`group`, `id`) rows, where `group` is a prefix shingle that also occurs in another input set."""
    shingles = map_text(texts_df.sparkSession, minhash.shingles, "text", "array<long>")
    sets_df = materialize(texts_df.select("id", shingles.alias("shingles")).distinct())
    exploded_df = sets_df.select(
        "id",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles_df = materialize(
        exploded_df.groupBy("shingle").count().where(F.col("count") > 1)
    )
    frequency_rank = (
        F.row_number()
        .over(Window.partitionBy("id").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    ranked_df = lookup_join(
        exploded_df, shared_shingles_df, ["shingle"], "inner"
    ).withColumn("rank", frequency_rank)
    in_prefix = 100 * F.col("rank") >= minhash.percent * F.col("size")
    return ranked_df.where(in_prefix).select(F.col("shingle").alias("group"), "id")
