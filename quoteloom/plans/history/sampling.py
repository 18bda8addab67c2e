"""Deterministic stratified sampling of the quote history for desktop analysis tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import utc_day
from quoteloom.operators.ranking import top_n_per_group
from quoteloom.schemas import AMOUNT_FIELDS
from quoteloom.session import new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table

_STRATUM_KEYS = ["id", "quote_day"]


def stratified_sample(history: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` distinct quotes per asset and day, each with its sampling `weight`.

    Quotes are ranked by a seeded hash of their id, so the sample is independent of input order
    and partitioning, and each task emits only its top `size` rows per group.
    """
    quotes = history.select(
        "id",
        utc_day("quoted_at").alias("quote_day"),
        "quote_id",
        "quoted_at",
        *AMOUNT_FIELDS
    ).distinct()
    hash_order = [F.xxhash64(F.lit(seed), "quote_id"), "quote_id"]
    sampled = top_n_per_group(
        quotes, _STRATUM_KEYS, hash_order, size, place="draw_no", spread_by="quote_id"
    )
    group_sizes = quotes.groupBy(*_STRATUM_KEYS).agg(F.count("*").alias("group_rows"))
    weight = F.col("group_rows") / F.least("group_rows", F.lit(size))
    return sampled.join(group_sizes, _STRATUM_KEYS).select(
        *_STRATUM_KEYS,
        "draw_no",
        "group_rows",
        weight.alias("weight"),
        "quote_id",
        "quoted_at",
        *AMOUNT_FIELDS
    )


def sample_history_for_analysis(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    size: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Save a sample for notebook analysis, stratified so that frequently quoted assets do not dominate."""
    sample = stratified_sample(read_table(spark, data_dir, "quote_history"), size, seed)
    return save_table(sample, target or new_work_dir(spark, "history-sample"))
