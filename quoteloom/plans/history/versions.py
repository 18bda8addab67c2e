"""Validity intervals (SCD Type 2) for each asset's amounts, and for its symbol and name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.times import epoch_day
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.keyed import first_by_key
from quoteloom.operators.parsing import drop_null_ids
from quoteloom.operators.series import SlicedSeries, agg_preceding
from quoteloom.operators.stretches import consecutive_runs
from quoteloom.schemas import AMOUNT_FIELDS, QUOTE_ORDER
from quoteloom.session import materialize, new_work_dir
from quoteloom.sinks.tables import save_table
from quoteloom.sources.datasets import read_table


def unchanged_runs(history: DataFrame) -> DataFrame:
    """Collapse an asset's consecutive quotes with the same three amounts into one row. A, B, A stays three rows."""
    quotes = drop_null_ids(history).select("id", *QUOTE_ORDER, *AMOUNT_FIELDS)
    return consecutive_runs(
        quotes.distinct(),
        SlicedSeries(["id"], QUOTE_ORDER, like=quotes),
        same=AMOUNT_FIELDS,
    ).select(
        "id",
        F.col("first.quote_id").alias("first_quote_id"),
        F.col("first.quoted_at").alias("valid_from"),
        F.col("next.quoted_at").alias("valid_to"),
        F.col("last.quoted_at").alias("last_seen_at"),
        *AMOUNT_FIELDS,
        F.col("row_count").alias("quotes"),
    )


def name_versions(history: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions of each asset's symbol and name, skipping quotes where either is null."""
    named = drop_null_ids(history).where(F.isnotnull("symbol") & F.isnotnull("name"))
    quotes = materialize(
        _rename_candidates(named.select("id", *QUOTE_ORDER, "symbol", "name"))
    )
    series = SlicedSeries(["id"], QUOTE_ORDER, like=quotes)
    periods = consecutive_runs(quotes, series, same=["symbol", "name"])
    versions = materialize(
        periods.select(
            "id", "first.*", "symbol", "name", F.col("next.quoted_at").alias("valid_to")
        )
    )
    # A flapping name can produce one version per quote, so version numbering also uses the sliced scan.
    return series.scan(versions, older=agg_preceding("sum", F.lit(1))).select(
        "id",
        (F.col("older") + 1).cast("int").alias("version_no"),
        "symbol",
        "name",
        F.col("quoted_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def _rename_candidates(quotes: DataFrame) -> DataFrame:
    """Return quotes that could start a version. On days with a single symbol and name, only the first qualifies.

    Renames are rare, so this avoids shuffling and sorting nearly all quotes.
    """
    keys = ["id", "day"]
    with_day = quotes.withColumn("day", epoch_day("quoted_at"))
    first_quotes = materialize(first_by_key(with_day, [*keys, "symbol", "name"]))
    multi_name_days = materialize(
        first_quotes.groupBy(*keys).count().where(F.col("count") > 1)
    )
    return (
        first_quotes.unionByName(lookup_join(with_day, multi_name_days, keys, "semi"))
        .drop("day")
        .distinct()
    )


def compact_unchanged_quotes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save a compacted history that still supports point-in-time lookups of an asset's amounts."""
    compacted = unchanged_runs(read_table(spark, data_dir, "quote_history"))
    return save_table(compacted, target or new_work_dir(spark, "compacted-history"))


def asset_name_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save each asset's name history, so that historical charts can use the name valid at the time."""
    versions = name_versions(read_table(spark, data_dir, "quote_history"))
    return save_table(versions, target or new_work_dir(spark, "asset-versions"))
