"""Lookups, upserts and reconciliation of quotes against the current-state table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.operators.joins import lookup_join
from quoteloom.operators.keyed import latest_by_key, join_old_and_new
from quoteloom.operators.parsing import add_processing_time, drop_null_ids
from quoteloom.schemas import (
    MARKET_STATE,
    QUOTE_FIELDS,
    QUOTE_ORDER,
    QUOTE_VALUES,
    STRING,
    TIMESTAMP,
    struct_schema,
)
from quoteloom.session import new_work_dir
from quoteloom.sinks.state import SnapshotTable
from quoteloom.sources.datasets import read_table

MERGED_STATE = struct_schema(MARKET_STATE, quoted_at=TIMESTAMP, outcome=STRING)


def match_to_state(quotes_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Join quotes to the state on id, adding a `matched` flag and the stored price and timestamp."""
    lookup_df = state_df.select(
        "id",
        F.lit(True).alias("matched"),
        F.col("current_price").alias("stored_price"),
        F.col("processed_at").alias("stored_at"),
    )
    is_matched = F.isnotnull("matched").alias("matched")
    return lookup_join(quotes_df, lookup_df, ["id"]).select(
        *quotes_df.columns, is_matched, "stored_price", "stored_at"
    )


def merge_into_state(quotes_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Upsert the latest quote per id into the state, replacing whole rows and recording each id's `outcome`."""
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(_differing_fields() == "", "unchanged")
        .otherwise("updated")
    )
    merged_cols = [
        F.when(F.isnull("new"), F.col("old")[name])
        .otherwise(F.col("new")[name])
        .alias(name)
        for name in (*QUOTE_VALUES, "processed_at")
    ]
    joined_df = join_old_and_new(
        state_df, add_processing_time(_latest_quotes(quotes_df))
    )
    return joined_df.select(
        "id", *merged_cols, "new.quoted_at", outcome.alias("outcome")
    )


def reconcile(state_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare the stored row with the latest quote for each id in either table and list the fields that differ."""
    finding = (
        F.when(F.isnull("old"), "missing_in_state")
        .when(F.isnull("new"), "missing_in_history")
        .when(_differing_fields() == "", "equal")
        .otherwise("differs")
    )
    return (
        join_old_and_new(state_df, _latest_quotes(history_df))
        .withColumn("finding", finding)
        .select(
            "id",
            "finding",
            F.when(F.col("finding") == "differs", _differing_fields()).alias(
                "differing_fields"
            ),
            F.col("old.current_price").alias("stored_price"),
            F.col("old.processed_at").alias("stored_at"),
            F.col("new.current_price").alias("history_price"),
            "new.quoted_at",
        )
    )


def _latest_quotes(quotes_df: DataFrame) -> DataFrame:
    return latest_by_key(drop_null_ids(quotes_df).select(*QUOTE_FIELDS, *QUOTE_ORDER))


def _differing_fields() -> Column:
    diff_exprs = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in QUOTE_VALUES
    ]
    return F.concat_ws(",", *diff_exprs)


def match_batch_to_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming quotes for known assets and look up their stored prices."""
    quotes_df = read_table(spark, data_dir, "quote_batches").select(
        "quote_id", *QUOTE_FIELDS
    )
    return match_to_state(quotes_df, read_table(spark, data_dir, "market_state"))


def merge_quotes_into_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the entire backlog into the state in one commit, reporting an `outcome` for every id.

    The state is read from the table at `target`, or from `market_state` if that table has no commits yet.
    """
    table = SnapshotTable(
        spark, target or new_work_dir(spark, "merged-state"), MERGED_STATE
    )
    state_df = (
        table.read()
        if table.versions.next_commit() > 0
        else read_table(spark, data_dir, "market_state")
    )
    table.replace(
        merge_into_state(read_table(spark, data_dir, "quote_batches"), state_df)
    )
    return table.read().drop("processed_at")


def reconcile_state_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the state with the history. The two are loaded independently and can drift."""
    return reconcile(
        read_table(spark, data_dir, "market_state"),
        read_table(spark, data_dir, "quote_history"),
    )
