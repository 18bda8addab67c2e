"""Run-length encoding of ordered rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.operators.series import IS_BOUNDARY, SLICE, SlicedSeries
from quoteloom.session import materialize


def consecutive_runs(
    df: DataFrame, series: SlicedSeries, same: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal values in the `same` columns.

    Null equals null and NaN equals NaN. Besides the keys, the `same` columns and the totals of
    `sums`, each run has a `row_count` and three structs of the order columns: its `first` row,
    its `last` row and the `next` row after it, which is null for the key's final run.

    Runs are computed within each slice. Only a slice's first and last runs can cross a slice
    boundary, so only those are shuffled by key and merged.
    """
    keys, sum_cols = series.keys, ["row_count", *sums]
    slice_keys = [*keys, SLICE, IS_BOUNDARY]
    single_row_runs = series.slices(df).select(
        *slice_keys, *series.order, *same, F.lit(1).alias("row_count"), *sums
    )
    null_position = F.when(F.lit(False), series.position)
    runs = _merge_adjacent_runs(
        single_row_runs,
        slice_keys,
        series.order,
        same,
        sum_cols,
        series.position,
        null_position,
    )
    if series.is_sliced:
        runs = materialize(runs)
        is_edge_run = F.col(IS_BOUNDARY) & (F.col("opens_group") | F.isnull("next"))
        edge_runs = runs.where(is_edge_run)
        merged_runs = _merge_adjacent_runs(
            edge_runs, keys, series.order, same, sum_cols, F.col("last"), F.col("next")
        )
        runs = (
            runs.where(~is_edge_run).drop(SLICE, IS_BOUNDARY).unionByName(merged_runs)
        )
    return runs.select(
        *keys, *same, series.position.alias("first"), "last", "next", *sum_cols
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    same: Sequence[str],
    sum_cols: Sequence[str],
    last_position: Column,
    next_position: Column,
) -> DataFrame:
    """Merge consecutive partial runs that match on `same` and have no known row between them.

    Only the partial runs that start or end a merged run are kept. Each start row then takes the
    remaining fields from its end row, so all steps share one sort.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matches_previous = [
        F.col(name).eqNullSafe(F.lag(name).over(window)) for name in same
    ]
    is_first_row = F.row_number().over(window) == 1
    is_run_start = (
        is_first_row
        | F.lag(next_position).over(window).isNotNull()
        | ~reduce(and_, matches_previous)
    )
    end_state = F.struct(
        last_position.alias("last"),
        F.coalesce(next_position, F.lead(F.struct(*order)).over(window)).alias("next"),
        *[F.sum(name).over(running_window).alias(name) for name in sum_cols],
    )
    flagged = partial_runs.withColumns(
        {"opens_group": is_first_row, "starts": is_run_start, "ending": end_state}
    )
    endpoints = flagged.withColumn(
        "ends", F.lead("starts", default=True).over(window)
    ).where("starts OR ends")
    run_end = F.when(F.col("ends"), F.col("ending")).otherwise(
        F.lead("ending").over(window)
    )
    run_totals = [
        (F.col("end")[name] - F.col("ending")[name] + F.col(name)).alias(name)
        for name in sum_cols
    ]
    return (
        endpoints.withColumn("end", run_end)
        .where("starts")
        .select(
            *partition_cols,
            *order,
            *same,
            "opens_group",
            "end.last",
            "end.next",
            *run_totals,
        )
    )
