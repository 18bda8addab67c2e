"""As-of join: match each row to the latest event at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.times import micros_between
from quoteloom.operators.series import SlicedSeries, agg_preceding


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    tolerance_micros: int,
) -> DataFrame:
    """Add an `event` struct with the key's latest event by `order_cols`, at most `tolerance_micros` before the row.

    The first of `order_cols` is the timestamp shared by both sides; the others only break ties.
    Rows and events are unioned and sorted rather than joined, so no candidate pairs are generated.
    """
    time_col, *tie_breakers = order_cols
    event_structs = events.select(
        *keys, *order_cols, F.struct(*events.drop(*keys).columns).alias("event")
    )
    timeline = df.unionByName(event_structs, allowMissingColumns=True).withColumn(
        "is_row", F.isnull("event")
    )
    series = SlicedSeries(keys, [time_col, "is_row", *tie_breakers], like=timeline)
    matched = series.scan(timeline, last_event=agg_preceding("last", "event")).where(
        "is_row"
    )
    within_tolerance = (
        micros_between(F.col("last_event")[time_col], time_col) <= tolerance_micros
    )
    return matched.select(
        *df.columns, F.when(within_tolerance, F.col("last_event")).alias("event")
    )
