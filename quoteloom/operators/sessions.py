"""Sessionize each asset's quotes by inactivity gap. The resulting sessions can be merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.times import floor_div, micros_between
from quoteloom.schemas import BIGINT, STRING, TIMESTAMP, struct_schema

SESSION = struct_schema(
    id=STRING, first_quoted_at=TIMESTAMP, last_quoted_at=TIMESTAMP, quotes=BIGINT
)


def partial_sessions(quotes: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate quotes per asset and time bucket. Buckets are one gap wide, so none contains a session break."""
    time_bucket = floor_div(F.unix_micros("quoted_at"), gap_micros)
    sessions = quotes.groupBy("id", time_bucket).agg(
        F.min("quoted_at").alias("first_quoted_at"),
        F.max("quoted_at").alias("last_quoted_at"),
        F.count("*").alias("quotes"),
    )
    return sessions.select(*SESSION.names)


def merge_sessions(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge partial and existing sessions that overlap or are at most `gap_micros` apart.

    The number of input rows per asset is bounded by the time range, regardless of quote frequency.
    """
    window = Window.partitionBy("id").orderBy("first_quoted_at", "last_quoted_at")
    max_previous_end = F.max("last_quoted_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_gap",
            micros_between(max_previous_end, "first_quoted_at") > gap_micros,
        )
        .withColumn("session_no", F.count_if("after_gap").over(window))
        .groupBy("id", "session_no")
        .agg(
            F.min("first_quoted_at").alias("first_quoted_at"),
            F.max("last_quoted_at").alias("last_quoted_at"),
            F.sum("quotes").alias("quotes"),
        )
        .drop("session_no")
    )
