"""Health metrics for the source API, derived from its responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.replies import HTTP_OK, HTTP_THROTTLED, request_failure_reason
from quoteloom.functions.times import SECOND_MICROS, micros_between, utc_hour
from quoteloom.operators.series import SlicedSeries, agg_preceding
from quoteloom.operators.stretches import consecutive_runs
from quoteloom.sources.datasets import read_table

_RESPONSE_ORDER = ("fetched_at", "response_id")


def hourly_health(responses: DataFrame) -> DataFrame:
    """Compute distinct response counts by outcome, poller count and minimum rate limit headroom per hour and endpoint."""
    allowed = F.col("rate_limit.allowed")
    status = F.col("status")
    headroom = F.when(allowed > 0, F.col("rate_limit.remaining") / allowed).alias(
        "headroom"
    )
    hour = utc_hour("fetched_at").alias("hour_start")
    deduplicated = responses.select(
        "response_id", hour, "endpoint", "poller_id", "status", headroom
    ).distinct()
    return deduplicated.groupBy("hour_start", "endpoint").agg(
        F.count("*").alias("requests"),
        F.count_if(status == HTTP_OK).alias("succeeded"),
        F.count_if(status == HTTP_THROTTLED).alias("throttled"),
        F.count_if(status.isNull()).alias("timed_out"),
        F.count_if(~status.isin(HTTP_OK, HTTP_THROTTLED)).alias("other_errors"),
        (F.count_if(status == HTTP_OK) / F.count("*")).alias("success_rate"),
        F.count_distinct("poller_id").alias("pollers"),
        F.min("headroom").alias("least_headroom"),
    )


def outages(responses: DataFrame) -> DataFrame:
    """Return each poller's runs of consecutive failed responses, with the recovery time of each run."""
    outcomes = responses.select(
        "poller_id",
        *_RESPONSE_ORDER,
        request_failure_reason().isNotNull().alias("failed"),
        F.col("status").eqNullSafe(HTTP_THROTTLED).cast("long").alias("throttled"),
    )
    series = SlicedSeries(["poller_id"], _RESPONSE_ORDER, like=outcomes)
    runs = consecutive_runs(
        outcomes.distinct(), series, same=["failed"], sums=["throttled"]
    )
    return runs.where("failed").select(
        "poller_id",
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("last_failed_at"),
        F.col("row_count").alias("failures"),
        "throttled",
        F.col("next.fetched_at").alias("recovered_at"),
    )


def cadence(responses: DataFrame) -> DataFrame:
    """Compute the success count and the mean and maximum time since the previous success, per poller and hour."""
    successes = responses.where(F.col("status") == HTTP_OK).select(
        "poller_id", *_RESPONSE_ORDER
    )
    series = SlicedSeries(["poller_id"], _RESPONSE_ORDER, like=successes)
    wait_seconds = micros_between("previous_at", "fetched_at") / SECOND_MICROS
    return (
        series.scan(
            successes.distinct(), previous_at=agg_preceding("max", "fetched_at")
        )
        .groupBy("poller_id", utc_hour("fetched_at").alias("hour_start"))
        .agg(
            F.count("*").alias("successes"),
            F.avg(wait_seconds).alias("mean_wait_seconds"),
            F.max(wait_seconds).alias("longest_wait_seconds"),
        )
    )


def api_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly API health, to attribute missing data to throttling, timeouts or server errors."""
    return hourly_health(read_table(spark, data_dir, "api_responses"))


def polling_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poller's outages and recovery times."""
    return outages(read_table(spark, data_dir, "api_responses"))


def polling_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poller's observed interval between successes by hour, for comparison with its configured interval."""
    return cadence(read_table(spark, data_dir, "api_responses"))
