"""Helpers for creating Spark sessions with isolated configuration overrides."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from quoteloom.operators.joins import BROADCAST_BYTES_SETTING
from quoteloom.operators.series import SLICE_ROWS_SETTING

# Tiny slices and Arrow batches, no size-based broadcasts, and a time zone far from UTC.
STRESS_SETTINGS = {
    SLICE_ROWS_SETTING: "7",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.shuffle.partitions": "2",
}


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
