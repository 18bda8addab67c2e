"""Landing zone for API responses: a directory of JSON Lines files with one response per line."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.schemas import API_RESPONSE
from quoteloom.sources.datasets import file_stream_reader

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# A malformed response body is valid input, but a malformed line means ingestion failed, so fail fast.
_READ_OPTIONS = {"mode": "FAILFAST", "recursiveFileLookup": "true"}


def land_responses(responses_df: DataFrame, landing_dir: str) -> None:
    """Append responses to a landing directory as new files."""
    responses_df.write.mode("append").json(
        landing_dir, timestampFormat=_TIMESTAMP_FORMAT
    )


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all responses in a landing directory."""
    return spark.read.schema(API_RESPONSE).options(**_READ_OPTIONS).json(landing_dir)


def stream_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream responses from a landing directory as files arrive."""
    return (
        file_stream_reader(spark, API_RESPONSE)
        .options(**_READ_OPTIONS)
        .json(landing_dir)
    )
