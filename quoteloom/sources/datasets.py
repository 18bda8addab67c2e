"""Readers for a data directory with one Parquet file or directory, `<table>.parquet`, per input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from quoteloom import schemas
from quoteloom.folders import Folder

TABLES = {
    "api_responses": schemas.API_RESPONSE,
    "topic_messages": schemas.MESSAGE,
    "consumer_offsets": schemas.CONSUMER_OFFSET,
    "quote_batches": schemas.BATCHED_QUOTE,
    "quote_history": schemas.STORED_QUOTE,
    "market_state": schemas.MARKET_STATE,
    "watchlists": schemas.WATCHLIST,
    "job_logs": schemas.LOG_LINE,
}

# Larger backlogs are split into multiple micro-batches, so a failure reprocesses only one of them.
MICRO_BATCH_BYTES = 16 * 2**30


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of `TABLES` with its declared schema."""
    return (
        spark.read.schema(TABLES[table])
        .parquet(table_path(data_dir, table))
        .select(*TABLES[table].names)
    )


def file_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a file stream reader with recursive file lookup and a bounded micro-batch size."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=MICRO_BATCH_BYTES
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream one of `TABLES` in place, starting from its first file."""
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(TABLES[table]).option(
        "maxBytesPerTrigger", MICRO_BATCH_BYTES
    )
    # Spark can stream a single file only with partition discovery disabled, which recursiveFileLookup does.
    stream_df = reader.option(
        "recursiveFileLookup", Folder(spark, path).is_file()
    ).parquet(path)
    return stream_df.select(*TABLES[table].names)
