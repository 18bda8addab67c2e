"""Helpers for building test input rows. All data is synthetic."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quoteloom.schemas import BATCHED_QUOTE, MARKET_STATE, MESSAGE, STORED_QUOTE
from quoteloom.sources.replay import Replay

START = datetime(2025, 1, 6, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from `START`, which is midnight on a Monday."""
    return START + timedelta(**offset)


def frame(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts; missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def quote(
    asset_id: str | None, price: float | None, time: datetime = START, **fields: object
) -> dict:
    return {
        "id": asset_id,
        "current_price": price,
        "quoted_at": time,
        "processed_at": time,
        "poll_id": 0,
        **fields,
    }


def history(spark: SparkSession, quotes: list[dict]) -> DataFrame:
    """Create a quote history DataFrame, assigning quote IDs in input order."""
    return frame(
        spark,
        STORED_QUOTE,
        [{"quote_id": quote_id, **row} for quote_id, row in enumerate(quotes)],
    )


def state(spark: SparkSession, **prices: float) -> DataFrame:
    return frame(
        spark,
        MARKET_STATE,
        [quote(asset_id, price) for asset_id, price in prices.items()],
    )


def quote_replay(spark: SparkSession, *batches: list[dict]) -> Replay:
    """Create a replay with one micro-batch per list of quotes."""
    rows = [
        {"batch_no": batch_no, **row}
        for batch_no, batch in enumerate(batches)
        for row in batch
    ]
    rows_with_ids = [{"quote_id": quote_id, **row} for quote_id, row in enumerate(rows)]
    return Replay(frame(spark, BATCHED_QUOTE, rows_with_ids), F.col("batch_no"))


def message(
    value: object,
    time: datetime = START,
    key: str | None = "market_data",
    **fields: object
) -> dict:
    """Build a message row, serializing the value as JSON unless it is bytes, a string or None."""
    payload = value if isinstance(value, str | bytes | None) else json.dumps(value)
    payload_bytes = payload.encode() if isinstance(payload, str) else payload
    envelope = {
        "partition_id": 0,
        "msg_ts": time,
        "topic": "t",
        "msg_key": key and key.encode(),
    }
    return {**envelope, "msg_value": payload_bytes, **fields}


def snapshot(time: datetime = START, **prices: float) -> dict:
    return message(
        [
            {"id": asset_id, "current_price": price}
            for asset_id, price in prices.items()
        ],
        time,
    )


def topic(spark: SparkSession, messages: list[dict]) -> DataFrame:
    """Create a DataFrame of messages, assigning offsets in input order."""
    return frame(
        spark,
        MESSAGE,
        [{"msg_offset": offset, **row} for offset, row in enumerate(messages)],
    )


def topic_replay(spark: SparkSession, *batches: list[dict]) -> Replay:
    """Create a replay with one micro-batch per list of messages."""
    batch_no_by_offset = F.lit(
        [batch_no for batch_no, batch in enumerate(batches) for _ in batch]
    )
    messages_df = topic(spark, [row for batch in batches for row in batch])
    return Replay(
        messages_df, F.get(batch_no_by_offset, F.col("msg_offset").cast("int"))
    )


def prices(df: DataFrame) -> list[tuple[str, float]]:
    """Collect the (id, price) pairs in sorted order."""
    return sorted(map(tuple, df.select("id", "current_price").collect()))
