"""Explicit schemas for payloads and input tables. The library never uses schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a StructType from the fields of `base_schemas`, followed by `fields` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `df` to match `schema` exactly, filling missing columns with null."""
    existing_cols = {name.lower() for name in df.columns}
    source_exprs = [
        f"`{name}`" if name.lower() in existing_cols else "NULL"
        for name in schema.names
    ]
    return df.selectExpr(
        *[
            f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for expr, field in zip(source_exprs, schema)
        ]
    )


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).select().limit(0), schema)


def single_row_df(
    spark: SparkSession, schema: StructType, **values: object
) -> DataFrame:
    """Create a single-row DataFrame from literals, such as a status record. Omitted fields are null."""
    base_df = spark.range(1, numPartitions=1)
    return conform_to_schema(
        base_df.select([F.lit(value).alias(name) for name, value in values.items()]),
        schema,
    )


# Payloads.

QUOTE = struct_schema(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    total_volume=DOUBLE,
)
QUOTE_FIELDS = tuple(QUOTE.names)
QUOTE_VALUES = QUOTE_FIELDS[1:]
AMOUNT_FIELDS = ("current_price", "market_cap", "total_volume")

EXTENDED_QUOTE = struct_schema(
    QUOTE,
    image=STRING,
    circulating_supply=DOUBLE,
    max_supply=DOUBLE,
    platform=struct_schema(chain=STRING),
    venue_count=INT,
    last_updated=TIMESTAMP,
)

DETAIL_DOCUMENT = struct_schema(
    id=STRING,
    symbol=STRING,
    name=STRING,
    categories=ArrayType(STRING),
    description=struct_schema(en=STRING),
    genesis_date=DATE,
    market_data=struct_schema(
        current_price=struct_schema(usd=DOUBLE, eur=DOUBLE),
        market_cap=struct_schema(usd=DOUBLE),
        total_volume=struct_schema(usd=DOUBLE),
    ),
)

# Input tables.

MESSAGE_ADDRESS = struct_schema(partition_id=BIGINT, msg_offset=BIGINT)
MESSAGE = struct_schema(
    MESSAGE_ADDRESS, msg_ts=TIMESTAMP, topic=STRING, msg_key=BINARY, msg_value=BINARY
)

API_RESPONSE = struct_schema(
    response_id=BIGINT,
    poller_id=BIGINT,
    fetched_at=TIMESTAMP,
    endpoint=STRING,
    page_no=INT,
    requested_ids=ArrayType(STRING),
    status=INT,
    rate_limit=struct_schema(allowed=INT, remaining=INT),
    body=STRING,
)

CONSUMER_OFFSET = struct_schema(
    commit_id=BIGINT,
    group_name=STRING,
    partition_id=BIGINT,
    next_offset=BIGINT,
    committed_at=TIMESTAMP,
)
BATCHED_QUOTE = struct_schema(
    struct_schema(quote_id=BIGINT, batch_no=INT, poll_id=BIGINT, quoted_at=TIMESTAMP),
    QUOTE,
)
STORED_QUOTE = struct_schema(
    struct_schema(quote_id=BIGINT, poll_id=BIGINT, quoted_at=TIMESTAMP),
    QUOTE,
    processed_at=TIMESTAMP,
)
MARKET_STATE = struct_schema(QUOTE, processed_at=TIMESTAMP)
LATEST_QUOTE = struct_schema(
    QUOTE, quote_id=BIGINT, quoted_at=TIMESTAMP, processed_at=TIMESTAMP
)
WATCHLIST = struct_schema(watchlist_id=BIGINT, title=STRING, asset_ids=STRING)
LOG_LINE = struct_schema(
    run_id=BIGINT, line_no=BIGINT, logged_at=TIMESTAMP, line=STRING
)

# Sort keys that determine which row is newer, most significant column first.

QUOTE_ORDER = ("quoted_at", "quote_id")
MESSAGE_ORDER = ("msg_ts", "partition_id", "msg_offset")
TOPIC_QUOTE_ORDER = ("quoted_at", "partition_id", "msg_offset", "pos")

# Maximum length, in characters, of each text column in the relational current-state table.
TEXT_WIDTHS = {"id": 50, "symbol": 10, "name": 100}
