"""Parse payloads into typed rows. Each operator parses a payload once, needs no shuffle and supports streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.functions.json_values import (
    parse_json,
    parse_json_objects,
    cast_to_declared_type,
    wire_type,
)
from quoteloom.functions.payloads import (
    has_detail_key,
    has_snapshot_key,
    message_payload,
)
from quoteloom.functions.planning import pushdown_barrier
from quoteloom.schemas import (
    BIGINT,
    DETAIL_DOCUMENT,
    MESSAGE_ORDER,
    QUOTE,
    struct_schema,
)

INGEST_METRICS = struct_schema(
    messages=BIGINT, rejected_messages=BIGINT, quotes=BIGINT, dropped_quotes=BIGINT
)


def parse_quote_array(payload: Column, schema: StructType = QUOTE) -> Column:
    """Parse a payload into an array of quotes, or null if it is malformed.

    A payload is well-formed if it is a JSON array of objects and nulls, or a single object, which
    is treated as a one-element array.
    """
    return parse_json_objects(payload, wire_type(schema, strict_text=False))


def quote_columns(
    element: Column, schema: StructType = QUOTE, prefix: str = ""
) -> list[Column]:
    """Flatten one `parse_quote_array` element into typed columns; `a.b` is named `a_b`."""
    columns = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            columns += quote_columns(
                element[field.name], field.dataType, f"{prefix}{field.name}_"
            )
        else:
            columns.append(
                cast_to_declared_type(
                    element[field.name], field.dataType, strict_text=False
                ).alias(prefix + field.name)
            )
    return columns


def count_with_id(quote_array: Column) -> Column:
    """Count the `parse_quote_array` elements with a non-null id; 0 for a malformed payload."""
    return F.coalesce(F.array_size(F.array_compact(quote_array["id"])), F.lit(0))


def explode_quotes(
    df: DataFrame,
    quote_array: Column,
    keep_cols: Sequence[str],
    schema: StructType = QUOTE,
) -> DataFrame:
    """Return one row per `parse_quote_array` element, with `keep_cols`, its index `pos` and its fields."""
    exploded = df.select(*keep_cols, F.posexplode(quote_array).alias("pos", "element"))
    return exploded.select(*keep_cols, "pos", *quote_columns(F.col("element"), schema))


def parse_message_quotes(messages: DataFrame, schema: StructType = QUOTE) -> DataFrame:
    """Parse quotes from all messages regardless of key, keeping the arrival order columns."""
    return explode_quotes(
        messages, parse_quote_array(message_payload(), schema), MESSAGE_ORDER, schema
    )


def snapshot_quotes(messages: DataFrame, schema: StructType = QUOTE) -> DataFrame:
    """Parse quotes from snapshot messages only, so detail documents are not mistaken for quotes."""
    return parse_message_quotes(messages.where(has_snapshot_key()), schema)


def accounted_quotes(
    messages: DataFrame, keep_cols: Sequence[str] = MESSAGE_ORDER
) -> DataFrame:
    """Parse like `parse_message_quotes`, but keep one row with a null `pos` for each message without quotes.

    The `malformed` flag distinguishes invalid payloads from empty ones. See `ingest_metric_aggregates`.
    """
    parsed = messages.select(
        *keep_cols, parse_quote_array(message_payload()).alias("elements")
    )
    flagged = parsed.withColumn("malformed", F.isnull("elements"))
    exploded = flagged.select(
        *keep_cols, "malformed", F.posexplode_outer("elements").alias("pos", "element")
    )
    return exploded.select(
        *keep_cols, "malformed", "pos", *quote_columns(F.col("element"))
    )


def ingest_metric_aggregates() -> list[Column]:
    """Return the `INGEST_METRICS` aggregates over `accounted_quotes`.

    They count messages, malformed messages, quotes and quotes with a null id.
    """
    return [
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("messages"),
        F.count_if("malformed").alias("rejected_messages"),
        F.count("pos").alias("quotes"),
        (F.count("pos") - F.count("id")).alias("dropped_quotes"),
    ]


def flatten_objects(
    df: DataFrame,
    json_text: Column,
    keep_cols: Sequence[str],
    schema: StructType = QUOTE,
) -> DataFrame:
    """Flatten `json_text` into columns, one row per input row. Fields are null unless it is a single JSON object."""
    parsed = df.select(
        *keep_cols,
        parse_json(json_text, wire_type(schema, strict_text=False)).alias("element"),
    )
    return parsed.select(*keep_cols, *quote_columns(F.col("element"), schema))


def detail_documents(
    messages: DataFrame, schema: StructType = DETAIL_DOCUMENT
) -> DataFrame:
    """Parse messages with a detail key whose payload is a single JSON object with a string id, without flattening."""
    parsed = parse_json(message_payload(), wire_type(schema, strict_text=True))
    documents = messages.where(has_detail_key()).select(
        *MESSAGE_ORDER, pushdown_barrier(parsed).alias("wire")
    )
    fields = [
        cast_to_declared_type(
            F.col("wire")[f.name], f.dataType, strict_text=True
        ).alias(f.name)
        for f in schema
    ]
    return drop_null_ids(documents.select(*MESSAGE_ORDER, *fields))


def drop_null_ids(quotes: DataFrame) -> DataFrame:
    """Drop quotes whose id is null. Quotes with empty ids or missing amounts are kept."""
    return quotes.where(F.isnotnull("id"))


def add_processing_time(
    df: DataFrame, output_col: str = "processed_at", timestamp: Column | None = None
) -> DataFrame:
    """Add the processing time: one value per query, or per micro-batch when streaming."""
    return df.withColumn(
        output_col, F.current_timestamp() if timestamp is None else timestamp
    )
