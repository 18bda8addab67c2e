"""Schema drift detection between source payloads and the declared quote schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from quoteloom.functions.json_values import parse_json_objects
from quoteloom.functions.payloads import has_snapshot_key, message_payload
from quoteloom.functions.times import utc_day
from quoteloom.schemas import QUOTE_FIELDS, STRING
from quoteloom.session import materialize
from quoteloom.sources.datasets import read_table

# Parsing into a string map makes "1" and 1 indistinguishable. Prefix every string literal, including
# keys, with `s` before parsing, so that the first character of a value identifies its JSON type.
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_MARKED_STRING = '"s$1"'
_TYPE_BY_INITIAL = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def field_profile(messages: DataFrame) -> DataFrame:
    """Count snapshot `objects` by day, top-level field name and JSON type, with the daily total in `day_objects`."""
    shapes = materialize(_object_shapes(messages))
    daily_totals = shapes.groupBy("msg_day").agg(F.sum("objects").alias("day_objects"))
    last_occurrence_index = -F.array_position(F.reverse("names"), F.col("name")).cast(
        "int"
    )
    json_type = _json_type(F.element_at("initials", last_occurrence_index))
    return (
        shapes.withColumn("name", F.explode(F.array_distinct("names")))
        .groupBy(
            "msg_day",
            F.substr("name", F.lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )
        .agg(F.sum("objects").alias("objects"))
        .join(F.broadcast(daily_totals), "msg_day")  # One row per calendar day.
        .withColumn("declared", F.col("field_name").isin(*QUOTE_FIELDS))
    )


def _object_shapes(messages: DataFrame) -> DataFrame:
    """Count objects by day and shape. Most objects share a few shapes, leaving far fewer rows to explode."""
    prefixed_payload = F.regexp_replace(
        message_payload(), _STRING_LITERAL, _MARKED_STRING
    )
    elements = parse_json_objects(prefixed_payload, MapType(STRING, STRING))
    first_chars = F.transform(
        F.map_values("element"), lambda value: F.substring(value, 1, 1)
    )
    return (
        messages.where(has_snapshot_key())
        .select(
            utc_day("msg_ts").alias("msg_day"), F.explode(elements).alias("element")
        )
        .where(F.isnotnull("element"))
        .groupBy(
            "msg_day",
            F.map_keys("element").alias("names"),
            first_chars.alias("initials"),
        )
        .agg(F.count("*").alias("objects"))
    )


def _json_type(first_char: Column) -> Column:
    json_type = F.when(first_char.isNull(), "null")
    for char, type_name in _TYPE_BY_INITIAL.items():
        json_type = json_type.when(first_char == char, type_name)
    return json_type.otherwise("number")


def profile_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON fields by day to show when the source adds a field or changes its type."""
    return field_profile(read_table(spark, data_dir, "topic_messages"))
