"""Strictly typed JSON parsing: a value of the wrong type becomes null without affecting other fields.

Parsed directly as a double, the string `"NaN"` would be accepted as a number. A payload is therefore
parsed once into its *wire type*, whose leaves are variants that preserve their JSON type.
`cast_to_declared_type` then converts only the leaves that match the declared type.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from quoteloom.functions.planning import let
from quoteloom.schemas import struct_schema

_PARSER_OPTIONS = {"allowSingleQuotes": "false"}

# For exact parsing, the string "a" is tagged as "|a" and the number 1.50 as "1.50|", preserving its original text.
_TOKEN_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"|(-?\d[\d.eE+-]*+|NaN)'
_TAGGED_TOKEN_REPLACEMENT = '"$2|$1"'
_TAGGED_TOKEN_PATTERN = r'(")\|([^"\\]*+(?:\\.[^"\\]*+)*+")|"([^"|]++)\|"'

# The only accepted formats for dates (2019-03-31) and timestamps (2025-01-20T08:30:00.000Z).
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERNS = {
    DateType(): rf"\A{_DATE_PATTERN}\z",
    TimestampType(): rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d\.\d{{3}}Z\z",
}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Bare `NaN` counts as a number. Never null."""
    # Spark's parser ignores content after the first value, so append a sentinel to detect it.
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"end of text"]')),
        "array<string>",
        _PARSER_OPTIONS,
    )
    return F.slice(values, 2, 2).eqNullSafe(F.array(F.lit("end of text")))


def json_array_size(text: Column) -> Column:
    """Return the length of a JSON array, or null for anything else. Unlike the built-in, this accepts `NaN`."""
    return F.array_size(F.from_json(text, "array<string>", _PARSER_OPTIONS))


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse the text as `data_type`, returning null if its structure differs or any part is malformed JSON.

    `from_json` skips nested syntax errors the same way it skips mistyped fields, so the syntax is
    validated separately, but only for records it flags as corrupt. Those records are then reparsed
    exactly, as are records in which a number may have been coerced to a string.
    """
    options = {**_PARSER_OPTIONS, "columnNameOfCorruptRecord": "doubtful"}

    def parse(text: Column) -> Column:
        def validate_and_reparse(parsed: Column) -> Column:
            value = parsed["value"]
            is_corrupt = parsed["doubtful"].isNotNull()
            null_if_invalid = F.when(
                value.isNull() | (is_corrupt & ~is_json(parsed["doubtful"])), None
            )
            if _has_map(data_type):
                return null_if_invalid.otherwise(value)
            reparsed = _parse_tagged_json(
                F.regexp_replace(
                    F.ltrim(text, F.lit(" \t\r\n")),
                    _TOKEN_PATTERN,
                    _TAGGED_TOKEN_REPLACEMENT,
                ),
                data_type,
            )
            return null_if_invalid.when(
                is_corrupt | _may_have_coerced_strings(value, data_type), reparsed
            ).otherwise(value)

        wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
        return let(
            F.from_json(
                wrapped, struct_schema(value=data_type, doubtful=StringType()), options
            ),
            validate_and_reparse,
        )

    return let(text, parse)


def _has_map(data_type: DataType) -> bool:
    return "map<" in data_type.simpleString()


def _may_have_coerced_strings(value: Column, data_type: DataType) -> Column:
    """Check whether any string field looks like Spark's rendering of a float, NaN, -0, an array or an object."""
    if isinstance(data_type, StructType):
        non_variant_fields = (
            field for field in data_type if field.dataType != VariantType()
        )
        return reduce(
            or_,
            (
                _may_have_coerced_strings(value[field.name], field.dataType)
                for field in non_variant_fields
            ),
            F.lit(False),
        )
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda item: _may_have_coerced_strings(item, data_type.elementType)
        )
    return value.rlike(r'\A(?:["\[{]|-?\d+\.\d|0\z)')


def _parse_tagged_json(tagged: Column, data_type: DataType) -> Column:
    """Parse tagged JSON recursively via string maps, keeping a duplicate key's last value regardless of its type."""

    def parse_struct(entries: Column) -> Column:
        def get_last_value(name: str) -> Column:
            return F.try_element_at(
                F.filter(entries, lambda entry: entry["key"] == f"|{name}"), F.lit(-1)
            )["value"]

        values = (
            _parse_tagged_json(get_last_value(field.name), field.dataType).alias(
                field.name
            )
            for field in data_type
        )
        return F.when(entries.isNotNull(), F.struct(*values))

    def parse_string(token: Column) -> Column:
        untagged_json = F.regexp_replace(token, _TAGGED_TOKEN_PATTERN, "$1$2$3")
        return F.when(token.startswith("|"), F.substr(token, F.lit(2))).otherwise(
            F.rtrim(untagged_json, F.lit("|"))
        )

    def parse_variant(token: Column) -> Column:
        return (
            F.when(token.startswith("|"), F.substr(token, F.lit(2)).cast("variant"))
            .when(token == "NaN|", F.lit(math.nan).cast("variant"))
            .otherwise(F.try_parse_json(F.rtrim(token, F.lit("|"))))
        )

    if isinstance(data_type, StructType):
        return let(
            F.map_entries(F.from_json(tagged, "map<string,string>")), parse_struct
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            F.from_json(tagged, "array<string>"),
            lambda item: _parse_tagged_json(item, data_type.elementType),
        )
    return let(tagged, parse_string if data_type == StringType() else parse_variant)


def parse_json_objects(text: Column, element_type: DataType) -> Column:
    """Parse a JSON array of objects and nulls, or a single object as a one-element array. Otherwise return null."""

    def parse(text: Column) -> Column:
        singleton_array = let(
            parse_json(text, element_type),
            lambda value: F.when(value.isNotNull(), F.array(value)),
        )
        is_array = F.ltrim(text, F.lit(" \t\r\n")).startswith("[")
        return F.when(is_array, parse_json(text, ArrayType(element_type))).otherwise(
            singleton_array
        )

    return let(text, parse)


def wire_type(declared_type: DataType, *, strict_text: bool) -> DataType:
    """Return the intermediate type to parse with before calling `cast_to_declared_type`.

    A non-string value in a string field becomes null if `strict_text` is set, and its JSON text otherwise.
    """
    if isinstance(declared_type, StructType):
        return StructType(
            [
                StructField(f.name, wire_type(f.dataType, strict_text=strict_text))
                for f in declared_type
            ]
        )
    if isinstance(declared_type, ArrayType):
        return ArrayType(wire_type(declared_type.elementType, strict_text=strict_text))
    if declared_type in _TIME_PATTERNS or (
        declared_type == StringType() and not strict_text
    ):
        return StringType()
    return VariantType()


def cast_to_declared_type(
    value: Column, declared_type: DataType, *, strict_text: bool
) -> Column:
    """Convert a value of `wire_type(declared_type)` to the declared type."""
    if isinstance(declared_type, StructType):
        return F.struct(
            *[
                cast_to_declared_type(
                    value[f.name], f.dataType, strict_text=strict_text
                ).alias(f.name)
                for f in declared_type
            ]
        )
    if isinstance(declared_type, ArrayType):
        return F.transform(
            value,
            lambda item: cast_to_declared_type(
                item, declared_type.elementType, strict_text=strict_text
            ),
        )
    if declared_type in _TIME_PATTERNS:
        return F.when(
            value.rlike(_TIME_PATTERNS[declared_type]), value.try_cast(declared_type)
        )
    if declared_type == StringType() and not strict_text:
        return value
    return F.when(
        _matches_type(value, declared_type),
        F.try_variant_get(value, "$", declared_type.simpleString()),
    )


def _matches_type(variant: Column, declared_type: DataType) -> Column:
    actual_type = F.schema_of_variant(variant)
    if isinstance(declared_type, FractionalType):
        # These are the only non-numeric JSON types that could be cast to a number.
        return ~actual_type.isin("STRING", "BOOLEAN")
    if isinstance(declared_type, IntegralType):
        return actual_type == "BIGINT"
    if isinstance(declared_type, StringType | BooleanType):
        return actual_type == declared_type.simpleString().upper()
    raise TypeError(f"JSON fields cannot be declared as {declared_type.simpleString()}")
