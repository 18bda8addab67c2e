"""Tests for payload parsing. All malformed payloads are synthetic."""

import json
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.functions.json_values import is_json, json_array_size
from quoteloom.operators.parsing import (
    accounted_quotes,
    detail_documents,
    ingest_metric_aggregates,
    parse_message_quotes,
)
from quoteloom.plans.ingest.drift import field_profile
from quoteloom.plans.ingest.messages import compare_unwrappings
from quoteloom.plans.ingest.packing import snapshot_messages
from quoteloom.schemas import (
    BINARY,
    BOOLEAN,
    EXTENDED_QUOTE,
    MESSAGE,
    QUOTE,
    QUOTE_FIELDS,
    STRING,
    conform_to_schema,
    struct_schema,
)
from quoteloom.streaming.topic.consumers import object_view
from tests.builders import at, frame, history, message, quote, topic
from tests.comparison import assert_same_rows, to_tuples

QUOTES_BY_PAYLOAD = {
    '[{"id": "a", "current_price": 1}]': [("a", None, 1.0)],
    """b'[{"id": "a", "current_price": 1.5}]'""": [("a", None, 1.5)],
    '{"id": "a", "current_price": 2e-9}': [("a", None, 2e-9)],
    '[null, {"id": "a"}]': [(None, None, None), ("a", None, None)],
    '[{"id": "a", "current_price": "1.5", "name": "kept"}]': [("a", "kept", None)],
    '[{"id": "a", "current_price": "NaN"}]': [("a", None, None)],
    '[{"id": "a", "current_price": NaN}]': [("a", None, math.nan)],
    '[{"id": "a", "current_price": {"id": "b"}, "name": "kept"}]': [
        ("a", "kept", None)
    ],
    '[{"id": "a", "id": "b", "current_price": 1, "current_price": true}]': [
        ("b", None, None)
    ],
    '[{"id": 7, "name": [true]}]': [("7", "[true]", None)],
    '[{"id": 1.50, "name": 12345678.9}, {"id": 1.5, "name": 0.0001}]': [
        ("1.50", "12345678.9", None),
        ("1.5", "0.0001", None),
    ],
    ' {"id": NaN, "name": 1E+2, "current_price": NaN}': [("NaN", "1E+2", math.nan)],
    '[null, {"id": -0, "name": "|1.0|", "current_price": "1"}]': [
        (None, None, None),
        ("-0", "|1.0|", None),
    ],
    r'[{"id": "1.0", "name": {"a":[1e3,"|\"2.50"]}, "current_price": -2e3}]': [
        ("1.0", r'{"a":[1e3,"|\"2.50"]}', -2000.0)
    ],
    '[{"ID": "a"}]': [(None, None, None)],
    r"""b'[{"id": "a", "name": "Caf\\u00e9 \\"O\'X\\" \\\\"}]'""": [
        ("a", 'Café "O\'X" \\', None)
    ],
    '[1, {"id": "a"}]': [],
    '[{"id": "a"}, {"id": "b"': [],
    "[{'id': 'a'}]": [],
    b'[{"id": "\xff"}]': [],
    "[]": [],
    "oops": [],
    None: [],
}


def test_parses_expected_quotes_from_each_payload(spark):
    quotes_df = parse_message_quotes(
        topic(spark, [message(payload) for payload in QUOTES_BY_PAYLOAD])
    )
    expected = [
        (offset, pos, *fields)
        for offset, rows in enumerate(QUOTES_BY_PAYLOAD.values())
        for pos, fields in enumerate(rows)
    ]
    assert_same_rows(
        quotes_df.select("msg_offset", "pos", "id", "name", "current_price"), expected
    )


def test_ingest_metrics_distinguish_malformed_from_empty_payloads(spark):
    messages_df = topic(
        spark, [message("oops"), message([]), message([None, {"id": ""}, {"id": None}])]
    )
    assert to_tuples(
        accounted_quotes(messages_df).agg(*ingest_metric_aggregates())
    ) == [(3, 1, 3, 2)]


@settings(max_examples=15, deadline=None)
@given(texts=st.lists(st.text("\\'\"b é", max_size=8), min_size=1, max_size=40))
def test_unwrapping_recovers_payload_from_bytes_repr(spark, texts):
    payloads = [json.dumps([text]) for text in texts]
    wrapped_df = topic(spark, [message(str(payload.encode())) for payload in payloads])
    assert_same_rows(
        compare_unwrappings(wrapped_df).select("msg_offset", "payload"),
        enumerate(payloads),
    )


def test_lossy_stripping_removes_prefix_and_suffix_independently(spark):
    messages_df = topic(
        spark,
        [
            message(text)
            for text in ["b'", "b''", "x'", "b'x", "b'x'\n", r"b'\\\'\'", None]
        ],
    )
    assert to_tuples(
        compare_unwrappings(messages_df)
        .orderBy("msg_offset")
        .select("wrapped", "stripped", "payload")
    ) == [
        (False, "", "b'"),
        (True, "", ""),
        (False, "x", "x'"),
        (False, "x", "b'x"),
        (False, "x'\n", "b'x'\n"),
        (True, "\\\\\\'\\", "\\'\\"),
        (False, None, None),
    ]


@settings(max_examples=10, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.text(), st.none() | st.text(), st.none() | st.floats()),
        min_size=1,
        max_size=30,
    )
)
def test_quotes_round_trip_through_snapshot_messages(spark, rows):
    history_df = history(
        spark, [quote(asset, price, name=name) for asset, name, price in rows]
    )
    parsed_df = parse_message_quotes(
        conform_to_schema(snapshot_messages(history_df.union(history_df)), MESSAGE)
    ).orderBy("pos")
    expected = [
        (asset, name, price if math.isfinite(price or 0) else None)
        for asset, name, price in rows
    ]
    assert to_tuples(parsed_df.select("id", "name", "current_price")) == expected


def generate_corrupted_variants(text: str) -> list[str]:
    """Return every truncation of the text, plus variants with one character deleted or replaced."""
    positions = range(len(text))
    return [text[:i] for i in positions] + [
        text[:i] + replacement + text[i + 1 :]
        for i in positions
        for replacement in ("", "x", ",")
    ]


def try_parse_json(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return None


@pytest.mark.parametrize("schema", [QUOTE, EXTENDED_QUOTE], ids=["basic", "extended"])
def test_malformed_snapshot_is_not_partially_parsed(spark, schema):
    payloads = generate_corrupted_variants(
        '[{"id":"a","platform":{"chain":"c","decimals":8},"current_price":[1.5],"name":"n"},{"id":"b"}]'
    )
    quotes_df = parse_message_quotes(
        topic(spark, [message(payload) for payload in payloads]), schema
    )
    accepted = {payloads[row.msg_offset] for row in quotes_df.collect()}
    assert accepted == {
        payload
        for payload in payloads
        if isinstance(try_parse_json(payload), list | dict)
    }


def test_malformed_object_is_not_partially_parsed(spark):
    valid_payload = '{"id":"a","categories":["x"],"market_data":{"current_price":{"usd":1.5},"market_cap":{}},"name":"n"}'
    payloads = generate_corrupted_variants(valid_payload)
    messages_df = topic(spark, [message(payload, key="a_data") for payload in payloads])
    expected = {
        payload
        for payload in payloads
        if isinstance(value := try_parse_json(payload), dict) and "id" in value
    }
    assert {
        payloads[row.msg_offset] for row in detail_documents(messages_df).collect()
    } == expected
    assert {
        payloads[row.msg_offset]
        for row in object_view(messages_df).dropna(subset="id").collect()
    } == expected


def test_detail_fields_with_mismatched_types_are_null(spark):
    document = {
        "id": "a",
        "symbol": 7,
        "genesis_date": "2019-03-31",
        "categories": ["x", 7],
        "market_data": [],
    }
    messages_df = topic(
        spark,
        [message(value, key="a_data") for value in (document, [document], {"id": 7})],
    )
    documents_df = detail_documents(messages_df)
    actual_df = documents_df.select(
        "id", "symbol", "genesis_date", "categories", "market_data.market_cap.usd"
    )
    assert to_tuples(actual_df) == [("a", None, date(2019, 3, 31), ["x", None], None)]


def test_duplicate_json_key_uses_last_value_even_on_type_mismatch(spark):
    payload = '[{"id":"a","platform":{"chain":"x"},"platform":5,"venue_count":2}]'
    reversed_payload = '{"platform":5,"platform":{"chain":"y"}}'
    quotes_df = parse_message_quotes(
        topic(spark, [message(payload), message(reversed_payload)]), EXTENDED_QUOTE
    )
    assert to_tuples(quotes_df.select("id", "platform_chain", "venue_count")) == [
        ("a", None, 2),
        (None, "y", None),
    ]
    document = """{"id":"a","description":{"en":"x"},"description":"y","categories":["x"],"categories":{},
        "market_data":{"market_cap":{"usd":1},"market_cap":[{"usd":2}],"total_volume":{"usd":3}}}"""
    documents_df = detail_documents(topic(spark, [message(document, key="a_data")]))
    actual_df = documents_df.select(
        "description.en",
        "categories",
        "market_data.market_cap.usd",
        "market_data.total_volume",
    )
    assert to_tuples(actual_df) == [(None, None, None, {"usd": 3.0})]


def test_quote_schema_can_be_extended_with_supported_types(spark):
    messages_df = topic(
        spark,
        [
            message(
                [
                    {"id": "a", "audit": {"passed": True}},
                    {"id": "b", "audit": {"passed": 1}},
                ]
            )
        ],
    )
    quotes_df = parse_message_quotes(
        messages_df, struct_schema(QUOTE, audit=struct_schema(passed=BOOLEAN))
    )
    assert quotes_df.columns[-7:] == [*QUOTE_FIELDS, "audit_passed"]
    assert to_tuples(quotes_df.select("id", "audit_passed")) == [
        ("a", True),
        ("b", None),
    ]
    with pytest.raises(TypeError, match="binary"):
        parse_message_quotes(messages_df, struct_schema(logo=BINARY))


def test_is_json_requires_exactly_one_value(spark):
    expected_sizes = {
        "NaN": None,
        "null": None,
        '"x"': None,
        " [NaN, [1, 2]] ": 2,
        "{}": None,
        "[]": 0,
    }
    invalid_texts = [
        None,
        "",
        " ",
        "1,2",
        "[1] x",
        "[1]]",
        "[1],[2",
        "[1,]",
        "{'a': 1}",
        "<html>",
    ]
    texts_df = frame(
        spark,
        struct_schema(text=STRING),
        [{"text": text} for text in [*expected_sizes, *invalid_texts]],
    )
    assert (
        dict(
            to_tuples(
                texts_df.where(is_json(F.col("text"))).select(
                    "text", json_array_size(F.col("text"))
                )
            )
        )
        == expected_sizes
    )


def test_field_profile_counts_duplicate_key_once_using_last_value(spark):
    payload = (
        '[{"a": 1, "a": "1", "b": NaN, "c": {"x": 1, "x": 2}, "id": "NaN"}, {}, null]'
    )
    profile_df = field_profile(topic(spark, [message(payload, at(hours=23))]))
    expected_types = {"a": "string", "b": "number", "c": "object", "id": "string"}
    assert_same_rows(
        profile_df,
        [
            (at().date(), name, json_type, 1, 2, name == "id")
            for name, json_type in expected_types.items()
        ],
    )
