"""Tests for date and time column functions."""

import math
from datetime import date, datetime, timezone

from hypothesis import settings
from quoteloom.functions.times import day_start, utc_day, utc_hour, week_start
from quoteloom.schemas import TIMESTAMP, struct_schema
from tests.builders import frame
from tests.comparison import to_tuples


def evaluate_column(spark, data_type, values, column) -> list:
    df = frame(
        spark, struct_schema(value=data_type), [{"value": value} for value in values]
    )
    return [result for (result,) in to_tuples(df.select(column))]


def test_date_functions_use_utc_regardless_of_session_time_zone(strained):
    timestamps = [datetime(1969, 12, 28, 23, 59, 59, 999999, tzinfo=timezone.utc)]
    assert evaluate_column(strained, TIMESTAMP, timestamps, utc_day("value")) == [
        date(1969, 12, 28)
    ]
    assert evaluate_column(strained, TIMESTAMP, timestamps, utc_hour("value")) == [
        datetime(1969, 12, 28, 23, tzinfo=timezone.utc)
    ]
    week_start_col = day_start(week_start(utc_day("value")))
    assert evaluate_column(strained, TIMESTAMP, timestamps, week_start_col) == [
        datetime(1969, 12, 22, tzinfo=timezone.utc)
    ]
