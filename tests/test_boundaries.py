"""Boundary tests for report jobs, with hand-computed expected results."""

import json

import pytest

from quoteloom.catalog import JOBS
from quoteloom.sources.datasets import TABLES, table_path
from tests.builders import at, frame, message, quote
from tests.comparison import assert_same_rows
from tests.sessions import STRESS_SETTINGS, create_session

MONDAY, WEDNESDAY = at().date(), at(days=2).date()
SEQUENCE_COLUMNS = ("quote_id", "msg_offset", "response_id", "commit_id", "line_no")

# 101 assets tied on market cap. Two days later, the first 100 have doubled in price and the last ranks first.
TIED_MARKET_CAP_QUOTES = [
    *(quote(f"{number:03}", 1.0, market_cap=5.0) for number in range(101)),
    *(quote(f"{number:03}", 2.0, at(days=2), market_cap=5.0) for number in range(100)),
    quote("100", 50.0, at(days=2), market_cap=9.0),
]
API_RESPONSES = [
    {"poller_id": 1, "fetched_at": at(minutes=20 * number), "status": status}
    for number, status in enumerate([200, 429, None, 200, 200, 503])
]


def run(job_name: str, spark, data_dir, **tables: list[dict]):
    """Write the input tables and return the job's result. Sequence columns default to the row index."""
    for table, rows in tables.items():
        numbered_rows = [
            dict.fromkeys(SEQUENCE_COLUMNS, number) | row
            for number, row in enumerate(rows)
        ]
        frame(spark, TABLES[table], numbered_rows).write.parquet(
            table_path(data_dir, table)
        )
    return JOBS[job_name](spark, str(data_dir))


def test_rolling_range_excludes_quote_exactly_24_hours_old(spark, tmp_path):
    quotes = [
        quote("a", 1.0),
        quote("a", 5.0, at(microseconds=1)),
        quote("a", 3.0, at(days=1)),
    ]
    result = run("rolling_24h_range", spark, tmp_path, quote_history=quotes).drop(
        "id", "quoted_at", "current_price"
    )
    assert_same_rows(
        result, [(0, 1.0, 1.0, 1, None), (1, 1.0, 5.0, 2, None), (2, 3.0, 5.0, 2, 1.0)]
    )


@pytest.mark.parametrize("settings", [{}, STRESS_SETTINGS])
def test_rolling_range_includes_timestamp_ties_and_excludes_duplicate_and_invalid_quotes(
    spark, tmp_path, settings
):
    tied_quotes = [quote("a", 30.0 - number, quote_id=number) for number in range(30)]
    invalid_quotes = [
        quote(None, 99.0),
        quote("a", None),
        quote("a", 0.0),
        quote("a", float("nan")),
    ]
    quotes = [
        *tied_quotes,
        *tied_quotes,
        *invalid_quotes,
        quote("a", 7.0, at(days=9), quote_id=99),
        quote("", 2.0, quote_id=100),
    ]
    result = run(
        "rolling_24h_range",
        create_session(spark, settings),
        tmp_path,
        quote_history=quotes,
    )
    expected = [(number, 1.0, 30.0, 30, None) for number in range(30)]
    expected += [(99, 7.0, 7.0, 1, 1.0), (100, 2.0, 2.0, 1, None)]
    assert_same_rows(result.drop("id", "quoted_at", "current_price"), expected)


def test_top_movers_baseline_is_at_least_24_and_under_48_hours_old(spark, tmp_path):
    baseline_times = {
        "up": at(days=1),
        "down": at(microseconds=1),
        "too old": at(),
        "too new": at(days=1, microseconds=1),
    }
    quotes = [
        quote(asset, 4.0, quoted_at) for asset, quoted_at in baseline_times.items()
    ]
    quotes += [
        quote(asset, 3.0 if asset == "down" else 6.0, at(days=2))
        for asset in baseline_times
    ]
    result = run("top_movers_24h", spark, tmp_path, quote_history=quotes)
    assert_same_rows(
        result,
        [("gainer", 1, "up", 4.0, 6.0, 0.5), ("loser", 1, "down", 4.0, 3.0, -0.25)],
    )


def test_daily_top_100_breaks_ties_by_id_and_skips_empty_days(spark, tmp_path):
    result = run(
        "daily_top_100", spark, tmp_path, quote_history=TIED_MARKET_CAP_QUOTES
    ).where("cap_rank in (1, 100)")
    expected = [
        (MONDAY, 1, "000"),
        (MONDAY, 100, "099"),
        (WEDNESDAY, 1, "100"),
        (WEDNESDAY, 100, "098"),
    ]
    assert_same_rows(result.select("report_day", "cap_rank", "id"), expected)


def test_entries_and_exits_compare_with_previous_nonempty_day(spark, tmp_path):
    result = run(
        "top_100_entries_and_exits",
        spark,
        tmp_path,
        quote_history=TIED_MARKET_CAP_QUOTES,
    )
    expected = [
        (WEDNESDAY, "100", MONDAY, "entered", 1, 9.0),
        (WEDNESDAY, "099", MONDAY, "exited", 100, 5.0),
    ]
    assert_same_rows(result, expected)


def test_price_index_uses_previous_report_day_constituents(spark, tmp_path):
    result = run(
        "top_100_price_index", spark, tmp_path, quote_history=TIED_MARKET_CAP_QUOTES
    )
    assert_same_rows(result, [(MONDAY, 0, 1.0, 100.0), (WEDNESDAY, 100, 2.0, 200.0)])


def test_consumer_lag_handles_offsets_past_end_in_gap_and_rewound(spark, tmp_path):
    messages = [
        message("", at(hours=-offset), msg_offset=offset) for offset in (10, 20, 30)
    ]
    group_offsets = [("past", 99), ("gap", 15), ("rewound", 31), ("rewound", 10)]
    commits = [
        {"group_name": group, "partition_id": 0, "next_offset": offset}
        for group, offset in group_offsets
    ]
    result = run(
        "consumer_group_lag",
        spark,
        tmp_path,
        topic_messages=messages,
        consumer_offsets=commits,
    )
    oldest_time = at(hours=-30)
    expected = [
        ("past", 0, 99, 31, 0, None),
        ("gap", 0, 15, 31, 2, oldest_time),
        ("rewound", 0, 10, 31, 3, oldest_time),
    ]
    assert_same_rows(result, expected)


def test_failed_batch_counts_as_lost_only_if_never_written(spark, tmp_path):
    lines = [
        "batch 1 failed: x",
        "batch 1 written rows=5",
        "batch 1 written rows=7",
        "batch 2 failed: two\nlines",
    ]
    lines += ["batch 3 started", "Batch 4 started", "run stopped\n", None]
    logs = [{"run_id": 1, "logged_at": at(), "line": line} for line in lines]
    result = run("run_status_from_logs", spark, tmp_path, job_logs=logs)
    assert_same_rows(result, [(1, at(), at(), 3, 1, 1, 2, 7, "two\nlines", False)])


def test_outage_stays_open_until_successful_response(spark, tmp_path):
    expected = [
        (1, 1, at(minutes=20), at(minutes=40), 2, 1, at(hours=1)),
        (1, 5, *[at(minutes=100)] * 2, 1, 0, None),
    ]
    assert_same_rows(
        run("polling_outages", spark, tmp_path, api_responses=API_RESPONSES), expected
    )


def test_polling_interval_is_bucketed_by_end_hour(spark, tmp_path):
    result = run("polling_cadence", spark, tmp_path, api_responses=API_RESPONSES)
    assert_same_rows(
        result, [(1, at(), 1, None, None), (1, at(hours=1), 2, 2400.0, 3600.0)]
    )


def test_lossy_unwrapping_corrupts_accents_and_loses_messages_with_quotation_marks(
    spark, tmp_path
):
    snapshots = (
        [{"id": "a", "name": name}, {"id": "b"}]
        for name in ("plain", "Café", 'say "hi"')
    )
    messages = [message(str(json.dumps(snapshot).encode())) for snapshot in snapshots]
    result = run("measure_unwrapping_damage", spark, tmp_path, topic_messages=messages)
    assert_same_rows(result, [(MONDAY, 3, 6, 1, 2, 1)])
