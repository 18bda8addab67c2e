"""Small input tables with a high density of edge cases.

All data is synthetic, including the deliberately corrupted payloads and log lines.
Timestamps use a coarse grid, so that ties and boundary values (60 seconds, 30 minutes, 24 hours) are common.
"""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quoteloom.sources.datasets import TABLES, table_path

HISTORY_START = datetime(2024, 12, 20, tzinfo=timezone.utc)
LIVE_START = datetime(2025, 1, 25, tzinfo=timezone.utc)

EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "a ",
    "A",
    "é",
    "e\u0301",
    "it's",
    "\uffee",
    "🚀",
    "🚀" * 50,
    "x" * 51,
]
PLAIN_IDS = [f"coin-{i}" for i in range(130)]
SYMBOLS = ["abc", "abc", " ABC", "xyz", "É", "é", "", None, "🚀" * 10, "s" * 11]
NAMES = [
    "Coin",
    "Coin",
    " coin ",
    "Other",
    'The "X"',
    "O'Coin",
    "",
    None,
    "n" * 100,
    "n" * 101,
    "a\\",
    "two\nlines",
]
ESCAPED_NAMES = [
    r"Zo\u00EB",
    r"a\\u00eb",
    r"\ud83d\ude80",
    r"\ud83d\u0041",
    r"\ude80 \u12",
    r"\u005cu0041",
    "\\" * 3,
]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -3.0, 1e-9]
EDGE_CASE_JSON_VALUES = [
    None,
    math.nan,
    "NaN",
    "1.5",
    "",
    True,
    7,
    3.0,
    2**40,
    [1],
    {"usd": 1},
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "b'",
    "b''",
    "'",
    "oops'",
    "null",
    "42",
    "NaN",
    '"text"',
    "[]",
    "{}",
    "[null]",
    '[1, {"id": "a"}]',
    '[{"id": "a"}, []]',
    '[{"id": "a"}, {"id": "b"',
    '{"id": "a", "name": "cut',
    '{"id": "a", "symbol": "s"',
    '[{"ID": "a"}]',
    '\n [ {"id": "a"} ] \n',
]
KEYS = (
    [b"market_data"] * 9
    + [b"hot_data"] * 4
    + [None, b"", b"_data", b"MARKET_DATA", b"\xff_data", "é_data".encode()]
)
LOG_LINES = [
    "batch {} started",
    "batch {} written rows=12",
    "batch 00{} written rows=999999999",
    "batch {} written rows=1234567890",
    "batch {} failed: ",
    "batch {} failed: lock: held\n  in loader\n",
    "batch {} failed:",
    "batch {} started\n",
    "Batch {} started",
    "batch \u0663 started",
    "run stopped\n",
    "",
]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows to a data directory as Parquet; omitted tables are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        # Parquet statistics exclude NaN, so DuckDB could wrongly prune rows that contain it.
        pq.write_table(table, table_path(data_dir, name), write_statistics=False)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    rng = Random(seed)
    return write_tables(
        data_dir,
        quote_history=_with_duplicates(
            rng, [_stored_quote(rng, i) for i in range(1500)]
        ),
        quote_batches=_with_duplicates(
            rng, [_batched_quote(rng, i) for i in range(1400, 2300)]
        ),
        market_state=[
            _state_row(rng, asset_id)
            for asset_id in ["hot", *EDGE_CASE_IDS, *PLAIN_IDS[30:], "unquoted"]
        ],
        topic_messages=_messages(rng),
        api_responses=_with_duplicates(rng, [_response(rng, i) for i in range(200)]),
        consumer_offsets=[_commit(rng, i) for i in range(12)],
        watchlists=[_watchlist(rng, i) for i in range(20)],
        job_logs=_with_duplicates(rng, [_log_line(rng, i) for i in range(200)]),
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Add duplicates and shuffle the rows. One row is repeated to fill about a quarter of the table, creating skew."""
    rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 3)
    )
    return rng.sample(rows, len(rows))


def _asset(rng: Random) -> str:
    return rng.choice(rng.choice([["hot"], EDGE_CASE_IDS, PLAIN_IDS]))


def _time(rng: Random, start: datetime, days: list[int] | range) -> datetime:
    minutes = rng.choice([0, 0, 1, 30, 60, 12 * 60, 18 * 60, 24 * 60 - 30, 24 * 60 - 1])
    return start + timedelta(
        days=rng.choice(days), minutes=minutes, microseconds=rng.choice([0, 0, 0, 1])
    )


def _quote(rng: Random, edge_case_amounts: list = EDGE_CASE_AMOUNTS) -> dict:
    def sample_amount(typical_amounts: list[float]) -> object:
        return rng.choice(edge_case_amounts if rng.random() < 0.12 else typical_amounts)

    return {
        "id": _asset(rng),
        "symbol": rng.choice(SYMBOLS),
        "name": rng.choice(NAMES),
        "current_price": sample_amount(
            [100.0, 100.0, 105.0, 150.0, rng.uniform(90, 110), rng.uniform(40, 220)]
        ),
        "market_cap": sample_amount([1000.0, 1000.0, 2500.5, rng.uniform(1, 1e12)]),
        "total_volume": sample_amount([5.0]),
    }


def _stored_quote(rng: Random, quote_id: int) -> dict:
    quote = _quote(rng)
    quoted_at = _time(rng, HISTORY_START, [*range(14), *range(16, 36), *[20] * 10])
    if quote["id"] in PLAIN_IDS:
        chain_index = PLAIN_IDS.index(quote["id"]) + rng.randrange(2)
        quote |= {"symbol": "link", "name": f"Chain {chain_index}"}
    elif rng.random() < 0.1:
        quote["name"] = rng.choice(ESCAPED_NAMES)
    processed_at = quoted_at + timedelta(seconds=rng.uniform(-5, 500))
    poll_id = rng.choice([0, rng.randrange(60)])
    return {
        "quote_id": quote_id,
        "poll_id": poll_id,
        "quoted_at": quoted_at,
        **quote,
        "processed_at": processed_at,
    }


def _batched_quote(rng: Random, quote_id: int) -> dict:
    batch_no, days = rng.choice([(2, [0]), (3, [0, 1]), (7, [3]), (10, [0, 1, 2])])
    quote = _quote(rng) | ({"id": None} if batch_no == 7 or rng.random() < 0.05 else {})
    quoted_at = _time(rng, LIVE_START, days)
    return {
        "quote_id": quote_id,
        "batch_no": batch_no,
        "poll_id": rng.randrange(2),
        "quoted_at": quoted_at,
        **quote,
    }


def _state_row(rng: Random, asset_id: str) -> dict:
    return _quote(rng) | {
        "id": asset_id,
        "processed_at": rng.choice([None, _time(rng, LIVE_START, [-9, 9])]),
    }


def _inject_edge_cases(rng: Random, fields: dict) -> dict:
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.05
    }
    edge_cases = [value for value in EDGE_CASE_JSON_VALUES if value is not math.nan]
    return {
        name: rng.choice(edge_cases) if rng.random() < 0.1 else value
        for name, value in sampled_fields.items()
    }


def _snapshot_element(rng: Random) -> dict | None:
    timestamps = [
        "2025-01-20T08:30:00.123Z",
        "2025-02-30T08:30:00.000Z",
        "2025-01-20T08:30:00Z",
        "2025-01-20",
    ]
    extra_fields = {
        "image": "logo.png",
        "circulating_supply": 21e6,
        "max_supply": 10**30,
        "platform": _inject_edge_cases(rng, {"chain": "main", "decimals": 8}),
        "venue_count": rng.choice([3, -(2**31), 2**31]),
        "last_updated": rng.choice(timestamps),
        rng.choice(["", "s", 'quo"te', "Id"]): False,
    }
    return (
        None
        if rng.random() < 0.05
        else _inject_edge_cases(rng, _quote(rng, EDGE_CASE_JSON_VALUES) | extra_fields)
    )


def _detail_document(rng: Random) -> dict:
    prices = {"usd": rng.uniform(90, 110), "eur": 99}
    market_data = {
        name: _inject_edge_cases(rng, prices)
        for name in ("current_price", "market_cap", "total_volume")
    }
    document = {
        "categories": rng.choices(
            ["Games", "games", " Games", "", None, 7, "Storage"], k=rng.randrange(5)
        ),
        "description": _inject_edge_cases(rng, {"en": "It's a\r\n<p>coin</p> \\o/"}),
        "genesis_date": rng.choice(
            ["2019-03-31", "2019-02-29", "2019-3-1", "2019-03-31T00:00:00"]
        ),
        "market_data": _inject_edge_cases(rng, market_data),
    }
    return _inject_edge_cases(
        rng, {"id": _asset(rng), "symbol": "abc", "name": rng.choice(NAMES), **document}
    )


def _payload(rng: Random, is_detail: bool) -> str | None:
    if rng.random() < 0.25:
        return rng.choice([None, *MALFORMED_PAYLOADS])
    snapshot = [_snapshot_element(rng) for _ in range(rng.randrange(1, 6))]
    value = rng.choice(
        [_detail_document(rng) if is_detail else snapshot] * 5 + [snapshot, snapshot[0]]
    )
    return json.dumps(value, ensure_ascii=rng.random() < 0.7)


def _messages(rng: Random) -> list[dict]:
    messages = []
    for offset in sorted(rng.sample(range(2**32 - 200, 2**32 + 200), 320)):
        key = rng.choice(KEYS)
        payload = _payload(rng, is_detail=key != b"market_data")
        if payload is not None and rng.random() < 0.5:
            payload = "b'" + payload.replace("\\", "\\\\").replace("'", "\\'") + "'"
        value = None if payload is None else payload.encode()
        if value and rng.random() < 0.03:
            value = value[:-1] + b"\xc3" + value[-1:]
        msg_ts = _time(rng, LIVE_START, [0, 1, 1, 3])
        partition = rng.choice([0, 0, 1, 5])
        if offset > 2**32 or partition == 5:
            msg_ts = max(msg_ts, LIVE_START + timedelta(days=1))
        message = {
            "partition_id": partition,
            "msg_ts": msg_ts,
            "topic": "etl_topic",
            "msg_key": key,
            "msg_value": value,
        }
        is_resend = messages and rng.random() < 0.03
        messages.append(
            (rng.choice(messages) if is_resend else message) | {"msg_offset": offset}
        )
    return messages


def _response(rng: Random, response_id: int) -> dict:
    endpoint = rng.choice(["markets", "markets", "markets", "detail", "Markets"])
    rate_limit = {
        "allowed": rng.choice([30, 0, None]),
        "remaining": rng.choice([0, 7, 29, None]),
    }
    return {
        "response_id": response_id,
        "poller_id": rng.choice([1, 1, 2, 3]),
        "fetched_at": _time(rng, LIVE_START, [0, 1]),
        "endpoint": endpoint,
        "requested_ids": rng.choice(
            [None, [], [None, "a"], [""], ["market"], ["hot", "a"]]
        ),
        "status": rng.choice([200, 200, 200, 429, 503, None]),
        "rate_limit": rng.choice([None, rate_limit]),
        "body": _payload(rng, is_detail=endpoint == "detail"),
    }


def _commit(rng: Random, commit_id: int) -> dict:
    return {
        "commit_id": commit_id,
        "group_name": rng.choice(["etl_group", "etl_group", "ETL_GROUP", "audit"]),
        "partition_id": rng.choice([0, 0, 1, 9]),
        "next_offset": 2**32 + rng.randrange(-300, 300),
        "committed_at": _time(rng, LIVE_START, [0, 1]),
    }


def _watchlist(rng: Random, watchlist_id: int) -> dict:
    raw_ids = [
        rng.choice(["{}", " {} ", "\t{}", "un{}"]).format(_asset(rng))
        for _ in range(rng.randrange(9))
    ]
    asset_ids = None if watchlist_id == 0 else ",".join(raw_ids)
    return {
        "watchlist_id": watchlist_id,
        "title": rng.choice([None, "Mine"]),
        "asset_ids": asset_ids,
    }


def _log_line(rng: Random, line_no: int) -> dict:
    line = rng.choice(
        [None, "run stopped", *[rng.choice(LOG_LINES).format(rng.randrange(4))] * 20]
    )
    run_id = rng.choice([0, rng.randrange(25)])
    return {
        "run_id": run_id,
        "line_no": line_no,
        "logged_at": _time(rng, HISTORY_START, [0, 1]),
        "line": line,
    }
