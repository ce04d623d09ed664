"""Tests for strict candle message validation. Inputs are synthetic; some are intentionally invalid."""

import json

from tests.builders import MISSING, make_log_rows, make_message_json, write_tables
from tests.compare import records, to_sorted_tuples
from tickloom.plans import candle_log
from tickloom.schemas import CANDLE_MESSAGES_SCHEMA

BASE_MESSAGE = make_message_json()
INVALID_TIMESTAMPS = [
    *(
        "",
        "x",
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-1-1 00:00:00",
        " 2024-01-01 00:00:00",
    ),
    *("2024-01-01 00:00:00Z", "2024-01-01 00:00:00.0", "2024-01-01 00:00:00.000000"),
    *(
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ),
    "2024-01-01 00:00:00\n",
]
MESSAGES_BY_ERROR = {
    None: [
        BASE_MESSAGE,
        make_message_json(note="extra", volume=8, trade_count=1.75),
        make_message_json(
            window_start="2024-02-29 23:59:59", window_end="0001-01-01 00:00:00"
        ),
        BASE_MESSAGE.replace('"volume": 1.0', '"volume": 1.0E7'),
    ],
    "bad_json": [
        None,
        "",
        "7",
        "null",
        BASE_MESSAGE[:-1],
        BASE_MESSAGE + "x",
        f"[{BASE_MESSAGE}]",
        '{"low":1,' + BASE_MESSAGE[1:],
    ],
    "bad_field": [
        make_message_json(close=MISSING, Close=1.0),
        make_message_json(symbol=None, window_start="x"),
        make_message_json(window_end=1704067210000),
        *(make_message_json(vwap=vwap) for vwap in (None, "NaN", "1.0", True, [1.0])),
        *(make_message_json(trade_count=count) for count in ("4", 2**63)),
        BASE_MESSAGE.replace('"volume": 1.0', '"volume": 1e999'),
    ],
    "bad_time": [
        make_message_json(window_end=timestamp) for timestamp in INVALID_TIMESTAMPS
    ],
}


def test_rejects_table_contains_only_invalid_messages_verbatim(spark, folder):
    data_dir = write_tables(
        folder,
        candle_messages=make_log_rows(
            "message", BASE_MESSAGE, "{ ", BASE_MESSAGE, None
        ),
    )
    validation_df = candle_log.validate_candle_messages(spark, data_dir, folder)

    statuses = [row[1] for row in to_sorted_tuples(validation_df)]
    assert statuses == ["superseded", "bad_json", "accepted", "bad_json"]
    rejected_df = spark.read.parquet(f"{folder}/rejected_messages").select(
        "log_offset", "message"
    )
    assert to_sorted_tuples(rejected_df) == [(2, "{ "), (4, None)]
