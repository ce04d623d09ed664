"""Tests for candles and panel queries, using datasets small enough to verify by hand."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import NAN, at, candle, micros, to_dataframe, trade
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tickloom.operators import audits, lateness
from tickloom.operators.bars import range_bars
from tickloom.operators.candles import build_candles, build_corrected_candles
from tickloom.schemas import CANDLE_SCHEMA, RAW_TRADES_SCHEMA

PRICE_WALKS = st.lists(st.integers(995, 1008), min_size=1, max_size=40)

# The fifth trade is out of order: it arrives last in its window but has the earliest event time.
TRADES = [
    trade(1, 1, 100.0, 2.0),
    trade(2, 4, 104.0),
    trade(3, 5, 10.0, 4.0, symbol="BBBUSD"),
    trade(4, 9.999, 102.0),
    trade(5, 0.5, 98.0, 4.0),
    trade(6, 10, 103.0),
    trade(7, 10, 105.0, 3.0),
    trade(8, 31, 11.0, 0.0, symbol="BBBUSD"),
]


def test_open_and_close_use_arrival_order(spark):
    assert to_sorted_tuples(
        build_candles(to_dataframe(spark, RAW_TRADES_SCHEMA, TRADES).repartition(3))
    ) == [
        ("AAAUSD", micros(0), micros(10), 99.75, 8, 4, 100, 104, 98, 98),
        ("AAAUSD", micros(10), micros(20), 104.5, 4, 2, 103, 105, 103, 105),
        ("BBBUSD", micros(0), micros(10), 10, 4, 1, 10, 10, 10, 10),
        ("BBBUSD", micros(30), micros(40), None, 0, 1, 11, 11, 11, 11),
    ]


def test_corrected_candles_use_event_time_and_ignore_duplicates(spark):
    duplicate_trade = trade(9, 2, 500.0, agg_trade_id=2)
    first_candle, *_ = to_sorted_tuples(
        build_corrected_candles(
            to_dataframe(spark, RAW_TRADES_SCHEMA, [*TRADES, duplicate_trade])
        )
    )
    assert first_candle == (
        "AAAUSD",
        micros(0),
        micros(10),
        99.75,
        8,
        4,
        98,
        104,
        98,
        102,
    )


def test_window_width_is_configurable(spark):
    hourly_df = build_candles(
        to_dataframe(spark, RAW_TRADES_SCHEMA, TRADES), width_s=3600
    )
    assert [row[2:6:3] for row in to_sorted_tuples(hourly_df)] == [
        (micros(3600), 6),
        (micros(3600), 2),
    ]


def test_window_closes_exactly_five_seconds_after_its_end(spark):
    event_times = [1, 14.999, 2, 15, 3]
    trades_df = to_dataframe(
        spark,
        RAW_TRADES_SCHEMA,
        [trade(n, time, 1.0) for n, time in enumerate(event_times)],
    )

    assert to_sorted_tuples(
        lateness.late_trades(trades_df).select("log_offset", "late_by_ms")
    ) == [(4, 0)]
    assert to_sorted_tuples(
        lateness.on_time_candles(trades_df).select("trade_count")
    ) == [(2,)]


@pytest.mark.usefixtures("small_blocks")
@settings(max_examples=3)
@given(st.lists(PRICE_WALKS, min_size=12, max_size=12))
def test_range_bars_are_independent_of_block_boundaries(spark, random_walks):
    edge_case_series = [
        [1000 + step / 50 for step in range(600)],
        [1000] * 100,
        [1000, 2000] * 50,
    ]
    rows = [
        trade(1000 * step + series_id, step // 3, float(price), symbol=str(series_id))
        for series_id, prices in enumerate(random_walks + edge_case_series)
        for step, price in enumerate(prices)
    ]
    assert_same_rows(
        range_bars(to_dataframe(spark, RAW_TRADES_SCHEMA, rows)),
        brute_force.range_bars(rows),
    )


def test_reconciliation_reports_all_four_statuses(spark):
    stored = [candle(-10), candle(0, 100 + 1e-8), candle(10)]
    stored += [candle(30, vwap=NAN), candle(40, 99.0)]
    computed = [candle(seconds) for seconds in (0, 20, 30, 40, 50)]
    report_df = audits.reconcile_candles(
        *(to_dataframe(spark, CANDLE_SCHEMA, c) for c in (stored, computed))
    )

    statuses = [row[2] for row in to_sorted_tuples(report_df)]
    assert statuses == ["equal", "extra", "missing", "different", "different"]


@pytest.fixture(scope="module")
def chart(spark):
    values = {
        "vwap": 2.5,
        "volume": 7.0,
        "trade_count": 6,
        "open": 2.0,
        "high": 4.0,
        "low": 1.0,
    }
    rows = [
        candle(seconds, float(seconds), **values)
        for seconds in (3610, 3600, 0, -10, 20)
    ]
    return to_dataframe(spark, CANDLE_SCHEMA, [*rows, candle(10, symbol="aaausd")])
