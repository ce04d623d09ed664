"""Check exact jobs that have no SQL equivalent against Python reference implementations."""

import json
import math
from datetime import UTC, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.builders import trade, write_tables
from tests.compare import (
    assert_same_rows,
    run_duckdb_query,
    records,
    rows_match,
    to_sorted_tuples,
)
from tickloom.operators.bars import range_bars
from tickloom.operators.blocks import BLOCK, sorted_blocks
from tickloom.operators.outliers import clipped_hourly_vwap
from tickloom.plans import candle_log, candles, feed, fitted, prices, streams, trades
from tickloom.schemas import CANDLE_SCHEMA, CANDLE_MESSAGES_SCHEMA
from tickloom.sources.logs import Journal, TextLog
from tickloom.sources.recorded import read_table


def test_encode_trades(spark, data_dir, folder):
    raw_trades = brute.table(data_dir, "raw_trades")
    expected = [
        (t["log_offset"], brute.encode(t).hex())
        for t in raw_trades
        if None not in t.values()
    ]

    assert_same_rows(feed.encode_trades(spark, data_dir, folder), expected)
    assert Journal(spark, folder).entry("counts")["rejected"] == len(raw_trades) - len(
        expected
    )


def read_decoded_trades(data_dir: str) -> list[dict]:
    payloads = brute.table(data_dir, "trade_payloads")
    decoded = ((row["log_offset"], brute.decode(row["payload"])) for row in payloads)
    return [{"log_offset": offset} | trade for offset, trade in decoded if trade]


def test_decode_trades(spark, data_dir):
    expected = [tuple(trade.values()) for trade in read_decoded_trades(data_dir)]
    assert_same_rows(feed.decode_trades(spark, data_dir), expected, rel=0, absolute=0)


def test_exported_messages_round_trip_exactly(spark, data_dir, folder):
    exported = records(candle_log.export_candle_messages(spark, data_dir, folder))
    candles_by_key = {
        (c["symbol"], c["window_start"]): c for c in brute.read_finite_candles(data_dir)
    }

    assert len(exported) == len(candles_by_key)
    for row in exported:
        candle = candles_by_key[row["symbol"], row["window_start"]]
        for time_col in ("window_start", "window_end"):
            timestamp = datetime.fromtimestamp(candle[time_col] / 10**6, UTC)
            candle[time_col] = f"{timestamp:%Y-%m-%d %H:%M:%S.%f}"[:-3]
        assert list(json.loads(row["message"]).items()) == list(candle.items())
    messages_df = (
        TextLog(f"{folder}/candle_log")
        .read(spark, CANDLE_MESSAGES_SCHEMA)
        .select("message")
    )
    assert_same_rows(messages_df, [(row["message"],) for row in exported])


def assert_live_candles(
    result_df, ordered_trades: list[dict], needs_volume: bool
) -> None:
    """Assert each closed window aggregates its on-time trades and any prefix of its late trades."""
    windows, max_event_time = {}, -math.inf
    for trade in brute.filter_valid_trades(ordered_trades):
        start = trade["trade_time"] // 10_000 * 10_000
        on_time, late = windows.setdefault((trade["symbol"], start * 1000), ([], []))
        (late if max_event_time >= start + 15_000 else on_time).append(trade)
        max_event_time = max(max_event_time, trade["trade_time"])

    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CANDLE_SCHEMA
    ]
    rows = to_sorted_tuples(result_df)
    emitted = {row[:2]: row[3:] for row in rows}
    closed_keys = {key for key in windows if key[1] // 1000 + 15_000 <= max_event_time}
    assert len(emitted) == len(rows) and set(emitted) <= closed_keys
    assert all(end - start == 10**7 for _, start, end, *_ in rows)
    for key in closed_keys:
        on_time, late = windows[key]
        candidate_inputs = [on_time + late[:count] for count in range(len(late) + 1)]
        candidate_values = [
            brute.compute_candle_values(inputs) if inputs else ()
            for inputs in candidate_inputs
        ]
        allowed = [
            () if needs_volume and values and values[1] == 0 else values
            for values in candidate_values
        ]
        assert any(rows_match(emitted.get(key, ()), values) for values in allowed), key


def test_stream_candles(spark, data_dir):
    ordered_trades = sorted(
        read_decoded_trades(data_dir), key=lambda trade: trade["log_offset"]
    )
    assert_live_candles(
        streams.stream_candles(spark, data_dir), ordered_trades, needs_volume=False
    )


def test_feed_to_candle_table(spark, data_dir):
    ordered_trades = records(
        run_duckdb_query(data_dir, f"{feed.INGEST_FEED_SQL} ORDER BY frame_id")
    )
    assert_live_candles(
        streams.feed_to_candle_table(spark, data_dir), ordered_trades, needs_volume=True
    )


def test_stream_price_alerts(spark, data_dir):
    expected = brute.price_alerts(brute.read_positive_trades(data_dir))
    assert_same_rows(streams.stream_price_alerts(spark, data_dir), expected)


def test_price_alerts_under_sustained_volatility(spark, folder):
    rng = Random(2)
    rows = [
        trade(n, 7 * n + rng.choice([0, 0, 0, -7, -90, 30]), rng.choice([100.0, 101.0]))
        for n in range(3000)
    ]
    result_df = streams.stream_price_alerts(
        spark, write_tables(folder, raw_trades=rows)
    )
    assert_same_rows(result_df, brute.price_alerts(rows))


@pytest.mark.usefixtures("small_blocks")
def test_range_bars(spark, data_dir):
    expected = brute.range_bars(brute.read_positive_trades(data_dir))
    assert_same_rows(candles.range_bars(spark, data_dir), expected)


@pytest.mark.parametrize("block_rows", [7, 500])
def test_range_bars_are_independent_of_block_size(spark, awkward, block_rows):
    raw_df = read_table(spark, awkward, "raw_trades")
    block_sizes_df = (
        sorted_blocks(raw_df, "symbol", block_rows=block_rows).groupBy(BLOCK).count()
    )

    assert block_sizes_df.agg(F.max("count")).first()[0] == block_rows
    expected = brute.range_bars(brute.read_positive_trades(awkward))
    assert_same_rows(range_bars(raw_df, block_rows=block_rows), expected)


def test_clipped_hourly_vwap(spark, data_dir):
    expected = brute.clipped_hourly_vwap(brute.read_positive_trades(data_dir))
    assert_same_rows(trades.clipped_hourly_vwap(spark, data_dir), expected)


def test_clipping_detects_small_outlier_in_large_low_variance_prices(spark):
    row_index = F.col("id") % 400_000
    price = F.when(row_index == 0, 60_000 * (1 + 1.02e-6)).otherwise(
        60_000 + row_index * 1e-10
    )
    trades_df = spark.range(8 * 400_000).select(
        F.floor(F.col("id") / 400_000).cast("string").alias("symbol"),
        price.alias("price"),
        F.lit(1.0).alias("quantity"),
        F.lit(1_704_067_200_000).alias("trade_time"),
    )
    clipped_df = clipped_hourly_vwap(trades_df).select("kept", "removed", "rounds")
    assert to_sorted_tuples(clipped_df) == [(399_999, 1, 1)] * 8


@pytest.mark.usefixtures("small_blocks")
def test_ema_macd(spark, data_dir):
    result = to_sorted_tuples(prices.ema_macd(spark, data_dir))
    expected = to_sorted_tuples(
        brute.ema_macd(brute.read_positive_close_candles(data_dir))
    )

    assert [row[:2] for row in result] == [row[:2] for row in expected]
    actual_values, expected_values = (
        np.array([row[2:] for row in rows]) for rows in (result, expected)
    )
    assert (
        abs(actual_values - expected_values) <= 1e-12 * expected_values[:, :1]
    ).all()


@pytest.mark.usefixtures("small_blocks")
def test_rsi_and_true_range(spark, data_dir):
    expected = brute.rsi_and_true_range(brute.read_finite_candles(data_dir))
    assert_same_rows(prices.rsi_and_true_range(spark, data_dir), expected)


def expected_factor(data_dir: str) -> list[tuple]:
    returns = brute.minute_returns(brute.read_positive_close_candles(data_dir))
    nonzero_series = {
        symbol: series for symbol, series in returns.items() if any(series.values())
    }
    minutes = {minute for series in nonzero_series.values() for minute in series}
    matrix = np.array(
        [
            [series.get(minute, 0.0) for series in nonzero_series.values()]
            for minute in minutes
        ]
    )
    _, singular_values, components = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=0)
    )
    loadings = components[0] * np.sign(components[0].sum())
    return [
        (symbol, loading, singular_values[0] ** 2 / len(nonzero_series), len(series))
        for (symbol, series), loading in zip(nonzero_series.items(), loadings)
    ]


def test_market_factor(spark, data_dir):
    result_df = fitted.market_factor(spark, data_dir)
    assert_same_rows(result_df, expected_factor(data_dir), absolute=1e-9)
