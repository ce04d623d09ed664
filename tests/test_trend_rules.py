"""Check each trend rule's daily returns against a pure-Python reference implementation."""

import random
from collections import defaultdict
from itertools import product
from math import log
from statistics import fmean

from tests.builders import INF, NAN, at, candle, to_dataframe
from tests.compare import assert_same_rows
from tickloom.models.trend_rules import backtest_daily_returns
from tickloom.operators.scans import TRAILING_BLOCK_ROWS
from tickloom.schemas import CANDLE_SCHEMA


def simulate_trend_rules(dates: list, closes: list[float]) -> list[tuple]:
    totals = defaultdict(lambda: [0.0, 0, 0.0])
    for fast, slow in product((5, 10, 20), (30, 60, 120)):
        was_long = False
        for count, (date, close) in enumerate(zip(dates, closes), 1):
            log_return = log(close) - log(closes[max(count - 2, 0)])
            window = closes[max(count - slow, 0) : count]
            is_long = count >= slow and fmean(window[-fast:]) > (1 + 1e-9) * fmean(
                window
            )
            total = totals[date, fast, slow]
            total[0] += was_long * log_return - 0.001 * (was_long != is_long)
            total[1] += was_long != is_long
            total[2] += log_return
            was_long = is_long
    return [("AAAUSD", *key, *total) for key, total in totals.items()]


def test_daily_returns_handle_block_boundaries_flat_prices_and_outlier(spark):
    rng = random.Random(1)
    closes = [
        100 + n / 50 + rng.uniform(-2, 2) for n in range(2 * TRAILING_BLOCK_ROWS + 200)
    ]
    closes[200], closes[400:700] = 1e200, [0.1] * 300
    candles_df = to_dataframe(
        spark, CANDLE_SCHEMA, [candle(30 * n, close) for n, close in enumerate(closes)]
    )

    dates = [at(30 * n).date() for n in range(len(closes))]
    assert_same_rows(
        backtest_daily_returns(candles_df),
        simulate_trend_rules(dates, closes),
        absolute=1e-9,
    )


def test_daily_returns_handle_duplicates_nulls_and_invalid_closes(spark):
    times = sorted([*range(0, 1500, 10), 290, 1190])
    rows = [candle(seconds, 100.0 + seconds) for seconds in times]
    rows += [
        candle(301 + n, close) for n, close in enumerate((None, NAN, INF, 0.0, -1.0))
    ]
    rows += [candle(0, symbol=None), candle(0, 50.0, window_start=None)]

    dates = [None, *(at(seconds).date() for seconds in times)]
    closes = [50.0, *(100.0 + seconds for seconds in times)]
    assert_same_rows(
        backtest_daily_returns(to_dataframe(spark, CANDLE_SCHEMA, rows)),
        simulate_trend_rules(dates, closes),
    )
