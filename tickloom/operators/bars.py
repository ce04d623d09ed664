"""Tick and range bars, which close on trade count or price movement instead of time."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import (
    is_positive_trade,
    is_valid_trade,
    price_aggregates,
    volume_aggregates,
)
from tickloom.functions.numbers import INFINITY, ceil_div
from tickloom.operators.blocks import (
    BLOCK,
    SORTED_BLOCK_ROWS,
    balanced_blocks,
    sorted_blocks,
)
from tickloom.operators.recurrences import State, find_chain_roots, run_recurrence
from tickloom.operators.scans import running_count, scan
from tickloom.schemas import DOUBLE, LONG, build_schema

_TRADE_ORDER = ("trade_time", "log_offset")
_PARTIAL_BAR_SCHEMA = build_schema(
    bar_no=LONG,
    start_time=LONG,
    end_time=LONG,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    trade_count=LONG,
)

# The (bar number, high, low) state before a symbol's first trade.
_INITIAL_BAR_STATE = (1, -INFINITY, INFINITY)


def tick_bars(trades: DataFrame, size: int = 100) -> DataFrame:
    """Build bars of ``size`` trades each, ordered by trade time and then log offset."""
    blocks = balanced_blocks(trades.where(is_valid_trade()), *_TRADE_ORDER)
    numbered_trades = scan(blocks, ["symbol"], _TRADE_ORDER, position=running_count())
    return numbered_trades.groupBy(
        "symbol", ceil_div("position", size).alias("bar_no")
    ).agg(
        F.min("trade_time").alias("start_time"),
        F.max("trade_time").alias("end_time"),
        *volume_aggregates(),
        *price_aggregates("position"),
    )


def range_bars(
    trades: DataFrame, ratio: float = 1.005, block_rows: int = SORTED_BLOCK_ROWS
) -> DataFrame:
    """Build bars that close on the first trade at which ``high >= low * ratio``.

    A task holds at most ``block_rows`` trades at a time; this setting does not affect the result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    valid_trades = trades.where(is_positive_trade()).select(
        "symbol", *_TRADE_ORDER, "price", "quantity"
    )
    blocks = sorted_blocks(valid_trades, "symbol", *_TRADE_ORDER, block_rows=block_rows)
    return (
        run_recurrence(
            blocks,
            ["symbol"],
            _TRADE_ORDER,
            _RangeBarRecurrence(ratio),
            _PARTIAL_BAR_SCHEMA,
        )
        .groupBy("symbol", "bar_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.min_by("open", BLOCK).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", BLOCK).alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("trade_count").alias("trade_count"),
        )
        .withColumn("complete", F.col("high") >= F.col("low") * ratio)
    )


@dataclass(frozen=True)
class _RangeBarRecurrence:
    """Range bar recurrence whose state is the open bar's number, high and low.

    A bar carried into a block can only close on a new high or low within that block, and no
    later than a new bar would. The block summary lists these few candidate trades, each with
    the number of bars that close after it and the high and low of the bar left open.
    """

    ratio: float

    def summarise(self, block: pa.Table) -> ArrayLike:
        prices = block["price"].to_numpy()
        size = len(prices)
        close_idx = np.append(self._closing_trades(prices), size)
        high, low = _running_high_low(prices[: close_idx[0] + 1])
        extrema_idx = np.flatnonzero(
            np.append(True, (np.diff(high) > 0) | (np.diff(low) < 0))
        )
        open_bar_starts, bar_counts = find_chain_roots(
            np.where(close_idx < size, close_idx + 1, np.arange(size + 1))
        )
        suffix_high, suffix_low = _running_high_low(prices[::-1])
        open_bar_sizes = size - open_bar_starts[extrema_idx + 1]
        return [
            high[extrema_idx],
            low[extrema_idx],
            bar_counts[extrema_idx + 1],
            np.append(-INFINITY, suffix_high)[open_bar_sizes],
            np.append(INFINITY, suffix_low)[open_bar_sizes],
        ]

    def advance(self, state: State, summary: np.ndarray) -> State:
        bar_no, high, low = state or _INITIAL_BAR_STATE
        highs, lows, bars_after, exit_highs, exit_lows = summary
        highs = np.maximum(high, highs)
        lows = np.minimum(low, lows)
        close_idx = np.count_nonzero(highs < lows * self.ratio)
        if close_idx == len(highs):
            return bar_no, highs[-1], lows[-1]
        return (
            bar_no + 1 + bars_after[close_idx],
            exit_highs[close_idx],
            exit_lows[close_idx],
        )

    def finish(self, block: pa.Table, state: State) -> Mapping[str, ArrayLike]:
        """Return partial aggregates for each bar that overlaps the block."""
        bar_no, high, low = state or _INITIAL_BAR_STATE
        prices = block["price"].to_numpy()
        times = block["trade_time"].to_numpy()
        highs, lows = _running_high_low(prices)
        still_open = np.maximum(high, highs) < np.minimum(low, lows) * self.ratio
        close_idx = self._closing_trades(prices)
        starts = [0]
        next_start = np.count_nonzero(still_open) + 1
        while next_start < len(prices):
            starts.append(next_start)
            next_start = close_idx[next_start] + 1
        first_idx = np.array(starts)
        last_idx = np.array([*starts[1:], len(prices)]) - 1
        return {
            "bar_no": int(bar_no) + np.arange(len(first_idx)),
            "start_time": times[first_idx],
            "end_time": times[last_idx],
            "open": prices[first_idx],
            "high": np.maximum.reduceat(prices, first_idx),
            "low": np.minimum.reduceat(prices, first_idx),
            "close": prices[last_idx],
            "volume": np.add.reduceat(block["quantity"].to_numpy(), first_idx),
            "trade_count": last_idx - first_idx + 1,
        }

    def _closing_trades(self, prices: np.ndarray) -> np.ndarray:
        """Return the closing index of a bar starting at each trade, or ``len(prices)`` if none.

        Uses binary lifting: all bars are extended together by decreasing powers of two, using
        a sparse table of highs and lows.
        """
        size = len(prices)
        index = np.arange(size + 1)
        sparse_table = []
        length = 1
        highs = np.append(prices, INFINITY)
        lows = np.append(prices, 0.0)
        while (highs < lows * self.ratio).any():
            sparse_table.append((length, highs, lows))
            next_idx = np.minimum(index + length, size)
            highs = np.maximum(highs, highs[next_idx])
            lows = np.minimum(lows, lows[next_idx])
            length *= 2

        end, high, low = index[:size], prices, prices
        for length, highs, lows in reversed(sparse_table):
            new_high = np.maximum(high, highs[end])
            new_low = np.minimum(low, lows[end])
            still_open = new_high < new_low * self.ratio
            high = np.where(still_open, new_high, high)
            low = np.where(still_open, new_low, low)
            end = end + length * still_open
        return end


def _running_high_low(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum.accumulate(prices), np.minimum.accumulate(prices)
