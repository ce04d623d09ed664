"""Walk-forward backtest of moving-average crossover rules, with a cost per position change."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import all_finite_positive
from tickloom.functions.times import utc_date
from tickloom.operators.blocks import time_blocks
from tickloom.operators.scans import TRAILING_BLOCK_ROWS, with_trailing_windows

FAST_CANDLES = (5, 10, 20)
SLOW_CANDLES = (30, 60, 120)
SWITCH_COST = 0.001
# Treat means and totals within this tolerance as equal, so rounding cannot change the result.
TOLERANCE = 1e-9

_RULES = tuple(product(FAST_CANDLES, SLOW_CANDLES))
_LOOKBACK_CANDLES = max(SLOW_CANDLES)
# Every moving-average period is a multiple of this chunk size.
_CHUNK_CANDLES = math.gcd(*FAST_CANDLES, *SLOW_CANDLES)


def backtest_daily_returns(candles: DataFrame) -> DataFrame:
    """Compute each rule's net return and the buy-and-hold return per symbol and UTC date.

    A rule is long after a candle if its fast moving average of closes is above its slow one.
    """
    closes = candles.where(all_finite_positive("close")).select(
        "symbol", "window_start", "close"
    )
    blocks = time_blocks(closes, "window_start")
    steps = [
        _current_chunk_sum,
        _lagged_chunk_sums,
        _positions,
        _lagged_positions_and_return,
    ]
    # Fit a block and its overlap in the window's in-memory buffer, so no step needs sort memory.
    block_rows = TRAILING_BLOCK_ROWS - _LOOKBACK_CANDLES
    return (
        with_trailing_windows(
            blocks, ["symbol"], ["window_start"], _LOOKBACK_CANDLES, steps, block_rows
        )
        .groupBy("symbol", utc_date("window_start").alias("trade_date"))
        .agg(
            F.array(*(_aggregate_rule_returns(*rule) for rule in _RULES)).alias("rules")
        )
        .select("symbol", "trade_date", F.inline("rules"))
    )


def walk_forward(daily_returns: DataFrame) -> DataFrame:
    """Select the rule with the highest prior cumulative return for each symbol and date.

    Each symbol's first date is omitted. Ties are broken by the lowest ``fast``, then ``slow``.
    Each window partition holds only one row per date or rule.
    """
    rule_window = Window.partitionBy("symbol", "fast", "slow").orderBy("trade_date")
    prior_return = F.sum("net_return").over(
        rule_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    best_prior_return = F.max("record").over(Window.partitionBy("symbol", "trade_date"))
    outcome = F.struct("fast", "slow", "net_return", "switches", "hold_return")
    return (
        daily_returns.repartition("symbol")
        .withColumn("record", prior_return)
        .withColumn("leads", F.col("record") >= best_prior_return - TOLERANCE)
        .where("leads")
        .groupBy("symbol", "trade_date")
        .agg(F.min(outcome).alias("outcome"))
        .select("symbol", "trade_date", "outcome.*")
    )


def _current_chunk_sum(rows: WindowSpec) -> dict[str, Column]:
    return {
        "run_0": F.sum("close").over(
            rows.rowsBetween(1 - _CHUNK_CANDLES, Window.currentRow)
        )
    }


def _lagged_chunk_sums(rows: WindowSpec) -> dict[str, Column]:
    return {
        f"run_{lag}": F.lag("run_0", lag).over(rows)
        for lag in range(_CHUNK_CANDLES, _LOOKBACK_CANDLES, _CHUNK_CANDLES)
    }


def _moving_average(period: int) -> Column:
    """Compute the mean of the last ``period`` closes from their chunk sums.

    Spark would recompute a sliding frame for every row and average, and subtracting cumulative
    sums would lose precision after one very large close.
    """
    return sum(F.col(f"run_{lag}") for lag in range(0, period, _CHUNK_CANDLES)) / period


def _positions(_: WindowSpec) -> dict[str, Column]:
    def is_long(fast: int, slow: int) -> Column:
        return (F.col("position") >= slow) & (
            _moving_average(fast) > (1 + TOLERANCE) * _moving_average(slow)
        )

    return {f"holds_{fast}_{slow}": is_long(fast, slow) for fast, slow in _RULES}


def _lagged_positions_and_return(rows: WindowSpec) -> dict[str, Column]:
    prev_positions = {
        f"held_{fast}_{slow}": F.lag(f"holds_{fast}_{slow}", default=False).over(rows)
        for fast, slow in _RULES
    }
    return {
        **prev_positions,
        "change": F.zeroifnull(F.log("close") - F.log(F.lag("close").over(rows))),
    }


def _aggregate_rule_returns(fast: int, slow: int) -> Column:
    was_long = F.col(f"held_{fast}_{slow}")
    is_long = F.col(f"holds_{fast}_{slow}")
    switches = F.count_if(was_long != is_long)
    gross_return = F.sum(F.when(was_long, F.col("change")).otherwise(0.0))
    return F.struct(
        F.lit(fast).alias("fast"),
        F.lit(slow).alias("slow"),
        (gross_return - SWITCH_COST * switches).alias("net_return"),
        switches.alias("switches"),
        F.sum("change").alias("hold_return"),
    )
