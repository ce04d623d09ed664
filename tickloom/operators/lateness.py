"""Measure trade arrival latency and the effect of watermarks on late trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import CANDLE_SECONDS, WATERMARK_SECONDS, is_valid_trade
from tickloom.functions.numbers import floor_to
from tickloom.functions.times import HOUR, period_start, is_valid_epoch_millis
from tickloom.operators.blocks import BLOCK, balanced_blocks
from tickloom.operators.candles import build_candles
from tickloom.operators.ranking import exact_percentiles
from tickloom.operators.scans import running_max, scan

CANDIDATE_DELAYS = (0, 1, 2, 5, 10, 30, 60, 300)
LATENCY_PERCENTS = {
    "min_ms": 0,
    "p50_ms": 50,
    "p95_ms": 95,
    "p99_ms": 99,
    "max_ms": 100,
}


def with_overdue(trades: DataFrame, width_s: int = CANDLE_SECONDS) -> DataFrame:
    """Return valid trades with ``window_end`` and ``overdue_ms`` added.

    ``overdue_ms`` is how far the maximum trade time in the log, across all symbols, had advanced
    past the window's end when the trade arrived. It is negative if the window had not yet ended.
    """
    valid_trades = balanced_blocks(trades.where(is_valid_trade()), "log_offset")
    window_end = floor_to("trade_time", width_s * 1000) + width_s * 1000
    return scan(
        valid_trades, [], ["log_offset"], progress=running_max("trade_time")
    ).select(
        *trades.columns,
        F.timestamp_millis(window_end).alias("window_end"),
        (F.col("progress") - window_end).alias("overdue_ms"),
    )


def late_trades(
    trades: DataFrame, width_s: int = CANDLE_SECONDS, delay_s: int = WATERMARK_SECONDS
) -> DataFrame:
    """Return trades that arrived after the watermark had closed their window."""
    return (
        with_overdue(trades, width_s)
        .where(_is_dropped(delay_s))
        .select(
            "log_offset",
            "symbol",
            "agg_trade_id",
            "trade_time",
            "quantity",
            "window_end",
            (F.col("overdue_ms") - delay_s * 1000).alias("late_by_ms"),
        )
    )


def on_time_candles(
    trades: DataFrame, width_s: int = CANDLE_SECONDS, delay_s: int = WATERMARK_SECONDS
) -> DataFrame:
    """Return the candles a streaming job would emit if it updated its watermark on every trade."""
    on_time_trades = with_overdue(trades, width_s).where(~_is_dropped(delay_s))
    max_trade_time = trades.where(is_valid_trade()).agg(F.max("trade_time")).scalar()
    is_closed = F.unix_millis("window_end") + delay_s * 1000 <= max_trade_time
    return build_candles(on_time_trades, width_s).where(is_closed)


def lateness_by_delay(
    trades: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS,
    width_s: int = CANDLE_SECONDS,
) -> DataFrame:
    """Count dropped trades and affected candles per symbol and watermark delay."""
    dropped_columns = {delay: f"dropped_at_{delay}" for delay in delays_s}
    window_counts = (
        with_overdue(trades, width_s)
        .groupBy("symbol", "window_end")
        .agg(
            F.count("*").alias("trades"),
            *(
                F.count_if(_is_dropped(delay)).alias(name)
                for delay, name in dropped_columns.items()
            ),
        )
    )
    delay_stats = [
        F.struct(
            F.lit(delay).alias("delay_s"),
            F.sum("trades").alias("trades"),
            F.sum(name).alias("dropped_trades"),
            F.count_if(F.col(name) > 0).alias("harmed_candles"),
        )
        for delay, name in dropped_columns.items()
    ]
    symbol_stats = window_counts.groupBy("symbol").agg(
        F.array(*delay_stats).alias("outcomes")
    )
    return symbol_stats.select("symbol", F.inline("outcomes"))


def feed_latency(trades: DataFrame) -> DataFrame:
    """Compute exact hourly percentiles of trade-to-message, message-to-log and total latency."""
    trade_ms = F.col("trade_time")
    event_ms = F.col("event_time")
    appended_ms = F.unix_millis("appended_at")
    delays = (
        trades.where(is_valid_epoch_millis(trade_ms) & is_valid_epoch_millis(event_ms))
        .select(
            period_start("appended_at", HOUR).alias("hour_start"),
            (event_ms - trade_ms).alias("exchange"),
            (appended_ms - event_ms).alias("transport"),
            (appended_ms - trade_ms).alias("total"),
        )
        .unpivot("hour_start", ["exchange", "transport", "total"], "leg", "delay")
    )
    # Delays are integers, so partitioning at perfect squares keeps both the block count and
    # the distinct delays per block on the order of the square root of the maximum delay.
    block = (F.signum("delay") * F.sqrt(F.abs("delay"))).cast("long")
    return exact_percentiles(
        delays.withColumn(BLOCK, block),
        ["hour_start", "leg"],
        "delay",
        LATENCY_PERCENTS,
    ).withColumnRenamed("size", "trades")


def _is_dropped(delay_s: int) -> Column:
    return F.col("overdue_ms") >= delay_s * 1000
