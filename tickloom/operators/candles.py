"""Aggregate trades into candles, roll candles up to longer intervals, and fill gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.market import (
    CANDLE_SECONDS,
    is_finite_candle,
    is_valid_trade,
    price_aggregates,
    rollup_aggregates,
    trade_period_start,
    volume_aggregates,
)
from tickloom.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    add_seconds,
    utc_date,
)
from tickloom.operators.resends import deduplicate_trades
from tickloom.schemas import CANDLE_SCHEMA

ROLLUP_WIDTHS = (MINUTE, 5 * MINUTE, HOUR, DAY)


def build_candles(
    trades: DataFrame,
    width_s: int = CANDLE_SECONDS,
    order_by: Column | str = "log_offset",
) -> DataFrame:
    """Build one candle per symbol and epoch-aligned window that has a valid trade.

    ``order_by`` determines open and close and defaults to arrival order. Partial aggregation runs
    before the only shuffle, so a hot symbol's shuffle size depends on its candles, not its trades.
    """
    return (
        trades.where(is_valid_trade())
        .groupBy("symbol", trade_period_start(width_s).alias("window_start"))
        .agg(*volume_aggregates(), *price_aggregates(order_by))
        .withColumn("window_end", add_seconds("window_start", width_s))
        .select(*CANDLE_SCHEMA.names)
    )


def build_corrected_candles(
    trades: DataFrame, width_s: int = CANDLE_SECONDS
) -> DataFrame:
    """Build candles from deduplicated trades, with open and close in exchange trade order."""
    trade_order = F.struct(
        "trade_time", F.isnull("agg_trade_id"), "agg_trade_id", "log_offset"
    )
    return build_candles(
        deduplicate_trades(trades.where(is_valid_trade())), width_s, trade_order
    )


def rollup_candles(
    candles: DataFrame, widths_s: Sequence[int] = ROLLUP_WIDTHS
) -> DataFrame:
    """Roll up finite candles into epoch-aligned periods of each width in a single pass."""
    start = period_start("window_start", F.col("width_s").cast("long"))
    return (
        candles.where(is_finite_candle())
        .withColumn("width_s", F.explode(F.lit(list(widths_s))))
        .groupBy("symbol", "width_s", start.alias("period_start"))
        .agg(*rollup_aggregates())
    )


def fill_gaps(candles: DataFrame, width_s: int = CANDLE_SECONDS) -> DataFrame:
    """Forward-fill the last close into gaps between candles of the same symbol and UTC date.

    Misaligned candles are dropped, so a symbol has at most 8,640 per date at the default width.
    """
    step = width_s * MICROS_PER_SECOND
    start = F.unix_micros("window_start")
    day_window = Window.partitionBy("symbol", utc_date("window_start")).orderBy(
        "window_start"
    )
    is_filled = F.col("slot") != start
    fill_values = {"vwap": F.lit(None), "volume": F.lit(0), "trade_count": F.lit(0)}
    fill_values |= dict.fromkeys(("open", "high", "low", "close"), F.col("close"))
    return (
        candles.where(start % step == 0)
        .withColumn(
            "last_slot", F.coalesce(F.lead(start).over(day_window) - step, start)
        )
        .withColumn("slot", F.explode(F.sequence(start, "last_slot", F.lit(step))))
        .select(
            "symbol",
            F.timestamp_micros("slot").alias("window_start"),
            *(
                F.when(is_filled, fill_value).otherwise(F.col(name)).alias(name)
                for name, fill_value in fill_values.items()
            ),
            is_filled.alias("filled"),
        )
    )
