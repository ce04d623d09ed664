"""Batch jobs that build candles and bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, candles, lateness
from tickloom.plans.shared_sql import (
    FINITE_CANDLES,
    LATEST_TRADE_TIME,
    OVERDUE_TRADES,
    ROLLUP_AGGREGATES,
    USABLE_TRADES,
    WINDOW_DATE,
    candles_sql,
    deduplicated_trades_sql,
    period,
)
from tickloom.sources.recorded import read_table


def candles_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 10-second candles from the full trade history, with open and close by arrival order."""
    return candles.build_candles(read_table(spark, data_dir, "raw_trades"))


CANDLES_10S_SQL = f"SELECT * FROM {candles_sql(USABLE_TRADES)}"


def corrected_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles from deduplicated trades, with open and close by exchange trade order."""
    return candles.build_corrected_candles(read_table(spark, data_dir, "raw_trades"))


CORRECTED_CANDLES_SQL = "SELECT * FROM " + candles_sql(
    deduplicated_trades_sql(USABLE_TRADES),
    order="trade_time, agg_trade_id NULLS LAST, log_offset",
)


def on_time_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candles a streaming job would emit if its watermark advanced on every trade."""
    return lateness.on_time_candles(read_table(spark, data_dir, "raw_trades"))


ON_TIME_CANDLES_SQL = f"""
WITH in_time AS (SELECT * FROM {OVERDUE_TRADES} WHERE coalesce(overdue_ms < 5000, true))
SELECT * FROM {candles_sql("in_time")} WHERE epoch_ms(window_end) + 5000 <= {LATEST_TRADE_TIME}
"""


def rollup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored candles to 1-minute, 5-minute, hourly and daily intervals."""
    return candles.rollup_candles(read_table(spark, data_dir, "stored_candles"))


ROLLUP_CANDLES_SQL = f"""
SELECT symbol, width_s, {period("window_start", "width_s")} AS period_start, {ROLLUP_AGGREGATES}
FROM (SELECT *, unnest([60, 300, 3600, 86400]) AS width_s FROM {FINITE_CANDLES})
GROUP BY 1, 2, 3
"""


def gap_filled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regular candle series per symbol and date, forward-filling the last close."""
    return candles.fill_gaps(read_table(spark, data_dir, "stored_candles"))


GAP_FILLED_CANDLES_SQL = f"""
WITH aligned AS (SELECT * FROM stored_candles WHERE epoch_us(window_start) % 10000000 = 0),
steps AS (
    SELECT symbol, make_timestamptz(unnest(generate_series(
               epoch_us(min(window_start)), epoch_us(max(window_start)), 10000000))) AS step
    FROM aligned GROUP BY symbol, {WINDOW_DATE}),
matched AS (
    SELECT aligned.*, step, step <> window_start AS filled
    FROM steps ASOF JOIN aligned ON steps.symbol = aligned.symbol AND step >= window_start)
SELECT symbol, step AS window_start, if(filled, NULL, vwap) AS vwap,
       if(filled, 0, volume) AS volume, if(filled, 0, trade_count) AS trade_count,
       if(filled, close, open) AS open, if(filled, close, high) AS high,
       if(filled, close, low) AS low, close, filled
FROM matched
"""


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars of 100 trades each, so bar frequency scales with trading activity."""
    return bars.tick_bars(read_table(spark, data_dir, "raw_trades"))


TICK_BARS_SQL = f"""
SELECT symbol, (n + 99) // 100 AS bar_no, min(trade_time) AS start_time,
       max(trade_time) AS end_time, sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
       sum(quantity) AS volume, count(*) AS trade_count, arg_min(price, n) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, n) AS close
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_time, log_offset) AS n
      FROM {USABLE_TRADES})
GROUP BY 1, 2
"""


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close once their price range reaches 0.5%."""
    return bars.range_bars(read_table(spark, data_dir, "raw_trades"))
