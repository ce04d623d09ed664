"""Technical indicators, trends and correlations computed from the stored candles."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import correlation, indicators, trends
from tickloom.plans.shared_sql import (
    FINITE_CANDLES,
    PRICED_CANDLES,
    WINDOW_DATE,
    period,
)
from tickloom.sources.recorded import read_table

_COMPARABLE_PAIRS = f"""(
    WITH minutes AS (
        SELECT symbol, epoch_us(window_start) // 60000000 AS m, arg_max(close, window_start) AS c
        FROM {PRICED_CANDLES} GROUP BY 1, 2),
    moves AS (
        SELECT a.symbol, a.m, ln(a.c / b.c) AS r
        FROM minutes a JOIN minutes b ON a.symbol = b.symbol AND a.m = b.m + 1)
    SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation, count(*) AS shared_minutes
    FROM moves a JOIN moves b ON a.m = b.m AND a.symbol <> b.symbol
    GROUP BY 1, 2 HAVING count(*) >= 10 AND least(stddev_pop(a.r), stddev_pop(b.r)) > 1e-9)"""


def daily_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's running VWAP, volume, high and low since midnight, per candle."""
    return indicators.daily_running_vwap(read_table(spark, data_dir, "stored_candles"))


DAILY_RUNNING_VWAP_SQL = f"""
SELECT symbol, window_start,
       sum(vwap * volume) OVER today / nullif(sum(volume) OVER today, 0) AS day_vwap,
       sum(volume) OVER today AS day_volume, first_value(open) OVER today AS day_open,
       max(high) OVER today AS day_high, min(low) OVER today AS day_low
FROM {FINITE_CANDLES}
WINDOW today AS (PARTITION BY symbol, {WINDOW_DATE} ORDER BY window_start)
"""


def moving_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-candle mean close plus or minus two standard deviations."""
    return indicators.moving_price_bands(read_table(spark, data_dir, "stored_candles"))


MOVING_PRICE_BANDS_SQL = f"""
SELECT symbol, window_start, close,
       if(count(*) OVER recent = 20, avg(close) OVER recent, NULL) AS middle_band,
       middle_band + 2 * stddev_pop(close) OVER recent AS upper_band,
       middle_band - 2 * stddev_pop(close) OVER recent AS lower_band
FROM {PRICED_CANDLES}
WINDOW recent AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving averages and MACD of each symbol's closing price."""
    return indicators.ema_macd(read_table(spark, data_dir, "stored_candles"))


def rsi_and_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-candle relative strength index and average true range per symbol."""
    return indicators.rsi_and_true_range(read_table(spark, data_dir, "stored_candles"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly realized volatility from close-to-close log returns."""
    return trends.realized_volatility(read_table(spark, data_dir, "stored_candles"))


REALIZED_VOLATILITY_SQL = f"""
SELECT symbol, hour_start, count(r) AS return_count, sqrt(sum(r * r)) AS volatility,
       max(abs(r)) AS largest_move
FROM (
    SELECT symbol, {period("window_start", 3600)} AS hour_start,
           ln(close / lag(close) OVER (PARTITION BY symbol, hour_start ORDER BY window_start)) AS r
    FROM {PRICED_CANDLES})
GROUP BY 1, 2
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers of each hour."""
    return trends.top_movers(read_table(spark, data_dir, "stored_candles"))


TOP_MOVERS_SQL = f"""
SELECT hour_start, if(price_ratio > 1, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY hour_start, side
                          ORDER BY if(side = 'gainer', -price_ratio, price_ratio), symbol)::INT
           AS place,
       symbol, first_open AS open, last_close AS close, price_ratio
FROM (
    SELECT symbol, {period("window_start", 3600)} AS hour_start,
           arg_min(open, window_start) AS first_open, arg_max(close, window_start) AS last_close,
           last_close / first_open AS price_ratio
    FROM {PRICED_CANDLES} WHERE isfinite(open) AND open > 0 GROUP BY 1, 2)
WHERE price_ratio <> 1 QUALIFY place <= 5
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery times."""
    return trends.max_drawdown(read_table(spark, data_dir, "stored_candles"))


MAX_DRAWDOWN_SQL = f"""
WITH troughs AS (
    SELECT symbol, window_start AS trough, peak, close / peak AS ratio
    FROM (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY window_start) AS peak
          FROM {PRICED_CANDLES})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ratio, window_start) = 1)
SELECT symbol, 1 - ratio AS drawdown,
       min(window_start) FILTER (ratio < 1 AND close = peak) AS peak_at,
       min(trough) FILTER (ratio < 1) AS trough_at,
       min(window_start) FILTER (ratio < 1 AND close >= peak AND window_start > trough)
           AS recovered_at
FROM troughs JOIN {PRICED_CANDLES} USING (symbol) GROUP BY symbol, ratio
"""


def direction_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's streaks of consecutive up or down candles."""
    return trends.direction_streaks(read_table(spark, data_dir, "stored_candles"))


DIRECTION_STREAKS_SQL = f"""
WITH marked AS (
    SELECT *, if(close >= open, 'up', 'down') AS direction,
           coalesce(lag(direction) OVER history = direction
                    AND lag(window_start) OVER history + INTERVAL 10 SECOND = window_start,
                    false) AS continues
    FROM {FINITE_CANDLES} WINDOW history AS (PARTITION BY symbol ORDER BY window_start))
SELECT symbol, min(window_start) AS first_start, max(window_start) AS last_start, direction,
       count(*) AS candles, arg_min(open, window_start) AS open,
       arg_max(close, window_start) AS close, sum(volume) AS volume
FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY symbol ORDER BY window_start) n
      FROM marked)
GROUP BY symbol, direction, n
"""


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top three peers by correlation of one-minute returns."""
    return correlation.correlated_peers(read_table(spark, data_dir, "stored_candles"))


CORRELATED_PEERS_SQL = f"""
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT
           AS place,
       peer, correlation, shared_minutes
FROM {_COMPARABLE_PAIRS} QUALIFY place <= 3
"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components, using strongly correlated pairs as edges."""
    return correlation.comovement_groups(read_table(spark, data_dir, "stored_candles"))


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE linked AS (SELECT symbol, peer FROM {_COMPARABLE_PAIRS} WHERE correlation >= 0.6),
reached (symbol, member) AS (
    SELECT symbol, symbol FROM {PRICED_CANDLES}
    UNION
    SELECT reached.symbol, peer FROM reached JOIN linked ON linked.symbol = member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.symbol = reached.symbol) AS links
FROM reached GROUP BY symbol
"""
