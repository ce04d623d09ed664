"""Trade-level reports: order flow, trade size, execution quality and price outliers."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import flow, outliers, sketches
from tickloom.plans.shared_sql import (
    POSITIVE_TRADES,
    TRADE_DATE,
    USABLE_TRADES,
    deduplicated_trades_sql,
    trade_period_sql,
)
from tickloom.sources.recorded import read_table


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume per minute, split into taker buy and taker sell volume."""
    return flow.order_flow(read_table(spark, data_dir, "raw_trades"))


ORDER_FLOW_SQL = f"""
SELECT symbol, {trade_period_sql(60)} AS minute_start,
       sum(if(NOT buyer_is_market_maker, quantity, 0)) AS buy_volume,
       sum(if(buyer_is_market_maker, quantity, 0)) AS sell_volume,
       sum(if(buyer_is_market_maker IS NULL, quantity, 0)) AS unknown_volume,
       buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share,
       sum(price * quantity) AS notional, count(*) AS trade_count,
       sum(if(first_trade_id > 0 AND first_trade_id <= last_trade_id,
              last_trade_id - first_trade_id + 1, 0))::BIGINT AS fills
FROM {POSITIVE_TRADES} GROUP BY 1, 2
"""


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume profile, using price bands about 0.1% wide."""
    return flow.volume_profile(read_table(spark, data_dir, "raw_trades"))


VOLUME_PROFILE_SQL = f"""
SELECT symbol, trade_date, band, exp(band / 1000) AS band_low, volume, trade_count,
       volume / sum(volume) OVER whole AS volume_share,
       sum(volume) OVER (whole ORDER BY band) / sum(volume) OVER whole AS cumulative_share
FROM (SELECT symbol, {TRADE_DATE} AS trade_date, floor(1000 * ln(price))::BIGINT AS band,
             sum(quantity) AS volume, count(*) AS trade_count
      FROM {POSITIVE_TRADES} GROUP BY 1, 2, 3)
WINDOW whole AS (PARTITION BY symbol, trade_date)
"""


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades by notional value for each symbol and day."""
    return flow.largest_trades(read_table(spark, data_dir, "raw_trades"))


LARGEST_TRADES_SQL = f"""
SELECT symbol, {TRADE_DATE} AS trade_date,
       row_number() OVER (PARTITION BY symbol, trade_date
                          ORDER BY price * quantity DESC, log_offset)::INT AS place,
       log_offset, trade_time, price, quantity, price * quantity AS notional, buyer_is_market_maker
FROM {deduplicated_trades_sql(POSITIVE_TRADES)} QUALIFY place <= 10
"""


def trade_vs_prior_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with the VWAP of its symbol's last completed candle."""
    return flow.trade_vs_prior_vwap(read_table(spark, data_dir, "raw_trades"))


TRADE_VS_PRIOR_VWAP_SQL = f"""
WITH windows AS (
    SELECT symbol, {trade_period_sql(10)} AS prior_start,
           sum(price * quantity) / sum(quantity) AS prior_vwap
    FROM {POSITIVE_TRADES} GROUP BY 1, 2)
SELECT log_offset, t.symbol, trade_time, price, prior_start, prior_vwap,
       price / prior_vwap AS price_ratio
FROM {POSITIVE_TRADES} t ASOF LEFT JOIN windows w
    ON t.symbol = w.symbol AND trade_time >= epoch_ms(prior_start) + 10000
"""


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's 10- and 60-second markouts (price change in the taker's favour)."""
    return flow.trade_markouts(read_table(spark, data_dir, "raw_trades"))


TRADE_MARKOUTS_SQL = f"""
WITH used AS (
    SELECT *, max(trade_time) OVER () AS newest, 1 - 2 * buyer_is_market_maker::INT AS side
    FROM {POSITIVE_TRADES}),
ticks AS (SELECT symbol, trade_time, arg_max(price, log_offset) AS price FROM used GROUP BY 1, 2)
SELECT log_offset, t.symbol, t.price,
       if(t.trade_time + 10000 <= newest, a.price, NULL) AS price_10s,
       side * 10000 * (price_10s - t.price) / t.price AS markout_10s,
       if(t.trade_time + 60000 <= newest, b.price, NULL) AS price_60s,
       side * 10000 * (price_60s - t.price) / t.price AS markout_60s
FROM used t
ASOF JOIN ticks a ON t.symbol = a.symbol AND t.trade_time + 10000 >= a.trade_time
ASOF JOIN ticks b ON t.symbol = b.symbol AND t.trade_time + 60000 >= b.trade_time
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced over 2% from their minute's median, which distort a candle's range."""
    return outliers.price_outliers(read_table(spark, data_dir, "raw_trades"))


PRICE_OUTLIERS_SQL = f"""
WITH used AS (SELECT *, {trade_period_sql(60)} AS minute_start FROM {USABLE_TRADES}),
medians AS (
    SELECT symbol, minute_start, count(*) AS group_size,
           list(price ORDER BY price)[(group_size + 1) // 2] AS median_price
    FROM used GROUP BY 1, 2 HAVING group_size >= 5)
SELECT log_offset, symbol, minute_start, price, median_price, group_size
FROM used JOIN medians USING (symbol, minute_start)
WHERE abs(price - median_price) > 0.02 * abs(median_price)
"""


def clipped_hourly_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly VWAP per symbol that is robust to price outliers."""
    return outliers.clipped_hourly_vwap(read_table(spark, data_dir, "raw_trades"))


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of trade value per symbol."""
    return sketches.trade_value_quantiles(read_table(spark, data_dir, "raw_trades"))
