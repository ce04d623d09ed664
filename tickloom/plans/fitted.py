"""Jobs that fit models to recorded historical data."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import (
    factor,
    instance_health,
    next_candle,
    price_impact,
    regimes,
    trend_rules,
    volatility,
)
from tickloom.plans.shared_sql import POSITIVE_TRADES, PRICED_CANDLES, WINDOW_DATE
from tickloom.session import checkpoint_dataframe, new_scratch_path
from tickloom.sources.logs import Journal
from tickloom.sources.recorded import read_table
from tickloom.sources.tables import write_once_and_read


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a common market factor to one-minute returns and estimate each symbol's loading."""
    return factor.fit_market_factor(read_table(spark, data_dir, "stored_candles"))


def forecast_trade_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast trade counts for the last 20% of history; save the model and its error metrics."""
    forecast = next_candle.forecast_trade_count(
        read_table(spark, data_dir, "stored_candles")
    )
    forecast.save(output or new_scratch_path(spark, "forecast_trade_count"))
    return forecast.predictions


def predict_candle_direction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict candle direction for the last 20% of history; save the model and its loss metrics."""
    forecast = next_candle.predict_direction(
        read_table(spark, data_dir, "stored_candles")
    )
    forecast.save(output or new_scratch_path(spark, "predict_candle_direction"))
    return forecast.predictions


def cluster_market_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster symbol-minutes into four regimes; save the centroids and scaling parameters."""
    clustering = regimes.cluster_regimes(read_table(spark, data_dir, "stored_candles"))
    journal = Journal(
        spark, output or new_scratch_path(spark, "cluster_market_regimes")
    )
    journal.note("model", scaling=clustering.scaling, centres=clustering.centres)
    return clustering.minutes


def fit_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the intra-candle price impact of taker flow imbalance for each symbol."""
    return price_impact.fit_price_impact(read_table(spark, data_dir, "raw_trades"))


FIT_PRICE_IMPACT_SQL = f"""
WITH observations AS (
    SELECT symbol, sum(if(buyer_is_market_maker, 0, quantity)) / sum(quantity) AS x,
           list(price ORDER BY trade_time, log_offset) AS prices,
           greatest(-100, least(100, 10000 * ln(prices[-1] / prices[1]))) AS y
    FROM {POSITIVE_TRADES} WHERE buyer_is_market_maker IS NOT NULL
    GROUP BY symbol, trade_time // 10000 HAVING count(*) >= 2)
SELECT * EXCLUDE (varies) FROM (
    SELECT symbol, count(*) AS windows, least(var_pop(x), var_pop(y)) >= 1e-12 AS varies,
           if(varies, regr_slope(y, x), NULL) AS slope,
           if(varies, regr_intercept(y, x), NULL) AS intercept,
           if(varies, corr(y, x) ** 2, NULL) AS r_squared
    FROM observations GROUP BY symbol HAVING count(*) >= 10)
"""


def fit_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's candle returns and forecast next-period variance."""
    return volatility.fit_garch(read_table(spark, data_dir, "stored_candles"))


def fit_memory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate memory growth between restarts for each producer and consumer to detect leaks."""
    return instance_health.fit_memory_growth(
        read_table(spark, data_dir, "metric_samples")
    )


FIT_MEMORY_GROWTH_SQL = """
WITH used AS (
    SELECT DISTINCT instance, metric, ts, value
    FROM metric_samples WHERE le IS NULL AND isfinite(value)),
restarts AS (
    SELECT instance, ts FROM used
    WHERE metric IN ('producer_messages_published_total', 'consumer_messages_consumed_total')
    QUALIFY value < lag(value) OVER (PARTITION BY instance, metric ORDER BY ts)),
lives AS (
    SELECT *, (epoch_us(ts) - epoch_us(min(ts) OVER ())) / 3.6e9 AS hours,
           1 + (SELECT count(DISTINCT r.ts) FROM restarts r
                WHERE r.instance = used.instance AND r.ts <= used.ts)::INT AS life_no
    FROM used WHERE metric IN ('producer_resident_memory_bytes', 'consumer_resident_memory_bytes'))
SELECT instance, metric, life_no, count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(value) AS mean_bytes, regr_slope(value, hours) AS bytes_per_hour
FROM lives GROUP BY 1, 2, 3 HAVING count(*) >= 10
"""


def detect_health_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save each instance's signal baselines, then flag anomalous minutes.

    The signals are throughput, write latency, errors and memory.
    """
    output = output or new_scratch_path(spark, "detect_health_anomalies")
    samples = read_table(spark, data_dir, "metric_samples")
    signals = checkpoint_dataframe(instance_health.minute_signals(samples))
    baselines = write_once_and_read(
        instance_health.signal_baselines(signals), output, "baselines"
    )
    return instance_health.score_signals(signals, baselines)


def backtest_trend_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a walk-forward backtest of moving-average rules and save every rule's daily returns.

    Each date uses the symbol's best-performing rule over all earlier dates.
    """
    daily_returns = trend_rules.backtest_daily_returns(
        read_table(spark, data_dir, "stored_candles")
    )
    output = output or new_scratch_path(spark, "backtest_trend_rules")
    return trend_rules.walk_forward(
        write_once_and_read(daily_returns, output, "rule_earnings")
    )


BACKTEST_TREND_RULES_SQL = f"""
WITH recent AS (
    SELECT symbol, window_start, {WINDOW_DATE} AS trade_date,
           coalesce(ln(close) - ln(lag(close) OVER history), 0) AS change,
           list(close) OVER (history ROWS 119 PRECEDING) AS closes
    FROM {PRICED_CANDLES} WINDOW history AS (PARTITION BY symbol ORDER BY window_start)),
positions AS (
    SELECT * EXCLUDE closes, len(closes) >= slow
           AND list_avg(closes[-fast:]) > (1 + 1e-9) * list_avg(closes[-slow:]) AS holds
    FROM recent, (VALUES (5), (10), (20)) f(fast), (VALUES (30), (60), (120)) s(slow)),
earnings AS (
    SELECT symbol, trade_date, fast, slow,
           sum(held::INT * change) - 0.001 * count(*) FILTER (held <> holds) AS net_return,
           count(*) FILTER (held <> holds) AS switches, sum(change) AS hold_return
    FROM (
        SELECT *, lag(holds, 1, false) OVER (PARTITION BY symbol, fast, slow ORDER BY window_start)
                      AS held
        FROM positions)
    GROUP BY 1, 2, 3, 4),
leaders AS (
    FROM (
        SELECT *, sum(net_return) OVER (PARTITION BY symbol, fast, slow ORDER BY trade_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record
        FROM earnings)
    QUALIFY record >= max(record) OVER (PARTITION BY symbol, trade_date) - 1e-9)
SELECT * EXCLUDE record FROM leaders
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fast, slow) = 1
"""
