"""Run the streaming jobs by replaying recorded data.

A replay splits the data into at least two segments, and the jobs stop and resume between them.
Each function returns its job's final output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.market import is_valid_trade
from tickloom.operators.messages import published_candles
from tickloom.operators.payloads import decode_trades
from tickloom.plans.shared_sql import (
    CANDLE_COLUMNS,
    LATEST_MESSAGES,
    LATEST_TRADE_TIME,
    PARSED_MESSAGES,
    ROLLUP_AGGREGATES,
    TRADE_COLUMNS,
    TRADE_DATE,
    USABLE_TRADES,
    candles_sql,
    period,
)
from tickloom.schemas import CANDLE_SCHEMA, RAW_TRADES_SCHEMA
from tickloom.session import new_scratch_path
from tickloom.sources.candle_table import open_candle_table, create_candle_table
from tickloom.sources.database import BATCH_ROWS, open_job_database
from tickloom.sources.logs import ParquetLog, TextLog
from tickloom.sources.recorded import read_table, stream_table
from tickloom.streaming import alerts, backlog, live, metrics, windows
from tickloom.streaming.first_deliveries import build_deduplication_job
from tickloom.streaming.replay import replay
from tickloom.streaming.runtime import Job, drain
from tickloom.streaming.stack import build_pipeline_jobs
from tickloom.streaming.store import store_job

# The table has no concurrent readers during a replay, so commits can be large.
REPLAY_BATCHES_PER_COMMIT = 100_000


def stream_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the binary trade log into a JSON log of finalized candles and return it parsed."""
    output = output or new_scratch_path(spark, "stream_candles")
    candle_log = TextLog(f"{output}/candle_log")

    def build_job(df: DataFrame) -> Job:
        trades_df = decode_trades(df, windows.WINDOW_FIELDS)
        return windows.build_candle_log_job(trades_df, candle_log, output)

    payloads_df = read_table(spark, data_dir, "trade_payloads").drop("appended_at")
    replay(payloads_df, "log_offset", output, build_job)
    return published_candles(candle_log.messages(spark))


def store_candles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Upsert the candle stream into a copy of the stored table, and return that table.

    Each micro-batch has about ``batch_rows`` messages, or all available messages by default.
    """
    output = output or new_scratch_path(spark, "store_candles")
    table = create_candle_table(
        f"{output}/candles", read_table(spark, data_dir, "stored_candles")
    )
    build_job = partial(store_job, table=table, folder=output)
    if batch_rows:
        messages_df = read_table(spark, data_dir, "candle_messages")
        replay(messages_df, "log_offset", output, build_job, batch_rows)
    else:
        drain(build_job(stream_table(spark, data_dir, "candle_messages", at_once=True)))
    return table.read().select(*CANDLE_SCHEMA.names)


STORE_CANDLES_SQL = f"""
WITH winners AS (SELECT {CANDLE_COLUMNS} FROM {LATEST_MESSAGES})
SELECT * FROM winners
UNION ALL
SELECT * FROM stored_candles ANTI JOIN winners USING (symbol, window_start)
"""


def catch_up_candle_backlog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
    batches_per_commit: int = REPLAY_BATCHES_PER_COMMIT,
) -> DataFrame:
    """Upsert the candle backlog into a copy of the stored table and return the batch ledger."""
    output = output or new_scratch_path(spark, "catch_up_candle_backlog")
    table = create_candle_table(
        f"{output}/candles", read_table(spark, data_dir, "stored_candles")
    )
    messages_df = stream_table(spark, data_dir, "candle_messages", at_once=True)
    drain(
        backlog.build_catch_up_job(
            messages_df, table, output, batch_rows, batches_per_commit
        )
    )
    return backlog.read_ledger(spark, output)


CATCH_UP_CANDLE_BACKLOG_SQL = f"""
WITH cut AS (
    SELECT *, count(*) FILTER (fault IS NULL) OVER earlier // {BATCH_ROWS} + 1 AS batch_no
    FROM {PARSED_MESSAGES}
    WINDOW earlier AS (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
keys AS (
    SELECT batch_no, batch_no = min(batch_no) OVER (PARTITION BY symbol, window_start)
                     AND stored_candles.close IS NULL AS is_new
    FROM (SELECT DISTINCT symbol, window_start, batch_no FROM cut WHERE fault IS NULL)
    LEFT JOIN stored_candles USING (symbol, window_start))
SELECT *, (SELECT count(*) FROM stored_candles) + sum(inserted) OVER (ORDER BY batch_no)::BIGINT
              AS table_rows
FROM (
    SELECT batch_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           count(log_offset) AS consumed, count(fault) AS parse_errors,
           consumed - parse_errors AS rows_committed, count(*) FILTER (is_new) AS inserted,
           count(*) FILTER (NOT is_new) AS replaced
    FROM (FROM cut UNION ALL BY NAME FROM keys) GROUP BY 1)
"""


def store_candles_in_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Upsert the candle stream into a relational table, and read that table back.

    Each transaction has at most ``batch_rows`` rows. See :func:`open_job_database` for the table.
    """
    output = output or new_scratch_path(spark, "store_candles_in_database")
    database = open_job_database(spark, output, batch_rows)
    messages_df = read_table(spark, data_dir, "candle_messages")
    replay(
        messages_df, "log_offset", output, lambda df: store_job(df, database, output)
    )
    return database.read()


STORE_CANDLES_IN_DATABASE_SQL = f"SELECT {CANDLE_COLUMNS} FROM {LATEST_MESSAGES}"


def feed_to_candle_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from feed frames to the candle table, and return that table."""
    output = output or new_scratch_path(spark, "feed_to_candle_table")
    table = open_candle_table(spark, f"{output}/candles")
    frames_df = read_table(spark, data_dir, "feed_frames")
    replay(
        frames_df, "frame_id", output, lambda df: build_pipeline_jobs(df, table, output)
    )
    return table.read().select(*CANDLE_SCHEMA.names)


def drain_and_resume_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the candle table in incremental runs that drain the decoded trade log, then stop."""
    output = output or new_scratch_path(spark, "drain_and_resume_candles")
    table = open_candle_table(spark, f"{output}/candles")
    trades_df = _usable_trades(spark, data_dir)
    replay(
        trades_df,
        "trade_time",
        output,
        lambda df: windows.build_candle_table_job(df, table, output),
    )
    return table.read().select(*CANDLE_SCHEMA.names)


DRAIN_AND_RESUME_CANDLES_SQL = f"""
SELECT * FROM {candles_sql(USABLE_TRADES)}
WHERE volume <> 0 AND epoch_ms(window_end) + 5000 <= {LATEST_TRADE_TIME}
"""


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate trades resent within ten minutes of their last arrival; return the output log."""
    output = output or new_scratch_path(spark, "stream_first_deliveries")
    log = ParquetLog(f"{output}/clean_log")
    trades_df = read_table(spark, data_dir, "raw_trades")
    replay(
        trades_df,
        "appended_at",
        output,
        lambda df: build_deduplication_job(df, log, output),
    )
    return log.read(spark, RAW_TRADES_SCHEMA).drop("appended_at")


STREAM_FIRST_DELIVERIES_SQL = f"""
SELECT log_offset, {TRADE_COLUMNS} FROM raw_trades
WINDOW arrivals AS (PARTITION BY symbol, agg_trade_id ORDER BY appended_at, log_offset)
QUALIFY symbol IS NULL OR agg_trade_id IS NULL
     OR coalesce(appended_at > lag(appended_at) OVER arrivals + INTERVAL 10 MINUTE, true)
"""


def stream_revised_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a candle table that includes open windows and is updated by late-arriving trades."""
    output = output or new_scratch_path(spark, "stream_revised_candles")
    trades_df = _usable_trades(spark, data_dir)
    replay(
        trades_df,
        "log_offset",
        output,
        lambda df: live.build_revised_candles_job(df, output),
    )
    return live.read_revised_candles(spark, output)


STREAM_REVISED_CANDLES_SQL = (
    f"SELECT * FROM {candles_sql(USABLE_TRADES)} WHERE volume <> 0"
)


def stream_minute_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the candle stream into one-minute candles, using the latest message per candle."""
    output = output or new_scratch_path(spark, "stream_minute_rollup")
    messages_df = read_table(spark, data_dir, "candle_messages")
    replay(
        messages_df,
        "log_offset",
        output,
        lambda df: live.build_minute_rollup_job(df, output),
    )
    return live.read_minute_candles(spark, output)


STREAM_MINUTE_ROLLUP_SQL = f"""
SELECT symbol, {period("window_start", 60)} AS minute_start, {ROLLUP_AGGREGATES}
FROM {LATEST_MESSAGES} GROUP BY 1, 2
"""


def stream_sliding_vwap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each symbol's VWAP over a one-minute window that slides every 10 seconds."""
    output = output or new_scratch_path(spark, "stream_sliding_vwap")
    log = ParquetLog(f"{output}/windows")
    trades_df = _usable_trades(spark, data_dir)
    replay(
        trades_df,
        "trade_time",
        output,
        lambda df: windows.build_sliding_vwap_job(df, log, output),
    )
    return log.read(spark, windows.SLIDING_WINDOW_SCHEMA)


STREAM_SLIDING_VWAP_SQL = f"""
SELECT symbol, make_timestamptz((end_ms - 60000) * 1000) AS window_start,
       make_timestamptz(end_ms * 1000) AS window_end,
       sum(price * quantity) / nullif(sum(quantity), 0) AS vwap, sum(quantity) AS volume,
       count(*) AS trade_count
FROM (SELECT *, (trade_time // 10000 + unnest(range(1, 7))) * 10000 AS end_ms FROM {USABLE_TRADES})
WHERE end_ms + 5000 <= {LATEST_TRADE_TIME} GROUP BY symbol, end_ms
"""


def stream_ticker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each symbol's last price and the open, high, low and volume of its latest day."""
    output = output or new_scratch_path(spark, "stream_ticker")
    trades_df = _usable_trades(spark, data_dir)
    replay(
        trades_df, "log_offset", output, lambda df: live.build_ticker_job(df, output)
    )
    return live.read_ticker(spark, output)


STREAM_TICKER_SQL = f"""
SELECT symbol, {TRADE_DATE} AS trade_date,
       last(price ORDER BY trade_time, log_offset) AS last_price,
       max(trade_time) AS last_trade_time, first(price ORDER BY trade_time, log_offset) AS day_open,
       max(price) AS day_high, min(price) AS day_low, sum(quantity) AS day_volume,
       count(*) AS day_trades
FROM {USABLE_TRADES} GROUP BY 1, 2
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on price jumps of over 0.5% between trades, at most once a minute per symbol."""
    output = output or new_scratch_path(spark, "stream_price_alerts")
    log = ParquetLog(f"{output}/alerts")
    trades_df = _usable_trades(spark, data_dir)
    replay(
        trades_df,
        "log_offset",
        output,
        lambda df: alerts.build_price_alerts_job(df, log, output),
    )
    return log.read(spark, alerts.ALERT_SCHEMA)


def stream_trade_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each symbol's trades into bursts, emitting each after an inactivity gap."""
    output = output or new_scratch_path(spark, "stream_trade_bursts")
    log = ParquetLog(f"{output}/bursts")
    trades_df = _usable_trades(spark, data_dir)
    replay(
        trades_df,
        "trade_time",
        output,
        lambda df: windows.build_trade_bursts_job(df, log, output),
    )
    return log.read(spark, windows.BURST_SCHEMA)


STREAM_TRADE_BURSTS_SQL = f"""
WITH paused AS (
    SELECT *, trade_time - lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) AS pause
    FROM {USABLE_TRADES})
SELECT symbol, min(trade_time) AS start_time, max(trade_time) AS end_time,
       count(*) AS trade_count, sum(quantity) AS volume, max(price) AS high, min(price) AS low
FROM (SELECT *, count(*) FILTER (pause > 5000) OVER (PARTITION BY symbol ORDER BY trade_time) n
      FROM paused)
GROUP BY symbol, n HAVING end_time + 10000 <= {LATEST_TRADE_TIME}
"""


def stream_counter_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain lifetime counter totals, accounting for counter resets on process restart."""
    output = output or new_scratch_path(spark, "stream_counter_totals")
    samples_df = read_table(spark, data_dir, "metric_samples").where(
        metrics.is_tracked_counter()
    )
    replay(
        samples_df,
        "ts",
        output,
        lambda df: metrics.build_counter_totals_job(df, output),
    )
    return metrics.read_counter_totals(spark, output)


STREAM_COUNTER_TOTALS_SQL = """
SELECT instance, metric, max(ts) AS last_ts, arg_max(value, ts) AS current_value,
       count(*) FILTER (value < prior) AS resets,
       current_value + sum(if(value < prior, prior, 0)) AS lifetime_total
FROM (
    SELECT *, lag(value) OVER (PARTITION BY instance, metric ORDER BY ts) AS prior
    FROM metric_samples WHERE le IS NULL AND isfinite(value) AND ends_with(metric, '_total'))
GROUP BY 1, 2
"""


def _usable_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid trades with only the columns the jobs need, to avoid replaying unused data."""
    trades_df = read_table(spark, data_dir, "raw_trades")
    return trades_df.where(is_valid_trade()).select(
        "log_offset", *windows.WINDOW_FIELDS
    )
