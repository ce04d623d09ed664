"""Batch jobs for the JSON candle log."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.market import is_finite_candle
from tickloom.operators import messages
from tickloom.plans.shared_sql import LATEST_MESSAGES, PARSED_MESSAGES, period
from tickloom.schemas import CANDLE_KEY, CANDLE_MESSAGES_SCHEMA
from tickloom.session import checkpoint_dataframe, new_scratch_path
from tickloom.sources.candle_table import create_candle_table
from tickloom.sources.logs import TextLog
from tickloom.sources.recorded import read_table
from tickloom.sources.tables import write_once


def export_candle_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish stored candles with finite values to a candle log, one JSON message per line."""
    output = output or new_scratch_path(spark, "export_candle_messages")
    finite_candles = read_table(spark, data_dir, "stored_candles").where(
        is_finite_candle()
    )
    exported = finite_candles.select(
        *CANDLE_KEY, messages.candle_message().alias("message")
    )
    TextLog(f"{output}/candle_log").append(exported, batch_id=0)
    return exported


def validate_candle_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate candle messages before storage and write invalid ones to a rejects table."""
    output = output or new_scratch_path(spark, "validate_candle_messages")
    parsed = messages.parse_candles(read_table(spark, data_dir, "candle_messages"))
    keyed_messages = checkpoint_dataframe(
        parsed.select(*CANDLE_MESSAGES_SCHEMA.names, "fault", *CANDLE_KEY)
    )
    write_once(messages.rejected_messages(keyed_messages), output, "rejected_messages")
    return messages.message_verdicts(keyed_messages)


VALIDATE_CANDLE_MESSAGES_SQL = f"""
SELECT log_offset,
       coalesce(fault, if(log_offset = max(log_offset) OVER candle, 'accepted', 'superseded'))
           AS status,
       if(fault IS NULL, symbol, NULL) AS symbol,
       if(fault IS NULL, window_start, NULL) AS window_start
FROM {PARSED_MESSAGES}
WINDOW candle AS (PARTITION BY fault, symbol, window_start)
"""


def upsert_candle_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the candle log into a copy of the stored table and return the changes per key."""
    output = output or new_scratch_path(spark, "upsert_candle_changes")
    stored = read_table(spark, data_dir, "stored_candles")
    parsed = messages.parse_candles(read_table(spark, data_dir, "candle_messages"))
    latest_candles = checkpoint_dataframe(messages.latest_versions(parsed))
    create_candle_table(f"{output}/candles", stored).upsert(latest_candles)
    return messages.candle_changes(latest_candles, stored)


UPSERT_CANDLE_CHANGES_SQL = f"""
SELECT symbol, window_start,
       CASE WHEN s.close IS NULL THEN 'insert'
            WHEN (s.window_end, s.vwap, s.volume, s.trade_count, s.open, s.high, s.low, s.close)
               = (m.window_end, m.vwap, m.volume, m.trade_count, m.open, m.high, m.low, m.close)
            THEN 'unchanged' ELSE 'update' END AS action,
       versions, log_offset, s.close AS old_close, m.close AS new_close,
       s.volume AS old_volume, m.volume AS new_volume
FROM {LATEST_MESSAGES} m LEFT JOIN stored_candles s USING (symbol, window_start)
"""


def candle_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per minute the delay from a candle's window end to its first log message."""
    parsed = messages.parse_candles(read_table(spark, data_dir, "candle_messages"))
    return messages.candle_freshness(parsed)


CANDLE_FRESHNESS_SQL = f"""
SELECT {period("window_start", 60)} AS minute_start, count(*) AS candles,
       avg(delay) AS mean_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (versions > 1) AS resent_candles
FROM (
    SELECT window_start, count(*) AS versions,
           arg_min(epoch_us(appended_at) - epoch_us(window_end), log_offset) / 1e6 AS delay
    FROM {PARSED_MESSAGES} WHERE fault IS NULL GROUP BY symbol, window_start)
GROUP BY 1
"""
