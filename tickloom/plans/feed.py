"""Jobs that ingest feed frames and read and write the trade log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import frames, payloads
from tickloom.plans.shared_sql import CLASSIFIED_FRAMES, TRADE_COLUMNS, period
from tickloom.schemas import TRADE_SCHEMA, TRADE_PAYLOADS_SCHEMA
from tickloom.session import checkpoint_dataframe, new_scratch_path
from tickloom.sources.logs import Journal, ParquetLog
from tickloom.sources.recorded import read_table, stream_table
from tickloom.sources.tables import write_once_and_read, write_once
from tickloom.streaming.ingest import build_ingest_job
from tickloom.streaming.runtime import drain


def ingest_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream feed frames into the binary trade log and return the decoded trades."""
    output = output or new_scratch_path(spark, "ingest_feed")
    trade_log = ParquetLog(f"{output}/trade_log")
    drain(
        build_ingest_job(
            stream_table(spark, data_dir, "feed_frames"), trade_log, output
        )
    )
    log_records = trade_log.read(spark, TRADE_PAYLOADS_SCHEMA)
    return payloads.decode_trades(
        log_records.select(F.col("log_offset").alias("frame_id"), "payload")
    )


INGEST_FEED_SQL = f"""
SELECT frame_id, {TRADE_COLUMNS} FROM {CLASSIFIED_FRAMES} WHERE status = 'trade'
"""


def classify_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each frame as trade, ignored or error, and write errors to a rejects table."""
    output = output or new_scratch_path(spark, "classify_frames")
    classified = frames.classify_frames(read_table(spark, data_dir, "feed_frames"))
    frame_statuses = checkpoint_dataframe(classified.drop(*TRADE_SCHEMA.names))
    write_once(frames.rejected_frames(frame_statuses), output, "rejected_frames")
    return frame_statuses.select("frame_id", "status", "bad_key")


CLASSIFY_FRAMES_SQL = f"SELECT frame_id, status, bad_key FROM {CLASSIFIED_FRAMES}"


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published, ignored and rejected frames per producer and minute, with running totals."""
    return frames.ingest_counts(
        frames.classify_frames(read_table(spark, data_dir, "feed_frames"))
    )


INGEST_COUNTS_SQL = f"""
SELECT *, sum(published) OVER so_far::BIGINT AS published_total,
       sum(parse_errors) OVER so_far::BIGINT AS parse_errors_total
FROM (
    SELECT instance, {period("received_at", 60)} AS minute_start,
           count(*) FILTER (status = 'trade') AS published,
           count(*) FILTER (status = 'ignored') AS ignored,
           count(*) FILTER (status = 'error') AS parse_errors
    FROM {CLASSIFIED_FRAMES} GROUP BY 1, 2)
WINDOW so_far AS (PARTITION BY instance ORDER BY minute_start)
"""


def subscribed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trades to symbols with a trade stream subscription."""
    trades = read_table(spark, data_dir, "raw_trades").drop("appended_at")
    return frames.subscribed_trades(
        trades, read_table(spark, data_dir, "subscriptions")
    )


SUBSCRIBED_TRADES_SQL = f"""
SELECT log_offset, {TRADE_COLUMNS} FROM raw_trades
WHERE lower(symbol) || '@aggTrade' IN (SELECT stream_name FROM subscriptions)
"""


def encode_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed trades to a binary trade log and return the hex-encoded payloads.

    Trades with a null field cannot be encoded; their count is recorded in ``counts.json``.
    """
    output = output or new_scratch_path(spark, "encode_trades")
    trades = read_table(spark, data_dir, "raw_trades")
    log_records = write_once_and_read(
        payloads.encode_trades(trades), output, "trade_log"
    )
    encoded_count = log_records.count()
    Journal(spark, output).note(
        "counts", encoded=encoded_count, rejected=trades.count() - encoded_count
    )
    return log_records.select(
        "log_offset", F.lower(F.hex("payload")).alias("payload_hex")
    )


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the binary trade log into typed trades, dropping corrupt payloads."""
    log_records = read_table(spark, data_dir, "trade_payloads")
    return payloads.decode_trades(log_records.select("log_offset", "payload"))
