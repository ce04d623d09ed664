"""Event-time windowed aggregations over the trade stream.

All symbols share one watermark. Each window is emitted once, when the watermark passes its
end. Its state is then evicted, and any late trades for that window are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import (
    CANDLE_SECONDS,
    WATERMARK_SECONDS,
    is_valid_trade,
    price_aggregates,
    volume_aggregates,
)
from tickloom.functions.times import MINUTE
from tickloom.operators.messages import candle_message
from tickloom.schemas import CANDLE_SCHEMA, DOUBLE, LONG, STRING, build_schema
from tickloom.sources.logs import Log, ParquetLog
from tickloom.streaming.runtime import Job
from tickloom.streaming.store import CandleStore

BURST_GAP_SECONDS = 5

# Trade columns used by the windowed aggregations.
WINDOW_FIELDS = ("symbol", "price", "quantity", "trade_time")

SLIDING_WINDOW_SCHEMA = CANDLE_SCHEMA[: CANDLE_SCHEMA.names.index("open")]
BURST_SCHEMA = build_schema(
    symbol=STRING,
    start_time=LONG,
    end_time=LONG,
    trade_count=LONG,
    volume=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
)


def with_watermark(trades: DataFrame, delay_s: int = WATERMARK_SECONDS) -> DataFrame:
    """Return valid trades with a watermarked event-time column, ``traded_at``.

    Filter first so that a timestamp in the wrong unit cannot advance the watermark and
    close every window.
    """
    return (
        trades.where(is_valid_trade())
        .withColumn("traded_at", F.timestamp_millis("trade_time"))
        .withWatermark("traded_at", f"{delay_s} seconds")
    )


def aggregate_closed_candles(
    trades: DataFrame, window_s: int = CANDLE_SECONDS, delay_s: int = WATERMARK_SECONDS
) -> DataFrame:
    """Aggregate trades into closed candles, taking open and close prices by arrival order."""
    return (
        with_watermark(trades, delay_s)
        .groupBy("symbol", F.window("traded_at", f"{window_s} seconds"))
        .agg(*volume_aggregates(), *price_aggregates("log_offset"))
        .withColumns(_get_window_bounds())
        .select(*CANDLE_SCHEMA.names)
    )


def build_candle_log_job(
    trades: DataFrame,
    candle_log: Log,
    folder: str,
    window_s: int = CANDLE_SECONDS,
    delay_s: int = WATERMARK_SECONDS,
) -> Job:
    """Build a job that publishes each closed candle to ``candle_log`` as a JSON message."""
    # A candle appears at most once per micro-batch, so the batch timestamp orders its versions.
    messages = aggregate_closed_candles(trades, window_s, delay_s).select(
        F.unix_micros(F.current_timestamp()).alias("log_offset"),
        F.current_timestamp().alias("appended_at"),
        "symbol",
        candle_message().alias("message"),
    )
    return Job(trades.sparkSession, candle_log.sink(messages), folder)


def build_candle_table_job(
    trades: DataFrame,
    table: CandleStore,
    folder: str,
    window_s: int = CANDLE_SECONDS,
    delay_s: int = WATERMARK_SECONDS,
) -> Job:
    """Build a job that upserts closed candles with non-zero volume directly into ``table``."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df.where(F.col("volume") != 0))

    candles = aggregate_closed_candles(trades, window_s, delay_s)
    return Job.for_each_batch(candles, upsert_batch, folder)


def build_sliding_vwap_job(
    trades: DataFrame,
    output_log: ParquetLog,
    folder: str,
    window_s: int = MINUTE,
    slide_s: int = CANDLE_SECONDS,
    delay_s: int = WATERMARK_SECONDS,
) -> Job:
    """Build a job that appends each symbol's sliding-window VWAP to ``output_log``.

    Windows are ``window_s`` seconds long and slide every ``slide_s`` seconds.
    """
    windows = (
        with_watermark(trades, delay_s)
        .groupBy(
            "symbol", F.window("traded_at", f"{window_s} seconds", f"{slide_s} seconds")
        )
        .agg(*volume_aggregates())
        .withColumns(_get_window_bounds())
        .select(*SLIDING_WINDOW_SCHEMA.names)
    )
    return Job(trades.sparkSession, output_log.sink(windows), folder)


def build_trade_bursts_job(
    trades: DataFrame,
    output_log: ParquetLog,
    folder: str,
    gap_s: int = BURST_GAP_SECONDS,
    delay_s: int = WATERMARK_SECONDS,
) -> Job:
    """Build a job that appends each completed trade burst to ``output_log``.

    A burst is a per-symbol session window whose consecutive trades are at most ``gap_s``
    seconds apart.
    """
    bursts = (
        with_watermark(trades, delay_s)
        .groupBy("symbol", F.session_window("traded_at", f"{gap_s} seconds"))
        .agg(
            F.min("trade_time").alias("start_time"),
            F.max("trade_time").alias("end_time"),
            F.count("*").alias("trade_count"),
            F.sum("quantity").alias("volume"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
        .select(*BURST_SCHEMA.names)
    )
    # Symbol is the only shuffle key, so merge sessions within each partition before the shuffle.
    spark_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return Job(trades.sparkSession, output_log.sink(bursts), folder, spark_conf)


def _get_window_bounds() -> dict[str, Column]:
    return {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
