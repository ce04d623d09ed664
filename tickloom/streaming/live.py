"""Tables that are updated incrementally after every batch and accept arbitrarily late data.

Without a watermark, a state store would grow unbounded. Here the table holds the state: each batch
is aggregated separately and merged into the affected partitions. The table records
the batch id in the same commit, so a replayed batch is not counted twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.market import (
    CANDLE_SECONDS,
    is_valid_trade,
    notional,
    rollup_aggregates,
    trade_date,
    trade_period_start,
)
from tickloom.functions.times import MINUTE, period_start, add_seconds
from tickloom.operators.messages import latest_versions, parse_candles
from tickloom.operators.ranking import top_n_per_group
from tickloom.schemas import (
    CANDLE_SCHEMA,
    CANDLE_VALUES_SCHEMA,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tickloom.session import cached
from tickloom.sources.candle_table import open_candle_table
from tickloom.sources.keyed_table import KeyedTable
from tickloom.streaming.runtime import Job

_REVISABLE_CANDLE_SCHEMA = build_schema(
    CANDLE_SCHEMA, notional=DOUBLE, open_offset=LONG, close_offset=LONG
)
_MINUTE_CANDLE_SCHEMA = build_schema(
    build_schema(symbol=STRING, minute_start=TIMESTAMP),
    CANDLE_VALUES_SCHEMA,
    candles=LONG,
)
_PRICE_TICK_SCHEMA = build_schema(trade_time=LONG, log_offset=LONG, price=DOUBLE)
_TICKER_SCHEMA = build_schema(
    symbol=STRING,
    trade_date=DATE,
    first=_PRICE_TICK_SCHEMA,
    last=_PRICE_TICK_SCHEMA,
    day_high=DOUBLE,
    day_low=DOUBLE,
    day_volume=DOUBLE,
    day_trades=LONG,
)


def build_revised_candles_job(
    trades: DataFrame, folder: str, width_s: int = CANDLE_SECONDS
) -> Job:
    """Build a job that maintains candles, including open windows, and revises them for late trades."""
    window_start = trade_period_start(width_s)
    partial_candles = trades.where(is_valid_trade()).select(
        "symbol",
        window_start.alias("window_start"),
        add_seconds(window_start, width_s).alias("window_end"),
        notional().alias("notional"),
        F.col("quantity").alias("volume"),
        F.lit(1).alias("trade_count"),
        *(F.col("price").alias(name) for name in ("open", "high", "low", "close")),
        *(F.col("log_offset").alias(name) for name in ("open_offset", "close_offset")),
    )
    table = _open_revisable_candle_table(trades.sparkSession, folder)
    return _build_incremental_aggregation_job(
        partial_candles, _merge_partial_candles, table, folder
    )


def read_revised_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the candles maintained by :func:`build_revised_candles_job` that have non-zero volume."""
    return (
        _open_revisable_candle_table(spark, folder)
        .read()
        .where(F.col("volume") != 0)
        .select(*CANDLE_SCHEMA.names)
    )


def build_ticker_job(trades: DataFrame, folder: str) -> Job:
    """Build a job that tracks each symbol's last price and latest daily open, high, low and volume."""
    partial_daily_stats = trades.where(is_valid_trade()).select(
        "symbol",
        trade_date().alias("trade_date"),
        *(
            F.struct(*_PRICE_TICK_SCHEMA.names).alias(name)
            for name in ("first", "last")
        ),
        *(F.col("price").alias(name) for name in ("day_high", "day_low")),
        F.col("quantity").alias("day_volume"),
        F.lit(1).alias("day_trades"),
    )
    table = _open_ticker_table(trades.sparkSession, folder)
    return _build_incremental_aggregation_job(
        partial_daily_stats, _merge_latest_daily_stats, table, folder
    )


def read_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ticker table maintained by :func:`build_ticker_job`."""
    daily_stats = _open_ticker_table(spark, folder).read()
    return daily_stats.select(
        "symbol",
        "trade_date",
        F.col("last.price").alias("last_price"),
        F.col("last.trade_time").alias("last_trade_time"),
        F.col("first.price").alias("day_open"),
        "day_high",
        "day_low",
        "day_volume",
        "day_trades",
    )


def build_minute_rollup_job(messages: DataFrame, folder: str) -> Job:
    """Build a job that rolls up the latest version of each logged candle into one-minute candles.

    A superseded high or low cannot be retracted from an aggregate, so the source candles are also
    stored and used to recompute the minutes affected by each batch.
    """
    spark = messages.sparkSession
    candle_table = open_candle_table(spark, f"{folder}/candles")
    minute_table = _open_minute_candle_table(spark, folder)
    minute_start = period_start("window_start", MINUTE).alias("minute_start")

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(latest_versions(batch)) as updates:
            candle_table.upsert(updates)
            candidates = candle_table.read_around(updates).select("*", minute_start)
            affected = candidates.join(
                updates.select("symbol", minute_start), minute_table.key, "left_semi"
            )
            minute_table.upsert(
                affected.groupBy(*minute_table.key).agg(*rollup_aggregates())
            )

    parsed = parse_candles(messages).drop("message")
    return Job.for_each_batch(parsed, process_batch, folder)


def read_minute_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the one-minute candles maintained by :func:`build_minute_rollup_job`."""
    return (
        _open_minute_candle_table(spark, folder)
        .read()
        .select(*_MINUTE_CANDLE_SCHEMA.names)
    )


def _build_incremental_aggregation_job(
    parts: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    folder: str,
) -> Job:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.has_applied(batch_id):
            table.merge(
                aggregate(batch),
                lambda existing, updates: aggregate(existing.unionByName(updates)),
                batch_id,
            )

    return Job.for_each_batch(parts, process_batch, folder)


def _merge_partial_candles(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol", "window_start", "window_end").agg(
        F.try_divide(F.sum("notional"), F.sum("volume")).alias("vwap"),
        *(F.sum(name).alias(name) for name in ("notional", "volume", "trade_count")),
        *(F.min(name).alias(name) for name in ("low", "open_offset")),
        *(F.max(name).alias(name) for name in ("high", "close_offset")),
        F.min_by("open", "open_offset").alias("open"),
        F.max_by("close", "close_offset").alias("close"),
    )


def _merge_latest_daily_stats(parts: DataFrame) -> DataFrame:
    daily_stats = parts.groupBy("symbol", "trade_date").agg(
        *(F.min(name).alias(name) for name in ("first", "day_low")),
        *(F.max(name).alias(name) for name in ("last", "day_high")),
        *(F.sum(name).alias(name) for name in ("day_volume", "day_trades")),
    )
    return top_n_per_group(daily_stats, ["symbol"], [F.desc("trade_date")], 1)


def _open_revisable_candle_table(spark: SparkSession, folder: str) -> KeyedTable:
    return open_candle_table(spark, f"{folder}/candles", _REVISABLE_CANDLE_SCHEMA)


def _open_ticker_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/ticker", _TICKER_SCHEMA, ["symbol"])


def _open_minute_candle_table(spark: SparkSession, folder: str) -> KeyedTable:
    return open_candle_table(
        spark, f"{folder}/minutes", _MINUTE_CANDLE_SCHEMA, "minute_start"
    )
