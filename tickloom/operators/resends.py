"""Deduplicate redelivered trades and detect missing trade IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.blocks import BLOCK, balanced_blocks
from tickloom.operators.scans import previous_non_null, scan

TRADE_KEY = ("symbol", "agg_trade_id")


def trade_dedup_key() -> list[Column]:
    """Return the deduplication key; trades with a null symbol or ID are treated as unique."""
    symbol, trade_id = map(F.col, TRADE_KEY)
    return [
        symbol,
        trade_id,
        F.when(symbol.isNull() | trade_id.isNull(), F.col("log_offset")),
    ]


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Keep each trade's first record by log offset and count its ``deliveries``."""
    non_key_cols = [name for name in trades.columns if name not in TRADE_KEY]
    return (
        trades.groupBy(*trade_dedup_key())
        .agg(
            *(F.min_by(name, "log_offset").alias(name) for name in non_key_cols),
            F.count("*").alias("deliveries"),
        )
        .select(*trades.columns, "deliveries")
    )


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Return ranges of missing trade IDs, with the timestamps of the adjacent trades."""
    keyed_trades = trades.where(
        F.col("symbol").isNotNull() & (F.col("agg_trade_id") > 0)
    )
    unique_trades = (
        balanced_blocks(keyed_trades, "agg_trade_id")
        .groupBy(*TRADE_KEY, BLOCK)
        .agg(F.min_by("trade_time", "log_offset").alias("trade_time"))
    )
    adjacent_trades = scan(
        unique_trades,
        ["symbol"],
        ["agg_trade_id"],
        lower=previous_non_null(F.struct("agg_trade_id", "trade_time")),
    )
    lower_id = F.col("lower.agg_trade_id")
    upper_id = F.col("agg_trade_id")
    return adjacent_trades.where(upper_id - lower_id > 1).select(
        "symbol",
        (lower_id + 1).alias("first_missing"),
        (upper_id - 1).alias("last_missing"),
        (upper_id - lower_id - 1).alias("missing"),
        F.col("lower.trade_time").alias("time_before"),
        F.col("trade_time").alias("time_after"),
    )
