"""Price trend metrics: volatility, top movers, drawdowns and streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.market import CANDLE_SECONDS, candle_direction, is_finite_candle
from tickloom.functions.numbers import all_finite_positive
from tickloom.functions.times import HOUR, period_start, add_seconds
from tickloom.operators.blocks import time_blocks
from tickloom.operators.indicators import valid_closes
from tickloom.operators.ranking import top_n_per_group
from tickloom.operators.scans import last_non_null, previous_non_null, running_max, scan


def realized_volatility(candles: DataFrame) -> DataFrame:
    """Compute hourly realized volatility per symbol: sqrt(sum of squared log returns)."""
    hourly_window = Window.partitionBy("symbol", "hour_start").orderBy("window_start")
    log_return = F.col("move")
    return (
        valid_closes(candles)
        .withColumn("hour_start", period_start("window_start", HOUR))
        .withColumn("move", F.log(F.col("close") / F.lag("close").over(hourly_window)))
        .groupBy("symbol", "hour_start")
        .agg(
            F.count(log_return).alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def top_movers(candles: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` biggest gainers and losers for each hour."""
    ratio = F.col("price_ratio")
    hourly_changes = (
        candles.where(all_finite_positive("open", "close"))
        .groupBy(period_start("window_start", HOUR).alias("hour_start"), "symbol")
        .agg(
            F.min_by("open", "window_start").alias("open"),
            F.max_by("close", "window_start").alias("close"),
        )
        .withColumn("price_ratio", F.col("close") / F.col("open"))
        .where(ratio != 1)
        .withColumn("side", F.when(ratio > 1, "gainer").otherwise("loser"))
    )
    sort_key = F.when(ratio > 1, -ratio).otherwise(ratio)
    return top_n_per_group(
        hourly_changes, ["hour_start", "side"], [sort_key, "symbol"], top_n
    ).select("hour_start", "side", "place", "symbol", "open", "close", "price_ratio")


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery times.

    A drawdown period starts after a candle at a peak and includes the next such candle, so
    grouping by the preceding peak puts each trough in the same group as its recovery.
    """
    start = F.col("window_start")
    close = F.col("close")
    scan_keys = (["symbol"], ["window_start"])
    peak_sort_key = F.struct(close, (-F.unix_micros(start)).alias("age"))
    running_peaks = scan(
        time_blocks(valid_closes(candles), "window_start"),
        *scan_keys,
        peak=running_max(peak_sort_key),
    )
    peak_time = F.when(close == F.col("peak.close"), start)
    trough = F.struct(
        (close / F.col("peak.close")).alias("ratio"),
        start.alias("trough_at"),
        F.timestamp_micros(-F.col("peak.age")).alias("peak_at"),
    )
    max_drawdowns = (
        scan(running_peaks, *scan_keys, fall=previous_non_null(peak_time))
        .groupBy("symbol", "fall")
        .agg(F.min(trough).withField("recovered_at", F.max(peak_time)).alias("trough"))
        .groupBy("symbol")
        .agg(F.min("trough").alias("trough"))
        .select("symbol", "trough.*")
    )
    has_drawdown = F.col("ratio") < 1
    return max_drawdowns.select(
        "symbol",
        (1 - F.col("ratio")).alias("drawdown"),
        *(
            F.when(has_drawdown, F.col(name)).alias(name)
            for name in ("peak_at", "trough_at", "recovered_at")
        ),
    )


def direction_streaks(candles: DataFrame, width_s: int = CANDLE_SECONDS) -> DataFrame:
    """Group consecutive up or down candles into streaks; a missing window ends a streak."""
    start = F.col("window_start")
    scan_keys = (["symbol"], ["window_start"])
    with_direction = candles.where(is_finite_candle()).withColumn(
        "direction", candle_direction()
    )
    with_previous = scan(
        time_blocks(with_direction, "window_start"),
        *scan_keys,
        start_before=previous_non_null(start),
        rose_before=previous_non_null(F.col("direction") == "up"),
    )
    continues_streak = (add_seconds("start_before", width_s) == start) & (
        F.col("rose_before") == (F.col("direction") == "up")
    )
    return (
        scan(
            with_previous,
            *scan_keys,
            first_start=last_non_null(
                F.when(~continues_streak.eqNullSafe(True), start)
            ),
        )
        .groupBy("symbol", "first_start", "direction")
        .agg(
            F.max(start).alias("last_start"),
            F.count("*").alias("candles"),
            F.min_by("open", start).alias("open"),
            F.max_by("close", start).alias("close"),
            F.sum("volume").alias("volume"),
        )
        .select(
            "symbol",
            "first_start",
            "last_start",
            "direction",
            "candles",
            "open",
            "close",
            "volume",
        )
    )
