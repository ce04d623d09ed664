"""Technical indicators, computed per candle from the current and preceding candles."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.market import is_finite_candle
from tickloom.functions.numbers import all_finite_positive
from tickloom.functions.times import utc_date
from tickloom.operators.blocks import sorted_blocks, time_blocks
from tickloom.operators.scans import (
    previous_non_null,
    running_count,
    scan,
    with_trailing_windows,
)
from tickloom.operators.smoothing import ExponentialAverage, exponential_averages
from tickloom.schemas import CANDLE_KEY


def valid_closes(candles: DataFrame) -> DataFrame:
    """Return the key and close of each candle whose close is finite and positive."""
    return candles.where(all_finite_positive("close")).select(*CANDLE_KEY, "close")


def daily_running_vwap(candles: DataFrame) -> DataFrame:
    """Compute the running VWAP, volume, open, high and low since midnight UTC.

    A day has 8,640 candle windows, which bounds partition size regardless of trade volume.
    """
    day_window = (
        Window.partitionBy("symbol", utc_date("window_start"))
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    volume = F.sum("volume").over(day_window)
    return candles.where(is_finite_candle()).select(
        *CANDLE_KEY,
        F.try_divide(
            F.sum(F.col("vwap") * F.col("volume")).over(day_window), volume
        ).alias("day_vwap"),
        volume.alias("day_volume"),
        F.first("open").over(day_window).alias("day_open"),
        F.max("high").over(day_window).alias("day_high"),
        F.min("low").over(day_window).alias("day_low"),
    )


def moving_price_bands(
    candles: DataFrame, length: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands over ``length`` closes at ``num_stddevs`` standard deviations."""

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - length, Window.currentRow)
        return {
            "mean": F.avg("close").over(trailing_window),
            "sd": F.stddev_pop("close").over(trailing_window),
        }

    blocks = time_blocks(valid_closes(candles), "window_start")
    middle_band = F.when(F.col("position") >= length, F.col("mean"))
    return with_trailing_windows(
        blocks, ["symbol"], ["window_start"], length - 1, compute_rolling_stats
    ).select(
        *CANDLE_KEY,
        "close",
        middle_band.alias("middle_band"),
        (middle_band + num_stddevs * F.col("sd")).alias("upper_band"),
        (middle_band - num_stddevs * F.col("sd")).alias("lower_band"),
    )


def ema_macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD and its signal line.

    The M-period EMA of an N-period EMA is ``((N - 1) * ema_N - (M - 1) * ema_M) / (N - M)``, so
    the signal line can be derived from a third EMA of the close without a second pass.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("the three spans must differ")
    ema_names = {span: f"ema_{span}" for span in (fast, slow, signal)}

    def compute_signal_offset(span: int) -> Column:
        return (F.col(ema_names[span]) - F.col(ema_names[signal])) * (
            (span - 1) / (span - signal)
        )

    return exponential_averages(
        sorted_blocks(valid_closes(candles), *CANDLE_KEY),
        ["symbol"],
        "window_start",
        **{
            name: ExponentialAverage("close", 2 / (span + 1))
            for span, name in ema_names.items()
        },
    ).select(
        *CANDLE_KEY,
        ema_names[fast],
        ema_names[slow],
        (F.col(ema_names[fast]) - F.col(ema_names[slow])).alias("macd"),
        (compute_signal_offset(fast) - compute_signal_offset(slow)).alias(
            "macd_signal"
        ),
    )


def rsi_and_true_range(candles: DataFrame, length: int = 14) -> DataFrame:
    """Compute the relative strength index and average true range, null during warm-up.

    Both are seeded with the simple mean of the first ``length`` moves. Those moves are scaled
    up to offset their decay during warm-up, so one zero-initialized EMA covers the whole series.
    """
    alpha = 1 / length
    finite_candles = candles.where(is_finite_candle()).select(
        *CANDLE_KEY, "high", "low", "close"
    )
    numbered_candles = scan(
        sorted_blocks(finite_candles, *CANDLE_KEY),
        ["symbol"],
        ["window_start"],
        before=previous_non_null("close"),
        position=running_count(),
    )
    previous_close = F.col("before")
    high = F.col("high")
    low = F.col("low")
    moves = {
        "gain": F.greatest(F.col("close") - previous_close, F.lit(0.0)),
        "loss": F.greatest(previous_close - F.col("close"), F.lit(0.0)),
        "atr": F.greatest(
            high - low, F.abs(high - previous_close), F.abs(low - previous_close)
        ),
    }
    warmup_scale = F.pow(1 - alpha, F.least(F.col("position") - length - 1, F.lit(0)))
    scaled_moves = {
        name: F.when(previous_close.isNull(), 0.0).otherwise(move * warmup_scale)
        for name, move in moves.items()
    }
    is_warmed_up = F.col("position") > length
    return exponential_averages(
        numbered_candles.withColumns(scaled_moves),
        ["symbol"],
        "window_start",
        carried=["position"],
        **{name: ExponentialAverage(name, alpha) for name in moves},
    ).select(
        *CANDLE_KEY,
        F.when(
            is_warmed_up, 100 * F.try_divide("gain", F.col("gain") + F.col("loss"))
        ).alias("rsi"),
        F.when(is_warmed_up, F.col("atr")).alias("atr"),
    )
