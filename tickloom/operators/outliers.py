"""Trade price outlier detection and sigma-clipped VWAP."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import (
    is_positive_trade,
    is_valid_trade,
    trade_period_start,
    vwap,
)
from tickloom.functions.times import HOUR, MINUTE
from tickloom.operators.blocks import balanced_blocks
from tickloom.operators.ranking import exact_percentiles
from tickloom.session import checkpoint_dataframe, materialize_as_parquet

CLIP_STDDEVS = 3
CLIP_TOLERANCE = 1e-6

_SYMBOL_HOUR_KEY = ["symbol", "hour_start"]


def price_outliers(
    trades: DataFrame, tolerance: float = 0.02, min_trades: int = 5
) -> DataFrame:
    """Return trades whose relative deviation from the median price exceeds ``tolerance``.

    The exact median per symbol and minute is expensive, so it is computed only for the few
    minutes whose price range is wide enough to contain an outlier.
    """
    minute_keys = ["symbol", "minute_start"]
    price = F.col("price")
    median = F.col("median_price")
    valid_trades = trades.where(is_valid_trade()).select(
        "log_offset", "symbol", trade_period_start(MINUTE).alias("minute_start"), price
    )
    has_wide_range = F.max(price) - F.min(price) > tolerance * F.min(F.abs(price))
    minute_flags = valid_trades.groupBy(*minute_keys).agg(
        (has_wide_range & (F.count("*") >= min_trades)).alias("is_wide")
    )
    candidates = checkpoint_dataframe(
        valid_trades.join(
            materialize_as_parquet(minute_flags.where("is_wide")),
            minute_keys,
            "left_semi",
        )
    )
    medians = exact_percentiles(
        balanced_blocks(candidates, "price"), minute_keys, "price", {"median_price": 50}
    )
    return (
        candidates.join(materialize_as_parquet(medians), minute_keys)
        .where(F.abs(price - median) > tolerance * F.abs(median))
        .select(*valid_trades.columns, median, F.col("size").alias("group_size"))
    )


def clipped_hourly_vwap(trades: DataFrame) -> DataFrame:
    """Compute each symbol's hourly VWAP after iterative three-sigma clipping.

    Each iteration is a distributed aggregation, so an hour may contain any number of trades.
    Only hours that still contain outliers are processed in the next iteration.
    """
    price, mean = F.col("price"), F.col("mean")
    aggregations = [
        vwap().alias("vwap"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.count("*").alias("kept"),
        F.avg(price).alias("mean"),
        F.stddev_pop(price).alias("deviation"),
    ]
    threshold = CLIP_STDDEVS * F.col("deviation") + CLIP_TOLERANCE * mean
    has_outliers = F.greatest(F.col("high") - mean, mean - F.col("low")) > threshold

    remaining_trades = trades.where(is_positive_trade()).select(
        "symbol", trade_period_start(HOUR).alias("hour_start"), price, "quantity"
    )
    iteration_stats = []
    while True:
        hourly_stats = materialize_as_parquet(
            remaining_trades.groupBy(*_SYMBOL_HOUR_KEY).agg(*aggregations)
        )
        iteration_stats.append(
            hourly_stats.withColumn("rounds", F.lit(len(iteration_stats)))
        )
        if hourly_stats.where(has_outliers).isEmpty():
            break
        trades_to_clip = remaining_trades.join(
            hourly_stats.where(has_outliers), _SYMBOL_HOUR_KEY
        )
        remaining_trades = materialize_as_parquet(
            trades_to_clip.where(F.abs(price - mean) <= threshold).select(
                *remaining_trades.columns
            )
        )
    return (
        reduce(DataFrame.union, iteration_stats)
        .groupBy(*_SYMBOL_HOUR_KEY)
        .agg(
            *(
                F.max_by(name, "rounds").alias(name)
                for name in ("vwap", "high", "low", "kept")
            ),
            (F.max("kept") - F.min("kept")).alias("removed"),
            F.max("rounds").alias("rounds"),
        )
    )
