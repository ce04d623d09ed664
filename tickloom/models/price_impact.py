"""Estimate the within-candle price impact of taker order flow imbalance for each symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import (
    CANDLE_SECONDS,
    is_positive_trade,
    trade_period_start,
)

MIN_WINDOWS = 10
MIN_VARIANCE = 1e-12
MAX_MOVE_BPS = 100.0


def fit_price_impact(trades: DataFrame, width_s: int = CANDLE_SECONDS) -> DataFrame:
    """Fit a per-symbol OLS regression of window log return on the taker buy share of volume.

    Returns are in basis points and clipped so that an outlier trade cannot dominate the fit.
    """
    trade_order = F.struct("trade_time", "log_offset")
    taker_buy_volume = F.sum(
        F.when(F.col("buyer_is_market_maker"), 0.0).otherwise(F.col("quantity"))
    )
    return_bps = 10_000 * F.log(
        F.max_by("price", trade_order) / F.min_by("price", trade_order)
    )
    window_stats = (
        trades.where(is_positive_trade() & F.col("buyer_is_market_maker").isNotNull())
        .groupBy("symbol", trade_period_start(width_s))
        .agg(
            F.count("*").alias("trades"),
            (taker_buy_volume / F.sum("quantity")).alias("x"),
            F.greatest(
                F.least(return_bps, F.lit(MAX_MOVE_BPS)), F.lit(-MAX_MOVE_BPS)
            ).alias("y"),
        )
        .where(F.col("trades") >= 2)
    )
    has_variance = F.least(F.var_pop("x"), F.var_pop("y")) >= MIN_VARIANCE
    regression_aggs = {
        "slope": F.regr_slope,
        "intercept": F.regr_intercept,
        "r_squared": F.regr_r2,
    }
    return (
        window_stats.groupBy("symbol")
        .agg(
            F.count("*").alias("windows"),
            *(
                F.when(has_variance, agg_fn("y", "x")).alias(name)
                for name, agg_fn in regression_aggs.items()
            ),
        )
        .where(F.col("windows") >= MIN_WINDOWS)
    )
