"""Order flow, volume profiles and trade price benchmarks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.market import (
    CANDLE_SECONDS,
    is_positive_trade,
    notional,
    trade_date,
    trade_period_start,
    vwap,
)
from tickloom.functions.numbers import floor_div
from tickloom.functions.times import MINUTE
from tickloom.operators.blocks import BLOCK, time_blocks
from tickloom.operators.ranking import top_n_per_group
from tickloom.operators.resends import deduplicate_trades
from tickloom.operators.scans import previous_non_null, scan

BANDS_PER_LOG_UNIT = 1000
MARKOUT_HORIZONS = (10, 60)


def order_flow(trades: DataFrame) -> DataFrame:
    """Aggregate volume by taker side, notional and fill counts per symbol and minute."""
    is_sell = F.col("buyer_is_market_maker")
    quantity = F.col("quantity")
    first_fill = F.col("first_trade_id")
    last_fill = F.col("last_trade_id")
    buy_volume, sell_volume, unknown_volume = (
        F.sum(F.when(side, quantity).otherwise(0.0))
        for side in (~is_sell, is_sell, is_sell.isNull())
    )
    fills = F.when(
        first_fill.between(1, last_fill), last_fill - first_fill + 1
    ).otherwise(0)
    return (
        trades.where(is_positive_trade())
        .groupBy("symbol", trade_period_start(MINUTE).alias("minute_start"))
        .agg(
            buy_volume.alias("buy_volume"),
            sell_volume.alias("sell_volume"),
            unknown_volume.alias("unknown_volume"),
            F.try_divide(buy_volume, buy_volume + sell_volume).alias("buy_share"),
            F.sum(notional()).alias("notional"),
            F.count("*").alias("trade_count"),
            F.try_sum(fills).alias("fills"),
        )
    )


def volume_profile(trades: DataFrame) -> DataFrame:
    """Aggregate each symbol's daily volume by price band; bands are about 0.1% wide.

    Window partitions hold one row per band, so the price range bounds their size
    regardless of trade count.
    """
    day_window = Window.partitionBy("symbol", "trade_date")
    cumulative_window = day_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day_volume = F.sum("volume").over(day_window)
    return (
        trades.where(is_positive_trade())
        .groupBy(
            "symbol",
            trade_date().alias("trade_date"),
            F.floor(BANDS_PER_LOG_UNIT * F.log("price")).alias("band"),
        )
        .agg(F.sum("quantity").alias("volume"), F.count("*").alias("trade_count"))
        .select(
            "symbol",
            "trade_date",
            "band",
            F.exp(F.col("band") / BANDS_PER_LOG_UNIT).alias("band_low"),
            "volume",
            "trade_count",
            (F.col("volume") / day_volume).alias("volume_share"),
            (F.sum("volume").over(cumulative_window) / day_volume).alias(
                "cumulative_share"
            ),
        )
    )


def largest_trades(trades: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` deduplicated trades by notional per symbol and day."""
    trades_with_notional = deduplicate_trades(
        trades.where(is_positive_trade())
    ).withColumns({"trade_date": trade_date(), "notional": notional()})
    sort_order = [F.desc("notional"), "log_offset"]
    return top_n_per_group(
        trades_with_notional, ["symbol", "trade_date"], sort_order, count
    ).select(
        "symbol",
        "trade_date",
        "place",
        "log_offset",
        "trade_time",
        "price",
        "quantity",
        "notional",
        "buyer_is_market_maker",
    )


def trade_vs_prior_vwap(trades: DataFrame, width_s: int = CANDLE_SECONDS) -> DataFrame:
    """Compare each trade's price with the VWAP of the symbol's last completed candle.

    A trade's own window is never empty, so the lookup is an equi-join on that window.
    """
    windowed_trades = trades.where(is_positive_trade()).withColumn(
        "window_start", trade_period_start(width_s)
    )
    window_vwaps = windowed_trades.groupBy("symbol", "window_start").agg(
        vwap().alias("vwap")
    )
    benchmarks = scan(
        time_blocks(window_vwaps, "window_start"),
        ["symbol"],
        ["window_start"],
        prior_start=previous_non_null("window_start"),
        prior_vwap=previous_non_null("vwap"),
    )
    return windowed_trades.join(benchmarks, ["symbol", "window_start"]).select(
        "log_offset",
        "symbol",
        "trade_time",
        "price",
        "prior_start",
        "prior_vwap",
        F.try_divide("price", "prior_vwap").alias("price_ratio"),
    )


def trade_markouts(
    trades: DataFrame, horizons_s: Sequence[int] = MARKOUT_HORIZONS
) -> DataFrame:
    """Return the future price and taker markout in basis points for each trade and horizon.

    Both are null if the horizon extends past the latest trade across all symbols.
    """
    valid_trades = trades.where(is_positive_trade())
    max_trade_time = valid_trades.agg(F.max("trade_time")).scalar()
    price = F.col("price")
    is_sell = F.col("buyer_is_market_maker")
    output_columns = []
    for horizon in horizons_s:
        future_price = F.when(
            F.col("trade_time") + horizon * 1000 <= max_trade_time,
            F.col(f"after_{horizon}"),
        )
        change_bps = 10_000 * (future_price - price) / price
        output_columns += [
            future_price.alias(f"price_{horizon}s"),
            F.when(is_sell, -change_bps)
            .when(~is_sell, change_bps)
            .alias(f"markout_{horizon}s"),
        ]
    return valid_trades.join(
        _prices_at_horizons(valid_trades, horizons_s), ["symbol", "trade_time"]
    ).select("log_offset", "symbol", "price", *output_columns)


def _prices_at_horizons(trades: DataFrame, horizons_s: Sequence[int]) -> DataFrame:
    """Return the price as of each horizon for every distinct symbol and trade time.

    Each block has at most one row per millisecond and overlaps the start of the next block.
    """
    lookahead_ms = max(horizons_s) * 1000
    block_ms = 16 * lookahead_ms
    trade_time = F.col("trade_time")
    primary_block = floor_div(trade_time, block_ms)
    block_window = Window.partitionBy("symbol", BLOCK).orderBy(trade_time)
    prices = {
        f"after_{horizon}": F.last("last_price").over(
            block_window.rangeBetween(Window.unboundedPreceding, horizon * 1000)
        )
        for horizon in horizons_s
    }
    return (
        trades.groupBy("symbol", trade_time)
        .agg(F.max_by("price", "log_offset").alias("last_price"))
        .withColumn(
            BLOCK,
            F.explode(
                F.sequence(
                    floor_div(trade_time - lookahead_ms, block_ms), primary_block
                )
            ),
        )
        .withColumns(prices)
        .where(F.col(BLOCK) == primary_block)
    )
