"""Column expressions for trade validation and candle aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import all_finite, all_finite_positive, floor_to
from tickloom.functions.times import is_valid_epoch_millis, utc_date
from tickloom.schemas import CANDLE_DOUBLE_COLUMNS

CANDLE_SECONDS = 10
WATERMARK_SECONDS = 5


def is_valid_trade() -> Column:
    """Return true if a trade is valid for candles; price and quantity may be zero or negative."""
    return (
        F.col("symbol").isNotNull()
        & all_finite("price", "quantity")
        & is_valid_epoch_millis("trade_time")
    )


def is_positive_trade() -> Column:
    """Return true for a valid trade with positive price and quantity, safe for ratios and logs."""
    return is_valid_trade() & all_finite_positive("price", "quantity")


def trade_rejection_reason() -> Column:
    """Return the reason for a trade's first failed validation check, or null if it is valid."""
    return (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(~all_finite("price").eqNullSafe(True), "bad_price")
        .when(~all_finite("quantity").eqNullSafe(True), "bad_quantity")
        .when(~is_valid_epoch_millis("trade_time").eqNullSafe(True), "bad_trade_time")
    )


def is_finite_candle() -> Column:
    """Return true if all of a candle's double columns are finite."""
    return all_finite(*CANDLE_DOUBLE_COLUMNS)


def trade_period_start(seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``trade_time``."""
    return F.timestamp_millis(floor_to("trade_time", seconds * 1000))


def trade_date() -> Column:
    """Return the UTC date of ``trade_time``."""
    return utc_date(F.timestamp_millis("trade_time"))


def notional() -> Column:
    """Return a trade's notional value (price times quantity)."""
    return F.col("price") * F.col("quantity")


def vwap(price_col: str = "price", quantity_col: str = "quantity") -> Column:
    """Return a group's volume-weighted average price, or null if its volume is zero."""
    return F.try_divide(
        F.sum(F.col(price_col) * F.col(quantity_col)), F.sum(quantity_col)
    )


def volume_aggregates() -> list[Column]:
    """Return the ``vwap``, ``volume`` and ``trade_count`` aggregates for a group of trades."""
    return [
        vwap().alias("vwap"),
        F.sum("quantity").alias("volume"),
        F.count("*").alias("trade_count"),
    ]


def price_aggregates(order_by: Column | str) -> list[Column]:
    """Return the OHLC aggregates for a group of trades ordered by ``order_by``."""
    return [
        F.min_by("price", order_by).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order_by).alias("close"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll candles up to a longer interval, plus the candle count."""
    return [
        vwap("vwap", "volume").alias("vwap"),
        F.sum("volume").alias("volume"),
        F.try_sum("trade_count").alias("trade_count"),
        F.min_by("open", "window_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "window_start").alias("close"),
        F.count("*").alias("candles"),
    ]


def candle_direction() -> Column:
    """Return ``up`` if close >= open, otherwise ``down``, or null if either price is NaN."""
    is_comparable = ~F.isnan("open") & ~F.isnan("close")
    return F.when(
        is_comparable, F.when(F.col("close") >= F.col("open"), "up").otherwise("down")
    )
