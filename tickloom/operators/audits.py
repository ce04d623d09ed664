"""Data quality checks for the candle table: constraints, validity and trade reconciliation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import CANDLE_SECONDS, is_finite_candle
from tickloom.functions.numbers import all_finite
from tickloom.functions.times import period_start, add_seconds
from tickloom.schemas import CANDLE_SCHEMA, CANDLE_DOUBLE_COLUMNS, CANDLE_KEY

RELATIVE_TOLERANCE = 1e-9


def constraint_violations(candles: DataFrame) -> DataFrame:
    """Return the keys that violate the table's uniqueness or NOT NULL constraints."""
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in CANDLE_SCHEMA.names))
    return (
        candles.groupBy(*CANDLE_KEY)
        .agg(F.count("*").alias("rows"), F.count_if(has_null).alias("rows_with_null"))
        .where((F.col("rows") > 1) | (F.col("rows_with_null") > 0))
    )


def find_invalid_candles(
    candles: DataFrame, width_s: int = CANDLE_SECONDS
) -> DataFrame:
    """Return one row per candle and violated ``rule``; candles from real trades violate none."""
    start = F.col("window_start")
    low = F.col("low")
    high = F.col("high")
    vwap = F.col("vwap")
    tolerance = RELATIVE_TOLERANCE * F.abs(vwap)
    is_misaligned = start != period_start(start, width_s)
    rules = {
        "window": is_misaligned | (F.col("window_end") != add_seconds(start, width_s)),
        "price": F.least("open", "high", "low", "close") <= 0,
        "range": (F.least("open", "close") < low)
        | (F.greatest("open", "close") > high),
        "vwap": (low - vwap > tolerance) | (vwap - high > tolerance),
        "activity": (F.col("volume") <= 0) | (F.col("trade_count") <= 0),
    }
    violations = F.when(
        is_finite_candle(),
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items())),
    ).otherwise(F.lit(["not_finite"]))
    return candles.select(*CANDLE_KEY, F.explode(violations).alias("rule")).dropna(
        subset="rule"
    )


def reconcile_candles(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Label each key in the overlapping time range as missing, extra, equal or different."""
    # Collect the time range first so its filter can be pushed down to the stored table's scan.
    time_ranges = [
        df.agg(
            F.min("window_start").alias("first"), F.max("window_start").alias("last")
        )
        for df in (stored, computed)
    ]
    num_non_empty, overlap_start, overlap_end = (
        reduce(DataFrame.union, time_ranges)
        .agg(
            F.count("first"),
            F.unix_micros(F.max("first")),
            F.unix_micros(F.min("last")),
        )
        .first()
    )
    in_overlap = F.lit(num_non_empty == 2) & F.col("window_start").between(
        F.timestamp_micros(F.lit(overlap_start)), F.timestamp_micros(F.lit(overlap_end))
    )

    def select_overlap(df: DataFrame, alias: str) -> DataFrame:
        values = F.struct("window_end", "trade_count", *CANDLE_DOUBLE_COLUMNS)
        return df.where(in_overlap).select(*CANDLE_KEY, values.alias(alias))

    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("computed").isNull(), "extra")
        .when(_candles_match(F.col("stored"), F.col("computed")), "equal")
        .otherwise("different")
    )
    joined_df = select_overlap(stored, "stored").join(
        select_overlap(computed, "computed"), list(CANDLE_KEY), "full"
    )
    return joined_df.select(
        *CANDLE_KEY,
        status.alias("status"),
        F.col("stored.trade_count").alias("stored_count"),
        F.col("computed.trade_count").alias("computed_count"),
        F.col("stored.close").alias("stored_close"),
        F.col("computed.close").alias("computed_close"),
    )


def _candles_match(stored: Column, computed: Column) -> Column:
    exact_matches = [
        stored[name] == computed[name] for name in ("window_end", "trade_count")
    ]
    approx_matches = [
        all_finite(stored[name], computed[name])
        & (
            F.abs(stored[name] - computed[name])
            <= RELATIVE_TOLERANCE * F.abs(computed[name])
        )
        for name in CANDLE_DOUBLE_COLUMNS
    ]
    return reduce(and_, exact_matches + approx_matches)
