"""Approximate quantiles and distinct counts using bounded-size sketches."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.market import is_positive_trade, notional
from tickloom.functions.numbers import all_finite_positive
from tickloom.functions.times import DAY, HOUR, period_start

VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ACCURACY = 10_000

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# Duration buckets grow by 2%, so a bucket's midpoint is within 1% of any value in it.
DURATION_GROWTH = 1.02
DURATION_PERCENTS = {"p50": 50, "p95": 95, "p99": 99}


def trade_value_quantiles(trades: DataFrame) -> DataFrame:
    """Compute each symbol's trade count and notional quantiles, with about 0.01% rank error."""
    probabilities = list(VALUE_QUANTILES.values())
    return (
        trades.where(is_positive_trade())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trades"),
            F.percentile_approx(notional(), probabilities, RANK_ACCURACY).alias(
                "values"
            ),
        )
        .withColumns(
            {name: F.col("values")[index] for index, name in enumerate(VALUE_QUANTILES)}
        )
        .drop("values")
    )


def hourly_trade_sketches(trades: DataFrame) -> DataFrame:
    """Count deliveries and build a HyperLogLog sketch of distinct trades per ingestion hour."""
    key_hash = F.xxhash64("symbol", "agg_trade_id")
    return (
        trades.dropna(subset=["symbol", "agg_trade_id"])
        .groupBy(period_start("appended_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg(key_hash, HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def distinct_trade_estimates(sketches: DataFrame) -> DataFrame:
    """Merge :func:`hourly_trade_sketches` into hourly, daily and overall estimates."""
    return (
        _explode_grains(sketches, hour=HOUR, day=DAY, all=None)
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("hour_start")).alias("period_start"),
            F.sum("deliveries").alias("deliveries"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_trades"),
        )
        .drop("period")
    )


def hourly_duration_sketches(flush_log: DataFrame) -> DataFrame:
    """Build hourly log-scale histograms of successful flush durations across all consumers."""
    bucket = F.floor(F.log("duration_s") / math.log(DURATION_GROWTH))
    return (
        flush_log.where(F.col("ok") & all_finite_positive("duration_s"))
        .select(
            "batch_id",
            period_start("ts", HOUR).alias("hour_start"),
            bucket.alias("bucket"),
        )
        .distinct()
        .groupBy("hour_start", "bucket")
        .count()
        .groupBy("hour_start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "count"))).alias(
                "buckets"
            )
        )
    )


def duration_estimates(sketches: DataFrame) -> DataFrame:
    """Merge :func:`hourly_duration_sketches` into hourly and daily percentiles."""
    period_window = Window.partitionBy("grain", "period")
    cumulative_window = period_window.orderBy("bucket")
    midpoint = F.pow(DURATION_GROWTH, F.col("bucket") + 0.5)
    return (
        _explode_grains(sketches, hour=HOUR, day=DAY)
        .select("grain", "period", F.explode("buckets").alias("bucket", "count"))
        .withColumns(
            {
                "rank": F.sum("count").over(cumulative_window),
                "flushes": F.sum("count").over(period_window),
            }
        )
        .groupBy("grain", "period", "flushes")
        .agg(
            *(
                F.min(
                    F.when(
                        F.col("rank") * 100 >= F.col("flushes") * percentile, midpoint
                    )
                ).alias(name)
                for name, percentile in DURATION_PERCENTS.items()
            )
        )
        .withColumnRenamed("period", "period_start")
    )


def _explode_grains(
    hourly_sketches: DataFrame, **grain_seconds: int | None
) -> DataFrame:
    """Explode hourly rows into one row per ``grain`` and ``period``; ``None`` means all time."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            (period_start("hour_start", period_s) if period_s else F.lit(None)).alias(
                "period"
            ),
        )
        for grain, period_s in grain_seconds.items()
    ]
    return hourly_sketches.select("*", F.inline(F.array(*periods)))
