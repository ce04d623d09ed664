"""Resample metric series to a regular time grid: latest values, counter rates, histogram quantiles.

Each grid time has a fixed lookback window, so samples are partitioned into time blocks that
overlap by that window. No task holds more of a series than one block plus its lookback.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.health import SCRAPE_SECONDS
from tickloom.functions.numbers import INFINITY, ceil_to, all_finite, floor_to
from tickloom.functions.times import MICROS_PER_SECOND, MINUTE

SPANS_PER_BLOCK = 12
STALE_SECONDS = 5 * MINUTE

# Extrapolate a series to a window boundary only if the boundary is within 11/10 of the
# average sample interval; otherwise extrapolate by half an interval.
_EXTRAPOLATION_THRESHOLD_TENTHS = 11

# Prevents floating-point error in the rates from changing which bucket a quantile falls into.
_RANK_TOLERANCE = 1e-9


def grid_values(
    samples: DataFrame,
    keys: Sequence[str],
    step_s: int = SCRAPE_SECONDS,
    stale_s: int = STALE_SECONDS,
) -> DataFrame:
    """Return each series' latest sample at every grid time, if less than ``stale_s`` old.

    A NaN sample is a staleness marker: the series produces no rows until its next sample.
    """
    block_window = Window.partitionBy(*keys, "stretch_start", "stretch_end").orderBy(
        "at"
    )
    at = F.col("at")
    return (
        _replicate_to_blocks(samples.where(F.col("value").isNotNull()), keys, stale_s)
        .withColumn(
            "until",
            F.least(F.lead(at).over(block_window), at + stale_s * MICROS_PER_SECOND),
        )
        .where(~F.isnan("value"))
        .withColumn("tick", F.explode(_grid_times(at, F.col("until"), step_s)))
        .select(*keys, F.timestamp_micros("tick").alias("ts"), "value")
    )


def counter_rates(
    samples: DataFrame,
    keys: Sequence[str],
    lookback_s: int = MINUTE,
    step_s: int = SCRAPE_SECONDS,
) -> DataFrame:
    """Compute each counter's per-second rate over the lookback window at every grid time.

    A decrease is treated as a counter reset, and the increase is extrapolated towards the
    window boundaries. A rate needs only the window's first and last samples and their running
    totals, so the cost per grid time is independent of the window length.
    """
    lookback_us = lookback_s * MICROS_PER_SECOND
    block_keys = [*keys, "stretch_start", "stretch_end"]
    block_window = Window.partitionBy(*block_keys).orderBy("at")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at = F.col("at")
    value = F.col("value")
    prev_value = F.col("value_before")
    block_samples = (
        _replicate_to_blocks(samples.where(all_finite("value")), keys, lookback_s)
        .withColumns(
            {
                "number": F.row_number().over(block_window),
                "value_before": F.lag(value).over(block_window),
                "first_from": F.greatest(
                    F.lag(at).over(block_window) + lookback_us, at
                ),
                "last_until": F.least(F.lead(at).over(block_window), at + lookback_us),
            }
        )
        .withColumn(
            "lost",
            F.sum(F.when(value < prev_value, prev_value).otherwise(0.0)).over(
                cumulative_window
            ),
        )
    )

    is_first = F.col("is_first")
    ticks = _grid_times(
        F.when(is_first, F.col("first_from")).otherwise(at),
        F.when(is_first, at + lookback_us).otherwise(F.col("last_until")),
        step_s,
    )
    window_stats = (
        block_samples.withColumn("is_first", F.explode(F.lit([True, False])))
        .withColumn("tick", F.explode(ticks))
        .groupBy(*block_keys, "tick")
        .agg(
            (F.max("number") - F.min("number")).alias("intervals"),
            F.min(at).alias("first_at"),
            F.max(at).alias("last_at"),
            F.min_by(value, at).alias("first_value"),
            (_value_delta(value) + _value_delta(F.col("lost"))).alias("increase"),
        )
        .where(F.col("intervals") > 0)
    )
    return window_stats.select(
        *keys, F.timestamp_micros("tick").alias("ts"), _rate(lookback_s).alias("rate")
    )


def histogram_quantiles(
    bucket_rates: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles per ``keys`` from the ``rate`` of cumulative buckets bounded by ``le``.

    Values are linearly interpolated within a bucket; a quantile in the +Inf bucket returns the
    highest finite bound. Histograms with no observations return nulls. Histograms that lack
    the +Inf bucket, or have no other bucket, are dropped.
    """
    bucket_window = Window.partitionBy(*keys).orderBy("le")
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = bucket_rates.withColumns(
        {
            "reached": F.max("rate").over(cumulative_window),
            "reached_below": F.zeroifnull(F.max("rate").over(preceding_window)),
            "le_below": F.lag("le", 1, 0.0).over(bucket_window),
            "total": F.max("rate").over(full_window),
        }
    )
    le = F.col("le")
    prev_le = F.col("le_below")
    total = F.col("total")
    cum_rate = F.col("reached")
    prev_cum_rate = F.col("reached_below")

    def estimate_quantile(quantile: float) -> Column:
        rank = quantile * total
        fraction = F.try_divide(rank - prev_cum_rate, cum_rate - prev_cum_rate)
        value = F.when(le == INFINITY, prev_le).otherwise(
            prev_le + (le - prev_le) * fraction
        )
        return F.min_by(
            value, F.when((total > 0) & (cum_rate >= rank * (1 - _RANK_TOLERANCE)), le)
        )

    return (
        buckets.groupBy(*keys)
        .agg(
            ((F.max(le) == INFINITY) & (F.count("*") > 1)).alias("is_whole"),
            *(
                estimate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
        .where("is_whole")
        .drop("is_whole")
    )


def _replicate_to_blocks(
    samples: DataFrame, keys: Sequence[str], lookback_s: int
) -> DataFrame:
    """Deduplicate samples and replicate each to every block whose lookback may include it."""
    block_us = SPANS_PER_BLOCK * lookback_s * MICROS_PER_SECOND
    at = F.col("at")
    block_starts = F.sequence(
        floor_to(at, block_us),
        floor_to(at + lookback_s * MICROS_PER_SECOND, block_us),
        F.lit(block_us),
    )
    return (
        samples.select(*keys, F.unix_micros("ts").alias("at"), "value")
        .distinct()
        .withColumn("stretch_start", F.explode(block_starts))
        .withColumn("stretch_end", F.col("stretch_start") + block_us)
    )


def _grid_times(start: Column, end: Column, step_s: int) -> Column:
    """Return the grid times in ``[start, end)`` within the row's block, or null if none."""
    step_us = step_s * MICROS_PER_SECOND
    first = ceil_to(F.greatest(start, "stretch_start"), step_us)
    last = F.least(end, "stretch_end") - 1
    return F.when(first <= last, F.sequence(first, last, F.lit(step_us)))


def _value_delta(value: Column) -> Column:
    return F.max_by(value, "at") - F.min_by(value, "at")


def _rate(lookback_s: int) -> Column:
    intervals = F.col("intervals")
    increase = F.col("increase")
    first_value = F.col("first_value")
    sampled_us = F.col("last_at") - F.col("first_at")

    def limit_extrapolation(to_boundary_us: Column) -> Column:
        exceeds_threshold = (
            10 * to_boundary_us * intervals
            >= _EXTRAPOLATION_THRESHOLD_TENTHS * sampled_us
        )
        return F.when(exceeds_threshold, sampled_us / intervals / 2).otherwise(
            to_boundary_us
        )

    to_start_us = limit_extrapolation(
        F.col("first_at") - (F.col("tick") - lookback_s * MICROS_PER_SECOND)
    )
    to_end_us = limit_extrapolation(F.col("tick") - F.col("last_at"))
    to_zero_us = F.when(
        (increase > 0) & (first_value >= 0), sampled_us * first_value / increase
    )
    return (
        increase
        * (sampled_us + F.least(to_start_us, to_zero_us) + to_end_us)
        / sampled_us
        / lookback_s
    )
