"""Historical analysis of metric samples: status episodes, scrape gaps and downsampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.health import (
    CONNECTED,
    RECONNECTS,
    SCRAPE_SECONDS,
    health_status,
    is_counter,
    is_finite_non_bucket_sample,
)
from tickloom.functions.numbers import all_finite
from tickloom.functions.times import MINUTE, period_start, seconds_between
from tickloom.operators.blocks import BLOCK, time_blocks
from tickloom.operators.scans import (
    next_value,
    overall_sum,
    previous_non_null,
    running_count,
    scan,
)

SUMMARY_SECONDS = 5 * MINUTE
MISSED_SCRAPE_SECONDS = 1.5 * SCRAPE_SECONDS


def with_previous_sample(samples: DataFrame) -> DataFrame:
    """Deduplicate finite samples and add lagged ``ts_before`` and ``value_before`` per series."""
    finite_samples = samples.where(all_finite("value")).select(
        "instance", "metric", "le", "ts", "value"
    )
    bound = F.coalesce(F.col("le").cast("string"), F.lit(""))
    return scan(
        time_blocks(finite_samples.distinct().withColumn("bound", bound), "ts"),
        ["instance", "metric", "bound"],
        ["ts"],
        ts_before=previous_non_null("ts"),
        value_before=previous_non_null("value"),
    ).drop("bound", BLOCK)


def is_reset() -> Column:
    """Flag counter decreases (process restarts) in the output of :func:`with_previous_sample`."""
    return F.col("value") < F.col("value_before")


def counter_increase() -> Column:
    """Return a counter's increase since its previous sample, accounting for resets."""
    value = F.col("value")
    return F.when(is_reset(), value).otherwise(
        F.zeroifnull(value - F.col("value_before"))
    )


def downsample(samples: DataFrame, period_s: int = SUMMARY_SECONDS) -> DataFrame:
    """Aggregate samples per series and period, preserving counter increases across resets."""
    return (
        with_previous_sample(samples)
        .groupBy(
            "instance",
            "metric",
            "le",
            period_start("ts", period_s).alias("period_start"),
        )
        .agg(
            F.count("*").alias("samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.max_by("value", "ts").alias("end_value"),
            F.when(is_counter(), F.sum(counter_increase())).alias("increase"),
        )
    )


def status_episodes(samples: DataFrame) -> DataFrame:
    """Return one row per run of unchanged connection or reconnect status on each instance."""
    keys_and_order = (["instance", "metric"], ["ts"])
    statuses = (
        samples.where(
            is_finite_non_bucket_sample() & F.col("metric").isin(CONNECTED, RECONNECTS)
        )
        .select("instance", "metric", "ts", health_status().alias("status"))
        .dropna(subset="status")
        .distinct()
    )
    episode_starts = scan(
        time_blocks(statuses, "ts"),
        *keys_and_order,
        status_before=previous_non_null("status"),
        position=running_count(),
        size=overall_sum(F.lit(1)),
    ).where(~F.col("status").eqNullSafe(F.col("status_before")))
    end_position = F.coalesce("next_position", F.col("size") + 1)
    return scan(
        episode_starts,
        *keys_and_order,
        ended_at=next_value("ts"),
        next_position=next_value("position"),
    ).select(
        "instance",
        "metric",
        F.col("ts").alias("started_at"),
        "ended_at",
        "status",
        (end_position - F.col("position")).alias("samples"),
    )


def scrape_gaps(
    samples: DataFrame, now: Column, gap_threshold_s: float = MISSED_SCRAPE_SECONDS
) -> DataFrame:
    """Find gaps in each instance's finite samples; an ongoing gap is measured up to ``now``."""
    sample_times = samples.where(all_finite("value")).select(
        "instance", F.col("ts").alias("last_seen")
    )
    return (
        scan(
            time_blocks(sample_times.distinct(), "last_seen"),
            ["instance"],
            ["last_seen"],
            next_seen=next_value("last_seen"),
        )
        .withColumn("gap_s", seconds_between("last_seen", F.coalesce("next_seen", now)))
        .where(F.col("gap_s") > gap_threshold_s)
        .drop(BLOCK)
    )
