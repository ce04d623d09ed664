"""Time series and statuses for the health dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import health
from tickloom.functions.health import health_status, is_finite_non_bucket_sample
from tickloom.functions.times import MINUTE, add_seconds, seconds_between
from tickloom.operators.metric_grid import (
    STALE_SECONDS,
    counter_rates,
    grid_values,
    histogram_quantiles,
)

DASHBOARD_SECONDS = 30 * MINUTE
THROUGHPUT_SPAN = MINUTE
LATENCY_SPAN = 5 * MINUTE

PLOTTED_METRICS = (
    health.CONNECTED,
    health.RECONNECTS,
    *health.MEMORY_GAUGES,
    *health.ERROR_COUNTERS,
    health.BATCH_FILL,
)
# Legend labels for the throughput and latency charts.
THROUGHPUT_SERIES = {
    health.PUBLISHED: "produced",
    health.CONSUMED: "consumed",
    health.COMMITTED: "rows committed",
}
LATENCY_SERIES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_SERIES_KEY = ["instance", "metric"]


def latest_sample_time(samples: DataFrame) -> Column:
    """Return the maximum ``ts`` as a literal to enable predicate pushdown to the Parquet scan."""
    (micros,) = samples.agg(F.unix_micros(F.max("ts"))).first()
    return F.timestamp_micros(F.lit(micros))


def plotted_series(samples: DataFrame, now: Column) -> DataFrame:
    """Resample connection, memory, error and batch fill metrics to the grid, up to ``now``."""
    plotted_samples = samples.where(
        F.col("le").isNull() & F.col("metric").isin(*PLOTTED_METRICS)
    )
    return grid_values(plotted_samples, _SERIES_KEY).where(F.col("ts") <= now)


def throughput(samples: DataFrame) -> DataFrame:
    """Compute per-second publish, consume and row commit rates over a sliding one-minute window."""
    counters = samples.where(
        F.col("le").isNull() & F.col("metric").isin(*THROUGHPUT_SERIES)
    )
    return counter_rates(counters, _SERIES_KEY, THROUGHPUT_SPAN)


def flush_latency(samples: DataFrame) -> DataFrame:
    """Compute each consumer's flush latency percentiles over a sliding five-minute window."""
    buckets = samples.where(
        (F.col("metric") == health.FLUSH_BUCKET) & (F.col("le") > 0) & ~F.isnan("le")
    )
    rates = counter_rates(buckets, ["instance", "le"], LATENCY_SPAN)
    return histogram_quantiles(rates, ["instance", "ts"], LATENCY_SERIES)


def health_dashboard(
    samples: DataFrame, now: Column, range_s: int = DASHBOARD_SECONDS
) -> DataFrame:
    """Return all health chart points in the ``range_s`` seconds up to ``now``, for all instances.

    Only that range and the preceding lookback period are read, regardless of history length.
    """
    start = add_seconds(now, -range_s)
    lookback_s = max(STALE_SECONDS, THROUGHPUT_SPAN, LATENCY_SPAN)
    recent_samples = samples.where(
        F.col("ts").between(add_seconds(start, -lookback_s), now)
    )
    legends = F.create_map(
        *(F.lit(name) for pair in THROUGHPUT_SERIES.items() for name in pair)
    )

    gauges = plotted_series(recent_samples, now).withColumnRenamed("metric", "series")
    rates = throughput(recent_samples).select(
        "instance",
        legends[F.col("metric")].alias("series"),
        "ts",
        F.col("rate").alias("value"),
    )
    latency = flush_latency(recent_samples).unpivot(
        ["instance", "ts"], None, "series", "value"
    )
    latest_ts = F.max("ts").over(Window.partitionBy("instance", "series"))
    return (
        gauges.unionByName(rates)
        .unionByName(latency)
        .where(F.col("ts").between(start, now) & F.col("value").isNotNull())
        .withColumns(
            {"is_latest": F.col("ts") == latest_ts, "status": health_status("series")}
        )
    )


def latest_status(samples: DataFrame, now: Column) -> DataFrame:
    """Return the latest value of each metric per instance, with its age and status."""
    # Group by service first so the large aggregation has no string buffers and can use hash aggregation.
    return (
        samples.where(is_finite_non_bucket_sample())
        .groupBy(*_SERIES_KEY, "service")
        .agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))
        .groupBy(*_SERIES_KEY)
        .agg(*(F.max_by(name, "ts").alias(name) for name in ("service", "ts", "value")))
        .withColumns({"age_s": seconds_between("ts", now), "status": health_status()})
    )
