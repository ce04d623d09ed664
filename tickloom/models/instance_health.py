"""Memory growth trends and per-minute anomaly detection for producer and consumer instances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.health import (
    ERROR_COUNTERS,
    FLUSH_COUNT,
    FLUSH_SUM,
    MEMORY_GAUGES,
    MESSAGE_COUNTERS,
    is_finite_non_bucket_sample,
)
from tickloom.functions.numbers import all_finite
from tickloom.functions.times import HOUR, MINUTE, period_start, seconds_between
from tickloom.operators.blocks import balanced_blocks, time_blocks
from tickloom.operators.metric_history import (
    counter_increase,
    is_reset,
    with_previous_sample,
)
from tickloom.operators.ranking import exact_percentiles
from tickloom.operators.scans import running_count, running_min, scan
from tickloom.session import checkpoint_dataframe

MIN_MEMORY_SAMPLES = 10
MIN_BASELINE_MINUTES = 5
ANOMALY_THRESHOLD = 4.0

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# A constant signal has zero spread, so the spread is floored at this fraction of the median and
# at the absolute minimums below, in messages per second, seconds, errors per minute and bytes.
_MIN_RELATIVE_SPREAD = 0.05
_MIN_SPREAD = {
    "throughput": 0.1,
    "write_latency": 0.001,
    "errors": 1.0,
    "memory": 2.0**20,
}


def fit_memory_growth(samples: DataFrame) -> DataFrame:
    """Fit a least-squares memory growth rate for each instance and period between restarts."""
    valid_samples = samples.where(is_finite_non_bucket_sample())
    counters = with_previous_sample(
        valid_samples.where(F.col("metric").isin(*MESSAGE_COUNTERS))
    )
    restarts = checkpoint_dataframe(
        counters.where(is_reset()).select("instance", "ts").distinct()
    )
    memory_samples = valid_samples.where(F.col("metric").isin(*MEMORY_GAUGES))
    events = (
        memory_samples.select("instance", "metric", "ts", "value")
        .distinct()
        .unionByName(restarts, allowMissingColumns=True)
        .withColumn("is_sample", F.col("metric").isNotNull())
    )
    with_restart_count = scan(
        time_blocks(events, "ts"),
        ["instance"],
        ["ts", "is_sample"],
        restarts=running_count(~F.col("is_sample")),
        origin=running_min("ts"),
    )
    return (
        with_restart_count.where("is_sample")
        .groupBy(
            "instance", "metric", (F.col("restarts") + 1).cast("int").alias("life_no")
        )
        .agg(
            F.count("*").alias("samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.avg("value").alias("mean_bytes"),
            F.regr_slope("value", seconds_between("origin", "ts") / HOUR).alias(
                "bytes_per_hour"
            ),
        )
        .where(F.col("samples") >= MIN_MEMORY_SAMPLES)
    )


def minute_signals(samples: DataFrame) -> DataFrame:
    """Aggregate metrics into one ``value`` per instance, minute and available ``signal``."""
    metric = F.col("metric")
    monitored = (
        *MESSAGE_COUNTERS,
        *ERROR_COUNTERS,
        *MEMORY_GAUGES,
        FLUSH_SUM,
        FLUSH_COUNT,
    )
    elapsed = F.sum(seconds_between("ts_before", "ts"))

    def sum_rates(*metric_names: str) -> Column:
        return F.sum(F.when(metric.isin(*metric_names), F.col("rate")))

    return (
        with_previous_sample(
            samples.where(is_finite_non_bucket_sample() & metric.isin(*monitored))
        )
        .groupBy("instance", period_start("ts", MINUTE).alias("minute_start"), metric)
        .agg(
            F.try_divide(F.sum(counter_increase()), elapsed).alias("rate"),
            F.avg("value").alias("level"),
        )
        .groupBy("instance", "minute_start")
        .agg(
            sum_rates(*MESSAGE_COUNTERS).alias("throughput"),
            F.try_divide(sum_rates(FLUSH_SUM), sum_rates(FLUSH_COUNT)).alias(
                "write_latency"
            ),
            (sum_rates(*ERROR_COUNTERS) * MINUTE).alias("errors"),
            F.max(F.when(metric.isin(*MEMORY_GAUGES), F.col("level"))).alias("memory"),
        )
        .unpivot(["instance", "minute_start"], list(_MIN_SPREAD), "signal", "value")
        .where(all_finite("value"))
    )


def signal_baselines(signals: DataFrame) -> DataFrame:
    """Compute the median (``normal``) and ``spread`` for each instance and signal.

    Both are derived from exact quartiles, which are robust to the anomalies being detected.
    """
    quartiles = exact_percentiles(
        balanced_blocks(signals, "value"),
        ["instance", "signal"],
        "value",
        {"lower": 25, "normal": 50, "upper": 75},
    )
    min_spreads = F.create_map(
        *(F.lit(part) for pair in _MIN_SPREAD.items() for part in pair)
    )
    spread = F.greatest(
        (F.col("upper") - F.col("lower")) / _IQR_PER_STDDEV,
        _MIN_RELATIVE_SPREAD * F.abs("normal"),
        min_spreads[F.col("signal")],
    )
    return quartiles.select(
        "instance",
        "signal",
        F.col("size").alias("minutes"),
        "normal",
        spread.alias("spread"),
    )


def score_signals(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each minute's robust z-score against its baseline and add an ``is_anomaly`` flag.

    Throughput and memory are flagged in either direction; latency and errors only when too high.
    Signals with fewer than ``MIN_BASELINE_MINUTES`` of history are scored but never flagged.
    """
    score = (F.col("value") - F.col("normal")) / F.col("spread")
    deviation = F.when(
        F.col("signal").isin("throughput", "memory"), F.abs(score)
    ).otherwise(score)
    is_anomaly = (deviation > ANOMALY_THRESHOLD) & (
        F.col("minutes") >= MIN_BASELINE_MINUTES
    )
    return signals.join(baselines, ["instance", "signal"]).select(
        *signals.columns,
        "normal",
        "spread",
        score.alias("score"),
        is_anomaly.alias("is_anomaly")
    )
