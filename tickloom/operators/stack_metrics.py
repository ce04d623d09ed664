"""Derive metric samples from producer and consumer records, simulating periodic scrapes."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import health
from tickloom.functions.health import FLUSH_BUCKET_BOUNDS, SCRAPE_SECONDS
from tickloom.functions.numbers import ceil_to, all_finite, floor_div
from tickloom.functions.times import HOUR, MICROS_PER_SECOND, MINUTE
from tickloom.operators.blocks import BLOCK, balanced_blocks
from tickloom.operators.connections import connection_state
from tickloom.operators.deliveries import delivery_totals
from tickloom.operators.scans import (
    Scan,
    next_value,
    running_count,
    running_max,
    running_sum,
    scan,
)
from tickloom.schemas import METRIC_SAMPLES_SCHEMA
from tickloom.session import checkpoint_dataframe

# An instance is sampled for this long after each of its records.
ALIVE_SECONDS = MINUTE
# Target samples per task: small enough to sort in memory and write as a single data file.
TASK_SAMPLES = 200_000

_STEP = SCRAPE_SECONDS * MICROS_PER_SECOND
_PROCESS = ["instance", "run_id"]
_FRAME_COUNTERS = {
    "published": health.PUBLISHED,
    "parse_errors": health.PRODUCER_PARSE_ERRORS,
}


def producer_samples(frame_counts: DataFrame, events: DataFrame) -> DataFrame:
    """Sample each live producer's connection gauges and frame counters every five seconds.

    ``frame_counts`` has ``instance``, ``ts``, ``published`` and ``parse_errors``, per frame or
    per batch. Counters reset at the start of the run that the latest connection event belongs to.
    """
    at = F.unix_micros("ts").alias("at")
    counts = checkpoint_dataframe(
        frame_counts.groupBy("instance", at).agg(
            *(F.sum(n).alias(n) for n in _FRAME_COUNTERS)
        )
    )
    totals = {name: running_sum(name) for name in _FRAME_COUNTERS}

    # Frame counts have no run ID, so sort each run's start before frames with the same timestamp.
    run_starts = events.groupBy(*_PROCESS).agg(F.min(at).alias("at"))
    timeline = run_starts.unionByName(counts, allowMissingColumns=True)
    timeline = balanced_blocks(
        timeline.withColumn("is_frame", F.col("run_id").isNull()), "at"
    )
    run_baselines = scan(timeline, ["instance"], ["at", "is_frame"], **totals).where(
        "NOT is_frame"
    )
    state = F.struct("event_id", "connected", "reconnects", *_FRAME_COUNTERS).alias(
        "state"
    )
    states = (
        connection_state(events)
        .join(run_baselines, _PROCESS)
        .select("instance", at, state)
    )

    grid = _resample_to_grid(
        checkpoint_dataframe(states).unionByName(counts, allowMissingColumns=True),
        totals,
    )
    metric_values = {
        health.CONNECTED: F.zeroifnull("state.connected"),
        health.RECONNECTS: F.zeroifnull("state.reconnects"),
        **{
            m: F.col(name) - F.zeroifnull(f"state.{name}")
            for name, m in _FRAME_COUNTERS.items()
        },
    }
    return _explode_samples(
        grid, "producer", [_metric_struct(*pair) for pair in metric_values.items()]
    )


def consumer_samples(flush_log: DataFrame) -> DataFrame:
    """Sample each live consumer's counters and flush duration histogram every five seconds."""
    duration = F.when(F.col("ok") & all_finite("duration_s"), F.col("duration_s"))
    totals = {
        health.CONSUMED if name == "consumed_total" else f"consumer_{name}": total
        for name, total in delivery_totals().items()
    }
    totals[health.FLUSH_COUNT] = running_count(duration.isNotNull())
    totals[health.FLUSH_SUM] = running_sum(duration)
    bounds = {
        f"bucket_{index}": bound for index, bound in enumerate(FLUSH_BUCKET_BOUNDS)
    }
    buckets = {name: running_count(duration <= bound) for name, bound in bounds.items()}

    batches = balanced_blocks(flush_log, "batch_id").distinct()
    states = scan(batches, _PROCESS, ["batch_id"], **totals, **buckets).select(
        "instance",
        F.unix_micros("ts").alias("at"),
        F.struct("batch_id", *totals, *buckets).alias("state"),
    )
    state = F.col("state")
    metric_structs = [_metric_struct(metric, state[metric]) for metric in totals]
    metric_structs += [
        _metric_struct(health.FLUSH_BUCKET, state[name], le)
        for name, le in bounds.items()
    ]
    return _explode_samples(_resample_to_grid(states, {}), "consumer", metric_structs)


def _resample_to_grid(records: DataFrame, totals: Mapping[str, Scan]) -> DataFrame:
    """Return the running maximum ``state`` and totals for each live instance and ``tick``.

    Values are constant between records, so only ticks with records are scanned. Each is then
    forward-filled until the next such tick, for at most ``ALIVE_SECONDS``.
    """
    aggregations = [
        F.max("state").alias("state"),
        *(F.sum(name).alias(name) for name in totals),
    ]
    by_tick = records.groupBy("instance", ceil_to("at", _STEP).alias("tick"))
    tick = F.col("tick")
    observed_ticks = by_tick.agg(*aggregations).withColumn(
        BLOCK, floor_div(tick, HOUR * MICROS_PER_SECOND)
    )
    scans = {"state": running_max("state"), "next_tick": next_value(tick), **totals}
    changes = checkpoint_dataframe(
        scan(observed_ticks, ["instance"], ["tick"], **scans)
    )
    fill_end = F.least("next_tick", tick + ALIVE_SECONDS * MICROS_PER_SECOND)
    fill_ticks = F.sequence(tick, fill_end - _STEP, F.lit(_STEP))
    return changes.select(
        "instance", F.explode_outer(fill_ticks).alias("tick"), "state", *totals
    )


def _metric_struct(metric: str, value: Column, le: float | None = None) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        F.lit(le).cast("double").alias("le"),
        value.cast("double").alias("value"),
    )


def _explode_samples(
    grid: DataFrame, service: str, metric_structs: Sequence[Column]
) -> DataFrame:
    """Explode the grid into one row per tick and metric, range-partitioned by time.

    The grid is repartitioned before exploding, based on row count: samples compress so well
    that partitions sized by shuffle bytes are too large to sort in memory.
    """
    num_partitions = max(
        math.ceil(grid.count() * len(metric_structs) / TASK_SAMPLES), 1
    )
    partitioned_grid = grid.repartitionByRange(num_partitions, "tick", "instance")
    ts = F.timestamp_micros("tick").alias("ts")
    samples = partitioned_grid.select(
        "instance", ts, F.inline(F.array(*metric_structs))
    )
    return samples.withColumn("service", F.lit(service)).select(
        *METRIC_SAMPLES_SCHEMA.names
    )
