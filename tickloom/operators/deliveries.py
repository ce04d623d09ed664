"""Reconstruct consumer counters and the flush duration histogram from the flush log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.health import FLUSH_BUCKET_BOUNDS
from tickloom.functions.numbers import all_finite
from tickloom.operators.blocks import balanced_blocks
from tickloom.operators.scans import Scan, running_count, running_sum, scan

_PROCESS_KEY = ["instance", "run_id"]


def delivery_totals() -> dict[str, Scan]:
    """Return the scans that accumulate a consumer process's counters over its batches."""
    succeeded = F.col("ok")
    rows_committed = F.col("rows_committed")
    return {
        "consumed_total": running_sum("consumed"),
        "parse_errors_total": running_sum("parse_errors"),
        "rows_committed_total": running_sum(F.when(succeeded, rows_committed)),
        "batches_flushed_total": running_count(succeeded & (rows_committed > 0)),
        "flush_errors_total": running_count(~succeeded),
    }


def delivery_counts(flush_log: DataFrame) -> DataFrame:
    """Return each consumer process's running totals after each batch."""
    totals = delivery_totals()
    batches = balanced_blocks(flush_log.drop("duration_s"), "batch_id").distinct()
    return scan(batches, _PROCESS_KEY, ["batch_id"], **totals).select(
        "batch_id", *_PROCESS_KEY, "ts", *totals
    )


def flush_histogram(
    flush_log: DataFrame, bounds: Sequence[float] = FLUSH_BUCKET_BOUNDS
) -> DataFrame:
    """Count successful flushes with duration <= ``le``, per consumer process and bucket."""
    duration = F.col("duration_s")
    buckets = [
        F.struct(
            F.lit(bound).alias("le"),
            F.count_if(duration <= bound).alias("bucket_count"),
        )
        for bound in bounds
    ]
    return (
        flush_log.where(F.col("ok") & all_finite(duration))
        .select("batch_id", *_PROCESS_KEY, duration)
        .distinct()
        .groupBy(*_PROCESS_KEY)
        .agg(
            F.array(*buckets).alias("buckets"),
            F.count("*").alias("duration_count"),
            F.sum(duration).alias("duration_sum"),
        )
        .select(*_PROCESS_KEY, F.inline("buckets"), "duration_count", "duration_sum")
    )
