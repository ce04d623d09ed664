"""Streaming deduplication of redelivered trades.

``dropDuplicatesWithinWatermark`` expires an id a fixed time after its *first* arrival. Here
every arrival refreshes the TTL, so each batch appends its ids to a state table partitioned by
minute, and expired partitions are dropped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    add_seconds,
    utc_date,
)
from tickloom.operators.resends import TRADE_KEY, trade_dedup_key
from tickloom.schemas import LONG, STRING, TIMESTAMP, build_schema
from tickloom.session import cached
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.logs import ParquetLog
from tickloom.streaming.runtime import Job

DEDUP_WINDOW_SECONDS = 10 * MINUTE

_DEDUP_STATE_SCHEMA = build_schema(
    symbol=STRING, agg_trade_id=LONG, last_seen=TIMESTAMP
)


def build_deduplication_job(
    trades: DataFrame,
    output_log: ParquetLog,
    folder: str,
    ttl_s: int = DEDUP_WINDOW_SECONDS,
) -> Job:
    """Build a job that appends each trade to ``output_log`` unless its id was seen within ``ttl_s``.

    The TTL uses arrival time, and batches must be in arrival order. Trades with a null
    symbol or id are always kept.
    """
    state_table = open_dedup_state_table(trades.sparkSession, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state_table.has_applied(batch_id):
            return
        with cached(_aggregate_arrivals(batch, ttl_s)) as arrivals:
            time_bounds = F.min("appended_at"), F.max("last_seen")
            earliest_us, latest_us = arrivals.agg(
                *map(F.unix_micros, time_bounds)
            ).first()
            seen_ids = state_table.read()
            # Filtering the state to this batch's ids costs an extra pass over the batch,
            # which is only worthwhile if the batch spans less time than the TTL.
            if latest_us is None or latest_us - earliest_us < ttl_s * MICROS_PER_SECOND:
                seen_ids = seen_ids.join(arrivals, list(TRADE_KEY), "left_semi")
            combined = arrivals.unionByName(
                seen_ids.select(*_DEDUP_STATE_SCHEMA.names), allowMissingColumns=True
            )
            output_log.append(
                _deduplicate_arrivals(combined, ttl_s).select(*batch.columns), batch_id
            )
            if latest_us is not None:
                _update_dedup_state(
                    state_table,
                    arrivals,
                    latest_us - ttl_s * MICROS_PER_SECOND,
                    batch_id,
                )

    return Job.for_each_batch(trades, process_batch, folder)


def open_dedup_state_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of recent ids for :func:`build_deduplication_job`; the latest row per id applies."""
    partition_exprs = {
        "seen_date": utc_date("last_seen"),
        "minute": period_number("last_seen", MINUTE),
    }
    return KeyedTable(
        spark,
        f"{folder}/seen_ids",
        _DEDUP_STATE_SCHEMA,
        _DEDUP_STATE_SCHEMA.names,
        partition_exprs,
        grace_s=0,
    )


def _aggregate_arrivals(trades: DataFrame, ttl_s: int) -> DataFrame:
    """Return each trade's first record and last arrival time per ``ttl_s`` window.

    Other arrivals in the window are always duplicates, so they can be collapsed before the shuffle.
    """
    order_cols = ["appended_at", "log_offset"]
    value_cols = [
        name for name in trades.columns if name not in (*TRADE_KEY, *order_cols)
    ]
    return (
        trades.groupBy(*trade_dedup_key(), period_number("appended_at", ttl_s))
        .agg(
            F.min(F.struct(*order_cols, *value_cols)).alias("first"),
            F.max("appended_at").alias("last_seen"),
        )
        .select(*TRADE_KEY, "first.*", "last_seen")
    )


def _deduplicate_arrivals(arrivals: DataFrame, ttl_s: int) -> DataFrame:
    """Return non-duplicate arrivals. State rows have a null arrival time and sort first."""
    order_cols = F.asc_nulls_first("appended_at"), "last_seen"
    window = Window.partitionBy(*trade_dedup_key()).orderBy(*order_cols)
    is_duplicate = F.col("appended_at") <= add_seconds("seen_before", ttl_s)
    return arrivals.withColumn("seen_before", F.lag("last_seen").over(window)).where(
        F.col("appended_at").isNotNull() & ~is_duplicate.eqNullSafe(True)
    )


def _update_dedup_state(
    state_table: KeyedTable, arrivals: DataFrame, cutoff_us: int, batch_id: int
) -> None:
    """Append ids seen at or after ``cutoff_us`` (epoch microseconds) and drop expired partitions."""
    recent = arrivals.dropna(subset=TRADE_KEY).where(
        F.unix_micros("last_seen") >= cutoff_us
    )
    state_table.append(recent.select(*_DEDUP_STATE_SCHEMA.names), batch_id)
    cutoff_minute = cutoff_us // (MINUTE * MICROS_PER_SECOND)
    state_table.drop(
        {
            name
            for name in state_table.partitions()
            if int(name.rpartition("=")[2]) < cutoff_minute
        }
    )
