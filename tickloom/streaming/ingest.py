"""Ingest feed frames into the binary trade log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.frames import (
    accepted_trades,
    classify_frames,
    rejected_frames,
    verdict_counts,
)
from tickloom.operators.payloads import encode_trades
from tickloom.schemas import LONG, STRING, TIMESTAMP, TRADE_SCHEMA, build_schema
from tickloom.session import cached
from tickloom.sources.logs import Log, ParquetLog
from tickloom.streaming.runtime import Job

_STATUS_COUNTS_SCHEMA = build_schema(published=LONG, ignored=LONG, parse_errors=LONG)
INGEST_COUNTS_SCHEMA = build_schema(
    build_schema(batch_id=LONG, instance=STRING, ts=TIMESTAMP), _STATUS_COUNTS_SCHEMA
)


def build_ingest_job(frames: DataFrame, trade_log: Log, folder: str) -> Job:
    """Build a job that appends trade frames to ``trade_log``, using the frame id as the log offset.

    Malformed frames are written to ``<folder>/rejected_frames``; other message types are skipped.
    """
    reject_log = ParquetLog(f"{folder}/rejected_frames")
    counts_log = ParquetLog(f"{folder}/counts")
    last_received_at = F.max("received_at").alias("ts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as classified:
            counts = classified.groupBy("instance").agg(
                last_received_at, *verdict_counts()
            )
            trades = accepted_trades(classified).select(
                F.col("frame_id").alias("log_offset"),
                F.col("received_at").alias("appended_at"),
                *TRADE_SCHEMA.names,
            )
            trade_log.append(encode_trades(trades, keep=["symbol"]), batch_id)
            if not (rejected := rejected_frames(classified)).isEmpty():
                reject_log.append(rejected, batch_id)
            counts_log.append(
                counts.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
            )

    return Job.for_each_batch(classify_frames(frames), process_batch, folder)


def read_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published, ignored and rejected frame counts per batch of :func:`build_ingest_job`."""
    totals = (F.sum(name).alias(name) for name in _STATUS_COUNTS_SCHEMA.names)
    return read_instance_counts(spark, folder).groupBy("batch_id").agg(*totals)


def read_instance_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the frame counts per batch and producer; ``ts`` is the last frame's arrival time."""
    return ParquetLog(f"{folder}/counts").read(spark, INGEST_COUNTS_SCHEMA)
