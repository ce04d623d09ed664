"""The end-to-end pipeline: feed frames -> trade log -> candle log -> candle table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.market import CANDLE_SECONDS, WATERMARK_SECONDS
from tickloom.operators.payloads import decode_trades
from tickloom.operators.stack_metrics import consumer_samples, producer_samples
from tickloom.schemas import (
    CANDLE_MESSAGES_SCHEMA,
    CONNECTION_EVENTS_SCHEMA,
    TRADE_PAYLOADS_SCHEMA,
)
from tickloom.sources.logs import ParquetLog, TextLog
from tickloom.streaming.ingest import build_ingest_job, read_instance_counts
from tickloom.streaming.intake import read_log_stream
from tickloom.streaming.runtime import Job
from tickloom.streaming.store import CandleStore, flush_log, store_job
from tickloom.streaming.windows import WINDOW_FIELDS, build_candle_log_job


def build_pipeline_jobs(
    frames: DataFrame,
    table: CandleStore,
    folder: str,
    width_s: int = CANDLE_SECONDS,
    delay_s: int = WATERMARK_SECONDS,
) -> list[Job]:
    """Build the pipeline's jobs, in the order they should be drained.

    Stages communicate only through ``<folder>/trade_log`` and ``<folder>/candle_log``, which other
    consumers may also read, and each stage resumes independently. A zero-volume candle has no VWAP,
    so it is published to the candle log but rejected by the store stage.
    """
    spark = frames.sparkSession
    trade_log = ParquetLog(f"{folder}/trade_log")
    candle_log = TextLog(f"{folder}/candle_log")
    payloads = trade_log.stream(spark, TRADE_PAYLOADS_SCHEMA).select(
        "log_offset", "payload"
    )
    trades = decode_trades(payloads, WINDOW_FIELDS)
    candle_source = read_log_stream(
        spark, candle_log, CANDLE_MESSAGES_SCHEMA, f"{folder}/store/intake"
    )
    return [
        build_ingest_job(frames, trade_log, f"{folder}/ingest"),
        build_candle_log_job(
            trades, candle_log, f"{folder}/aggregate", width_s, delay_s
        ),
        *candle_source.jobs,
        store_job(candle_source.rows, table, f"{folder}/store"),
    ]


def read_stage_metrics(
    spark: SparkSession,
    ingest_folder: str,
    store_folder: str,
    connection_log: str | None = None,
) -> DataFrame:
    """Derive metric samples from the counts logged by the ingest and store stages."""
    if connection_log:
        events = ParquetLog(connection_log).read(spark, CONNECTION_EVENTS_SCHEMA)
    else:
        events = spark.createDataFrame([], CONNECTION_EVENTS_SCHEMA)
    producer_metrics = producer_samples(
        read_instance_counts(spark, ingest_folder), events
    )
    return producer_metrics.union(consumer_samples(flush_log(spark, store_folder)))
