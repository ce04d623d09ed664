"""Registry of named streaming services, wired to user-configured sources and sinks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.market import CANDLE_SECONDS, WATERMARK_SECONDS
from tickloom.operators.payloads import decode_trades
from tickloom.sources.candle_table import open_candle_table
from tickloom.sources.database import BATCH_ROWS, CandleDatabase
from tickloom.sources.logs import ParquetLog, open_log
from tickloom.streaming import live, metrics, windows
from tickloom.streaming.alerts import build_price_alerts_job
from tickloom.streaming.backlog import build_catch_up_job
from tickloom.streaming.first_deliveries import build_deduplication_job
from tickloom.streaming.ingest import build_ingest_job
from tickloom.streaming.intake import read_log_stream
from tickloom.streaming.runtime import Job
from tickloom.streaming.stack import build_pipeline_jobs
from tickloom.streaming.store import CandleStore, store_job


@dataclass(frozen=True)
class Settings:
    """Source and sink configuration for a service; see :func:`tickloom.sources.logs.open_log`.

    ``target`` is a log or a candle table and defaults to a path under ``folder``. Services
    whose output table is also their state always store it in ``folder``. ``batch_size`` is in rows;
    for a Parquet source its value may change between runs, but it cannot be added or removed.
    """

    spark: SparkSession
    source: str
    folder: str
    target: str | None = None
    batch_size: int | None = None
    only_new: bool = False
    width_s: int = CANDLE_SECONDS
    delay_s: int = WATERMARK_SECONDS
    ledger_batch_rows: int = BATCH_ROWS
    batches_per_commit: int = 1
    database_table: str = "candles"
    database_batch_rows: int = BATCH_ROWS
    database_properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def location(self) -> str:
        return self.target or f"{self.folder}/output"

    def candle_store(self) -> CandleStore:
        """Open the target candle table: a database table for a JDBC URL, otherwise Parquet."""
        if not self.location.startswith("jdbc:"):
            return open_candle_table(self.spark, self.location)
        database = CandleDatabase(
            self.spark,
            self.location,
            self.database_table,
            self.database_properties,
            self.database_batch_rows,
        )
        database.create()
        return database


SERVICES: dict[str, Callable[[Settings], list[Job]]] = {}


def _register_service(schema: StructType) -> Callable:
    """Return a decorator that registers a job builder whose source is streamed with ``schema``."""

    def register(build_jobs: Callable[[DataFrame, Settings], list[Job]]) -> Callable:
        @wraps(build_jobs)
        def service(given: Settings) -> list[Job]:
            log = open_log(given.source)
            folder = f"{given.folder}/intake"
            source = read_log_stream(
                given.spark, log, schema, folder, given.batch_size, given.only_new
            )
            return [*source.jobs, *build_jobs(source.rows, given)]

        SERVICES[build_jobs.__name__] = service
        return service

    return register


@_register_service(schemas.FEED_FRAMES_SCHEMA)
def ingest(frames: DataFrame, given: Settings) -> list[Job]:
    """Ingest feed frames into the binary trade log."""
    return [build_ingest_job(frames, open_log(given.location), given.folder)]


@_register_service(schemas.TRADE_PAYLOADS_SCHEMA)
def aggregate(payloads: DataFrame, given: Settings) -> list[Job]:
    """Aggregate the binary trade log into the JSON candle log."""
    trades = decode_trades(payloads.drop("appended_at"), windows.WINDOW_FIELDS)
    log = open_log(given.location)
    return [
        windows.build_candle_log_job(
            trades, log, given.folder, given.width_s, given.delay_s
        )
    ]


@_register_service(schemas.CANDLE_MESSAGES_SCHEMA)
def store(messages: DataFrame, given: Settings) -> list[Job]:
    """Upsert the JSON candle log into the candle table."""
    return [store_job(messages, given.candle_store(), given.folder)]


@_register_service(schemas.CANDLE_MESSAGES_SCHEMA)
def catch_up(messages: DataFrame, given: Settings) -> list[Job]:
    """Load a JSON candle log backlog into a Parquet candle table, recording batches in a ledger."""
    table = open_candle_table(given.spark, given.location)
    batch_rows = given.ledger_batch_rows
    return [
        build_catch_up_job(
            messages, table, given.folder, batch_rows, given.batches_per_commit
        )
    ]


@_register_service(schemas.FEED_FRAMES_SCHEMA)
def stack(frames: DataFrame, given: Settings) -> list[Job]:
    """Process feed frames into the candle table via the trade and candle logs."""
    return build_pipeline_jobs(
        frames, given.candle_store(), given.folder, given.width_s, given.delay_s
    )


@_register_service(schemas.RAW_TRADES_SCHEMA)
def candles(trades: DataFrame, given: Settings) -> list[Job]:
    """Aggregate typed trades directly into the candle table."""
    table = given.candle_store()
    return [
        windows.build_candle_table_job(
            trades, table, given.folder, given.width_s, given.delay_s
        )
    ]


@_register_service(schemas.RAW_TRADES_SCHEMA)
def revised_candles(trades: DataFrame, given: Settings) -> list[Job]:
    """Aggregate typed trades into candles that are revised when late trades arrive."""
    return [live.build_revised_candles_job(trades, given.folder, given.width_s)]


@_register_service(schemas.CANDLE_MESSAGES_SCHEMA)
def minute_rollup(messages: DataFrame, given: Settings) -> list[Job]:
    """Roll up the JSON candle log into one-minute candles."""
    return [live.build_minute_rollup_job(messages, given.folder)]


@_register_service(schemas.RAW_TRADES_SCHEMA)
def ticker(trades: DataFrame, given: Settings) -> list[Job]:
    """Update the ticker table from typed trades."""
    return [live.build_ticker_job(trades, given.folder)]


@_register_service(schemas.RAW_TRADES_SCHEMA)
def first_deliveries(trades: DataFrame, given: Settings) -> list[Job]:
    """Deduplicate typed trades and append them to a log."""
    return [build_deduplication_job(trades, ParquetLog(given.location), given.folder)]


@_register_service(schemas.RAW_TRADES_SCHEMA)
def sliding_vwap(trades: DataFrame, given: Settings) -> list[Job]:
    """Compute sliding-window VWAP from typed trades and append it to a log."""
    log = ParquetLog(given.location)
    return [
        windows.build_sliding_vwap_job(trades, log, given.folder, delay_s=given.delay_s)
    ]


@_register_service(schemas.RAW_TRADES_SCHEMA)
def trade_bursts(trades: DataFrame, given: Settings) -> list[Job]:
    """Detect bursts in typed trades and append them to a log."""
    log = ParquetLog(given.location)
    return [
        windows.build_trade_bursts_job(trades, log, given.folder, delay_s=given.delay_s)
    ]


@_register_service(schemas.RAW_TRADES_SCHEMA)
def price_alerts(trades: DataFrame, given: Settings) -> list[Job]:
    """Detect price jumps in typed trades and append alerts to a log."""
    return [build_price_alerts_job(trades, ParquetLog(given.location), given.folder)]


@_register_service(schemas.METRIC_SCRAPES_SCHEMA)
def collect_metrics(scrapes: DataFrame, given: Settings) -> list[Job]:
    """Parse metric scrapes into the sample table."""
    return metrics.build_collection_jobs(scrapes, given.location, given.folder)


@_register_service(schemas.METRIC_SAMPLES_SCHEMA)
def counter_totals(samples: DataFrame, given: Settings) -> list[Job]:
    """Aggregate counter samples into lifetime totals."""
    return [metrics.build_counter_totals_job(samples, given.folder)]
