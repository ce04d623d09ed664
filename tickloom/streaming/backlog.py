"""Process a candle log backlog in numbered batches, recording each batch's changes in a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import floor_div
from tickloom.operators.blocks import BLOCK, sorted_blocks
from tickloom.operators.messages import (
    latest_versions,
    parse_candles,
    rejected_messages,
)
from tickloom.operators.scans import running_count, running_sum, scan
from tickloom.schemas import CANDLE_KEY, LONG, build_schema
from tickloom.sources.database import BATCH_ROWS
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.logs import ParquetLog
from tickloom.sources.tables import write_once_and_read
from tickloom.streaming.runtime import Job

LEDGER_SCHEMA = build_schema(
    batch_no=LONG,
    first_offset=LONG,
    last_offset=LONG,
    consumed=LONG,
    parse_errors=LONG,
    rows_committed=LONG,
    inserted=LONG,
    replaced=LONG,
    table_rows=LONG,
)

_BATCHES_PER_BLOCK = 2**16


def build_catch_up_job(
    messages: DataFrame,
    table: KeyedTable,
    folder: str,
    batch_rows: int = BATCH_ROWS,
    batches_per_commit: int = 1,
) -> Job:
    """Build a job that upserts the backlog in log order, ``batch_rows`` valid messages per batch.

    Batch assignments and ledger entries are computed and saved before the table is modified.
    Entries are appended to the ledger after each commit and also mark the position to resume from.
    Replaying a commit is idempotent because a lower offset never overwrites a higher one.
    """
    if min(batch_rows, batches_per_commit) < 1:
        raise ValueError(
            "a batch needs at least one row, and a commit at least one batch"
        )
    ledger = ParquetLog(f"{folder}/ledger")
    reject_log = ParquetLog(f"{folder}/rejected_messages")

    def process_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        last_batch_no = _get_last_batch_number(
            ledger.read(micro_batch.sparkSession, LEDGER_SCHEMA)
        )
        staging_path = f"{folder}/arrivals/{micro_batch_id}"
        numbered = _assign_batch_numbers(micro_batch, batch_rows, last_batch_no)
        batches = write_once_and_read(
            numbered, staging_path, "batches", sort_by=["batch_no"]
        )
        entries = write_once_and_read(
            _compute_ledger_entries(batches, table), staging_path, "effects"
        )
        reject_log.append(rejected_messages(batches), micro_batch_id)
        for start_batch_no in range(
            last_batch_no + 1, _get_last_batch_number(entries) + 1, batches_per_commit
        ):
            in_commit = F.col("batch_no").between(
                start_batch_no, start_batch_no + batches_per_commit - 1
            )
            table.upsert(latest_versions(batches.where(in_commit)))
            ledger.append(entries.where(in_commit), start_batch_no)

    return Job.for_each_batch(messages, process_batch, folder)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger, which has one row per batch committed by :func:`build_catch_up_job`."""
    return ParquetLog(f"{folder}/ledger").read(spark, LEDGER_SCHEMA)


def _get_last_batch_number(entries: DataFrame) -> int:
    return entries.agg(F.max("batch_no")).first()[0] or 0


def _assign_batch_numbers(
    messages: DataFrame, batch_rows: int, last_batch_no: int
) -> DataFrame:
    parsed = parse_candles(sorted_blocks(messages, "log_offset"))
    is_valid = F.col("fault").isNull()
    counted = scan(parsed, [], ["log_offset"], valid=running_count(is_valid))
    batch_index = floor_div(F.col("valid") - is_valid.cast("int"), batch_rows)
    return counted.withColumn("batch_no", last_batch_no + 1 + batch_index).drop(
        BLOCK, "valid"
    )


def _compute_ledger_entries(batches: DataFrame, table: KeyedTable) -> DataFrame:
    """Compute the ledger entries that applying ``batches`` to the current table would produce."""
    existing_keys = table.read().select(*CANDLE_KEY)
    batch_keys = (
        batches.where(F.col("fault").isNull())
        .select(*CANDLE_KEY, "batch_no")
        .distinct()
    )
    new_keys = batch_keys.groupBy(*CANDLE_KEY).agg(F.min("batch_no").alias("batch_no"))
    new_keys = new_keys.join(existing_keys, list(CANDLE_KEY), "left_anti")

    entries = batches.groupBy("batch_no").agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.count("*").alias("consumed"),
        F.count("fault").alias("parse_errors"),
        F.count_if(F.col("fault").isNull()).alias("rows_committed"),
    )
    for name, keys in (("keys", batch_keys), ("inserted", new_keys)):
        counts = keys.groupBy("batch_no").agg(F.count("*").alias(name))
        entries = entries.join(counts, "batch_no", "left").fillna(0, name)
    blocks = entries.withColumn(BLOCK, floor_div("batch_no", _BATCHES_PER_BLOCK))
    return (
        scan(blocks, [], ["batch_no"], grown=running_sum("inserted"))
        .withColumn("replaced", F.col("keys") - F.col("inserted"))
        .withColumn("table_rows", F.col("grown") + existing_keys.count())
        .select(*LEDGER_SCHEMA.names)
    )
