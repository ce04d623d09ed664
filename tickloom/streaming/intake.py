"""Stream a log in offset order, regardless of file sizes and modification times.

Spark can only limit a batch by whole files, which it reads in modification time order. This differs
from log order, so a watermark would drop on-time trades. A stream also cannot number the lines of
text files. When row limits or line numbers are needed, an *intake* job reads all available input,
assigns offsets, and copies it to a spool directory whose files are in log order.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.numbers import ceil_div
from tickloom.operators.blocks import sorted_blocks
from tickloom.operators.scans import running_count, scan
from tickloom.sources.files import Folder
from tickloom.sources.logs import (
    Journal,
    Log,
    ParquetLog,
    TextLog,
    Topic,
    get_first_start_ms,
)
from tickloom.streaming.runtime import Job

# Text offsets are based on the job's first start time, so a newer job assigns higher offsets.
POSITIONS_PER_MILLISECOND = 2**20


class StreamSource(NamedTuple):
    """A log's streaming ``rows`` and the upstream ``jobs`` that must run before its consumer."""

    rows: DataFrame
    jobs: list[Job]


def read_log_stream(
    spark: SparkSession,
    log: Log,
    schema: StructType,
    folder: str,
    batch_rows: int | None = None,
    only_new: bool = False,
) -> StreamSource:
    """Stream ``log`` in batches of at most ``batch_rows``, or of all available rows if unset.

    The first column of ``schema`` is the offset; metric samples have none and are ordered by
    timestamp. With ``only_new``, records logged before the job first started are skipped.
    """
    started_ms = get_first_start_ms(spark, folder)
    since_ms = started_ms if only_new else None
    if isinstance(log, Topic):
        return StreamSource(log.stream(spark, schema, batch_rows, since_ms), [])
    is_text = isinstance(log, TextLog)
    input_stream = (log.stream_lines if is_text else log.stream)(
        spark, schema, since_ms
    )
    use_spool = is_text or bool(batch_rows)
    settings = Journal(spark, folder)
    settings.note("route", spooled=use_spool)
    if settings.entry("route")["spooled"] != use_spool:
        raise ValueError(
            "a batch size cannot be added or taken away after the first start"
        )
    if not use_spool:
        return StreamSource(input_stream, [])

    spool = ParquetLog(f"{folder}/spool")
    row_totals = Journal(spark, f"{folder}/totals")
    row_totals.note(-1, rows=0)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_total = row_totals.entry(batch_id - 1)["rows"]
        if is_text:
            batch = log.numbered(
                batch, schema, started_ms * POSITIONS_PER_MILLISECOND + previous_total
            )
        row_totals.note(batch_id, rows=previous_total + batch.count())
        if batch_rows:
            _spool_in_chunks(
                batch, spool.path, batch_id, batch_rows, started_ms + previous_total
            )
        else:
            spool.append(batch, batch_id)

    options = {"maxFilesPerTrigger": 1} if batch_rows else {}
    job = Job.for_each_batch(input_stream, process_batch, folder)
    return StreamSource(spool.stream(spark, schema, **options), [job])


def _spool_in_chunks(
    df: DataFrame, path: str, batch_id: int, chunk_size: int, base_mtime_ms: int
) -> None:
    """Atomically add one file per ``chunk_size`` consecutive rows, with increasing modification times."""
    spool = Folder(df.sparkSession, path)
    name = f"batch-{batch_id:012d}"
    if spool.has(name):
        return
    order_col = "ts" if "ts" in df.columns else df.columns[0]
    numbered = scan(
        sorted_blocks(df, order_col), [], [order_col], _place=running_count()
    )
    chunk_id = F.format_string("%012d", ceil_div("_place", chunk_size)).alias("piece")
    with spool.publishing(name) as staging_path:
        writer = numbered.select(*df.columns, chunk_id).repartition("piece").write
        writer.partitionBy("piece").parquet(staging_path)
        staging_folder = Folder(df.sparkSession, staging_path)
        for mtime_ms, file in enumerate(
            staging_folder.sizes("piece=*/part-*"), base_mtime_ms + 1
        ):
            staging_folder.stamp(file, mtime_ms)
