"""Append-only logs backed by Parquet files, text files or Kafka topics.

Text lines and Kafka records contain only a message payload. They are read into a schema whose
first column is the log offset, whose timestamp column is the arrival time and whose last
column is the payload; any other column is set to the log's name. On write, the last column
is used as the payload.
"""

import json
import time
from dataclasses import dataclass
from typing import ClassVar
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tickloom.schemas import BINARY, STRING, TIMESTAMP
from tickloom.session import checkpoint_dataframe
from tickloom.sources.files import Folder
from tickloom.sources.tables import write_once

MAX_TOPIC_PARTITIONS = 2**14

_Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class _FileLog:
    path: str

    file_format: ClassVar[str]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch atomically, skipping it if ``batch_id`` has already been written."""
        write_once(
            self._stored(df),
            self.path,
            f"batch-{batch_id:012d}",
            format=self.file_format,
        )

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends rows with exactly-once semantics."""
        return (
            self._stored(df)
            .writeStream.format(self.file_format)
            .option("path", self.path)
        )

    def _load(
        self, spark: SparkSession, reader: _Reader, since_ms: int | None = None
    ) -> DataFrame:
        Folder(spark, self.path).create()
        df = reader.load(self.path, self.file_format, recursiveFileLookup=True)
        if since_ms is None:
            return df
        cutoff = F.timestamp_millis(F.lit(since_ms))
        return df.where(F.col("_metadata.file_modification_time") >= cutoff)

    def _stored(self, df: DataFrame) -> DataFrame:
        return df


class ParquetLog(_FileLog):
    """A directory of Parquet files whose rows include their own log offset."""

    file_format = "parquet"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the current contents of the log."""
        return self._load(spark, spark.read.schema(schema))

    def stream(
        self,
        spark: SparkSession,
        schema: StructType,
        since_ms: int | None = None,
        **options: int,
    ) -> DataFrame:
        """Stream the log, skipping files written before ``since_ms``.

        By default, each micro-batch includes all available files. For smaller batches in log
        order, see :func:`tickloom.streaming.intake.read_log_stream`.
        """
        return self._load(
            spark, spark.readStream.schema(schema).options(**options), since_ms
        )


class TextLog(_FileLog):
    """A directory of text files of any size, with one message per non-empty line.

    Lines are ordered by file modification time, then file path, then position in the file.
    """

    file_format = "text"

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read every ``message`` currently in the log, with no ordering guarantee."""
        return self._lines(spark, spark.read).select(F.col("line").alias("message"))

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the current contents of the log, assigning offsets from 0."""
        return self.numbered(self._lines(spark, spark.read), schema, 0)

    def stream_lines(
        self, spark: SparkSession, schema: StructType, since_ms: int | None = None
    ) -> DataFrame:
        """Stream the raw lines. Use :meth:`numbered` to convert each micro-batch to ``schema``."""
        _validate_message_schema(schema, self.path)
        return self._lines(spark, spark.readStream, since_ms)

    def numbered(
        self, lines: DataFrame, schema: StructType, start_offset: int
    ) -> DataFrame:
        """Convert raw lines to ``schema``, assigning consecutive offsets from ``start_offset``.

        ``lines`` must be exactly as read. A task reads each file split in order, so only one
        row per split has to be sorted.
        """
        split_key = ["written_at", "file", "split_start"]
        lines = checkpoint_dataframe(
            lines.withColumn("place", F.monotonically_increasing_id())
        )
        preceding_splits = Window.orderBy(*split_key).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_shift = F.zeroifnull(F.sum("lines").over(preceding_splits)) - F.col(
            "start"
        )
        shifts_df = (
            lines.groupBy(*split_key)
            .agg(F.count("*").alias("lines"), F.min("place").alias("start"))
            .select(*split_key, offset_shift.alias("shift"))
        )
        log_offset = start_offset + F.col("place") + F.col("shift")
        return lines.join(shifts_df, split_key).select(
            _build_message_columns(
                schema, log_offset, F.col("written_at"), F.col("line"), self.path
            )
        )

    def _lines(
        self, spark: SparkSession, reader: _Reader, since_ms: int | None = None
    ) -> DataFrame:
        return (
            self._load(spark, reader.option("lineSep", "\n"), since_ms)
            .where(F.col("value") != "")
            .select(
                F.col("_metadata.file_modification_time").alias("written_at"),
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("split_start"),
                F.col("value").alias("line"),
            )
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        if df.schema[-1].dataType != STRING:
            raise ValueError(
                f"{self.path} holds lines of text; use a Parquet log or a topic"
            )
        return df.select(df.columns[-1])


@dataclass(frozen=True)
class Topic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    Records are keyed by ``symbol`` when present, which preserves per-symbol ordering.
    """

    servers: str
    name: str

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the current contents of the topic."""
        return self.decode(
            spark.read.load(format="kafka", **self.source_options()), schema
        )

    def stream(
        self,
        spark: SparkSession,
        schema: StructType,
        batch_size: int | None = None,
        since_ms: int | None = None,
    ) -> DataFrame:
        """Stream from the earliest offset or ``since_ms``, up to ``batch_size`` records per batch."""
        options = self.source_options(batch_size, since_ms)
        return self.decode(spark.readStream.load(format="kafka", **options), schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. This is not idempotent: replaying a batch writes duplicates."""
        self.encode(df).write.save(format="kafka", mode="append", **self.sink_options())

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends rows with at-least-once semantics."""
        return (
            self.encode(df).writeStream.format("kafka").options(**self.sink_options())
        )

    def source_options(
        self, batch_size: int | None = None, since_ms: int | None = None
    ) -> dict[str, str | int]:
        """Return the Kafka connector options for reading."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        if since_ms is None:
            options["startingOffsets"] = "earliest"
        else:
            options["startingTimestamp"] = since_ms
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if batch_size:
            options["maxOffsetsPerTrigger"] = batch_size
        return options

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka connector options for writing."""
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def decode(self, records: DataFrame, schema: StructType) -> DataFrame:
        """Convert Kafka records to ``schema``, with log offsets unique across partitions."""
        partition_limit_error = F.raise_error(
            f"{self.name} has over {MAX_TOPIC_PARTITIONS} partitions"
        )
        partition = F.when(
            F.col("partition") < MAX_TOPIC_PARTITIONS, F.col("partition")
        )
        log_offset = F.col("offset") * MAX_TOPIC_PARTITIONS + partition.otherwise(
            partition_limit_error
        )
        return records.select(
            _build_message_columns(
                schema, log_offset, F.col("timestamp"), F.col("value"), self.name
            )
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Convert ``df`` to the key and value columns expected by the Kafka sink."""
        key = F.col("symbol") if "symbol" in df.columns else F.lit(None).cast("string")
        return df.select(key.alias("key"), F.col(df.columns[-1]).alias("value"))


Log = ParquetLog | TextLog | Topic


def open_log(location: str) -> Log:
    """Open a log at ``kafka://<servers>/<topic>``, ``text:<directory>`` or a Parquet directory."""
    if location.startswith("kafka://"):
        parsed_url = urlsplit(location)
        return Topic(parsed_url.netloc, parsed_url.path.lstrip("/"))
    if location.startswith("text:"):
        return TextLog(location.removeprefix("text:"))
    return ParquetLog(location)


class Journal:
    """A directory of single-line JSON files recording job metrics such as counts and scores."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def note(self, entry_id: int | str, /, **values: object) -> None:
        """Write an entry, skipping it if an earlier attempt already wrote it."""
        if not self._folder.has(f"{entry_id}.json"):
            self._folder.write_text(f"{entry_id}.json", json.dumps(values) + "\n")

    def entry(self, entry_id: int | str) -> dict:
        """Read the values of one entry."""
        return json.loads(self._folder.read_text(f"{entry_id}.json"))

    def read(self, schema: StructType) -> DataFrame:
        """Read all entries as a DataFrame."""
        self._folder.create()
        return self._folder.spark.read.schema(schema).json(self._folder.path)


def get_first_start_ms(spark: SparkSession, job_dir: str) -> int:
    """Return the job's first start time, persisted so restarts use the same message cutoff."""
    journal = Journal(spark, job_dir)
    journal.note("first_start", millis=time.time_ns() // 1_000_000)
    return journal.entry("first_start")["millis"]


def _validate_message_schema(schema: StructType, source_name: str) -> None:
    if schema[-1].dataType not in (STRING, BINARY):
        raise ValueError(
            f"{source_name} holds messages; typed rows must come from a Parquet log"
        )


def _build_message_columns(
    schema: StructType,
    log_offset: Column,
    arrival_time: Column,
    message: Column,
    source_name: str,
) -> list[Column]:
    _validate_message_schema(schema, source_name)
    offset_field, *metadata_fields, message_field = schema.fields
    return [
        log_offset.alias(offset_field.name),
        *(
            (arrival_time if field.dataType == TIMESTAMP else F.lit(source_name)).alias(
                field.name
            )
            for field in metadata_fields
        ),
        message.cast(message_field.dataType).alias(message_field.name),
    ]
