"""Write pages as sharded, byte-for-byte deterministic WARC files, and read them back.

Records are sorted by ``page_id`` and split into shards by exact cumulative size, not by sampling.
One task writes each shard, rolling to a new file by compressed size. A file is written under a
temporary name and renamed on completion, and the archive is committed by publishing its manifest.
Failed, retried and speculative tasks are therefore safe: they produce the same names and bytes.

Tasks access the folder through ``pyarrow.fs``, so it must be on a file system that both Spark and
Arrow support, such as a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.corpus import null_to_empty, to_utf8_bytes
from tickloom.llm.warc_records import (
    PAGE_ID,
    PAYLOAD_LENGTH,
    REFERS_TO_PAGE_ID,
    extract_http_payload,
    build_warcinfo_record,
    build_page_record,
    read_records,
    sha1_digest,
)
from tickloom.operators.blocks import balanced_blocks, with_range_bucket
from tickloom.operators.scans import running_sum, scan
from tickloom.session import materialize_as_parquet
from tickloom.sources.files import Folder

# File sizes are compressed, shard sizes are uncompressed, and no file spans two shards. Keep
# SHARD_BYTES many times FILE_BYTES so that a shard fills several files, and raise both together.
FILE_BYTES = 4 * 2**20
SHARD_BYTES = 16 * FILE_BYTES
MAX_SHARDS = 2**16
MANIFEST = "manifest"

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

_HEADER_BYTES = 512
_BATCH_ROWS = 256
_MIN_PAGE_ID = -(2**63)


def write_archive(
    pages: DataFrame,
    folder: str,
    time: str | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id is written as a ``response`` and the others as ``revisit`` records that refer to it.
    A file exceeds ``file_bytes`` only if it holds a single oversized page. The target shard size
    is ``shard_bytes``, increased if needed to stay within ``MAX_SHARDS``. Raises
    ``FileExistsError`` if ``folder`` already contains an archive.

    A null ``html`` is written as empty and a null ``url`` as ``about:blank``. The record date
    comes from the ``time`` column and defaults to the epoch. Null ids sort first. Duplicate rows
    are all written, and those that tie for the largest id are all responses. Other columns are
    ignored, and an empty table produces an archive with no files.
    """
    spark = pages.sparkSession
    archive = Folder(pages.sparkSession, folder)
    if archive.has(MANIFEST):
        raise FileExistsError(archive.path_of(MANIFEST))
    archive.create()

    seconds = (
        F.zeroifnull(F.col(time).cast("timestamp").cast("long")) if time else F.lit(0)
    )
    date = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    records = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("page_id").cast("long"), F.lit(_MIN_PAGE_ID)).alias("order"),
        F.make_valid_utf8(null_to_empty("url")).alias("url"),
        F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.octet_length(to_utf8_bytes("html")).cast("long").alias("size"),
        F.unhex(F.sha1(to_utf8_bytes("html"))).alias("sha1"),
        F.xxhash64(to_utf8_bytes("html")).alias("second_hash"),
        to_utf8_bytes("html").alias("payload"),
    )
    metadata = materialize_as_parquet(records.drop("payload"))
    bounds = _shard_bounds(metadata, shard_bytes)
    manifest = _partition_by_shard(
        records, _find_revisits(metadata, min_revisit_bytes), bounds
    ).mapInArrow(
        partial(_write_shards, archive.uri, file_bytes),
        from_arrow_schema(MANIFEST_SCHEMA),
    )
    with archive.publishing(MANIFEST) as staging_path:
        manifest.write.json(staging_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, with one row per file. Unlisted files are not part of the archive."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        f"{folder}/{MANIFEST}"
    )


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive's page records, with the columns of ``RECORD_SCHEMA``.

    Files are streamed, and a digest or record count mismatch raises an error. Size and digest
    describe the full payload, even for a revisit, whose own ``payload`` is null.
    """
    manifest = read_manifest(spark, folder)
    read_partition = partial(_read_files, Folder(spark, folder).uri, payloads)
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _shard_bounds(metadata: DataFrame, shard_bytes: int) -> list[float]:
    """Return the first id of each shard, for at most ``MAX_SHARDS`` shards."""
    sizes = metadata.groupBy("order").agg(
        F.sum(F.col("size") + _HEADER_BYTES).alias("size")
    )
    total_bytes = metadata.agg(F.sum(F.col("size") + _HEADER_BYTES)).first()[0] or 0
    shard_bytes = max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))
    end_offsets = scan(
        balanced_blocks(sizes, "order"), [], ["order"], end=running_sum("size")
    )
    shard = F.floor((F.col("end") - F.col("size")) / shard_bytes)
    shard_starts = (
        end_offsets.groupBy(shard).agg(F.min("order").cast("double")).collect()
    )
    return sorted({first_id for _, first_id in shard_starts}) or [0.0]


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with a duplicate payload, each with the ``original`` page that will store it."""
    payload_key = ["sha1", "second_hash"]
    eligible = metadata.where(F.col("size") >= min_bytes)
    last_page = F.max(F.struct("order", "page_id", "url", "date"))
    originals = materialize_as_parquet(
        eligible.groupBy(*payload_key)
        .agg(last_page.alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    revisits = eligible.join(originals, payload_key).where(
        F.col("order") < F.col("original.order")
    )
    return revisits.select("order", *payload_key, "original")


def _partition_by_shard(
    records: DataFrame, revisits: DataFrame, bounds: list[float]
) -> DataFrame:
    """Sort records into one partition per shard, adding ``original`` and ``copy`` columns.

    Revisit markers are unioned in and sort just before their pages, so payloads are shuffled
    only once.
    """
    combined = records.unionByName(revisits, allowMissingColumns=True)
    page_key = ["shard", "order", "sha1", "second_hash"]
    page_window = Window.partitionBy(*page_key).orderBy("url", "date", "page_id")
    running_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_range_bucket(combined, "order", bounds, "shard")
        .withColumn("shard", F.col("shard").cast("int") - 1)
        .repartitionById(len(bounds), "shard")
        .withColumns(
            {
                "original": F.first("original").over(running_window),
                "copy": F.row_number().over(page_window) - F.rank().over(page_window),
            }
        )
        .where(F.col("url").isNotNull())
        .sortWithinPartitions(*page_key, "url", "date", "page_id")
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


class _ArchiveFileWriter:
    """Writes one WARC file, under a temporary name until it is committed."""

    def __init__(self, uri: str, prefix: str, first_page: dict):
        self._files, self._folder = _resolve_filesystem(uri)
        self._label = prefix
        self._draft = f"{self._folder}/_draft-{prefix}-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=2**20
        )
        self._sha256 = hashlib.sha256()
        self._listed = {"records": 0, "first_page_id": first_page["page_id"]}
        self.size = 0
        self._write(
            build_warcinfo_record(prefix + first_page["sha1"].hex(), first_page["date"])
        )

    def add(self, page_id: int | None, record: bytes) -> None:
        self._write(record)
        self._listed |= {
            "records": self._listed["records"] + 1,
            "last_page_id": page_id,
        }

    def commit(self) -> dict:
        """Move the file to its content-addressed name and return its manifest entry.

        If another task attempt already committed the file, the temporary copy is deleted.
        """
        self._stream.close()
        digest = self._sha256.hexdigest()
        name = f"{self._label}-{digest[:16]}.warc.gz"
        if self._files.get_file_info(f"{self._folder}/{name}").is_file:
            self._files.delete_file(self._draft)
        else:
            self._files.move(self._draft, f"{self._folder}/{name}")
        return self._listed | {"file": name, "bytes": self.size, "sha256": digest}

    def _write(self, content: bytes) -> None:
        self._stream.write(content)
        self._sha256.update(content)
        self.size += len(content)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _write_shards(
    uri: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, pages in groupby(_iter_rows(batches), itemgetter("shard")):
        committed, writer = [], None
        for page in pages:
            record = build_page_record(page)
            if writer and writer.size + len(record) > file_bytes:
                committed.append(writer.commit())
                writer = None
            writer = writer or _ArchiveFileWriter(
                uri, f"{shard:05}-{len(committed):05}", page
            )
            writer.add(page["page_id"], record)
        yield pa.RecordBatch.from_pylist([*committed, writer.commit()], MANIFEST_SCHEMA)


def _read_files(
    uri: str, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for entry in _iter_rows(batches):
        name, count = entry["file"], 0
        with fs.open_input_stream(f"{folder}/{name}", None) as raw, gzip.open(
            raw
        ) as stream:
            pages = (
                _parse_page_record(fields, block, payloads) | {"file": name}
                for fields, block in read_records(stream)
                if fields["warc-type"] != "warcinfo"
            )
            for rows in batched(pages, _BATCH_ROWS):
                count += len(rows)
                yield pa.RecordBatch.from_pylist(list(rows), RECORD_SCHEMA)
        if count != entry["records"]:
            raise ValueError(
                f"{name} holds {count} pages instead of {entry['records']}"
            )


def _parse_page_record(
    fields: dict[str, str], block: bytes, include_payload: bool
) -> dict:
    def get_int_field(name: str) -> int | None:
        return int(fields[name.lower()]) if name.lower() in fields else None

    is_response = fields["warc-type"] == "response"
    payload = extract_http_payload(block)
    digest = fields["warc-payload-digest"]
    if is_response and sha1_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": get_int_field(PAGE_ID),
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": get_int_field(REFERS_TO_PAGE_ID),
        "payload_bytes": len(payload) if is_response else get_int_field(PAYLOAD_LENGTH),
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if is_response and include_payload else None,
    }
