"""BPE encoding and decoding, with chunk-level deduplication to encode shared passages once.

Texts are split by content-defined chunking with a rolling hash, so a passage gets the same
boundaries wherever it appears. Only chunk digests are counted across the corpus. Each duplicate
chunk is encoded from one representative document, and the others reuse its token ids. The rest
of each document is then encoded, and the tokens at chunk boundaries are repaired.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe_codec import Codec, Vocabulary
from tickloom.llm.corpus import null_to_empty
from tickloom.llm.words import (
    Texts,
    list_array,
    mix_hash64,
    counts_to_offsets,
    iter_text_slices,
)
from tickloom.session import materialize_as_parquet
from tickloom.sources.files import Folder

CHUNK_BYTES = 512

_GEAR_TABLE = mix_hash64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_MAX_BATCH_ROWS = 256

Batches = Iterator[pa.RecordBatch]


def load_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None
) -> Vocabulary:
    """Read a tokenizer file from a Spark-accessible folder, or the local ``$TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Vocabulary.from_json(Folder(spark, folder).read_text(name))


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Encode ``text`` and return ``doc_id``, ``token_ids`` and ``shared_bytes`` (bytes reused).

    The ids exactly match encoding the whole text at once, regardless of the target chunk size
    ``chunk_bytes``. Reused chunks are verified against the text, so hash collisions only affect
    performance. Null or empty text has no tokens, and invalid UTF-8 is replaced with U+FFFD.
    Each input row produces one output row, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces empty output.

    With ``decode``, the same Python worker also decodes the ids, as in :func:`decode_documents`.
    """
    text = F.make_valid_utf8(null_to_empty("text")).cast("binary")
    texts_df = docs_df.select(
        F.xxhash64("doc_id", "text").alias("key"), "doc_id", text.alias("text")
    )
    chunk_schema = "digest long, key long, start int, end int"
    chunks_df = materialize_as_parquet(
        texts_df.mapInArrow(partial(_list_chunks, chunk_bytes), chunk_schema)
    )
    # Both joins below reuse the same shuffle of the texts, so neither may filter or prune it.
    compressed_df = texts_df.mapInArrow(_compress_texts, texts_df.schema)

    representatives_df = (
        chunks_df.groupBy("digest")
        .agg(F.count("*").alias("uses"), F.min("key").alias("key"))
        .where(F.col("uses") > 1)
        .groupBy("key")
        .agg(F.collect_list("digest").alias("digests"))
    )
    encoded_chunks_df = (
        compressed_df.join(representatives_df.hint("shuffle_hash"), "key")
        .dropDuplicates(["key"])
        .mapInArrow(
            partial(_encode_chunks, vocabulary, chunk_bytes), "digest long, ids binary"
        )
    )
    reusable_df = (
        chunks_df.join(encoded_chunks_df, "digest")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "end", "ids")).alias("reusable"))
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return compressed_df.join(
        reusable_df.hint("shuffle_hash"), "key", "left"
    ).mapInArrow(
        partial(_encode_texts, vocabulary, decode),
        f"doc_id {id_type}, token_ids array<int>, shared_bytes long"
        + ", text string" * decode,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``text`` with the decoded ``token_ids``, including added tokens.

    Null ids, out-of-vocabulary ids and null lists decode to the empty string. Invalid UTF-8 is
    replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_decode_token_ids, Codec(vocabulary)), columns)

    return encoded_df.withColumn("text", decode(F.coalesce("token_ids", F.array())))


def chunk_bounds(texts: Texts, chunk_bytes: int) -> Iterator[list[int]]:
    """Yield each text's chunk start offsets in bytes, followed by its length.

    Chunks start at character boundaries where the gear hash of the last 32 bytes is below a
    threshold. Every chunk except the last is at least a quarter of ``chunk_bytes`` long.
    """
    data = np.frombuffer(texts.data, np.uint8)
    rolling_hash = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8, 16):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    cuts = np.flatnonzero(rolling_hash <= (2**32 - 1) // chunk_bytes)
    cuts = cuts[data[cuts] & 0xC0 != 0x80]
    cuts_by_text = np.split(cuts, np.searchsorted(cuts, texts.offsets[1:-1]))
    for start, end, text_cuts in zip(
        texts.offsets.tolist(), (texts.offsets[1:] - 1).tolist(), cuts_by_text
    ):
        bounds = [0]
        for cut in (text_cuts - start).tolist():
            if bounds[-1] + chunk_bytes // 4 < cut < end - start:
                bounds.append(cut)
        yield [*bounds, end - start] if end > start else bounds


def _iter_chunks(
    column: pa.Array, chunk_bytes: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield the row index, digest, start offset and bytes of each chunk in a text column."""
    chunked_slices = (
        zip(texts, chunk_bounds(texts, chunk_bytes))
        for texts in iter_text_slices(column)
    )
    for row, (text, bounds) in enumerate(chain.from_iterable(chunked_slices)):
        for start, end in zip(bounds, bounds[1:]):
            chunk = text[start:end]
            yield row, xxhash.xxh3_64_intdigest(chunk) - 2**63, start, chunk


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            yield batch.slice(start, _MAX_BATCH_ROWS)


def _list_chunks(chunk_bytes: int, batches: Batches) -> Batches:
    for batch in _split_batches(batches):
        records = [
            (row, digest, start, start + len(chunk))
            for row, digest, start, chunk in _iter_chunks(batch["text"], chunk_bytes)
        ]
        rows, digests, starts, ends = np.array(records, np.int64).reshape(-1, 4).T
        columns = [
            digests,
            batch["key"].take(rows),
            starts.astype(np.int32),
            ends.astype(np.int32),
        ]
        yield pa.record_batch(columns, ["digest", "key", "start", "end"])


def _compress_texts(batches: Batches) -> Batches:
    """Compress texts with zstd: they dominate shuffle size, and Spark's codec compresses less."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in _split_batches(batches):
        compressed = pa.array(map(compress, batch["text"].to_pylist()), pa.binary())
        yield pa.record_batch(
            {"key": batch["key"], "doc_id": batch["doc_id"], "text": compressed}
        )


def _decompress_texts(column: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))


def _encode_chunks(
    vocabulary: Vocabulary, chunk_bytes: int, batches: Batches
) -> Batches:
    """Encode the chunks listed in each representative document's ``digests``."""
    codec = Codec(vocabulary)
    for batch in _split_batches(batches):
        assigned = [set(digests) for digests in batch["digests"].to_pylist()]
        records = _iter_chunks(
            pa.array(_decompress_texts(batch["text"]), pa.binary()), chunk_bytes
        )
        chunks = {
            digest: chunk
            for row, digest, _, chunk in records
            if digest in assigned[row]
        }
        ids = pa.array(
            [codec.encode(chunk).tobytes() for chunk in chunks.values()], pa.binary()
        )
        yield pa.record_batch(
            {"digest": pa.array(list(chunks), pa.int64()), "ids": ids}
        )


def _encode_texts(vocabulary: Vocabulary, decode: bool, batches: Batches) -> Batches:
    codec = Codec(vocabulary)
    for batch in _split_batches(batches):
        pairs = zip(_decompress_texts(batch["text"]), batch["reusable"].to_pylist())
        ids, shared_bytes = zip(
            *(
                _encode_with_cached_chunks(codec, text, chunks or [])
                for text, chunks in pairs
            )
        )
        lists = list_array(
            np.concatenate(ids, dtype=np.int32), counts_to_offsets(list(map(len, ids)))
        )
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": lists,
            "shared_bytes": pa.array(shared_bytes),
        }
        yield pa.record_batch(
            columns | {"text": _decode_token_ids(codec, lists)} if decode else columns
        )


def _decode_token_ids(codec: Codec, lists: pa.Array) -> pa.Array:
    texts = (codec.decode(ids.values.drop_null().to_numpy()) for ids in lists)
    return pa.array((text.decode(errors="replace") for text in texts), pa.string())


def _encode_with_cached_chunks(
    codec: Codec, text: bytes, cached_chunks: list[dict]
) -> tuple[np.ndarray, int]:
    """Encode a text using cached chunks; return its token ids and the number of bytes reused."""
    parts, boundaries, offset, reused_bytes = [], [], 0, 0
    for start, end, packed_ids in sorted(
        tuple(chunk.values()) for chunk in cached_chunks
    ):
        ids = np.frombuffer(packed_ids, codec.id_type)
        if start < offset or codec.decode(ids) != text[start:end]:
            continue
        if start > offset:
            parts.append(codec.encode(text[offset:start]))
            boundaries.append(start)
        parts.append(ids)
        boundaries.append(end)
        offset = end
        reused_bytes = reused_bytes + end - start
    ids = np.concatenate([*parts, codec.encode(text[offset:])])
    boundaries = [boundary for boundary in boundaries if boundary < len(text)]
    return (codec.repair(text, ids, boundaries) if boundaries else ids), reused_bytes
