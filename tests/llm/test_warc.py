import base64
import gzip
import hashlib
import random
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tickloom.llm.warc import FILE_BYTES, MANIFEST, read_archive, write_archive
from tickloom.sources.files import Folder

SMALL_SIZE_LIMITS = {"file_bytes": 6000, "shard_bytes": 50_000}


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_archive_files(folder) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(Path(folder).glob("*.warc.gz"))
    }


def members(content: bytes):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(10)
    payloads = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        *(prose(rng, 150) for _ in range(100)),
    ]
    payloads += [payloads[20]] * 50 + payloads[:3]
    rng.shuffle(payloads)
    rows = [
        (7 * n - 50, f"https://a.example/{n}", html) for n, html in enumerate(payloads)
    ]
    # The second URL simulates a CRLF header injection.
    edge_case_rows = [
        (None, None, "no id"),
        (5000, "http://é.example/\r\nWARC-Type: x", "last"),
    ]
    return [*rows, *edge_case_rows, edge_case_rows[1], rows[0]]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("warc") / "with space")
    write_archive(
        with_conflicting_columns(pages(spark, rows), "order", "shard", "size"),
        folder,
        **SMALL_SIZE_LIMITS,
    )
    return folder


def test_round_trip_keeps_all_pages_and_deduplicates_payloads_to_highest_page_id(
    spark, rows, archive
):
    expected = []
    for page_id, _, html in rows:
        max_page_id = max(n for n, _, other in rows if digest(other) == digest(html))
        payload = (html or "").encode()
        record_fields = (
            ("response", None, payload)
            if max_page_id == page_id
            else ("revisit", max_page_id, None)
        )
        expected.append((page_id, len(payload), digest(html), *record_fields))

    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_same_rows(read_archive(spark, archive).select(*columns), expected)


def test_files_are_sorted_and_rolled_with_valid_record_references(rows, archive):
    files = read_archive_files(archive)
    headers = [
        member.split(b"\r\n\r\n")[0].decode()
        for member in members(b"".join(files.values()))
    ]

    def get_header_values(name: str) -> list[str]:
        return [
            value
            for header in headers
            for value in re.findall(f"\r\n{name}: ([^\r]*)", header)
        ]

    assert 1 < len({name[:5] for name in files}) < len(files)
    assert all(
        len(content) <= SMALL_SIZE_LIMITS["file_bytes"] for content in files.values()
    )
    assert get_header_values("Page-ID") == sorted(get_header_values("Page-ID"), key=int)
    assert (
        len(set(get_header_values("WARC-Record-ID")))
        == len(get_header_values("WARC-Type"))
        == len(rows) + len(files)
    )
    assert (
        set()
        < set(get_header_values("WARC-Refers-To"))
        < set(get_header_values("WARC-Record-ID"))
    )


def test_default_limits_roll_files_by_compressed_size(spark, folder):
    # Synthetic 64 KB pages with a compression ratio of about 4:1, similar to real web pages.
    def make_line(n):
        return F.concat(F.sha2(F.concat_ws("-", "id", n), 256), F.lit("<br>" * 24))

    html = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(400)), make_line), "")
    pages_df = spark.range(300).withColumns(
        {"page_id": F.col("id"), "url": F.lit("u"), "html": html}
    )
    *rolled_files, last_file = sorted(write_archive(pages_df, folder).collect())

    assert rolled_files and all(
        0.99 * FILE_BYTES < file.bytes <= FILE_BYTES for file in rolled_files
    )
    assert sum(file.records for file in [*rolled_files, last_file]) == 300


def test_retry_after_failure_before_manifest_commit_writes_identical_files(
    spark, rows, archive, folder, monkeypatch, small_blocks
):
    def fail_move(*_):
        raise OSError("lost before the commit")

    reordered_df = pages(spark, rows[::-1])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", fail_move)
        write_archive(reordered_df, folder, **SMALL_SIZE_LIMITS)
    assert not (Path(folder) / MANIFEST).exists()
    manifest = write_archive(reordered_df, folder, **SMALL_SIZE_LIMITS).collect()

    files = read_archive_files(folder)
    assert files == read_archive_files(archive)
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert not list(Path(folder).glob("_draft*"))
    with pytest.raises(FileExistsError):
        write_archive(reordered_df, folder)


def test_small_payloads_skip_deduplication_dates_are_utc_and_corruption_is_detected(
    spark, folder
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    pages_df = pages(spark, rows).withColumn(
        "at", F.timestamp_seconds(F.lit(1_704_067_201))
    )
    [manifest_entry] = write_archive(
        pages_df, folder, time="at", min_revisit_bytes=3
    ).collect()
    records = read_archive(spark, folder).collect()

    assert [row.refers_to for row in records] == [None, None, 4, None]
    assert {row.date for row in records} == {"2024-01-01T00:00:01Z"}
    # Deliberately corrupt the payload.
    path = Path(folder) / manifest_entry.file
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"\nabc", b"\nabd"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, folder).collect()


def test_empty_input_writes_empty_archive(spark, folder):
    assert write_archive(pages(spark, []), folder).collect() == []
    assert read_archive(spark, folder).collect() == []
