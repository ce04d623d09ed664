"""Copy-on-write Parquet tables with atomic upserts.

Overwriting files in place is not atomic: a crash can lose the old rows. Instead, Spark writes
the new rows, plus the remaining rows of any file containing one of their keys, to a new
directory. A small versioned manifest listing the table's files is then renamed into place::

    <table>/data/write=<id>/window_date=2024-03-01/window_hour=9/*.parquet
    <table>/versions/000000000007.json

Readers always see a consistent snapshot. Concurrent writers are not supported.
"""

import json
import time
from collections import deque
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickloom.schemas import STRING, build_schema
from tickloom.session import cached
from tickloom.sources.files import Folder
from tickloom.sources.tables import rebalance_and_sort

# How long a version stays readable after this writer supersedes it.
GRACE_SECONDS = 3600
# Maximum rows per file, which bounds the rows rewritten when a single key changes.
FILE_ROWS = 2**18
# Once a partition has this many files under ``SMALL_FILE_BYTES``, its next merge compacts them.
MAX_SMALL_FILES = 24
SMALL_FILE_BYTES = 2**20

_VERSION_FILES = "versions/*.json"


class TableVersion(NamedTuple):
    """A table manifest: the data files, their sizes and the last committed micro-batch ID."""

    number: int
    files: Mapping[str, int]
    batch_id: int

    def files_in(self, partitions: Collection[str]) -> list[str]:
        return [file for file in self.files if _get_partition_path(file) in partitions]


class KeyedTable:
    """A table with one row per ``key``, partitioned by columns derived from that key.

    The first entry of ``partition_by``, if any, must be a date. A write fails on nulls in
    non-nullable ``schema`` fields. If ``revision`` names a column, an upsert never overwrites
    a row with a lower revision of it; input rows may omit the revision.
    If ``rebalance`` is false, writes sort within the input partitions and avoid a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: Mapping[str, Column] | None = None,
        grace_s: float = GRACE_SECONDS,
        revision: str | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.partition_by = dict(partition_by or {})
        self.revision = revision
        self._folder = Folder(spark, path)
        self._grace_s = grace_s
        self._rebalance = rebalance
        self._version = TableVersion(number=0, files={}, batch_id=-1)
        self._replaced: deque[tuple[float, str]] = deque()

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._current().number > 0

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, meaning it is being replayed."""
        return batch_id <= self._current().batch_id

    def partitions(self) -> list[str]:
        """Return the non-empty partition paths, such as ``window_date=2024-03-01``."""
        return sorted(set(map(_get_partition_path, self._current().files)))

    def dates(self) -> list[date]:
        """Return the sorted dates of the non-empty partitions."""
        return sorted(
            {_parse_partition_date(partition) for partition in self.partitions()}
        )

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read a date range, including partition columns. Other dates are pruned before listing."""
        files = list(self._current().files)
        if self.partition_by:
            files = [
                file
                for file in files
                if first <= _parse_partition_date(_get_partition_path(file)) <= last
            ]
        return self._read(self.spark, files)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that ``rows`` belong to."""
        return self._read(
            rows.sparkSession, self._current().files_in(self._sizes(rows))
        )

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace the contents of the table with ``rows``."""
        base_version = self._current()
        self._commit(base_version, base_version.files, self._write(rows), batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` without reading existing data. Their keys must be new."""
        self._commit(self._current(), (), self._write(rows), batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Insert ``rows``, fully replacing any existing rows with matching keys."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            if self.revision:
                revisions_df = existing_df.select(
                    *self.key, F.col(self.revision).alias("_stored")
                )
                is_stale = (F.col(self.revision) < F.col("_stored")).eqNullSafe(True)
                updates_df = (
                    updates_df.join(revisions_df, self.key, "left")
                    .where(~is_stale)
                    .drop("_stored")
                )
            return existing_df.join(updates_df, self.key, "left_anti").unionByName(
                updates_df
            )

        return self.merge(rows, apply_updates, batch_id)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> int:
        """Rewrite the files containing a key from ``rows`` as ``merge_fn(existing_rows, rows)``.

        If there are no files to rewrite, ``rows`` are appended. Keys must be unique.
        Returns the input row count.
        """
        with cached(self._in_schema(rows)) as updates_df:
            base_version = self._current()
            partition_counts = self._sizes(updates_df)
            candidate_files = base_version.files_in(partition_counts)
            files_to_rewrite = self._files_with_keys(
                candidate_files, updates_df
            ) | _find_files_to_compact(base_version, candidate_files)
            if files_to_rewrite:
                updates_df = merge_fn(
                    self._read(updates_df.sparkSession, files_to_rewrite).select(
                        *updates_df.columns
                    ),
                    updates_df,
                )
            if partition_counts or base_version.number == 0:
                self._commit(
                    base_version, files_to_rewrite, self._write(updates_df), batch_id
                )
        return sum(partition_counts.values())

    def drop_before(self, first: date) -> None:
        """Drop all partitions dated before ``first``."""
        self.drop(
            {name for name in self.partitions() if _parse_partition_date(name) < first}
        )

    def drop(self, partitions: Collection[str]) -> None:
        """Drop the given partitions from the table."""
        base_version = self._current()
        if files := base_version.files_in(partitions):
            self._commit(base_version, set(files), {}, None)

    def unused_paths(self) -> list[str]:
        """List files the current version does not reference, or their directory if none is in use.

        A writer only cleans up its own files. Orphan files left by earlier runs are listed
        here for the storage owner to delete.
        """
        active_files, all_files, unused = (
            self._current().files,
            self._files_of("data/*"),
            [],
        )
        for directory, files in groupby(
            all_files, lambda file: file.rpartition("/")[0]
        ):
            files = list(files)
            orphan_files = [file for file in files if file not in active_files]
            unused += [directory] if orphan_files == files else orphan_files
        return [self._folder.path_of(name) for name in unused]

    def _current(self) -> TableVersion:
        latest_manifest = self._folder.last_name(_VERSION_FILES)
        if latest_manifest and f"versions/{latest_manifest}" != _get_manifest_path(
            self._version.number
        ):
            self._version = TableVersion(
                **json.loads(self._folder.read_text(f"versions/{latest_manifest}"))
            )
        return self._version

    def _in_schema(self, rows: DataFrame) -> DataFrame:
        if self.revision and self.revision not in rows.columns:
            rows = rows.withColumn(self.revision, F.lit(None))
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _sizes(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` per partition. Time-based partitioning bounds the collected result."""
        path_segments = (
            F.concat(F.lit(f"{name}="), value)
            for name, value in self.partition_by.items()
        )
        return dict(rows.groupBy(F.concat_ws("/", *path_segments)).count().collect())

    def _files_with_keys(self, files: list[str], rows: DataFrame) -> set[str]:
        """Return the ``files`` containing a key from ``rows``, reading only the key columns."""
        if not files:
            return set()
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -3 - len(self.partition_by)
        )
        keys_df = self._read(rows.sparkSession, files).select(
            *self.key, relative_path.alias("_file")
        )
        matched_files_df = (
            keys_df.join(rows, self.key, "left_semi").select("_file").distinct()
        )
        return {file for (file,) in matched_files_df.collect()}

    def _read(self, spark: SparkSession, files: Iterable[str]) -> DataFrame:
        paths = [self._folder.path_of(file) for file in sorted(files)]
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        empty_df = (
            spark.range(0).select(*null_cols).withColumns(self.partition_by).limit(0)
        )
        if not paths:
            return empty_df
        reader = spark.read.schema(build_schema(empty_df.schema, write=STRING))
        return (
            reader.option("basePath", self._folder.path_of("data"))
            .parquet(*paths)
            .drop("write")
        )

    def _write(self, rows: DataFrame) -> dict[str, int]:
        write_dir = self._folder.new_name("data/write=")
        partition_cols = list(self.partition_by)
        validated_df = self._in_schema(rows).select(
            *map(_require_not_null, self.schema)
        )
        rebalance_by, sort_by = (
            (partition_cols, self.key)
            if self._rebalance
            else ([], partition_cols + self.key)
        )
        try:
            writer = rebalance_and_sort(
                validated_df.withColumns(self.partition_by), rebalance_by, sort_by
            ).write
            writer = writer.partitionBy(*partition_cols).option(
                "maxRecordsPerFile", FILE_ROWS
            )
            writer.parquet(self._folder.path_of(write_dir))
        except Exception:
            self._folder.discard(write_dir)
            raise
        return self._files_of(write_dir)

    def _files_of(self, write: str) -> dict[str, int]:
        return self._folder.sizes(
            write + "/*=*" * len(self.partition_by) + "/part-*.parquet"
        )

    def _commit(
        self,
        base_version: TableVersion,
        removed: Collection[str],
        added: dict[str, int],
        batch_id: int | None,
    ) -> None:
        files = {
            file: size
            for file, size in base_version.files.items()
            if file not in removed
        } | added
        version = TableVersion(
            base_version.number + 1,
            files,
            base_version.batch_id if batch_id is None else batch_id,
        )
        self._folder.write_text(
            _get_manifest_path(version.number), json.dumps(version._asdict())
        )
        self._version = version

        now = time.monotonic()
        unreferenced_dirs = set(map(_get_write_dir, removed)) - set(
            map(_get_write_dir, files)
        )
        self._replaced.extend(
            (now, name)
            for name in (
                _get_manifest_path(base_version.number),
                *removed,
                *unreferenced_dirs,
            )
        )
        while self._replaced and now - self._replaced[0][0] >= self._grace_s:
            self._folder.discard(self._replaced.popleft()[1])


def is_keyed_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a keyed table, which must not be read as plain Parquet."""
    return Folder(spark, path).last_name(_VERSION_FILES) is not None


def _find_files_to_compact(version: TableVersion, files: list[str]) -> set[str]:
    small_files = [file for file in files if version.files[file] < SMALL_FILE_BYTES]
    groups = (
        list(group)
        for _, group in groupby(
            sorted(small_files, key=_get_partition_path), _get_partition_path
        )
    )
    return {file for group in groups if len(group) >= MAX_SMALL_FILES for file in group}


def _require_not_null(field: StructField) -> Column:
    if field.nullable:
        return F.col(field.name)
    return F.coalesce(
        field.name, F.raise_error(f"{field.name} must not be null")
    ).alias(field.name)


def _get_manifest_path(version: int) -> str:
    return f"versions/{version:012d}.json"


def _get_write_dir(file: str) -> str:
    return "/".join(file.split("/")[:2])


def _get_partition_path(file: str) -> str:
    return "/".join(file.split("/")[2:-1])


def _parse_partition_date(partition: str) -> date:
    return date.fromisoformat(partition.split("/")[0].split("=")[1])
