"""File utilities built on the Hadoop FileSystem API, using Spark's configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made_here: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority, for tools other than Spark."""
        return (
            self._files.makeQualified(self._new_path(self.path)).toUri().toASCIIString()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry. In all methods, ``name`` may be a relative path."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the non-hidden entries of the directory or a subdirectory in sorted order."""
        if not self.has(subdir):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._child(subdir))
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in path order, or None if nothing matches."""
        is_dir = self._files.isDirectory(self._child(""))
        matches = is_dir and self._files.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map the relative path of each glob match to its size in bytes, in sorted order."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._child(pattern)) or ()
        return {
            "/".join(f.getPath().toString().split("/")[-depth:]): f.getLen()
            for f in matches
        }

    def stamp(self, name: str, mtime_ms: int) -> None:
        """Set the modification time of a file."""
        self._files.setTimes(self._child(name), mtime_ms, -1)

    def create(self, name: str = "") -> None:
        """Create the directory or a subdirectory if it does not exist."""
        self._files.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        with self.publishing(name) as temp_path:
            stream = self._files.create(self._new_path(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(self.path_of(new_name))
        self._files.mkdirs(self._child(new_name).getParent())
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(
                f"could not move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path and rename it to ``name`` if the block succeeds."""
        temp_name = self.new_name("_draft-")
        try:
            yield self.path_of(temp_name)
            self.move(temp_name, name)
            self._made_here.add(name)
        finally:
            self.discard(temp_name)

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and record it as owned by this instance."""
        name = prefix + uuid.uuid4().hex
        self._made_here.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry recursively, but only if this instance owns it or one of its parents."""
        if not self._made_here.isdisjoint(
            [name, *map(str, PurePosixPath(name).parents)]
        ):
            self._files.delete(self._child(name), True)
            self._made_here.discard(name)

    def _child(self, name: str):
        return self._new_path(self.path_of(name))
