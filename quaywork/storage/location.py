"""File listing, renames and small control file I/O. Bulk data transfer is left to Spark tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import SparkSession

from quaywork.errors import DestinationExists, JobError, SourceNotFoundError

# Hidden entries that are not data: Spark and Hadoop marker files, and this library's metadata.
_INTERNAL_NAME_PATTERN = re.compile(
    r"_SUCCESS|\..+\.crc|_manifest|_rewrites|_(writing|copying|rewriting)-[0-9a-f]{32}"
)
_MAX_CONCURRENT_MOVES = 32


def piece_order(name: str) -> tuple[int, str]:
    """Return a sort key for numbered file names, so ``part-9`` sorts before ``part-10``."""
    return len(name), name


class Location:
    """A file or directory, identified by a path or a URI such as ``hdfs://...`` or ``gs://...``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.uri.rstrip('/')}/{name}")
        child._file_system = self._file_system
        return child

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    def _hadoop_path(self, uri: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(uri)

    @cached_property
    def _path(self):
        return self._hadoop_path(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        qualified = self._file_system.makeQualified(self._path)
        return Location(self.spark, qualified.getParent().toString())

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, for use with Spark readers."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @property
    def encoded(self) -> str:
        """The fully qualified, percent-encoded URI, as it appears in ``_metadata.file_path``."""
        qualified = self._file_system.makeQualified(self._path).toString()
        return self._hadoop_path(qualified).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def required(self) -> Location:
        """Return this location, or raise ``SourceNotFoundError`` if it does not exist."""
        if not self.exists():
            raise SourceNotFoundError(self.uri)
        return self

    def fully_visible(self) -> Location:
        """Return this location, or raise if it is missing or has hidden data Spark would skip."""
        if hidden := list(self.required()._hidden_data()):
            raise JobError(
                f"Spark cannot read names that start with _ or . ({', '.join(hidden)})"
            )
        return self

    def _hidden_data(self) -> Iterator[str]:
        for entry in self._file_system.listStatus(self._path):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                if not _INTERNAL_NAME_PATTERN.fullmatch(name):
                    yield entry.getPath().toString()
            elif entry.isDirectory():
                yield from (self / name)._hidden_data()

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark hides (``_`` or ``.`` prefix)."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(
            (name for name in names if not name.startswith(("_", "."))), key=piece_order
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs under this directory that match a glob pattern, including hidden ones."""
        matches = self._file_system.globStatus(
            self._hadoop_path(f"{self.literal}/{pattern}")
        )
        return [entry.getPath().toString() for entry in matches or ()]

    def files(self) -> Iterator[Location]:
        """Yield this file, or all data files under this directory in read order."""
        if self.is_file():
            yield self
        else:
            for name in self.names():
                yield from (self / name).files()

    def make_folder(self) -> Location:
        if not self.exists():
            self._file_system.mkdirs(self._path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path within the same file system. Never overwrites an existing target."""
        if target.exists():
            raise DestinationExists(target.uri)
        if not self._file_system.rename(self._path, target._path):
            raise JobError(f"could not move {self.uri} to {target.uri}")

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._path, epoch_millis, -1)

    def read_bytes(self, offset: int, length: int) -> bytes:
        """Read a small range of ``length`` bytes from ``offset``, or fewer at end of file."""
        stream = self._file_system.open(self._path)
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file. Never overwrites an existing file."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TempFolder(Location):
    """A randomly named temporary directory, the only kind of path this library deletes.

    It is deleted when its ``with`` block exits, or otherwise when the Spark application ends.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}{uuid.uuid4().hex}").uri)
        self._file_system = parent._file_system
        self._needed_to_resume = False
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def keep_on_failure(self) -> None:
        """Retain the directory unless its ``with`` block exits successfully."""
        self._needed_to_resume = True
        self._file_system.cancelDeleteOnExit(self._path)

    def __enter__(self):
        return self

    def __exit__(self, exc_type, *exc_details) -> None:
        if not (exc_type and self._needed_to_resume):
            self._file_system.delete(self._path, True)
            self._file_system.cancelDeleteOnExit(self._path)


def move_in_batches(moves: Sequence[tuple[Location, Location]]) -> Iterator[int]:
    """Rename files concurrently, yielding the cumulative number moved after each batch.

    The batch size starts at one and doubles, so failures surface before many moves are attempted.
    """
    moved_count = 0
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        while batch := moves[moved_count : 2 * moved_count + 1]:
            list(pool.map(Location.move_to, *zip(*batch)))
            moved_count += len(batch)
            yield moved_count
