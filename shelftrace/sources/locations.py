"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

from shelftrace.session import lowered

# Up to this many sibling directories are listed serially. Above that, tasks list them and their subtrees in parallel.
_FEW_FOLDERS = 8


@dataclass(frozen=True)
class Location:
    """A local or remote file or directory. Only metadata and small files pass through Python."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.isDirectory(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system that Python can open directly."""
        return self.uri().startswith("file:")

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for non-Spark readers and writers."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[Location]:
        """Return the locations under this directory that match a glob pattern, sorted by path."""
        return [
            Location(self.spark, status.getPath().toString())
            for status in self._matches(pattern)
        ]

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern, without fetching paths into Python."""
        return self.count_matches(pattern) > 0

    def count_matches(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob pattern, without fetching them into Python."""
        return len(self._matches(pattern))

    def count_files(self) -> int:
        """Count the files under this directory recursively, without fetching their paths into Python."""
        return self._file_system.getContentSummary(self._path).getFileCount()

    def modified_at(self) -> datetime:
        """Return the file's last modification time."""
        return datetime.fromtimestamp(
            self._file_system.getFileStatus(self._path).getModificationTime() / 1000,
            UTC,
        )

    def copy_to(self, target: Location) -> None:
        """Stream this file's bytes into a new file."""
        copy_bytes = getattr(self.spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        copy_bytes(
            self._file_system.open(self._path),
            target._file_system.create(target._path, False),
            1 << 16,
            True,
        )

    def move_to(self, target: Location) -> None:
        """Move this file to another path on the same file system."""
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_marker(self, text: str = "") -> None:
        """Create a marker file with optional text content."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        stream = self._file_system.create(temp_file._path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_marker(self) -> str:
        """Return the text of a file created by ``write_marker``."""
        return self.spark.read.text(self.pattern, wholetext=True).first().value

    def _matches(self, pattern: str):
        return (
            self._file_system.globStatus(
                Location(self.spark, f"{self.pattern}/{pattern}")._path
            )
            or []
        )

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def new_attempt_options() -> dict[str, int]:
    """Return writer options with a random attempt ID, to avoid committing task output left by a killed job."""
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Tune partition discovery so that readers created in this block use few listing jobs, with one task per core.

    By default, Spark runs a job for each directory with many subdirectories, and a task for each subdirectory.
    """
    parallelism = spark.sparkContext.defaultParallelism
    with (
        lowered(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.threshold",
            _FEW_FOLDERS,
        ),
        lowered(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ),
    ):
        yield


def stream_options(files_per_batch: int) -> dict[str, int | str]:
    """Return file stream options. The default ``maxFileAge`` would skip files that arrive with week-old timestamps."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}


class OwnedFolder:
    """A uniquely named directory owned by the current run. A run may only delete directories that it created."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}-{uuid4().hex}"

    def remove(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the file named ``first`` if given."""
        for location in (
            [self.location / first, self.location] if first else [self.location]
        ):
            location._file_system.delete(location._path, True)
