"""Task-side file I/O on shared storage, for formats that Spark has no writer for.

Files are published atomically under deterministic names, so task retries are idempotent. Spark commits the tasks'
output metadata as the directory's manifest, and readers rely only on that, so a lost executor cannot affect the
result. The directory can be on any file system that PyArrow supports: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelftrace.operators.skew import get_shuffle_partitions
from shelftrace.sources.locations import Location
from shelftrace.sources.shipping import ship_package_to_executors

_MANIFEST = "manifest"


@dataclass(frozen=True)
class TaskFolder:
    """A handle that tasks use to read and write files in the shared directory."""

    uri: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a temporary file, which is renamed to ``name`` if the block exits without an error."""
        fs, root = self._file_system()
        fs.create_dir(root)
        temp_path = f"{root}/_draft-{uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            yield stream
        fs.move(temp_path, f"{root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open the named file for random-access reads."""
        fs, root = self._file_system()
        return fs.open_input_file(f"{root}/{name}")

    def _file_system(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))


Task = Callable[[Iterator[pa.RecordBatch], TaskFolder], Iterator[pa.RecordBatch]]


def part_name() -> str:
    """Return the base name for the current task's files. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}"


def write_files(
    df: DataFrame, location: Location, writer: Task, manifest_schema: str
) -> None:
    """Run ``writer`` on each partition and save the rows it yields as the manifest. ``location`` must not exist."""
    if location.exists():
        raise FileExistsError(f"{location.path} exists already")
    folder = TaskFolder(location.uri())
    manifest_df = ship_package_to_executors(df).mapInArrow(
        lambda batches: writer(batches, folder), manifest_schema
    )
    manifest_df.write.parquet((location / _MANIFEST).path)


def manifest(location: Location) -> DataFrame:
    """Read the manifest produced by the tasks that wrote the directory."""
    return location.spark.read.parquet((location / _MANIFEST).pattern)


def read_files(location: Location, reader: Task, schema: str) -> DataFrame:
    """Repartition the manifest and run ``reader`` on each partition to load the files it lists."""
    folder = TaskFolder(location.uri())
    manifest_df = manifest(location)
    repartitioned_df = manifest_df.repartition(
        get_shuffle_partitions(location.spark), *manifest_df.columns
    )
    return ship_package_to_executors(repartitioned_df).mapInArrow(
        lambda batches: reader(batches, folder), schema
    )
