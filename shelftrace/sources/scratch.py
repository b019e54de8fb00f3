"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelftrace.sources.locations import Location, OwnedFolder

Stage = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelftrace-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return Location(spark, shared_dir)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output that must outlive the call that writes it."""
    return OwnedFolder(shared_folder(spark), prefix).location.path


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def write_and_read_back(df: DataFrame, location: Location) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads from it."""
    df.write.parquet(location.path, compression="zstd")
    return location.spark.read.schema(df.schema).parquet(location.pattern)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame as Parquet and reads it back. Staged files are deleted on exit."""
    staging_dir = OwnedFolder(shared_folder(spark), "staging")
    try:
        yield lambda df: write_and_read_back(df, staging_dir.location / uuid4().hex)
    finally:
        staging_dir.remove()
