"""Read files as a stream and run a checkpointed ``foreachBatch`` handler over it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelftrace.sources.locations import Location, stream_options
from shelftrace.sources.warehouse import Warehouse

FILES_PER_BATCH = 1_000


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet directory or single file, with at most ``files_per_batch`` files per micro-batch."""
    source = Location(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"no such file or folder: {path}")
    # The file source only accepts a single file as a glob pattern, so wrap its name in braces.
    parent_dir, separator, name = source.pattern.rpartition("/")
    pattern = (
        source.pattern if source.is_folder() else f"{parent_dir}{separator}{{{name}}}"
    )
    reader = spark.readStream.schema(schema).options(
        **stream_options(files_per_batch), recursiveFileLookup=True
    )
    return reader.parquet(pattern)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: ``prepare`` is a stateless transformation, and ``apply`` writes each resulting micro-batch."""

    name: str
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Warehouse, DataFrame], None]

    def run(
        self, warehouse: Warehouse, stream_df: DataFrame, follow: str | None = None
    ) -> None:
        """Process all new data since the last run and return, or keep running with ``follow`` as trigger interval."""
        trigger = {"processingTime": follow} if follow else {"availableNow": True}
        query = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(warehouse, batch_df)
            )
            .option(
                "checkpointLocation", (warehouse.folder / "progress" / self.name).path
            )
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
