"""CSV writers and a matching reader for lossless round trips."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftrace.operators.skew import get_shuffle_partitions
from shelftrace.sources.locations import Location, new_attempt_options, listing_in_bulk

# RFC 4180 quoting in UTF-8. Lines end in LF: with CRLF, Spark would also rewrite line breaks inside fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Fields may contain line breaks, so files are not splittable and each is read by a single task.
_ROWS_PER_FILE = 100_000


def write_csv(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), append: bool = False
) -> None:
    """Write CSV files with headers, never overwriting. An existing folder is an error unless ``append`` is set."""
    writer = df.write.mode("append" if append else "errorifexists").options(
        **_CSV_OPTIONS, **new_attempt_options()
    )
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).partitionBy(*partition_by).csv(
        folder
    )


def append_csv_per_group(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    grouped: bool = False,
) -> None:
    """Append one file per group to its ``partition_by`` subfolder. Partition values must not require escaping.

    Each file is written atomically and omits the ``partition_by`` and ``sort_by`` columns. On a mounted file
    system, tasks write the files directly, because Spark's writer may spawn several processes per file and renames
    every file on the driver. A retried task rewrites the same files.

    Set ``grouped`` to skip the shuffle when no group spans multiple Spark partitions.
    """
    spark = df.sparkSession
    root = Location(spark, folder)
    data_columns = [
        name for name in df.columns if name not in (*partition_by, *sort_by)
    ]
    if not grouped:
        # Cost scales with file count, not bytes, so set the partition count explicitly instead of leaving it to Spark.
        df = df.repartition(get_shuffle_partitions(spark), *partition_by)
    if not root.is_mounted():
        write_csv(
            df.sortWithinPartitions(*partition_by, *sort_by).select(
                *data_columns, *partition_by
            ),
            folder,
            partition_by,
            append=True,
        )
        return
    root_path = root.absolute_path()
    header = ",".join(data_columns)
    file_name = f"part-{uuid4().hex}.csv"

    def concat_lines_by_subfolder(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        """Return each subfolder in a batch with its lines joined into a single chunk."""
        runs = pc.run_end_encode(batch["subfolder"])
        lines = batch["line"]
        line_groups = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
        return zip(
            runs.values.to_pylist(),
            pc.binary_join(line_groups, pa.scalar(b"\n", lines.type)).to_pylist(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_chunks = (
            pair for batch in batches for pair in concat_lines_by_subfolder(batch)
        )
        for subfolder, chunks in groupby(keyed_chunks, itemgetter(0)):
            temp_path = Path(root_path, subfolder, f"_draft-{uuid4().hex}")
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("xb") as file:
                file.write(f"{header}\n".encode())
                file.writelines(chunk + b"\n" for _, chunk in chunks)
            temp_path.replace(temp_path.with_name(file_name))
        return iter(())

    partition_path = F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), name) for name in partition_by)
    )
    record = F.to_csv(F.struct(*data_columns), _CSV_OPTIONS).cast("binary")
    # Sort by hash first, because subfolder paths share a prefix and are slow to compare.
    lines_df = df.select(
        partition_path.alias("subfolder"), record.alias("line"), *sort_by
    )
    sorted_df = lines_df.withColumn(
        "_hash", F.xxhash64("subfolder")
    ).sortWithinPartitions("_hash", "subfolder", *sort_by)
    write_df = sorted_df.select("subfolder", "line").mapInArrow(
        write_partition, "subfolder string"
    )
    write_df.write.format("noop").mode("append").save()
    if not (root / "_SUCCESS").exists():
        (root / "_SUCCESS").write_marker()


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, subfolders: Sequence[str] = ()
) -> DataFrame:
    """Read all or some partitions of ``write_csv`` output. Empty strings are null; malformed records fail the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    root = Location(spark, folder)
    if subfolders:
        reader = reader.option("basePath", folder)
    with listing_in_bulk(spark):
        # By default, the parser treats NUL as a second escape character and drops it before a quote.
        return reader.csv(
            [(root / name).pattern for name in subfolders] or root.pattern,
            charToEscapeQuoteEscaping='"',
        )
