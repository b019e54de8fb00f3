"""Readers for the input tables in a data folder, which holds one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.schemas import INPUT_TABLE_SCHEMAS

RAW_TABLE_BY_TARGET = {"dev": "dev_products", "prod": "raw_products"}
TARGETS = tuple(RAW_TABLE_BY_TARGET)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = INPUT_TABLE_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(get_table_path(data_dir, table_name))
        .to(schema)
    )


def read_snapshots(
    spark: SparkSession, data_dir: str, target: str = "prod"
) -> DataFrame:
    """Read the raw table for a target environment."""
    if target not in RAW_TABLE_BY_TARGET:
        raise ValueError(
            f"unknown target {target!r}; choose one of {', '.join(TARGETS)}"
        )
    return read_table(spark, data_dir, RAW_TABLE_BY_TARGET[target])
