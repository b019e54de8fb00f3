"""Seed a warehouse from an existing raw table and ledger."""

from dataclasses import replace

from pyspark.sql import SparkSession

from shelftrace.load.ledger import ledger_table
from shelftrace.load.raw import raw_table
from shelftrace.session import run_concurrently
from shelftrace.sources.datasets import read_snapshots, read_table
from shelftrace.sources.warehouse import Warehouse


def copy_to_scratch(
    spark: SparkSession, data_dir: str, target: str = "prod"
) -> Warehouse:
    """Copy the ledger and the target's raw table from ``data_dir`` into a new scratch warehouse and return it."""
    warehouse = replace(Warehouse.scratch(spark), target=target)
    run_concurrently(
        spark,
        lambda: raw_table(warehouse).copy_in(read_snapshots(spark, data_dir, target)),
        lambda: ledger_table(warehouse).add(read_table(spark, data_dir, "load_ledger")),
    )
    return warehouse
