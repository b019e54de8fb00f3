"""Table locations for a target environment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shelftrace.sources.datasets import TARGETS, get_table_path
from shelftrace.sources.locations import Location
from shelftrace.sources.scratch import new_folder
from shelftrace.sources.tables import Partitioning, Table


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``<root>/<target>``. The layout matches a data directory, so reports can run against it."""

    spark: SparkSession
    root: str
    target: str = "prod"

    def __post_init__(self) -> None:
        if self.target not in TARGETS:
            raise ValueError(
                f"unknown target {self.target!r}; choose one of {', '.join(TARGETS)}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse in the cluster's shared directory."""
        return cls(spark, new_folder(spark, "warehouse"))

    @property
    def folder(self) -> Location:
        """The directory that contains the target's tables."""
        return Location(self.spark, self.root) / self.target

    def table(
        self,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        cluster_by: tuple[str, ...] = (),
    ) -> Table:
        """Return the named table for this target. The table need not exist yet."""
        return Table(
            Location(self.spark, get_table_path(self.folder.path, name)),
            schema,
            partitioning,
            cluster_by,
        )
