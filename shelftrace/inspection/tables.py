"""Utilities to summarise, profile, preview, export and query any table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelftrace.sources.csv_output import write_csv


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact row count and top-level column count of each table."""
    count_dfs = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def profile(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, data type and exact row, null and distinct counts, using a single scan.

    The table is unpivoted with one value column per data type, so values are compared in their original type.
    """
    fields = df.schema.fields
    data_types = list(dict.fromkeys(field.dataType for field in fields))
    value_cols = [f"slot_{i}" for i in range(len(data_types))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(i),
                *(
                    f"column_{i}" if data_type == field.dataType else "NULL"
                    for data_type in data_types
                ),
            ]
        )
        for i, field in enumerate(fields)
    )
    value_counts_df = (
        df.toDF(*(f"column_{i}" for i in range(len(fields))))
        .selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (at, {', '.join(value_cols)})"
        )
        .groupBy("at", *value_cols)
        .agg(F.count("*").alias("rows"))
    )
    is_null = F.expr(" AND ".join(f"{col_name} IS NULL" for col_name in value_cols))
    stats_df = value_counts_df.groupBy("at").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_null, F.col("rows"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )
    column_metadata = F.arrays_zip(
        F.lit(df.columns).alias("name"),
        F.lit([field.dataType.simpleString() for field in fields]).alias("type"),
    )
    columns_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(column_metadata).alias("at", "column")
    )
    return (
        columns_df.join(stats_df, "at", "left")
        .fillna(0)
        .select(
            F.col("column.name").alias("column_name"),
            (F.col("at") + 1).alias("ordinal"),
            F.col("column.type").alias("data_type"),
            "row_count",
            "null_count",
            "distinct_count",
        )
    )


def preview(df: DataFrame, limit: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, or arbitrary rows if no sort columns are given."""
    return (df.orderBy(*order_by) if order_by else df).limit(limit)


def export_csv(df: DataFrame, output_dir: str) -> int:
    """Write a DataFrame as CSV to a new directory and return the row count observed during the write."""
    observation = Observation()
    write_csv(df.observe(observation, F.count("*").alias("rows")), output_dir)
    return observation.get["rows"]


def run_sql(tables: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register the tables as temporary views by name and run a Spark SQL statement against them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return next(iter(tables.values())).sparkSession.sql(statement)
