"""Read and validate the manually maintained lists of categories to crawl."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.functions.csv_text import split_cells, unquote
from shelftrace.schemas import CATEGORIES_SCHEMA, CATEGORY_KEY
from shelftrace.sources.locations import Location


def parse_category_lines(lines: DataFrame) -> DataFrame:
    """Parse ``department,category`` lines, skipping comments and blanks. A malformed line invalidates its list."""

    def clean_cell(cell: Column) -> Column:
        return F.regexp_replace(unquote(cell), r"(?U)\A\s++|(?<!\s)\s++\z", "")

    is_valid = F.size("cells") == 2
    entries = (
        lines.withColumn(
            "cells",
            F.array_remove(F.transform(split_cells("line_text"), clean_cell), ""),
        )
        .filter(~F.get("cells", 0).startswith("#"))
        .select(
            "list_name",
            "line_no",
            *(
                F.when(is_valid, F.get("cells", index)).alias(name)
                for index, name in enumerate(CATEGORY_KEY)
            ),
            is_valid.alias("line_valid"),
        )
    )
    return entries.join(
        entries.groupBy("list_name").agg(F.every("line_valid").alias("list_usable")),
        "list_name",
    )


def create_category_table(
    spark: SparkSession, entries: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Create a category table from entries with ``department_slug``, ``category_slug`` and an optional ``name``."""
    rows = [{**entry, "display_name": entry.get("name")} for entry in entries]
    if incomplete := [
        row for row in rows if not all(row.get(name) for name in CATEGORY_KEY)
    ]:
        raise ValueError(
            f"a category needs a department_slug and a category_slug: {incomplete[0]}"
        )
    arrow_schema = pa.schema([(name, pa.string()) for name in CATEGORIES_SCHEMA.names])
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a category table from a YAML file with a ``categories`` list, or from ``department,category`` lines."""
    file = Location(spark, path)
    if not file.exists():
        raise FileNotFoundError(f"no such category list: {path}")
    text_df = spark.read.text(file.pattern, wholetext=True)
    if path.endswith((".yml", ".yaml")):
        return create_category_table(
            spark, _parse_yaml_entries("".join(row.value for row in text_df.take(1)))
        )
    without_bom = F.btrim("value", F.lit("\ufeff"))
    lines = text_df.select(
        F.posexplode(F.split(without_bom, r"\r?\n")).alias("at", "line_text")
    )
    entries = parse_category_lines(
        lines.withColumns({"list_name": F.lit(path), "line_no": F.col("at") + 1})
    )
    invalid_line_no = (
        entries.filter(~F.col("line_valid")).agg(F.min("line_no")).first()[0]
    )
    if invalid_line_no is not None:
        raise ValueError(
            f"line {invalid_line_no} of {path} is not of the form 'department,category'"
        )
    return entries.withColumn("display_name", F.lit(None)).to(CATEGORIES_SCHEMA)


def _parse_yaml_entries(text: str) -> list[Mapping[str, str]]:
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "reading a YAML category list needs the pyyaml package"
        ) from error
    return (yaml.safe_load(text) or {}).get("categories") or []
