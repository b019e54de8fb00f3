"""Parse CSV records into cells, map them to columns by header name and cast them to the schema's types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType

from shelftrace.functions.csv_text import parse_cell, split_cells, unquote, whole_number
from shelftrace.functions.evaluation import evaluate_once
from shelftrace.functions.text import null_if_empty
from shelftrace.schemas import SCRAPED_SCHEMA, SNAPSHOT_KEY
from shelftrace.sources.inbox import repartition_in_blocks

_NON_STRING_TYPES = list(
    dict.fromkeys(
        field.dataType for field in SCRAPED_SCHEMA if field.dataType != StringType()
    )
)


def with_parsed_cells(records: DataFrame) -> DataFrame:
    """Add ``cells``: the scraped columns as strings in schema order, null where empty or missing."""
    ordered_cells = F.transform(
        "positions", lambda position: F.get("_quoted", position - 1)
    )
    return (
        repartition_in_blocks(records)
        .withColumn("_quoted", evaluate_once(split_cells("record")))
        .withColumn(
            "cells",
            evaluate_once(
                F.transform(F.transform(ordered_cells, unquote), null_if_empty)
            ),
        )
        .drop("_quoted")
    )


def cells_to_columns() -> list[Column]:
    """Return expressions that expand ``cells`` into one string column per scraped field."""
    return [
        F.expr(f"cells[{index}] AS {name}")
        for index, name in enumerate(SCRAPED_SCHEMA.names)
    ]


def parse_cells_by_header(records: DataFrame) -> DataFrame:
    """Parse each data record into the scraped columns as strings, using its file's header to locate them."""
    return with_parsed_cells(records.filter(F.col("record_no") > 0)).select(
        "file_path", "record_no", *cells_to_columns()
    )


def with_typed_columns(records: DataFrame) -> DataFrame:
    """Add ``cells``, the typed scraped columns, and ``faulty``: the indices of invalid cells.

    A cell is invalid if it cannot be parsed as its column's type, or is part of the key and empty.
    """
    # Convert all cells of the same type together so that each conversion appears only once in the query plan.
    converted = F.struct(
        *(
            _converted(data_type).alias(data_type.simpleString())
            for data_type in _NON_STRING_TYPES
        )
    )
    value_exprs, validation_exprs = [], []
    for index, field in enumerate(SCRAPED_SCHEMA):
        value_expr = f"cells[{index}]"
        if field.dataType in _NON_STRING_TYPES:
            is_required = (
                "true" if field.name in SNAPSHOT_KEY else f"{value_expr} IS NOT NULL"
            )
            value_expr = f"_converted.{field.dataType.simpleString()}[{_get_column_indices(field.dataType).index(index)}]"
            validation_exprs.append(
                f"IF({is_required} AND {value_expr} IS NULL, {index}, -1)"
            )
        value_exprs.append(f"{value_expr} AS {field.name}")
    invalid_indices_expr = (
        f"array_remove(array({', '.join(validation_exprs)}), -1) AS faulty"
    )
    typed = with_parsed_cells(records).withColumn(
        "_converted", evaluate_once(converted)
    )
    return typed.selectExpr(
        *records.columns, "cells", *value_exprs, invalid_indices_expr
    )


def find_integer_repairs(records: DataFrame) -> DataFrame:
    """Return non-canonical cells in integer columns, with a ``repaired`` value for those that are whole numbers."""
    cells = parse_cells_by_header(records).unpivot(
        ["file_path", "record_no"],
        [SCRAPED_SCHEMA.names[i] for i in _get_column_indices(LongType())],
        "column_name",
        "cell",
    )
    is_canonical = (
        F.col("cell").try_cast("long").cast("string").eqNullSafe(F.col("cell"))
    )
    return cells.filter(~is_canonical).withColumn(
        "repaired", whole_number(F.col("cell"))
    )


def _converted(data_type: DataType) -> Column:
    cells = F.array(
        *(F.expr(f"cells[{index}]") for index in _get_column_indices(data_type))
    )
    return F.transform(cells, lambda cell: parse_cell(cell, data_type))


def _get_column_indices(data_type: DataType) -> list[int]:
    return [
        index
        for index, field in enumerate(SCRAPED_SCHEMA)
        if field.dataType == data_type
    ]
