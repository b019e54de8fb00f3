"""Column expressions that split CSV text into records and cells and parse cells into typed values.

Spark's CSV reader maps cells by position, using one header for all files. Parsing the raw text instead allows
each file to have its own header within a single job.
"""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from shelftrace.functions.times import utc_day

# Possessive quantifiers keep matching at linear time and constant stack depth for input of any length.
_RECORD_PATTERN = r'(?:\A\ufeff)?+((?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++)'
_CELL_PATTERN = r'((?:"[^"]*+"?+)*+[^,]*+)(?:,|\z)'
_QUOTE_PATTERN = r'\A"|"("?)'

_NUMBER_PATTERN = r"\A *+([+-]?+)(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?+\d++))? *+\z"
_PLAIN_INTEGER_PATTERN = r"\A-?\d++\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)\z"
_BIGINT_DIGITS = 19


def split_records(text: Column | str) -> Column:
    """Split RFC 4180 text into records, skipping a byte-order mark and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)


def split_cells(record: Column | str) -> Column:
    """Split a record into cells, preserving quotes. The result may have an extra trailing empty cell."""
    has_quotes = F.contains(record, F.lit('"'))
    return F.when(
        has_quotes, F.regexp_extract_all(record, F.lit(_CELL_PATTERN), 1)
    ).otherwise(F.split(record, ","))


def unquote(cell: Column) -> Column:
    """Remove CSV quoting from a cell. Cells that do not start with a quote are returned unchanged."""
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, _QUOTE_PATTERN, "$1")
    ).otherwise(cell)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as the given data type, returning null if it is malformed."""
    return _PARSERS[data_type](cell)


def whole_number(cell: Column) -> Column:
    """Parse an integer exactly from any decimal notation (``7``, ``7.0``, ``1e3``), returning null if invalid.

    The decimal point is shifted in the digit string, since casting via double would corrupt ids above 2**53.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(cell, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    digits = F.regexp_replace(F.concat(integer_part, fraction), r"\A0+", "")
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    width = F.length(digits) - F.length(fraction) + shift
    is_valid_width = width.between(
        F.length(F.btrim(digits, F.lit("0"))), _BIGINT_DIGITS
    )
    return (
        F.when(cell.isNull() | cell.rlike(_PLAIN_INTEGER_PATTERN), cell)
        .when(~cell.rlike(_NUMBER_PATTERN), None)
        .when(digits == "", "0")
        .when(is_valid_width, F.concat(sign, F.rpad(digits, width.cast("int"), "0")))
        .try_cast("long")
    )


def _parse_finite_double(cell: Column) -> Column:
    value = cell.try_cast("double")
    return F.when(cell.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def _parse_boolean(cell: Column) -> Column:
    return F.when(cell.rlike(r"(?i)\A(?:true|false)\z"), cell.try_cast("boolean"))


def _parse_timestamp(cell: Column) -> Column:
    value = cell.try_cast("timestamp")
    return F.when(
        cell.rlike(_TIMESTAMP_PATTERN)
        & F.year(utc_day(value)).between(MINYEAR, MAXYEAR),
        value,
    )


_PARSERS = {
    LongType(): whole_number,
    DoubleType(): _parse_finite_double,
    BooleanType(): _parse_boolean,
    TimestampType(): _parse_timestamp,
    StringType(): lambda cell: cell,
}
