"""Tests for column expressions, using hand-picked values and Python's standard library as a reference."""

import csv
import io
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, TimestampType

from shelftrace.functions.csv_text import (
    parse_cell,
    split_cells,
    split_records,
    unquote,
    whole_number,
)
from shelftrace.functions.keys import fingerprint
from shelftrace.functions.numbers import cents_to_amount, discount_pct, strict_cast
from shelftrace.functions.text import folded, slugify, words
from shelftrace.functions.times import utc_day, utc_stamp, utc_week


def apply(spark, function, *columns):
    """Apply a column function to the given columns of values and return the results as a list."""
    df = spark.createDataFrame(
        pa.table({f"c{index}": list(column) for index, column in enumerate(columns)})
    )
    return df.select(function(*map(F.col, df.columns))).toArrow().column(0).to_pylist()


def assert_maps(spark, function, expected):
    assert dict(zip(expected, apply(spark, function, expected))) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_utc_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        datetime(2026, 3, 8, 23, 59, 59, 999999, UTC),
        datetime(2026, 3, 9, tzinfo=UTC),
        datetime(1969, 12, 31, 2, 3, 4, 5, UTC),
    ]
    assert apply(spark, utc_day, timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]
    assert apply(spark, utc_week, timestamps) == [
        date(2026, 3, 2),
        date(2026, 3, 9),
        date(1969, 12, 29),
    ]
    assert apply(spark, utc_stamp, timestamps) == [
        timestamp.strftime("%Y%m%d_%H%M%S") for timestamp in timestamps
    ]


def test_text_normalization_and_tokenization(spark):
    assert_maps(
        spark,
        slugify,
        {"Flat Screen TV's": "flat_screen_tvs", "(Café / Tea)": "caf_tea", "限定": ""},
    )
    assert_maps(spark, folded, {" ÉBÈNE ": "ébène", "  ": None, "NA": "na", None: None})
    assert_maps(
        spark,
        words,
        {"Red, red 4x4-Größe": ["red", "4x4", "gr", "e"], "\u212a": [], None: []},
    )


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("a:", "b"),
        ("a", ":b"),
        ("", ""),
        (None, None),
    ]
    hashes = apply(spark, fingerprint, *zip(*pairs))
    assert len(set(hashes)) == len(pairs)
    assert {len(digest) for digest in hashes} == {32}


def test_discount_rounds_half_to_even_and_requires_positive_prices(spark):
    prices = [
        (375.0, 400.0),
        (325.0, 400.0),
        (120.0, 100.0),
        (0.0, 9.0),
        (5.0, 0.0),
        (5.0, -1.0),
        (None, 9.0),
    ]
    assert apply(spark, discount_pct, *zip(*prices)) == [
        6.2,
        18.8,
        -20.0,
        None,
        None,
        None,
        None,
    ]


def test_cents_convert_to_exact_decimal_amounts(spark):
    amounts = {
        -5: Decimal("-0.05"),
        9_999_999_999_999_999: Decimal("99999999999999.99"),
        None: None,
    }
    assert_maps(spark, cents_to_amount, amounts)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_raises_on_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="id value 2147483648 does not fit int"):
        spark.range(2**31 - 1, 2**31 + 1).select(
            strict_cast("id", IntegerType())
        ).collect()


def test_integer_parsing_is_exact_for_decimal_and_scientific_notation(spark):
    valid_cases = {
        "7.0": 7,
        " 12.00 ": 12,
        "1e3": 1000,
        "+5": 5,
        "-0.0": 0,
        "007": 7,
        "0.050E2": 5,
        "1200e-2": 12,
        "0e99999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "-9.223372036854775808e18": -(2**63),
    }
    invalid_inputs = [
        "123.5",
        "1.0000000000000000000000001",
        "9223372036854775808",
        "1e19",
        "1e99999999999",
        "1e-1",
    ]
    invalid_inputs += [
        "abc",
        "1 2",
        "1,000",
        "0x10",
        "\u0663",
        "7\n",
        ".",
        "e3",
        "-",
        " ",
        None,
    ]
    assert_maps(spark, whole_number, valid_cases | dict.fromkeys(invalid_inputs))


@pytest.mark.parametrize(
    ("kind", "good", "junk"),
    [
        (
            DoubleType(),
            {" -1.5e2 ": -150.0, "3": 3.0},
            ["NaN", "Infinity", "1e999", "1d", "1,5", "0x1p3"],
        ),
        (BooleanType(), {"TRUE": True, "fAlse": False}, ["t", "yes", "1", " true"]),
        (
            TimestampType(),
            {
                "2026-04-29T02:00:00.1234567+02:00": datetime(
                    2026, 4, 29, 0, 0, 0, 123456, UTC
                )
            },
            [
                "2026-02-29T00:00:00Z",
                "2026-04-29T00:00:00",
                "2026-04-29 00:00:00Z",
                "2026-04-29T25:00:00Z",
            ]
            + ["0000-01-01T00:00:00Z", "9999-12-31T23:00:00-02:00"],
        ),
    ],
)
def test_parse_cell_requires_valid_format_for_data_type(spark, kind, good, junk):
    assert_maps(spark, lambda cell: parse_cell(cell, kind), good | dict.fromkeys(junk))


def parsed(text):
    return F.transform(
        split_records(text),
        lambda record: F.slice(F.transform(split_cells(record), unquote), 1, 3),
    )


def test_csv_parsing_round_trips_python_csv_writer_output(spark):
    rng = Random(1)
    tables = [
        [
            [
                "".join(rng.choices('a ,"\r\n\\é\0', k=rng.randrange(6)))
                for _ in range(3)
            ]
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    tables.append([['"x,\n' * 200_000, "y" * 500_000, ""]])
    csv_texts = []
    for rows in tables:
        buffer = io.StringIO(newline="")
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(rows)
        csv_texts.append(rng.choice(["", "\ufeff", "\n\r\n"]) + buffer.getvalue())
    assert apply(spark, parsed, csv_texts) == tables
