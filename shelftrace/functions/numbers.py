"""Numeric helpers for prices, discounts and strict casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def discount_pct(price: Column, listing_price: Column) -> Column:
    """Return the percentage off the listing price, rounded half-even to one decimal. Negative for a markup."""
    return F.when(
        (listing_price > 0) & (price != 0),
        F.bround((1 - price / listing_price) * 100, 1),
    )


def cents_to_amount(cents: Column) -> Column:
    """Convert integer cents to an exact amount with two decimal places."""
    return (cents.cast("decimal(19,0)") / 100).cast("decimal(16,2)")


def positive_or_null(col_name: str) -> Column:
    """Replace non-positive values with null so that aggregates ignore implausible values."""
    return F.when(F.col(col_name) > 0, F.col(col_name))


def strict_cast(col_name: str, data_type: DataType) -> Column:
    """Cast a column and fail the job if a value does not fit the type, even when ANSI mode is off."""
    target_type = data_type.simpleString()
    error_expr = f"raise_error(concat('{col_name} value ', {col_name}, ' does not fit {target_type}'))"
    return F.expr(
        f"coalesce(try_cast({col_name} AS {target_type}), IF({col_name} IS NULL, NULL, {error_expr}))"
    )
