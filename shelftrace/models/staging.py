"""Staging model that casts the raw table to warehouse types."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegerType, StructType

from shelftrace.functions.numbers import strict_cast
from shelftrace.schemas import RAW_SCHEMA, STAR_COLUMNS, build_schema

STAGING_VIEW = "stg_products"

_TYPE_OVERRIDES = {
    **dict.fromkeys(
        ["price_min", "price_max", "listing_price", "discount_pct", "rating"],
        DecimalType(38, 9),
    ),
    **dict.fromkeys(["reviews", *STAR_COLUMNS], IntegerType()),
}


def get_staging_schema(*columns: str) -> StructType:
    """Return the staging schema for the given columns."""
    return build_schema(
        **{
            name: _TYPE_OVERRIDES.get(name, RAW_SCHEMA[name].dataType)
            for name in columns
        }
    )


def build_staging_model(raw_df: DataFrame) -> DataFrame:
    """Cast prices and ratings to decimals and counts to 32-bit integers. An out-of-range value fails the job."""
    return raw_df.withColumns(
        {
            name: strict_cast(name, dtype)
            for name, dtype in _TYPE_OVERRIDES.items()
            if name in raw_df.columns
        }
    )


def create_staging_view(raw_df: DataFrame) -> DataFrame:
    """Build the staging model, register it as a temporary view and return it."""
    staging_df = build_staging_model(raw_df)
    staging_df.select(*RAW_SCHEMA.names).createOrReplaceTempView(STAGING_VIEW)
    return staging_df
