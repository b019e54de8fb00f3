"""Select one row per group with an aggregate, so partial aggregation reduces the data before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_last_per_group(
    df: DataFrame, key_cols: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Return the entire last row of each group by ``order_cols``, including any null values."""
    return _select_row_per_group(df, key_cols, order_cols, F.max_by)


def get_first_per_group(
    df: DataFrame, key_cols: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Return the entire first row of each group by ``order_cols``, including any null values."""
    return _select_row_per_group(df, key_cols, order_cols, F.min_by)


def _select_row_per_group(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    agg_fn: Callable,
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in key_cols))
    selected_df = df.groupBy(*key_cols).agg(
        agg_fn(value_struct, F.struct(*order_cols)).alias("_row")
    )
    return selected_df.select(*key_cols, "_row.*").select(*df.columns)
