"""Daily price indexes per category that control for assortment churn."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.analytics.snapshots import daily_listings, filter_valid_prices

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELL_KEY = ["category_slug", "day", "other_day"]
_SUM_COLUMNS = ["products", "weight", "deviation"]


def chained_index(snapshots: DataFrame) -> DataFrame:
    """Compute a chained Jevons index, linking each day to the previous one using products priced on both.

    Both windows have at most one row per day in each partition: one covers a product's days, the other daily aggregates.
    """
    product_window = Window.partitionBy("category_slug", "product_id").orderBy(
        "scrape_date"
    )
    log_ratios = daily_listings(
        filter_valid_prices(snapshots), "price_min"
    ).withColumns(
        {
            "last_day": F.lag("scrape_date").over(product_window),
            "log_ratio": F.log(
                F.col("price_min") / F.lag("price_min").over(product_window)
            ),
        }
    )
    daily_stats = (
        log_ratios.groupBy("category_slug", "scrape_date", "last_day")
        .agg(F.count("*").alias("matched"), F.avg("log_ratio").alias("log_link"))
        .groupBy("category_slug", "scrape_date")
        .agg(F.max(F.struct("last_day", "matched", "log_link")).alias("most_recent"))
    )
    category_window = Window.partitionBy("category_slug").orderBy("scrape_date")
    is_linked = F.col("most_recent.last_day") == F.lag("scrape_date").over(
        category_window
    )
    links = daily_stats.withColumns(
        {
            name: F.when(is_linked, F.col("most_recent")[name]).otherwise(0)
            for name in ("matched", "log_link")
        }
    )
    return links.select(
        "category_slug",
        "scrape_date",
        "matched",
        F.exp("log_link").alias("link"),
        (100 * F.exp(F.sum("log_link").over(category_window))).alias("price_index"),
    )


def fixed_effects_index(snapshots: DataFrame) -> DataFrame:
    """Compute a time-product-dummy index by least-squares regression of log price on day and product fixed effects.

    Demeaning by product eliminates the product effects and leaves one normal equation per day. Partial sums for
    these equations are computed within each partition. A single task per category then solves a days-by-days
    system whose size is independent of the number of products.
    """
    price = F.struct(
        F.unix_date("scrape_date").alias("day"), F.log("price_min").alias("log")
    )
    histories = (
        daily_listings(filter_valid_prices(snapshots), "price_min")
        .groupBy("category_slug", "product_id")
        .agg(F.collect_list(price).alias("prices"))
        .select(
            "category_slug",
            F.col("prices.day").alias("days"),
            F.col("prices.log").alias("log_prices"),
        )
    )
    partial_sums = histories.mapInPandas(
        _accumulate_normal_equations,
        "category_slug string, day int, other_day int, products bigint, weight double, deviation double",
    )
    equations = partial_sums.groupBy(*_CELL_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    day_effects = equations.groupBy("category_slug").applyInPandas(
        _solve_day_effects,
        "category_slug string, day int, products bigint, effect double",
    )
    return day_effects.select(
        "category_slug",
        F.date_from_unix_date("day").alias("scrape_date"),
        "products",
        (100 * F.exp("effect")).alias("price_index"),
    )


def _accumulate_normal_equations(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield partial sums per category and day pair, weighting each product priced on both by 1 / its day count.

    Diagonal cells also hold the day's product count and its sum of log prices demeaned by product.
    """
    for batch in batches:
        for category, histories in batch.groupby("category_slug"):
            day_counts = histories["days"].map(len).to_numpy()
            product_idx = np.repeat(np.arange(len(day_counts)), day_counts)
            days, day_idx = np.unique(
                np.concatenate(histories["days"].to_list()), return_inverse=True
            )
            log_price = np.concatenate(histories["log_prices"].to_list())
            deviation = np.bincount(
                day_idx,
                log_price
                - (np.bincount(product_idx, log_price) / day_counts)[product_idx],
            )
            is_priced = np.zeros((len(day_counts), len(days)))
            is_priced[product_idx, day_idx] = 1
            weight = (is_priced.T / day_counts) @ is_priced
            row_idx, col_idx = np.nonzero(np.triu(weight))
            yield pd.DataFrame(
                {
                    "category_slug": category,
                    "day": days[row_idx],
                    "other_day": days[col_idx],
                    "products": np.where(
                        row_idx == col_idx, np.bincount(day_idx)[row_idx], 0
                    ),
                    "weight": weight[row_idx, col_idx],
                    "deviation": np.where(row_idx == col_idx, deviation[row_idx], 0.0),
                }
            )


def _solve_day_effects(cells: pd.DataFrame) -> pd.DataFrame:
    """Solve one category's day effects. The first day is fixed at 0; days not connected to it by products get NaN."""
    diagonal = cells[cells["day"] == cells["other_day"]].sort_values("day")
    row_idx, col_idx = (
        np.searchsorted(diagonal["day"], cells[name]) for name in ("day", "other_day")
    )
    weight = np.zeros((len(diagonal), len(diagonal)))
    weight[row_idx, col_idx] = weight[col_idx, row_idx] = cells["weight"]

    is_connected = frontier = np.arange(len(diagonal)) == 0
    while frontier.any():
        frontier = weight[frontier].any(axis=0) & ~is_connected
        is_connected = is_connected | frontier

    free_idx = np.flatnonzero(is_connected)[1:]
    normal_matrix = (np.diag(diagonal["products"].to_numpy()) - weight)[
        np.ix_(free_idx, free_idx)
    ]
    effect = np.where(is_connected, 0.0, np.nan)
    effect[free_idx] = np.linalg.solve(
        normal_matrix, diagonal["deviation"].to_numpy()[free_idx]
    )
    return diagonal[["category_slug", "day", "products"]].assign(effect=effect)
