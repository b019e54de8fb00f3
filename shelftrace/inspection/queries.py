"""Inspection queries over the tables in a data folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelftrace.inspection import tables
from shelftrace.plans.build import define_models
from shelftrace.schemas import INPUT_TABLE_SCHEMAS, SNAPSHOT_KEY
from shelftrace.sources.csv_output import read_csv
from shelftrace.sources.datasets import read_snapshots, read_table, get_table_path
from shelftrace.sources.scratch import new_folder

log = logging.getLogger(__name__)

DEPARTMENT_OVERVIEW = """
WITH activity AS (
    SELECT product_id, 'raw_rows' AS measure FROM raw_products
    UNION ALL SELECT product_id, 'untitled' FROM stg_products WHERE title IS NULL
    UNION ALL SELECT product_id, 'multi_offer' FROM fct_price_snapshots WHERE is_multi_offer
    UNION ALL SELECT product_id, 'reviewed' FROM fct_review_snapshots WHERE reviews > 0
    UNION ALL SELECT product_id, 'sold_out' FROM fct_stock_snapshots WHERE NOT in_stock
    UNION ALL SELECT product_id, 'discounted' FROM price_mart WHERE discount_pct > 0
),
per_product AS (SELECT product_id, measure, count(*) AS row_count FROM activity GROUP BY product_id, measure)
SELECT department_name, measure, count(*) AS products, CAST(sum(row_count) AS BIGINT) AS row_count
FROM per_product JOIN dim_products USING (product_id)
WHERE is_current
GROUP BY department_name, measure
"""


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input tables with their exact row and column counts."""
    return tables.summarise_tables(
        {
            name: spark.read.parquet(get_table_path(data_dir, name))
            for name in INPUT_TABLE_SCHEMAS
        }
    )


def table_profile(
    spark: SparkSession, data_dir: str, table: str = "raw_products"
) -> DataFrame:
    """Profile each column of a table: data type, null count and distinct count."""
    return tables.profile(read_table(spark, data_dir, table))


def table_preview(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the first rows of the raw table, ordered by product and crawl time."""
    return tables.preview(read_snapshots(spark, data_dir), limit, SNAPSHOT_KEY)


def export_table_csv(
    spark: SparkSession, data_dir: str, table: str = "raw_products"
) -> DataFrame:
    """Export a table as CSV and read the exported files back into a DataFrame."""
    df = read_table(spark, data_dir, table)
    output_dir = new_folder(spark, "export")
    log.info("exported %d rows to %s", tables.export_csv(df, output_dir), output_dir)
    return read_csv(spark, output_dir, df.schema)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = DEPARTMENT_OVERVIEW
) -> DataFrame:
    """Run SQL that references the raw table and the six models by name. Defaults to a department overview."""
    raw_df = read_snapshots(spark, data_dir)
    return tables.run_sql({"raw_products": raw_df, **define_models(raw_df)}, statement)
