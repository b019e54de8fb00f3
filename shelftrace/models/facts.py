"""Price, review and stock fact tables, with one row per snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelftrace.functions.times import utc_day
from shelftrace.models.staging import get_staging_schema
from shelftrace.operators.merge import find_matching_rows, upsert
from shelftrace.schemas import SNAPSHOT_KEY, STAR_COLUMNS, build_schema
from shelftrace.sources.tables import BY_SCRAPE_DATE, Table
from shelftrace.sources.warehouse import Warehouse

PRICE_FACT = "fct_price_snapshots"
REVIEW_FACT = "fct_review_snapshots"
STOCK_FACT = "fct_stock_snapshots"

FACT_SCHEMAS = {
    PRICE_FACT: get_staging_schema(
        *SNAPSHOT_KEY,
        "price_min",
        "price_max",
        "listing_price",
        "pretty_price",
        "discount_pct",
        "is_multi_offer",
    ),
    REVIEW_FACT: get_staging_schema(
        "product_id", "rating", "reviews", *STAR_COLUMNS, "scraped_at"
    ),
    STOCK_FACT: get_staging_schema(
        "product_id", "in_stock", "stock_status", "is_preorder", "scraped_at"
    ),
}


def get_fact_table(warehouse: Warehouse, name: str) -> Table:
    """Return the named fact table from ``FACT_SCHEMAS``, partitioned by scrape date."""
    return warehouse.table(name, FACT_SCHEMAS[name], BY_SCRAPE_DATE)


def get_keyed_fact_table(warehouse: Warehouse, name: str) -> Table:
    """Return the fact table variant maintained by ``merge_by_key``, which has an extra ``arrival`` column."""
    return warehouse.table(
        f"{name}_by_key",
        build_schema(*FACT_SCHEMAS[name], arrival=StringType()),
        BY_SCRAPE_DATE,
    )


def high_water_mark(fact: Table) -> Column:
    """Return the maximum stored ``scraped_at`` as a literal column, or null if the table is empty.

    Partitions are scanned newest first until one has rows, because a refresh can leave an empty partition directory.
    """
    daily_maxima = (
        fact.read([day]).agg(F.unix_micros(F.max("scraped_at"))).first()[0]
        for day in fact.partitions()[::-1]
    )
    max_micros = next((value for value in daily_maxima if value is not None), None)
    return F.timestamp_micros(F.lit(max_micros).cast("long"))


def rebuild(fact: Table, staging: DataFrame) -> None:
    """Overwrite a fact table with all snapshots. Input from the partitioned raw table needs no shuffle."""
    fact.overwrite(staging, grouped=BY_SCRAPE_DATE.name in staging.columns)


def append_newer(fact: Table, staging: DataFrame) -> None:
    """Append snapshots newer than the high-water mark, or load all snapshots on the first run.

    Late-arriving and corrected snapshots are skipped, and a table that was built empty stays empty. ``merge_by_key``
    has neither limitation. Older partitions are pruned when ``staging`` has the raw table's partition column.
    """
    fact.recover()
    if not fact.is_built():
        rebuild(fact, staging)
        return
    watermark = high_water_mark(fact)
    if BY_SCRAPE_DATE.name in staging.columns:
        staging = staging.filter(F.col(BY_SCRAPE_DATE.name) >= utc_day(watermark))
    fact.append(staging.filter(F.col("scraped_at") > watermark))


def initialize_keyed_fact(fact: Table, staging: DataFrame) -> None:
    """Overwrite a keyed fact table with deduplicated snapshots, setting ``arrival`` to 'kept'."""
    fact.overwrite(
        staging.dropDuplicates(SNAPSHOT_KEY).withColumn("arrival", F.lit("kept"))
    )


def merge_by_key(fact: Table, staging: DataFrame) -> None:
    """Upsert snapshots of any age into a keyed fact table. ``staging`` must have one row per key.

    ``arrival`` is 'replaced' for existing keys, 'late' for new keys at or before the high-water mark, else 'new'.
    """
    fact.recover()
    existing_keys = find_matching_rows(fact, staging, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY, F.lit(True).alias("is_known")
    )
    arrival = (
        F.when(F.col("is_known"), "replaced")
        .when(F.col("scraped_at") <= high_water_mark(fact), "late")
        .otherwise("new")
    )
    upsert(
        fact,
        staging.join(existing_keys, SNAPSHOT_KEY, "left").withColumn(
            "arrival", arrival
        ),
        SNAPSHOT_KEY,
    )
