"""Shared SQL fragments for each package's ``sql`` module.

Those modules define reference queries in plain DuckDB SQL over the input tables, and are not optimized for scale.
No job runs them: they document the expected results, and the tests compare the Spark jobs against them.
"""

from shelftrace.schemas import SCRAPED_SCHEMA

SCRAPED_COLUMNS = ", ".join(SCRAPED_SCHEMA.names)


def day(timestamp: str = "scraped_at") -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def hours_between(start: str, end: str) -> str:
    """Return SQL for the fractional hours between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) / 3600e6"


def cast_to_decimals(*columns: str) -> str:
    """Return a select list that casts the columns to the staging model's decimal type."""
    return ", ".join(
        f"{name}::DECIMAL(38, 9) AS {name.rpartition('.')[2]}" for name in columns
    )


def qualify_first_row(partition_by: str, order_by: str = "scraped_at DESC") -> str:
    """Return a QUALIFY clause that keeps the first row per group in the given sort order."""
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


DAY = day()
WEEK = f"date_trunc('week', {DAY})::DATE"
SNAPSHOTS = "(SELECT DISTINCT * FROM raw_products)"
PRICED_SNAPSHOTS = "(SELECT DISTINCT * FROM raw_products WHERE price_min > 0)"
TIMELINE_WINDOW = "WINDOW timeline AS (PARTITION BY product_id ORDER BY scraped_at)"
DEDUPLICATED_STAGED = f"""(
    SELECT * FROM staged_products {qualify_first_row("product_id, scraped_at", "_loaded_at DESC, _source_file DESC")}
)"""


def build_upsert_sql(source: str, target: str = "raw_products") -> str:
    """Return a subquery for the raw table ``target`` after upserting ``source``, which must have one row per key."""
    return f"""(
        SELECT * FROM {target} ANTI JOIN {source} USING (product_id, scraped_at)
        UNION ALL SELECT * FROM {source}
    )"""


def runs(snapshots: str, state_expr: str) -> str:
    """Return a subquery that adds ``run`` to distinct snapshots, numbering a product's runs of equal state from 1."""
    return f"""(
        SELECT *, (sum(starts_run) OVER timeline)::BIGINT AS run
        FROM (
            SELECT *, (lag([{state_expr}]) OVER timeline IS DISTINCT FROM [{state_expr}])::INT AS starts_run
            FROM {snapshots} {TIMELINE_WINDOW}
        ) {TIMELINE_WINDOW}
    )"""
