"""SCD Type 2 product dimension."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, TimestampType

from shelftrace.functions.keys import fingerprint
from shelftrace.models.staging import get_staging_schema
from shelftrace.models.versions import (
    BY_CLOSING_WEEK,
    LAST_SEEN,
    VALIDITY_SCHEMA,
    refresh_versions,
    versions,
)
from shelftrace.operators.key_sets import KeyBloomFilter
from shelftrace.operators.sequences import (
    SequenceWindow,
    before,
    previous,
    build_product_timeline,
)
from shelftrace.schemas import SNAPSHOT_KEY, build_schema
from shelftrace.sources.scratch import staging_area
from shelftrace.sources.tables import Table
from shelftrace.sources.warehouse import Warehouse

DIMENSION = "dim_products"

IDENTITY_COLUMNS = ("title", "brand", "slug", "product_url")
CATEGORY_COLUMNS = (
    "department_slug",
    "category_slug",
    "department_name",
    "category_name",
)
TRACKED_COLUMNS = IDENTITY_COLUMNS + CATEGORY_COLUMNS
ATTRIBUTE_COLUMNS = ("tsin", "offer_id", *TRACKED_COLUMNS)

DIMENSION_SCHEMA = build_schema(
    *build_schema(product_key=StringType()),
    *get_staging_schema("product_id", *ATTRIBUTE_COLUMNS),
    *VALIDITY_SCHEMA,
    is_current=BooleanType(),
)
_STORED_SCHEMA = build_schema(*DIMENSION_SCHEMA, **{LAST_SEEN: TimestampType()})


def get_dimension_table(warehouse: Warehouse) -> Table:
    """Return the dimension table. Current versions are stored in a separate partition."""
    return warehouse.table(DIMENSION, _STORED_SCHEMA, BY_CLOSING_WEEK)


def product_dimension(
    snapshots: DataFrame,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    untracked: Literal["least", "last"] = "least",
    timeline: SequenceWindow | None = None,
) -> DataFrame:
    """Build one row per product version. A change in any ``tracked`` attribute starts a new version.

    Untracked attributes take the version's minimum non-null value ("least") or its latest snapshot's value ("last").
    """
    if not tracked or not set(tracked) <= set(ATTRIBUTE_COLUMNS):
        raise ValueError(
            f"tracked columns must be some of {', '.join(ATTRIBUTE_COLUMNS)}"
        )
    untracked_columns = [name for name in ATTRIBUTE_COLUMNS if name not in tracked]
    if untracked == "least":
        versions_df = versions(
            snapshots,
            tracked,
            dict.fromkeys(untracked_columns, F.min),
            timeline=timeline,
        )
    elif untracked == "last":
        timestamped = snapshots.withColumn(
            "last", F.struct("scraped_at", *untracked_columns)
        )
        versions_df = versions(
            timestamped, tracked, {"last": F.max}, timeline=timeline
        ).select("*", "last.*")
    else:
        raise ValueError("untracked must be 'least' or 'last'")
    return _with_surrogate_key(versions_df)


def rebuild_dimension(
    warehouse: Warehouse, snapshots: DataFrame, timeline: SequenceWindow | None = None
) -> None:
    """Rebuild the dimension table from the full snapshot history, which is scanned twice.

    Versions are detected using a 64-bit hash of the tracked columns. The string values are then joined back from
    each version's first snapshot, which avoids shuffling them for most snapshots.
    """
    untracked_columns = [
        name for name in ATTRIBUTE_COLUMNS if name not in TRACKED_COLUMNS
    ]
    tracked_hash = F.xxhash64(
        *TRACKED_COLUMNS, *(F.isnull(name) for name in TRACKED_COLUMNS)
    ).alias("state")
    hashed = snapshots.select(*SNAPSHOT_KEY, *untracked_columns, tracked_hash)
    with staging_area(warehouse.spark) as stage:
        versions_df = stage(
            versions(
                hashed,
                ["state"],
                dict.fromkeys(untracked_columns, F.min),
                timeline=timeline,
            ).drop("state")
        )
        version_key = ["product_id", "valid_from"]
        candidates = KeyBloomFilter.of(versions_df.select(*version_key)).candidates(
            snapshots.withColumnRenamed("scraped_at", "valid_from")
        )
        attributes = candidates.select(
            F.struct(*version_key).alias("start"), *TRACKED_COLUMNS
        ).dropDuplicates(["start"])
        get_dimension_table(warehouse).overwrite(
            _with_surrogate_key(
                versions_df.withColumn("start", F.struct(*version_key)).join(
                    attributes, "start"
                )
            )
        )


def refresh_dimension(warehouse: Warehouse, history: Table, batch: DataFrame) -> None:
    """Apply a batch of new, late or corrected snapshots to the dimension. ``history`` must already contain them."""
    refresh_versions(get_dimension_table(warehouse), history, batch, product_dimension)


def read_dimension(warehouse: Warehouse) -> DataFrame:
    """Read the dimension table without the internal ``LAST_SEEN`` column."""
    return get_dimension_table(warehouse).read().drop(LAST_SEEN)


def flag_attribute_changes(
    snapshots: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return a hash of the tracked attributes, a change flag and a version number for each snapshot."""
    timeline = build_product_timeline(snapshots)
    hashed = timeline.distinct(
        snapshots.select(*SNAPSHOT_KEY, fingerprint(*tracked).alias("product_hash"))
    )
    is_change = (~F.col("last.product_hash").eqNullSafe(F.col("product_hash"))).cast(
        "int"
    )
    flagged = timeline.scan(hashed, last=previous("product_hash")).withColumn(
        "is_change", is_change
    )
    version_number = F.coalesce("changes_before", F.lit(0)) + F.col("is_change")
    return timeline.scan(flagged, changes_before=before(F.sum, "is_change")).select(
        *SNAPSHOT_KEY,
        "product_hash",
        "is_change",
        version_number.alias("version_number"),
    )


def summarize_change_causes(
    snapshots: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Count new versions and affected products for each combination of changed tracked attributes."""
    timeline = build_product_timeline(snapshots)
    runs = timeline.runs(
        timeline.thinned(snapshots), tracked, {}, with_next=["scraped_at", *tracked]
    )
    changed_columns = [
        F.expr(f"IF({name} <=> next_{name}, NULL, '{name}')") for name in tracked
    ]
    return (
        runs.filter(F.col("next_scraped_at").isNotNull())
        .groupBy(F.concat_ws(",", *changed_columns).alias("changed_columns"))
        .agg(
            F.count("*").alias("versions"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def _with_surrogate_key(versions_df: DataFrame) -> DataFrame:
    product_key = fingerprint("product_id", F.unix_micros("valid_from"))
    keyed = versions_df.withColumns(
        {"product_key": product_key, "is_current": F.col("valid_to").isNull()}
    )
    return keyed.select(*_STORED_SCHEMA.names)
