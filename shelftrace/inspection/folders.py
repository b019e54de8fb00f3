"""Table discovery for data folders and warehouse targets."""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.models.staging import STAGING_VIEW, build_staging_model
from shelftrace.plans.build import MODEL_SCHEMAS
from shelftrace.schemas import INPUT_TABLE_SCHEMAS
from shelftrace.sources.locations import Location

_DECLARED_SCHEMAS = {**INPUT_TABLE_SCHEMAS, **MODEL_SCHEMAS}


def discover_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load each ``<name>.parquet`` table in a folder, adding the staging model if the raw table is present.

    A table without a declared schema is skipped until it has a data file to infer the schema from.
    """
    tables = {}
    for location in Location(spark, folder).glob("*.parquet"):
        name = location.name.removesuffix(".parquet")
        if name in _DECLARED_SCHEMAS:
            tables[name] = (
                spark.read.schema(_DECLARED_SCHEMAS[name])
                .parquet(location.pattern)
                .to(_DECLARED_SCHEMAS[name])
            )
        elif not location.is_folder() or location.glob("[^_.]*"):
            tables[name] = spark.read.parquet(location.pattern)
    if not tables:
        raise FileNotFoundError(f"no tables in {folder}")
    if "raw_products" in tables:
        tables[STAGING_VIEW] = build_staging_model(tables["raw_products"])
    return tables
