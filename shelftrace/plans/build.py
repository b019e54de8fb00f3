"""Build a target's six models in dependency order, optionally gated by data quality tests."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from shelftrace.functions.times import utc_day
from shelftrace.models.dimension import (
    DIMENSION,
    DIMENSION_SCHEMA,
    get_dimension_table,
    product_dimension,
    read_dimension,
    rebuild_dimension,
)
from shelftrace.models.facts import (
    FACT_SCHEMAS,
    PRICE_FACT,
    append_newer,
    get_fact_table,
    rebuild,
)
from shelftrace.models.mart import (
    MART,
    MART_SCHEMA,
    build_mart_from_staging,
    get_mart_table,
    rebuild_mart,
)
from shelftrace.models.staging import (
    STAGING_VIEW,
    build_staging_model,
    create_staging_view,
)
from shelftrace.models.versions import LAST_SEEN, OPEN_END_DATE
from shelftrace.operators.sequences import SequenceWindow, build_product_timeline
from shelftrace.quality.rules import Models, run_rules
from shelftrace.quality.suites import SUITES
from shelftrace.schemas import build_schema
from shelftrace.session import run_concurrently
from shelftrace.sources.tables import Table
from shelftrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Models in the same layer are written concurrently. Each model maps to its upstream dependencies.
LAYERS = (
    {STAGING_VIEW: []},
    dict.fromkeys([DIMENSION, *FACT_SCHEMAS], [STAGING_VIEW]),
    {MART: [DIMENSION, PRICE_FACT]},
)
MODEL_SCHEMAS = {DIMENSION: DIMENSION_SCHEMA, **FACT_SCHEMAS, MART: MART_SCHEMA}
STORED_MODELS = tuple(MODEL_SCHEMAS)

_TEST_RESULTS_SCHEMA = build_schema(
    model=StringType(),
    column_name=StringType(),
    rule=StringType(),
    failures=LongType(),
    status=StringType(),
)


@dataclass(frozen=True)
class WarehouseBuild:
    """A build of a warehouse's models from a raw table.

    The dimension and the mart are overwritten. Fact tables are appended to unless ``full_refresh`` is set.
    """

    warehouse: Warehouse
    raw: DataFrame
    full_refresh: bool = False

    def run(self) -> None:
        """Write all models without testing them."""
        for layer in LAYERS:
            self._write(list(layer))

    def run_gated(self) -> dict[str, str]:
        """Write and test each layer in turn, leaving models downstream of a failure unchanged.

        Returns each model's status: 'pass', 'fail' or 'skipped'. Individual test results are written to the
        table returned by ``get_test_results_table``.
        """
        statuses: dict[str, str] = {}
        # Test staging on the raw values, because its casts could hide an invalid value by rounding, or fail on it.
        models = {STAGING_VIEW: self.raw}
        results: list[Row] = []
        for layer in LAYERS:
            runnable = [
                name
                for name, dependencies in layer.items()
                if all(statuses[dep] == "pass" for dep in dependencies)
            ]
            if runnable:
                self._write(runnable)
                models |= {
                    name: read_model(self.warehouse, name)
                    for name in runnable
                    if name in STORED_MODELS
                }
                results += run_rules(
                    models, {name: SUITES[name] for name in runnable}
                ).collect()
            failed = {result.model for result in results if result.failures}
            for name in layer:
                statuses[name] = (
                    "fail"
                    if name in failed
                    else "pass" if name in runnable else "skipped"
                )
                log.info("%s.%s: %s", self.warehouse.target, name, statuses[name])
        report = pa.Table.from_pylist([result.asDict() for result in results])
        get_test_results_table(self.warehouse).overwrite(
            self.warehouse.spark.createDataFrame(report)
        )
        return statuses

    @cached_property
    def _timeline(self) -> SequenceWindow:
        """The skewed product keys and their split points, computed once for all models."""
        return build_product_timeline(self.raw)

    def _write(self, names: list[str]) -> None:
        run_concurrently(
            self.warehouse.spark, *(partial(self._write_model, name) for name in names)
        )

    def _write_model(self, name: str) -> None:
        warehouse = self.warehouse
        if name == STAGING_VIEW:
            create_staging_view(self.raw)
        elif name == DIMENSION:
            rebuild_dimension(warehouse, build_staging_model(self.raw), self._timeline)
        elif name == MART:
            current_versions = get_dimension_table(warehouse).read([OPEN_END_DATE])
            rebuild_mart(
                warehouse,
                get_fact_table(warehouse, PRICE_FACT),
                current_versions,
                self._timeline.heavy,
            )
        else:
            write = rebuild if self.full_refresh else append_newer
            write(get_fact_table(warehouse, name), build_staging_model(self.raw))


def get_test_results_table(warehouse: Warehouse) -> Table:
    """Return the table of test results from the latest gated build."""
    return warehouse.table("test_results", _TEST_RESULTS_SCHEMA)


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the latest build of one of the ``STORED_MODELS``."""
    return (
        read_dimension(warehouse)
        if name == DIMENSION
        else _get_model_table(warehouse, name).read()
    )


def read_built_models(warehouse: Warehouse, raw: DataFrame) -> dict[str, DataFrame]:
    """Return all six models by name, deriving staging from the raw table and reading the rest from storage."""
    return {
        STAGING_VIEW: build_staging_model(raw),
        **{name: read_model(warehouse, name) for name in STORED_MODELS},
    }


def define_models(raw: DataFrame) -> dict[str, DataFrame]:
    """Return all six models by name as DataFrames derived from a raw table, without writing them."""
    staging = build_staging_model(raw)
    dimension = product_dimension(staging).drop(LAST_SEEN)
    facts = {name: staging.to(schema) for name, schema in FACT_SCHEMAS.items()}
    return {
        STAGING_VIEW: staging,
        DIMENSION: dimension,
        **facts,
        MART: build_mart_from_staging(staging),
    }


def count_rows_per_day(models: Models) -> DataFrame:
    """Count rows and distinct products per model and UTC day. Dimension versions are dated by ``valid_from``."""
    dated_models = [
        model.select(
            F.lit(name).alias("model"),
            utc_day("valid_from" if name == DIMENSION else "scraped_at").alias(
                "model_date"
            ),
            "product_id",
        )
        for name, model in models.items()
    ]
    return (
        reduce(DataFrame.union, dated_models)
        .groupBy("model", "model_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def build_model_report(build: WarehouseBuild, statuses: dict[str, str]) -> DataFrame:
    """Report each model's status, test failures and current row count after the latest gated build.

    A skipped model has null failures and its previous row count, which is null if it was never built.
    """
    warehouse = build.warehouse

    def summarize_model(name: str) -> DataFrame:
        if name == STAGING_VIEW or _get_model_table(warehouse, name).is_built():
            count_df = (
                (build.raw if name == STAGING_VIEW else read_model(warehouse, name))
                .groupBy()
                .count()
            )
        else:
            count_df = warehouse.spark.range(1, numPartitions=1).select(
                F.lit(None).cast("long").alias("count")
            )
        return count_df.select(
            F.lit(warehouse.target), F.lit(name), F.lit(statuses[name]), "count"
        )

    summaries = reduce(DataFrame.union, map(summarize_model, statuses)).toDF(
        "load_target", "model", "status", "row_count"
    )
    failures = (
        get_test_results_table(warehouse)
        .read()
        .groupBy("model")
        .agg(F.sum("failures").alias("failures"))
    )
    return summaries.join(failures, "model", "left").select(
        "load_target", "model", "status", "failures", "row_count"
    )


def build_status_report(build: WarehouseBuild, statuses: dict[str, str]) -> DataFrame:
    """Report each model's status and row count for a gated build. Skipped models have a null row count."""
    row_count = F.when(F.col("status") != "skipped", F.col("row_count"))
    return (
        build_model_report(build, statuses)
        .drop("failures")
        .withColumn("row_count", row_count)
    )


def _get_model_table(warehouse: Warehouse, name: str) -> Table:
    if name in FACT_SCHEMAS:
        return get_fact_table(warehouse, name)
    return (
        get_dimension_table(warehouse)
        if name == DIMENSION
        else get_mart_table(warehouse)
    )
