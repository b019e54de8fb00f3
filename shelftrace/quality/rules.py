"""Data quality rules. A model's row-level rules share one scan; each key constraint runs its own aggregation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.schemas import SNAPSHOT_KEY, STAR_COLUMNS

Models = Mapping[str, DataFrame]

_STAR_SUM = " + ".join(f"CAST({name} AS BIGINT)" for name in STAR_COLUMNS)


@dataclass(frozen=True)
class RowRule:
    """A row-level rule. A row fails when the SQL predicate ``broken_if`` is true; a null result passes."""

    column: str
    name: str
    broken_if: str


@dataclass(frozen=True)
class TableRule:
    """A table-level rule. ``failures`` takes the model and the other models, and returns ``failures`` counts."""

    column: str
    name: str
    failures: Callable[[DataFrame, Models], DataFrame]


Rule = RowRule | TableRule


def not_null(*columns: str) -> list[Rule]:
    """Require each column to be non-null. Empty strings pass."""
    return [RowRule(column, "not_null", f"{column} IS NULL") for column in columns]


def in_range(*columns: str, low: int = 0, high: int | None = None) -> list[Rule]:
    """Require each column to be within the inclusive bounds."""
    out_of_range = f"< {low}" if high is None else f"NOT BETWEEN {low} AND {high}"
    return [RowRule(column, "range", f"{column} {out_of_range}") for column in columns]


def is_boolean(*columns: str) -> list[Rule]:
    """Require the non-null values of each column to be true or false."""
    return [
        RowRule(column, "values", f"CAST({column} AS STRING) NOT IN ('true', 'false')")
        for column in columns
    ]


def stars_within_reviews() -> Rule:
    """Require the sum of the five star counts to be at most the review count."""
    return RowRule("reviews", "star_sum", f"{_STAR_SUM} > reviews")


def unique(*columns: str) -> Rule:
    """Require the columns to form a unique key. Each duplicated key counts as one failure."""

    def count_duplicate_keys(model_df: DataFrame, models: Models) -> DataFrame:
        return model_df.groupBy(*columns).agg(
            (F.count("*") > 1).cast("long").alias("failures")
        )

    return TableRule(",".join(columns), "unique", count_duplicate_keys)


def foreign_key(parent_model: str, column: str) -> Rule:
    """Require each non-null value to exist in the same column of the parent model."""

    def count_orphans(model_df: DataFrame, models: Models) -> DataFrame:
        return aggregate_orphans(
            model_df, models[parent_model], column, F.count("*").alias("failures")
        )

    return TableRule(column, "relationships", count_orphans)


def one_current_version() -> Rule:
    """Require exactly one current row per product in a dimension."""

    def count_violations(model_df: DataFrame, models: Models) -> DataFrame:
        return find_current_version_violations(model_df).withColumn(
            "failures", F.lit(1)
        )

    return TableRule("product_id", "one_current", count_violations)


def aggregate_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate child rows per non-null key missing from the parent. Both sides are pre-aggregated for the join."""
    child_keys_df = (
        child_df.filter(F.col(join_key).isNotNull()).groupBy(join_key).agg(*aggregates)
    )
    return child_keys_df.join(
        parent_df.select(join_key).distinct(), join_key, "left_anti"
    )


def find_current_version_violations(dimension_df: DataFrame) -> DataFrame:
    """Return products without exactly one current row, from any table with ``product_id`` and ``is_current``."""
    counts_df = dimension_df.groupBy("product_id").agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_row_count"),
    )
    return counts_df.filter(F.col("current_row_count") != 1)


def find_excess_star_counts(reviews_df: DataFrame) -> DataFrame:
    """Return rows whose star counts sum to more than their review count."""
    return reviews_df.selectExpr(
        *SNAPSHOT_KEY, "reviews", f"{_STAR_SUM} AS star_sum"
    ).filter("star_sum > reviews")


def run_rules(models: Models, suites: Mapping[str, Sequence[Rule]]) -> DataFrame:
    """Return one row per model and rule, with its failure count and a 'pass' or 'fail' status."""
    result_dfs = [
        counts_df.select(
            F.lit(model_name).alias("model"), "column_name", "rule", "failures"
        )
        for model_name, rules in suites.items()
        for counts_df in _count_failures(models[model_name], rules, models)
    ]
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.union, result_dfs).withColumn("status", status)


def find_failing_rows(
    model_df: DataFrame, rules: Sequence[Rule], *output_columns: str
) -> DataFrame:
    """Return one row per row-level violation, with ``output_columns`` and the invalid value if it is numeric."""
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    checks_sql = ", ".join(
        f"struct({_build_rule_labels_sql(rule)}, try_cast({rule.column} AS DOUBLE) AS bad_value, {rule.broken_if} AS is_broken)"
        for rule in row_rules
    )
    invalid_df = model_df.filter(
        " OR ".join(f"({rule.broken_if})" for rule in row_rules)
    )
    return (
        invalid_df.selectExpr(*output_columns, f"inline(array({checks_sql}))")
        .filter("is_broken")
        .drop("is_broken")
    )


def list_violated_rules(rules: Sequence[Rule]) -> Column:
    """Return an array column of ``column:rule`` labels for the row-level rules that a row violates."""
    row_rules = (rule for rule in rules if isinstance(rule, RowRule))
    violations = (
        F.when(F.expr(rule.broken_if), f"{rule.column}:{rule.name}")
        for rule in row_rules
    )
    return F.array_compact(F.array(*violations))


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true when a row violates any row-level rule."""
    return F.expr(
        " OR ".join(
            f"({rule.broken_if})" for rule in rules if isinstance(rule, RowRule)
        )
    ).eqNullSafe(True)


def _count_failures(
    model_df: DataFrame, rules: Sequence[Rule], models: Models
) -> list[DataFrame]:
    table_rule_dfs = [
        rule.failures(model_df, models).selectExpr(
            f"inline(array(struct({_build_rule_labels_sql(rule)}, coalesce(sum(failures), 0) AS failures)))"
        )
        for rule in rules
        if isinstance(rule, TableRule)
    ]
    count_exprs = [
        f"struct({_build_rule_labels_sql(rule)}, count_if({rule.broken_if}) AS failures)"
        for rule in rules
        if isinstance(rule, RowRule)
    ]
    return (
        [
            *table_rule_dfs,
            model_df.selectExpr(f"inline(array({', '.join(count_exprs)}))"),
        ]
        if count_exprs
        else table_rule_dfs
    )


def _build_rule_labels_sql(rule: Rule) -> str:
    return f"'{rule.column}' AS column_name, '{rule.name}' AS rule"
