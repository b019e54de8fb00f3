"""Text quality rules, with results stored as a table of metrics and failure bitmasks.

Texts are scanned once, using built-in functions and no shuffle. Each rule maps to one bit of ``failed_bits``, and
a policy is a mask over those bits. Evaluating another policy or ablating a rule then reads only the metrics table.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.evaluation import evaluate_once
from shelftrace.llm.documents import (
    NON_SPACE,
    pack_row,
    select_texts,
    text_or_empty,
    split_words,
)
from shelftrace.sources.locations import Location
from shelftrace.sources.scratch import write_and_read_back


@dataclass(frozen=True)
class Rule:
    """A named failure condition on the text metrics."""

    name: str
    fails: Callable[[], Column]


def _exceeds_percent(
    count_col: str, percent: int, total_col: str
) -> Callable[[], Column]:
    return lambda: 100 * F.col(count_col) > percent * F.col(total_col)


# A rule's position determines its bit. Stored metrics tables depend on this, so only ever append new rules.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("mostly_repeated_words", _exceeds_percent("n_repeat_words", 50, "n_words")),
    Rule("many_symbols", _exceeds_percent("n_symbols", 10, "n_words")),
    Rule("mostly_repeated_lines", _exceeds_percent("n_dup_lines", 50, "n_lines")),
    Rule("short_words", lambda: F.col("word_chars") < 2 * F.col("n_words")),
    Rule("long_words", lambda: F.col("word_chars") > 15 * F.col("n_words")),
    Rule("many_capitals", _exceeds_percent("n_capitals", 25, "word_chars")),
    Rule("few_letters", _exceeds_percent("n_non_letters", 40, "word_chars")),
    Rule("some_repeated_words", _exceeds_percent("n_repeat_words", 20, "n_words")),
    Rule("some_repeated_lines", _exceeds_percent("n_dup_lines", 20, "n_lines")),
)
RULE_BITS = {rule.name: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject texts."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return reduce(operator.or_, (RULE_BITS[name] for name in self.rules), 0)

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass all of the policy's rules."""
        return F.col("failed_bits").bitwiseAND(self.mask) == 0


BASE = Policy(1, ("few_words", "mostly_repeated_words"))
STANDARD = Policy(
    2,
    (
        *BASE.rules,
        "many_symbols",
        "mostly_repeated_lines",
        "short_words",
        "long_words",
        "many_capitals",
        "few_letters",
    ),
)
STRICT = Policy(3, (*STANDARD.rules, "some_repeated_words", "some_repeated_lines"))
POLICIES = (BASE, STANDARD, STRICT)


def write_quality_metrics(docs: DataFrame, location: Location) -> DataFrame:
    """Write each row's ``doc_id``, metrics and ``failed_bits`` to a new directory, and return the stored table.

    Null and duplicate ids are preserved. A null or empty text has all-zero metrics and fails ``few_words``.
    """
    return write_and_read_back(
        _compute_text_metrics(select_texts(docs), "doc_id").withColumn(
            "failed_bits", _failed_bits()
        ),
        location,
    )


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Evaluate a policy against the metrics table, adding ``kept`` and ``policy_version`` columns."""
    return metrics.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass a policy, unchanged. The bitmask is computed inline, so no join is needed."""
    metrics = _compute_text_metrics(
        docs.select(pack_row(), text_or_empty().alias("text")), "row"
    )
    evaluated = metrics.select(
        "row", evaluate_once(_failed_bits()).alias("failed_bits")
    )
    return evaluated.filter(policy.keeps()).select("row.*")


def compute_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the failing documents and report retention with and without the rule.

    The metrics table is first aggregated to one row per distinct bitmask.
    """
    bitmask_counts = metrics.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            F.lit(RULE_BITS[name]).cast("long").alias("bit"),
            F.col("failed_bits").bitwiseAND(policy.mask).alias("failures"),
        )
        for policy in policies
        for name in policy.rules
    ]
    failures, bit = F.col("failures"), F.col("bit")
    passes_other_rules = failures.bitwiseAND(F.bitwise_not(bit)) == 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        bitmask_counts.select("documents", "words", F.inline(F.array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("documents", failures.bitwiseAND(bit) != 0).alias("n_failing"),
            sum_if("documents", failures == 0).alias("n_kept"),
            sum_if("documents", passes_other_rules).alias("n_kept_without_rule"),
            sum_if("words", failures == bit).alias("words_gained_without_rule"),
        )
    )


def _failed_bits() -> Column:
    bits = (
        F.when(rule.fails(), RULE_BITS[rule.name]).otherwise(0).cast("long")
        for rule in RULES
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _compute_text_metrics(df: DataFrame, passthrough_col: str) -> DataFrame:
    """Return ``passthrough_col`` and the metrics for ``text``. Arrays get their own columns to be computed once."""
    words = F.col("words")
    lines = F.col("lines")
    repeats = F.col("repeats")
    with_arrays = (
        df.withColumn("words", split_words(F.col("text")))
        .withColumn("trigrams", _sorted_trigrams(words))
        .withColumn("repeats", _repeated_trigram_positions(F.col("trigrams")))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(NON_SPACE))
        )
    )
    repeated_word_positions = F.flatten(
        F.transform(repeats, lambda start: F.array(start, start + 1, start + 2))
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(repeated_word_positions)),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
    }
    return with_arrays.select(
        passthrough_col,
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    slices = [
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(("first", "second", "third"), 1)
    ]
    return F.sort_array(
        F.arrays_zip(
            *slices, F.slice(F.sequence(F.lit(0), count), 1, count).alias("position")
        )
    )


def _repeated_trigram_positions(trigrams: Column) -> Column:
    def matches_at(trigram: Column, index: Column) -> Column:
        other = F.get(trigrams, index)
        return reduce(
            operator.and_,
            (trigram[name] == other[name] for name in ("third", "second", "first")),
        )

    return F.filter(
        trigrams,
        lambda trigram, i: matches_at(trigram, i - 1) | matches_at(trigram, i + 1),
    )["position"]
