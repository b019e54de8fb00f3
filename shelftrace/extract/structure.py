"""Profile the structure of raw JSON responses to detect schema drift in the search API.

Bodies are parsed as variants and flattened level by level. Values are counted per page and path, then divided by
the number of copies of the page to correct for duplicates. Bodies and counts compress so well that Spark would
create oversized partitions, so the partition count is derived from the uncompressed body size.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftrace.extract.pages import PAGE_KEY, SENTINEL_KEY, wrap_with_sentinel
from shelftrace.functions.evaluation import evaluate_once, let
from shelftrace.operators.skew import SkewedGroups, broadcast_if_small
from shelftrace.sources.scratch import materialize

# Substrings of a JSON key name that suggest a pagination field.
PAGING_KEYWORDS = (
    "page",
    "pages",
    "page_size",
    "pageSize",
    "limit",
    "offset",
    "cursor",
    "next",
    "previous",
    "total",
    "total_pages",
    "total_results",
    "count",
    "has_next",
)

_LEVELS_PER_PASS = 12
_JSON_BYTES_PER_TASK = 16 * 2**20
# Spark's JSON parser allows 1,000 nesting levels, and the sentinel wrapper uses two of them.
_MAX_DEPTH = 998
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_PLACE = [*PAGE_KEY, "path", "name", "json_type", "sample_json"]


def profile_json_paths(pages: DataFrame) -> DataFrame:
    """Count occurrences and distinct pages for each key path and JSON type.

    Bodies that are not a single JSON object are skipped. A body nested too deeply to parse fails the job.
    """
    is_root = F.col("path") == "root"
    copy_count = F.max(F.when(is_root, F.col("count"))).over(
        Window.partitionBy(*PAGE_KEY)
    )
    return (
        _traverse_json(pages, first_elements=False)
        .withColumn("count", (F.col("count") / copy_count).cast("long"))
        .filter(~is_root)
        .groupBy("path", "json_type")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count_distinct(*PAGE_KEY).alias("pages"),
        )
    )


def find_matching_keys(
    pages: DataFrame, keywords: tuple[str, ...] = PAGING_KEYWORDS
) -> DataFrame:
    """Find keys whose name contains a keyword (case-insensitive) and count distinct pages per path and keyword.

    Only the first element of each array is traversed, and only if it is an object.
    """
    matches = _traverse_json(pages, first_elements=True).withColumn(
        "keyword", F.explode(_matching_keywords(keywords))
    )
    return matches.groupBy("path", "keyword").agg(
        F.count_distinct(*PAGE_KEY).alias("pages")
    )


def sample_matching_keys(
    pages: DataFrame, keywords: tuple[str, ...] = PAGING_KEYWORDS
) -> DataFrame:
    """Return the page count, first page and a full sample value from that page per matching path and JSON type.

    Keys are matched as in ``find_matching_keys``. The initial traversal of all pages retains no values;
    only the first page for each field is traversed again to collect the samples.
    """
    field_key = ["path", "json_type"]
    is_match = F.size(_matching_keywords(keywords)) > 0
    matched_fields = materialize(
        _traverse_json(pages, first_elements=True)
        .filter(is_match)
        .groupBy(*field_key)
        .agg(
            F.count_distinct(*PAGE_KEY).alias("pages"),
            F.min(F.struct(*PAGE_KEY)).alias("first"),
        )
        .select(*field_key, "pages", "first.*")
    )
    sample_pages = pages.join(
        broadcast_if_small(
            matched_fields.select(*PAGE_KEY), at_most=matched_fields.count()
        ),
        PAGE_KEY,
        "left_semi",
    )
    samples = (
        _traverse_json(
            sample_pages.dropDuplicates(PAGE_KEY), first_elements=True, sampled=is_match
        )
        .filter(is_match)
        .groupBy(*field_key, *PAGE_KEY)
        .agg(F.min("sample_json").alias("sample_json"))
    )
    return matched_fields.join(samples, [*field_key, *PAGE_KEY]).select(
        *matched_fields.columns, "sample_json"
    )


def _matching_keywords(keywords: tuple[str, ...]) -> Column:
    return F.filter(
        F.lit(list(keywords)),
        lambda keyword: F.contains(F.lower("name"), F.lower(keyword)),
    )


def _traverse_json(
    pages: DataFrame, first_elements: bool, sampled: Column | None = None
) -> DataFrame:
    """Return the ``count`` of values per page, ``path``, key ``name`` and ``json_type``, including duplicate pages.

    Nodes matching the ``sampled`` predicate are also grouped by their serialized value, ``sample_json``.
    """
    if skewed_groups := SkewedGroups.find(pages, PAGE_KEY):
        pages = pages.filter(skewed_groups.is_light).union(
            pages.filter(skewed_groups.is_heavy).distinct()
        )
    total_bytes = pages.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    num_partitions = max(
        pages.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _JSON_BYTES_PER_TASK + 1,
    )
    with _allow_duplicate_keys(pages.sparkSession):
        nodes, result = _root_nodes(pages.repartition(num_partitions, *PAGE_KEY)), None
        while True:
            nodes = nodes.withColumns(
                dict.fromkeys(["json_type", "sample_json"], F.lit(None).cast("string"))
            )
            for _ in range(_LEVELS_PER_PASS):
                if sampled is not None:
                    sample_json = F.coalesce(
                        "sample_json", F.when(sampled, F.to_json("value"))
                    )
                    nodes = nodes.withColumn("sample_json", sample_json)
                nodes = _expand_nodes(nodes, first_elements)
            grouped_nodes = nodes.groupBy(*_PLACE, F.to_json("value").alias("rest"))
            node_counts = materialize(grouped_nodes.agg(F.sum("count").alias("count")))
            completed, pending = node_counts.filter(
                F.col("rest").isNull()
            ), node_counts.filter(F.col("rest").isNotNull())
            result = completed if result is None else result.union(completed)
            if pending.isEmpty():
                return result.drop("rest").repartition(num_partitions, *PAGE_KEY)
            nodes = pending.repartition(num_partitions, *PAGE_KEY).withColumn(
                "value", F.parse_json("rest")
            )


def _root_nodes(pages: DataFrame) -> DataFrame:
    """Return a root node for each body that is a single JSON object."""
    depth_error = F.when(
        _nesting_depth(F.col("body")) > _MAX_DEPTH,
        F.raise_error("a body is nested too deeply to be parsed"),
    )
    nodes = pages.filter(F.col("body").rlike(r"\A\s*+\{")).select(
        *PAGE_KEY,
        F.lit("root").alias("path"),
        F.lit(None).cast("string").alias("name"),
        F.lit(1).cast("long").alias("count"),
        evaluate_once(
            F.coalesce(_parse_single_json_value(F.col("body")), depth_error)
        ).alias("value"),
    )
    return nodes.filter(F.col("value").isNotNull())


def _expand_nodes(nodes: DataFrame, first_elements: bool) -> DataFrame:
    """Replace each unexpanded node's ``value`` with its JSON type and add a node for each of its children."""
    elements_expr, path_suffix = "elements", "[]"
    if first_elements:
        elements_expr = "filter(slice(elements, 1, 1), e -> try_cast(e AS MAP<STRING, VARIANT>) IS NOT NULL)"
        path_suffix = "[0]"
    json_type = """CASE WHEN value IS NULL THEN json_type WHEN members IS NOT NULL THEN 'object'
        WHEN elements IS NOT NULL THEN 'array'
        ELSE decode(schema_of_variant(value), 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number') END"""
    current_node = f"array(struct(path, name, {json_type} AS json_type, sample_json, NULL AS value))"
    null_fields = "NULL AS json_type, NULL AS sample_json"
    member_node = f"struct(concat(path, '.', m.key) AS path, m.key AS name, {null_fields}, m.value AS value)"
    element_node = f"struct(concat(path, '{path_suffix}') AS path, NULL AS name, {null_fields}, e AS value)"
    child_nodes = f"coalesce(transform(members, m -> {member_node}), transform({elements_expr}, e -> {element_node}), array())"
    unpacked_nodes = nodes.selectExpr(
        "*",
        "map_entries(try_cast(value AS MAP<STRING, VARIANT>)) AS members",
        "try_cast(value AS ARRAY<VARIANT>) AS elements",
    )
    return unpacked_nodes.selectExpr(
        *PAGE_KEY, "count", f"inline(concat({current_node}, {child_nodes}))"
    )


def _parse_single_json_value(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value."""

    def unwrap(envelope: Column) -> Column:
        is_single_value = F.try_variant_get(
            envelope, f"$.{SENTINEL_KEY}[1].{SENTINEL_KEY}", "boolean"
        )
        return F.when(
            is_single_value,
            F.try_variant_get(envelope, f"$.{SENTINEL_KEY}[0]", "variant"),
        )

    return let(F.try_parse_json(wrap_with_sentinel(text)), unwrap)


def _nesting_depth(text: Column) -> Column:
    """Return the maximum nesting depth, ignoring brackets inside string literals."""
    brackets = F.split(
        F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', ""), ""
    )

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    return F.aggregate(brackets, F.lit([0, 0]), update_depth)[1]


@contextmanager
def _allow_duplicate_keys(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow duplicate keys in JSON objects, which Spark treats as invalid by default."""
    original_value = spark.conf.get(_REPEATED_KEYS)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_KEYS, original_value)
