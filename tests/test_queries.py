"""Tests that named queries match their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from shelftrace.catalog import discover_queries
from shelftrace.operators.skew import MIN_HEAVY_ROWS
from tests.comparison import assert_same_table, run_sql

QUERIES = discover_queries()
QUERIES_REQUIRING_CATEGORIES = {
    "extract_run_summary",
    "extract_run_totals",
    "extract_crawl_warnings",
}
# These return file names, load timestamps or JSON with unspecified formatting. Dedicated tests cover the rest.
PARTIALLY_SPECIFIED_QUERIES = {"stream_extracted_crawls", "paging_field_samples"}


def get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


EXACT_MATCH_QUERIES = [name for name in QUERIES if get_reference_sql(name)]

# The edge-case tables also use non-default session settings, including a skew threshold of just a few rows.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
        MIN_HEAVY_ROWS: "3",
    },
    "empty_dir": {},
}
CASES = [
    (folder, name)
    for folder in SETTINGS
    for name in (QUERIES if folder == "empty_dir" else EXACT_MATCH_QUERIES)
]


def test_only_approximate_ml_and_partially_specified_queries_lack_reference_sql():
    assert set(QUERIES) - set(EXACT_MATCH_QUERIES) == {
        *PARTIALLY_SPECIFIED_QUERIES,
        "approx_distinct_products",
        "approx_price_quantiles",
        "fixed_effects_price_index",
        "department_from_title",
        "new_listing_price_model",
        "stockout_risk_model",
        "pricing_segments",
    }


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, each in its own Spark session, and yield their futures."""

    def run_query(name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for test in request.session.items:
        if test.function is test_query:
            folder, name = test.callspec.params["folder"], test.callspec.params["name"]
            futures[folder, name] = pool.submit(
                run_query, name, request.getfixturevalue(folder), SETTINGS[folder]
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_query(request, results, folder, name):
    get_result = results[folder, name].result
    if folder == "empty_dir" and name in QUERIES_REQUIRING_CATEGORIES:
        with pytest.raises(ValueError, match="category list is empty"):
            get_result()
    elif name in EXACT_MATCH_QUERIES:
        assert_same_table(
            get_result(),
            run_sql(get_reference_sql(name), request.getfixturevalue(folder)),
        )
    else:
        expected = [(None, None, 0, 0)] if name == "approx_distinct_products" else []
        assert [tuple(row.values()) for row in get_result().to_pylist()] == expected
