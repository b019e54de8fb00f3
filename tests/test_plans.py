"""Tests for builds gated by data quality checks and end-to-end runs from landed pages to the mart."""

import pytest

from shelftrace.catalog import discover_queries
from shelftrace.extract.job import extract_to_csv
from shelftrace.load.loader import Loader
from shelftrace.models.dimension import DIMENSION
from shelftrace.models.facts import (
    PRICE_FACT,
    REVIEW_FACT,
    append_newer,
    get_fact_table,
    rebuild,
)
from shelftrace.models.mart import MART
from shelftrace.models.staging import STAGING_VIEW, build_staging_model
from shelftrace.plans.build import (
    STORED_MODELS,
    WarehouseBuild,
    read_model,
    get_test_results_table,
)
from shelftrace.plans.daily import extract_load_and_build, load_and_build_gated
from shelftrace.schemas import PAGES_SCHEMA
from shelftrace.sources.csv_folder import CsvFolder
from shelftrace.sources.locations import Location
from shelftrace.sources.warehouse import Warehouse
from tests.builders import (
    at,
    body,
    csv_text,
    list_data_files,
    make_df,
    item,
    page,
    make_snapshot,
    values,
    write_data_folder,
    write_files,
)


def filter_by_status(statuses, target_status):
    return {name for name in statuses if statuses[name] == target_status}


def test_failed_staging_check_leaves_published_tables_unchanged(spark, warehouse):
    assert set(
        WarehouseBuild(warehouse, make_df(spark, [make_snapshot(1, 0)]))
        .run_gated()
        .values()
    ) == {"pass"}
    assert get_test_results_table(warehouse).read().count() == 63
    published_files = list_data_files(warehouse.root) - list_data_files(
        get_test_results_table(warehouse).location.path
    )

    statuses = WarehouseBuild(
        warehouse,
        make_df(spark, [make_snapshot(1, 0), make_snapshot(2, 1, rating=6.0)]),
    ).run_gated()
    assert filter_by_status(statuses, "fail") == {STAGING_VIEW} and filter_by_status(
        statuses, "skipped"
    ) == set(STORED_MODELS)
    assert (
        list_data_files(warehouse.root)
        - list_data_files(get_test_results_table(warehouse).location.path)
        == published_files
    )
    failed_df = get_test_results_table(warehouse).read().filter("status = 'fail'")
    assert values(failed_df, "column_name", "rule") == [("rating", "range")]


def test_skips_only_models_downstream_of_failure(spark, warehouse):
    statuses = WarehouseBuild(
        warehouse, make_df(spark, [make_snapshot(1, 0, rating_5_star=1)])
    ).run_gated()
    assert (
        filter_by_status(statuses, "fail") == {REVIEW_FACT} and statuses[MART] == "pass"
    )

    missing_product_statuses = WarehouseBuild(
        warehouse, make_df(spark, [make_snapshot(2, 1)])
    ).run_gated()
    assert [
        missing_product_statuses[name] for name in (DIMENSION, PRICE_FACT, MART)
    ] == ["pass", "fail", "skipped"]


@pytest.mark.parametrize("fault", [{"price_min": -1e-10}, {"reviews": -3_000_000_000}])
def test_quality_gate_validates_values_before_casting(spark, warehouse, fault):
    assert (
        WarehouseBuild(
            warehouse, make_df(spark, [make_snapshot(1, 0, **fault)])
        ).run_gated()[STAGING_VIEW]
        == "fail"
    )


def test_gated_run_loads_despite_failed_checks_and_reports_published_row_counts(
    spark, warehouse, tmp_path
):
    def run_with_files(csv_files):
        inbox = CsvFolder(Location(spark, str(write_files(tmp_path / "in", csv_files))))
        outcome = load_and_build_gated(Loader(warehouse), inbox)
        report = {
            row[0]: row[1:]
            for row in values(
                outcome.report, "model", "status", "failures", "row_count"
            )
        }
        return outcome.succeeded, report[STAGING_VIEW], report[MART]

    assert run_with_files({"a.csv": csv_text([make_snapshot(1, 5)])}) == (
        True,
        ("pass", 0, 1),
        ("pass", 0, 1),
    )
    late_and_rejected_files = {
        "b.csv": csv_text([make_snapshot(2, 0), make_snapshot(3, 6)]),
        "narrow.csv": "title\nMug\n",
    }
    assert run_with_files(late_and_rejected_files) == (
        False,
        ("pass", 0, 3),
        ("pass", 0, 2),
    )
    invalid_files = {"c.csv": csv_text([make_snapshot(4, 7, rating=6.0, title=None)])}
    assert run_with_files(invalid_files) == (
        False,
        ("fail", 2, 4),
        ("skipped", None, 2),
    )


def test_fact_append_works_after_refresh_empties_latest_partition(spark, warehouse):
    fact_table = get_fact_table(warehouse, PRICE_FACT)
    for write, days in ((rebuild, [0, 1]), (rebuild, [0]), (append_newer, [0, 2])):
        write(
            fact_table,
            build_staging_model(
                make_df(spark, [make_snapshot(1, day) for day in days])
            ),
        )
    assert values(fact_table.read(), "scraped_at") == [at(0), at(2)]


def test_full_refresh_overwrites_fact_tables(spark, warehouse):
    WarehouseBuild(warehouse, make_df(spark, [make_snapshot(1, 5)])).run()
    WarehouseBuild(
        warehouse, make_df(spark, [make_snapshot(2, 0)]), full_refresh=True
    ).run()
    assert [
        values(read_model(warehouse, name), "product_id") for name in STORED_MODELS
    ] == [[2]] * 5
    assert dict(spark.table(STAGING_VIEW).dtypes)["price_min"] == "decimal(38,9)"


def test_integer_overflow_fails_build(spark, warehouse):
    with pytest.raises(Exception, match="reviews value 3000000000 does not fit int"):
        WarehouseBuild(
            warehouse, make_df(spark, [make_snapshot(1, 0, reviews=3_000_000_000)])
        ).run()
    assert read_model(warehouse, MART).isEmpty()


def test_failed_rebuild_preserves_existing_table(spark, warehouse):
    WarehouseBuild(
        warehouse, make_df(spark, [make_snapshot(1, 0), make_snapshot(2, 1)])
    ).run()
    with pytest.raises(Exception, match="does not fit int"):
        WarehouseBuild(
            warehouse,
            make_df(spark, [make_snapshot(3, 0, reviews=3_000_000_000)]),
            full_refresh=True,
        ).run()
    for _ in range(2):
        assert values(read_model(warehouse, REVIEW_FACT), "product_id") == [1, 2]
        get_fact_table(warehouse, REVIEW_FACT).recover()


def test_facts_stay_incremental_without_success_markers(spark, warehouse, configure):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    WarehouseBuild(warehouse, make_df(spark, [make_snapshot(1, 5)])).run()
    files_before = list_data_files(get_fact_table(warehouse, PRICE_FACT).location.path)
    WarehouseBuild(
        warehouse,
        make_df(spark, [make_snapshot(1, 5), make_snapshot(2, 0), make_snapshot(3, 6)]),
    ).run()
    assert values(read_model(warehouse, PRICE_FACT), "product_id") == [1, 3]
    assert (
        list_data_files(get_fact_table(warehouse, PRICE_FACT).location.path)
        > files_before
    )


@pytest.mark.parametrize(
    "name", ["extract_crawls_to_csv", "quick_listing_export", "pages_to_price_mart"]
)
def test_any_category_slug_maps_to_valid_directory(spark, tmp_path, name):
    slugs = [
        "бытовая-техника-для-кухни-и-дома",
        "家用电器" * 20,
        "",
        "x" * 1000,
        "x" * 1001,
        "../a/b",
        "cups",
    ]
    pages = [
        page(n, 1, body([item(n + 1)]), category_slug=slug)
        for n, slug in enumerate(slugs)
    ]
    result_df = discover_queries()[name](
        spark, write_data_folder(tmp_path, crawl_pages=pages)
    )
    assert [
        slug or "" for _, slug in values(result_df, "product_id", "category_slug")
    ] == slugs


def test_run_lists_only_its_own_day_partitions(spark, warehouse, tmp_path):
    old_df, new_df = (
        make_df(
            spark, [page(day, 1, body([item(day)]), scraped_at=at(day))], PAGES_SCHEMA
        )
        for day in (1, 2)
    )
    extract_to_csv(old_df, str(tmp_path / "crawls"))
    metrics_df = extract_load_and_build(
        Loader(warehouse), new_df, str(tmp_path / "crawls")
    )
    assert [
        path[:14]
        for path in values(metrics_df.filter("outcome <> 'total'"), "file_path")
    ] == ["day=2026-03-04"]


def test_reruns_are_idempotent_and_keep_highest_crawl_id(spark, warehouse, tmp_path):
    crawls = [(9, "tea", 1.0), (10, "cups", 2.0)]
    pages = [
        page(crawl_id, 1, body([item(1, prices=[price])]), category_slug=slug)
        for crawl_id, slug, price in crawls
    ]
    pages_df = make_df(spark, pages, PAGES_SCHEMA)
    output_dir = str(tmp_path / "crawls")
    extract_to_csv(pages_df, output_dir)
    for _ in range(2):
        extract_load_and_build(Loader(warehouse), pages_df, output_dir)
        assert values(read_model(warehouse, MART), "category_slug", "price_min") == [
            ("cups", 2)
        ]


def test_warehouse_rejects_unknown_target(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown target"):
        Warehouse(spark, str(tmp_path), "../elsewhere")
