"""Tests for writing one CSV file per group. The edge-case strings are synthetic."""

from shelftrace.extract import queries
from shelftrace.extract.job import extract_to_csv
from shelftrace.extract.products import extract_products
from shelftrace.schemas import PAGES_SCHEMA
from shelftrace.sources.csv_output import append_csv_per_group
from shelftrace.sources.datasets import read_table
from shelftrace.sources.locations import Location
from shelftrace.sources.scratch import materialize
from tests.builders import (
    body,
    list_data_files,
    make_df,
    item,
    make_incompressible_text,
    page,
    make_snapshot,
    values,
    write_data_folder,
)
from tests.costs import measure_shuffle_bytes

TITLES = [
    None,
    "",
    " padded ",
    'a "b", c',
    "two\nlines",
    "two\r\nlines\r",
    "back\\",
    "#1",
    "NA",
    "é茶😀",
    'nul\0"',
]


def test_writes_one_file_per_crawl(spark, tmp_path):
    extract_to_csv(
        make_df(
            spark,
            [page(crawl_id, 1, body([item(1)])) for crawl_id in range(9)],
            PAGES_SCHEMA,
        ),
        str(tmp_path),
    )
    assert [
        len(list(crawl_dir.iterdir())) for crawl_dir in tmp_path.glob("*/*/crawl=*")
    ] == [1] * 9


def test_mounted_and_remote_outputs_are_byte_identical(
    spark, tmp_path, monkeypatch, configure
):
    def write_and_read_back(dir_name):
        append_csv_per_group(df, str(tmp_path / dir_name), ["category_slug"], ["tsin"])
        return sorted(
            (file.parent.name, file.read_bytes())
            for file in list_data_files(tmp_path / dir_name)
        )

    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    snapshots = [
        make_snapshot(n, n / 7, title=title, category_slug="ab"[n % 2])
        for n, title in enumerate(TITLES)
    ]
    df = make_df(spark, snapshots)
    mounted_files = write_and_read_back("mounted [1] %20")
    monkeypatch.setattr(Location, "uri", lambda self: f"hdfs://store{self.path}")
    assert mounted_files == write_and_read_back("remote") and len(mounted_files) == 2


def test_run_with_warnings_writes_one_file_per_complete_or_truncated_crawl(
    spark, tmp_path, monkeypatch
):
    pages = [
        page(1, 1, body([item(1)])),
        page(2, 1, body([item(1)], "a")),
        page(2, 3, body([item(2)])),
    ]
    categories = [{"department_slug": "home", "category_slug": "cups"}]
    data_dir = write_data_folder(
        tmp_path, crawl_pages=pages, crawl_categories=categories
    )
    monkeypatch.setattr(
        queries, "new_folder", lambda spark, purpose: str(tmp_path / purpose)
    )
    warnings_df = queries.extract_crawl_warnings(spark, data_dir)
    assert values(
        warnings_df, "crawl_id", "end_reason", "rows_written", "products_left"
    ) == [(2, "missing_page", 1, 1)]
    assert [
        len(list(crawl_dir.iterdir())) for crawl_dir in tmp_path.rglob("crawl=*")
    ] == [1, 1]


def test_csv_write_adds_no_shuffle_to_extraction(spark, tmp_path):
    pages = [
        page(
            crawl_id,
            1,
            body([item(1, core={"title": make_incompressible_text(crawl_id)})]),
        )
        for crawl_id in range(100)
    ]
    pages_df = read_table(
        spark, write_data_folder(tmp_path, crawl_pages=pages), "crawl_pages"
    )
    extraction_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(extract_products(pages_df))
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: extract_to_csv(pages_df, str(tmp_path / "crawls"))
        )
        < 1.2 * extraction_shuffle_bytes
    )


def test_category_filter_does_not_shuffle_page_bodies(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = [
        page(
            crawl_id,
            1,
            body(
                [item(1)],
                "a",
                unread=[
                    make_incompressible_text(crawl_id),
                    make_incompressible_text(-crawl_id - 100),
                ],
            ),
        )
        for crawl_id in range(100)
    ]
    categories = [{"department_slug": "home", "category_slug": "cups"}]
    data_dir = write_data_folder(
        tmp_path, crawl_pages=pages, crawl_categories=categories
    )

    def run_query():
        assert values(
            queries.extract_crawl_warnings(spark, data_dir), "crawl_id"
        ) == list(range(100))

    assert (
        measure_shuffle_bytes(spark, run_query)
        < sum(len(row["body"]) for row in pages) / 4
    )


def test_crawl_spanning_partitions_is_written_to_one_ordered_file(
    spark, tmp_path, configure, either_way
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    pages = [
        page(crawl_id, n, body([item(20 - n), item(n)], f"c{n}"))
        for n in (3, 1, 2)
        for crawl_id in range(6)
    ]
    extract_to_csv(
        make_df(spark, pages + pages[:1] * 20, PAGES_SCHEMA).repartition(7),
        str(tmp_path),
    )
    ids_per_file = [
        [line.split(",")[0] for line in file.read_text().splitlines()]
        for file in list_data_files(tmp_path)
    ]
    assert ids_per_file == [["product_id", "19", "1", "18", "2", "17", "3"]] * 6
