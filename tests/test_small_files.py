"""Tests that directories with many small files are processed with few Spark tasks."""

from itertools import product
from uuid import uuid4

import pytest

from shelftrace.load.loader import Loader
from shelftrace.models.mart import get_mart_table
from shelftrace.plans.daily import extract_load_and_build
from shelftrace.schemas import PAGES_SCHEMA
from shelftrace.session import lowered
from shelftrace.sources.csv_folder import CsvFolder
from shelftrace.sources.locations import Location
from tests.builders import (
    body,
    csv_text,
    make_df,
    item,
    page,
    make_snapshot,
    values,
    write_files,
)


def collect_job_ids(spark, action):
    """Run the action and return the IDs of the Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return sc.statusTracker().getJobIdsForGroup(job_group)


def measure_max_stage_tasks(spark, action):
    """Run the action and return the maximum task count across its stages."""
    tracker = spark.sparkContext.statusTracker()
    stage_ids = (
        stage_id
        for job_id in collect_job_ids(spark, action)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def test_many_folders_are_listed_and_read_by_few_tasks(spark, tmp_path):
    write_files(
        tmp_path,
        {f"crawl={n}/a.csv": csv_text([make_snapshot(n, 0)]) for n in range(300)},
    )

    def read_records():
        assert (
            CsvFolder(Location(spark, str(tmp_path)), recursive=True).records().count()
            == 600
        )

    assert (
        measure_max_stage_tasks(spark, read_records)
        <= 2 * spark.sparkContext.defaultParallelism
    )


def test_lowered_setting_is_restored_when_outermost_context_exits(spark, configure):
    setting = "spark.sql.files.maxPartitionBytes"
    configure({setting: "2k"})
    with lowered(spark, setting, 4_000):
        with lowered(spark, setting, 4_000):
            assert spark.conf.get(setting) == "2048"
        assert spark.conf.get(setting) == "2048"
    assert spark.conf.get(setting) == "2k"


def test_pipeline_builds_mart_without_one_task_per_crawl(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"})
    pages_df = make_df(
        spark,
        [page(crawl_id, 1, body([item(crawl_id)])) for crawl_id in range(100)],
        PAGES_SCHEMA,
    )
    assert (
        measure_max_stage_tasks(
            spark,
            lambda: extract_load_and_build(
                Loader(warehouse), pages_df, str(tmp_path / "csv")
            ),
        )
        < 50
    )
    assert values(get_mart_table(warehouse).read(), "product_id") == list(range(100))


def test_recursive_listing_avoids_one_job_per_category(spark, tmp_path, configure):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"})
    paths = [
        f"day=1/category={category}/crawl={crawl_id}/a.csv"
        for category, crawl_id in product(range(24), range(33))
    ]
    inbox = CsvFolder(
        Location(spark, str(write_files(tmp_path, dict.fromkeys(paths, "x")))),
        recursive=True,
    )
    assert len(collect_job_ids(spark, inbox.listing)) < 10
    assert values(inbox.listing(), "file_path") == sorted(paths)


@pytest.mark.parametrize("folders", [2, 40])
def test_lists_hidden_files_on_mounted_filesystem_without_serial_traversal(
    spark, tmp_path, monkeypatch, folders
):
    def list_paths():
        return values(
            CsvFolder(Location(spark, str(root)), recursive=True).listing(), "file_path"
        )

    expected_paths = sorted(
        [f"{n}/crawl/a.csv" for n in range(folders)]
        + ["_b.csv", "0/.csv", "1/crawl/.c d%.csv"]
    )
    excluded_paths = [
        "_temporary/_a.csv",
        "0/.staging/a.csv",
        "1/_folder.csv/_a.csv",
        "1/crawl/_draft-1",
    ]
    root = write_files(
        tmp_path / "in [1] %20", dict.fromkeys(expected_paths + excluded_paths, "x")
    )
    with monkeypatch.context() as hdfs_patch:
        hdfs_patch.setattr(Location, "uri", lambda self: f"hdfs://store{self.path}")
        assert list_paths() == expected_paths
    for method_name in ("count_files", "glob"):
        monkeypatch.delattr(Location, method_name)
    assert list_paths() == expected_paths
