"""Multi-stage pipelines. Every stage is idempotent, so an interrupted run can simply be restarted."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelftrace.extract.job import crawl_id_from_path, list_day_folders, extract_to_csv
from shelftrace.load.loader import Loader, any_file_failed
from shelftrace.load.raw import raw_table
from shelftrace.plans.build import WarehouseBuild, build_model_report
from shelftrace.schemas import INPUT_TABLE_SCHEMAS
from shelftrace.sources.csv_folder import CsvFolder
from shelftrace.sources.inbox import FileTable, Inbox
from shelftrace.sources.locations import Location
from shelftrace.sources.scratch import materialize


@dataclass(frozen=True)
class GatedRunResult:
    """Result of a load and gated build: the load ``metrics``, and each model's ``status`` and ``report`` row."""

    metrics: DataFrame
    status: dict[str, str]
    report: DataFrame

    @property
    def succeeded(self) -> bool:
        """Whether no file was rejected and no test failed."""
        return set(self.status.values()) == {"pass"} and not any_file_failed(
            self.metrics
        )


def load_and_build(loader: Loader, inbox: Inbox) -> DataFrame:
    """Load pending files, refresh the models without running tests, and return the load metrics."""
    metrics = loader.load(inbox)
    WarehouseBuild(loader.warehouse, raw_table(loader.warehouse).scan()).run()
    return metrics


def load_and_build_gated(loader: Loader, inbox: Inbox) -> GatedRunResult:
    """Load pending files, then build and test the models.

    A rejected file does not block the other files or the build. A failed test does not roll back the load, but
    downstream models keep their previously published data.
    """
    metrics = loader.load(inbox)
    build = WarehouseBuild(loader.warehouse, raw_table(loader.warehouse).scan())
    statuses = build.run_gated()
    return GatedRunResult(
        metrics, statuses, materialize(build_model_report(build, statuses))
    )


def load_extracted(loader: Loader, pages: DataFrame, csv_folder: str) -> DataFrame:
    """Load the extracted CSV files for the days covered by ``pages`` and return the load metrics.

    Only those days' folders are listed. If two crawls share a product and timestamp, the higher crawl ID is kept.
    """
    spark = pages.sparkSession
    if day_folders := list_day_folders(pages, Location(spark, csv_folder)):
        inbox = CsvFolder(
            Location(spark, csv_folder), recursive=True, within=day_folders
        )
    else:
        inbox = FileTable(
            spark.createDataFrame([], INPUT_TABLE_SCHEMAS["scrape_files"])
        )
    return replace(loader, precedence=crawl_id_from_path("file_path")).load(inbox)


def extract_load_and_build(
    loader: Loader, pages: DataFrame, csv_folder: str
) -> DataFrame:
    """Extract landed pages to CSV, load the raw table, build the models without tests, and return the load metrics."""
    extract_to_csv(pages, csv_folder)
    metrics = load_extracted(loader, pages, csv_folder)
    WarehouseBuild(loader.warehouse, raw_table(loader.warehouse).scan()).run()
    return metrics
