"""The command line. It exits with 0 on success, 1 if the data has a problem, and 2 if the call has one."""

import logging
import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException

from shelftrace import commands
from shelftrace.catalog import discover_queries
from shelftrace.extract.chains import MAX_PAGES
from shelftrace.extract.products import SHOP_URL
from shelftrace.load.validation import MAX_BAD_RECORDS
from shelftrace.session import build_session
from shelftrace.sources.datasets import TARGETS
from shelftrace.streaming.ingest import EXTRACTED_CRAWLS

OptionAdder = Callable[[ArgumentParser], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelftrace").setLevel(logging.INFO)
    try:
        return (
            0 if args.command(build_session(args.master, dict(args.conf)), args) else 1
        )
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelftrace",
        description="From crawled product listings to a tested price mart.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *option_groups: OptionAdder) -> ArgumentParser:
        sub = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for add_options in (*option_groups, _session_options):
            add_options(sub)
        return sub

    add(commands.extract, _extract_options)
    load = add(commands.load, _warehouse_options, _inbox_options, _budget_option)
    load.add_argument(
        "--dry-run", action="store_true", help="only check headers and count records"
    )
    merge = add(commands.merge, _warehouse_options)
    merge.add_argument(
        "--input", required=True, help="Parquet rows with the columns of the raw table"
    )
    compact = add(commands.compact, _warehouse_options)
    compact.add_argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="first crawl day to rewrite",
    )
    add(commands.repair, _warehouse_options).set_defaults(tests=True)
    build = add(commands.build, _warehouse_options, _source_option)
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the facts instead of appending",
    )
    build.add_argument(
        "--no-tests",
        dest="tests",
        action="store_false",
        help="write all models without testing them",
    )
    add(commands.check, _warehouse_options, _source_option)
    freshness = add(commands.freshness, _warehouse_options, _source_option)
    freshness.add_argument(
        "--at",
        type=_instant,
        help="ISO 8601 check time, UTC unless stated (default: now)",
    )
    add(
        commands.refresh,
        _warehouse_options,
        _inbox_options,
        _budget_option,
        _tests_option,
    )
    add(
        commands.run,
        _warehouse_options,
        _extract_options,
        _budget_option,
        _tests_option,
    )
    add(commands.stream, _warehouse_options, _stream_options)

    add(commands.tables, _data_option)
    add(commands.profile, _data_option).add_argument("table")
    preview = add(commands.preview, _data_option)
    preview.add_argument("table")
    preview.add_argument("--limit", type=int, default=10)
    preview.add_argument("--order-by", nargs="+", default=(), metavar="COLUMN")
    export = add(commands.export, _data_option)
    export.add_argument("table")
    export.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    add(commands.sql, _data_option, _output_option).add_argument("statement")
    query = add(commands.query, _data_option, _output_option)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:30}{function.__doc__}" for name, function in discover_queries().items()
    )
    return parser


def _session_options(parser: ArgumentParser) -> None:
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="rows of a report to print",
    )


def _warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="root folder, with one subfolder per target"
    )
    parser.add_argument("--target", choices=TARGETS, default="dev")


def _source_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        help="take the target's raw table from this data folder, not the warehouse",
    )


def _extract_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--pages", required=True, help="Parquet table of landed search pages"
    )
    parser.add_argument("--output", required=True, help="folder for the CSV files")
    listed = parser.add_mutually_exclusive_group()
    listed.add_argument(
        "--category", nargs=2, action="append", metavar=("DEPARTMENT", "CATEGORY")
    )
    listed.add_argument(
        "--categories-file", help="a YAML list, or lines of 'department,category'"
    )
    parser.add_argument(
        "--max-pages", type=int, default=MAX_PAGES, help="pages to read per crawl"
    )
    parser.add_argument(
        "--shop-url", default=SHOP_URL, help="start of each product's address"
    )


def _inbox_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="a CSV file, or a folder of them"
    )
    parser.add_argument(
        "--recursive",
        action="store_true",
        help="include subfolders, as extract writes them",
    )


def _budget_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bad-record-budget",
        type=int,
        default=MAX_BAD_RECORDS,
        help="allowed per file",
    )


def _tests_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tests",
        action="store_true",
        help="test each model, and skip what depends on a failed one",
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=[*commands.STREAM_JOBS, EXTRACTED_CRAWLS])
    parser.add_argument("--input", required=True, help="the folder in which files land")
    parser.add_argument(
        "--recursive", action="store_true", help="csv_ingest: include subfolders"
    )
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="extracted_crawls: first crawl day",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="a fixed bound; by default, CSV batches grow with the stream",
    )
    parser.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep looking for files, e.g. every '1 minute'",
    )


def _data_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="a data folder, or <warehouse>/<target>"
    )


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result as CSV into this new folder"
    )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
