"""End-to-end CLI tests, from landed pages to reports, including exit codes."""

import pyarrow.parquet as pq
import pytest

from shelftrace.cli import main
from shelftrace.schemas import PAGES_SCHEMA
from tests.builders import (
    make_arrow_table,
    body,
    csv_text,
    list_data_files,
    item,
    page,
    make_snapshot,
    write_data_folder,
    write_files,
)


@pytest.fixture
def call(spark, tmp_path, capsys):
    """Run a CLI command with ``~`` expanded to ``tmp_path``, and return its exit code and output."""

    def run_command(command, *extra_args):
        exit_code = main(
            [*(arg.replace("~", str(tmp_path)) for arg in command.split()), *extra_args]
        )
        return exit_code, "".join(capsys.readouterr()).replace(" ", "")

    return run_command


@pytest.fixture
def pages(tmp_path):
    landed_pages = [
        page(1, 1, body([item(1, tsin=5, prices=[9.5])], "a")),
        page(1, 2, body([item(2, tsin=6)])),
    ]
    pq.write_table(
        make_arrow_table(landed_pages, PAGES_SCHEMA), tmp_path / "pages.parquet"
    )


def test_pipeline_runs_end_to_end(call, pages, tmp_path):
    assert call("run --pages ~/pages.parquet --output ~/csv --warehouse ~/wh")[0] == 0
    assert call("check --warehouse ~/wh")[0] == 0
    assert call("freshness --warehouse ~/wh --at 2026-03-04")[0] == 0
    assert call("freshness --warehouse ~/wh --at 2026-03-05")[0] == 1
    assert "|price_mart|2|13|" in call("tables --data ~/wh/dev")[1]
    assert (
        "|price_min|12|decimal(38,9)|2|1|1|"
        in call("profile stg_products --data ~/wh/dev")[1]
    )
    assert (
        "PLID2"
        not in call(
            "preview dim_products --data ~/wh/dev --limit 1 --order-by product_id"
        )[1]
    )
    assert (
        "|9.500000000|"
        in call("sql --data ~/wh/dev", "SELECT max(price_min) FROM price_mart")[1]
    )
    assert "|total|" in call("query price_rollup --data ~/wh/dev")[1]
    assert (
        "exported2rows" in call("export price_mart --data ~/wh/dev --output ~/out")[1]
    )
    assert list_data_files(tmp_path / "out") and not (tmp_path / "wh/prod").exists()


def test_extract_fails_if_requested_category_has_no_crawl(call, pages):
    exit_code, output = call(
        "extract --pages ~/pages.parquet --output ~/csv --category home cups --max-pages 1"
    )
    assert exit_code == 0 and "|cups|1|1|OK|" in output
    exit_code, output = call(
        "extract --pages ~/pages.parquet --output ~/csv --category home cups --category home tea"
    )
    assert (
        exit_code == 1
        and "|tea|0|0|FAILED|" in output
        and "|2026-03-02|1|2|2|" in output
    )


def test_extract_warns_on_truncated_crawl(call, pages, caplog):
    exit_code, output = call(
        "extract --pages ~/pages.parquet --output ~/csv --max-pages 1"
    )
    assert (
        exit_code == 0
        and "|page_cap|" in output
        and "1 crawls were cut short" in caplog.text
    )


def test_run_builds_then_exits_nonzero_if_category_has_no_crawl(call, pages, tmp_path):
    exit_code, _ = call(
        "run --pages ~/pages.parquet --output ~/csv --warehouse ~/wh --category home cups --category a b"
    )
    assert exit_code == 1 and list_data_files(tmp_path / "wh/dev/price_mart.parquet")


def test_refresh_with_tests_skips_downstream_models_on_invalid_rows(call, tmp_path):
    write_files(
        tmp_path / "in", {"a.csv": csv_text([make_snapshot(1, 0, price_min=-1.0)])}
    )
    exit_code, output = call("refresh --input ~/in --warehouse ~/wh --tests")
    assert exit_code == 1 and "|price_mart|skipped|NULL|" in output


def test_repair_unblocks_warehouse_publishing(call, tmp_path):
    write_files(
        tmp_path / "in",
        {"a.csv": csv_text([make_snapshot(1, 0, price_min=-1.0), make_snapshot(2, 0)])},
    )
    assert call("refresh --input ~/in --warehouse ~/wh")[0] == 0
    assert call("check --warehouse ~/wh")[0] == 1
    exit_code, output = call("repair --warehouse ~/wh")
    assert (
        exit_code == 0
        and "|2026-03-02|2|0|1|1|" in output
        and "|price_mart|pass|0|1|" in output
    )


def test_stream_extracted_crawls_respects_since_date(call, pages, tmp_path):
    assert call("extract --pages ~/pages.parquet --output ~/csv")[0] == 0
    assert (
        call(
            "stream extracted_crawls --input ~/csv --warehouse ~/wh --since 2026-03-03"
        )[0]
        == 0
    )
    assert not (tmp_path / "wh").exists()
    assert call("stream extracted_crawls --input ~/csv --warehouse ~/wh")[0] == 0
    assert "|raw_products|2|30|" in call("tables --data ~/wh/dev")[1]


def test_load_ingests_valid_files_and_exits_nonzero_on_rejected_file(call, tmp_path):
    write_files(
        tmp_path / "in",
        {"good.csv": csv_text([make_snapshot(1, 0)]), "narrow.csv": "title\nMug\n"},
    )
    assert call("load --input ~/in --warehouse ~/wh --dry-run")[0] == 1
    assert call("refresh --input ~/in --warehouse ~/wh --target prod")[0] == 1
    assert list_data_files(tmp_path / "wh/prod/price_mart.parquet")
    exit_code, output = call(
        "load --input ~/in/good.csv --warehouse ~/wh --target prod"
    )
    assert exit_code == 0 and "|good.csv|skipped|" in output


def test_build_resolves_source_by_target_and_reports_failed_tests(call, tmp_path):
    write_data_folder(
        tmp_path,
        dev_products=[make_snapshot(1, 0)],
        raw_products=[make_snapshot(1, 0, price_min=-1.0)],
    )
    assert call("build --warehouse ~/wh --source ~ --target dev")[0] == 0
    exit_code, output = call("build --warehouse ~/wh --source ~ --target prod")
    assert (
        exit_code == 1
        and "|price_min|range|1|fail|" in output
        and "|price_mart|skipped|NULL|" in output
    )


def test_merges_typed_rows_in_batch_and_streaming_modes(call, tmp_path):
    write_data_folder(
        tmp_path,
        raw_products=[make_snapshot(1, 0)],
        staged_products=[make_snapshot(1, 0), make_snapshot(2, 0)],
    )
    assert call("merge --input ~/raw_products.parquet --warehouse ~/wh")[0] == 0
    assert (
        call("stream raw_upsert --input ~/staged_products.parquet --warehouse ~/wh")[0]
        == 0
    )
    assert call("compact --since 2026-03-01 --warehouse ~/wh")[0] == 0
    assert "|raw_products|2|30|" in call("tables --data ~/wh/dev")[1]


@pytest.mark.parametrize(
    "command",
    [
        "load --input ~/missing --warehouse ~/wh",
        "build --warehouse ~/wh",
        "extract --pages ~/missing --output ~/csv",
    ],
)
def test_missing_input_is_a_usage_error(call, command):
    exit_code, output = call(command)
    assert exit_code == 2 and "error:" in output
