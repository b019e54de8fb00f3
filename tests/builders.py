"""Test data builders for snapshots, search pages and CSV files. All values are synthetic."""

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftrace.schemas import (
    INPUT_TABLE_SCHEMAS,
    RAW_SCHEMA,
    SCRAPED_SCHEMA,
    STAR_COLUMNS,
)

MONDAY = datetime(2026, 3, 2, tzinfo=UTC)


def at(days: float) -> datetime:
    """Return the timestamp the given number of days after MONDAY."""
    return MONDAY + timedelta(days=days)


def make_snapshot(product_id: int, days: float, **values: object) -> dict:
    """Build a raw row whose defaults pass all data tests. Keyword arguments override the defaults."""
    return {
        **dict.fromkeys(RAW_SCHEMA.names),
        **dict.fromkeys(["reviews", *STAR_COLUMNS], 0),
        "product_id": product_id,
        "tsin": product_id + 100,
        "title": "Mug",
        "department_slug": "home",
        "category_slug": "cups",
        "price_min": 10.0,
        "in_stock": True,
        "scraped_at": at(days),
        "_source_file": "cups.csv",
        "_loaded_at": at(days + 0.1),
        **values,
    }


def make_incompressible_text(seed: int) -> str:
    """Return 2,000 random characters that shuffle compression cannot shrink."""
    return Random(seed).randbytes(1_000).hex()


def item(
    product_id: int | None,
    kind: str = "product_views",
    core: dict | None = None,
    **offer: object,
) -> dict:
    """Build a search result. Extra keyword arguments populate its buybox_summary."""
    details = {
        "core": {"id": product_id, "title": "Mug", "slug": "mug", **(core or {})},
        "buybox_summary": offer,
    }
    return {"type": kind, "product_views": details}


def body(
    items: Sequence,
    next_cursor: str | None = None,
    crumbs: Sequence[tuple] = (),
    **paging: object,
) -> str:
    """Build the JSON body of a valid search page."""
    breadcrumbs = [
        {"breadcrumb": {"filter_name": name, "display_value": value}}
        for name, value in crumbs
    ]
    products = {
        "results": list(items),
        "paging": {"next_is_after": next_cursor, **paging},
    }
    return json.dumps(
        {"sections": {"products": products, "breadcrumbs": {"results": breadcrumbs}}}
    )


def page(
    crawl_id: int,
    page_no: int,
    text: str | None,
    cursor: str | None = None,
    **values: object,
) -> dict:
    """Build a crawl_pages row."""
    crawl = {
        "crawl_id": crawl_id,
        "department_slug": "home",
        "category_slug": "cups",
        "scraped_at": at(0.5),
    }
    return {**crawl, "page_no": page_no, "page_cursor": cursor, "body": text, **values}


def csv_text(
    rows: Iterable[dict],
    header: Sequence[str] = tuple(SCRAPED_SCHEMA.names),
    line_end: str = "\r\n",
) -> str:
    """Serialize rows to CSV text with the given header."""
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(header)
    for row in rows:
        cells = (row.get(name) for name in header)
        writer.writerow(
            [cell.isoformat() if isinstance(cell, datetime) else cell for cell in cells]
        )
    return buffer.getvalue()


def write_files(folder: Path, file_contents: dict[str, str]) -> Path:
    """Write each text to its relative path under the folder, without newline translation."""
    folder.mkdir(exist_ok=True)
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return folder


def make_arrow_table(rows: Iterable[dict], schema: StructType = RAW_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the folder path. Tables not provided are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as scalars for one column or tuples for several."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return [value for (value,) in rows] if len(columns) == 1 else rows


def list_data_files(folder: str | Path) -> set[Path]:
    """List the part files under a folder recursively. Spark gives every file it writes a unique name."""
    return set(Path(folder).rglob("part-*"))
