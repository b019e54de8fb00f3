"""DuckDB SQL equivalents of the load queries."""

from shelftrace.schemas import SCRAPED_SCHEMA
from shelftrace.sql import (
    DAY,
    SCRAPED_COLUMNS,
    SNAPSHOTS,
    DEDUPLICATED_STAGED,
    qualify_first_row,
    build_upsert_sql,
)

_IS_NUMBER = r"regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
_DECIMAL_VALUE = "TRY_CAST(trim(cell) AS DECIMAL(38, 18))"
_INTEGER_VALUE = f"CASE WHEN {_IS_NUMBER} AND {_DECIMAL_VALUE} % 1 = 0 THEN TRY_CAST({_DECIMAL_VALUE} AS BIGINT) END"
_IS_TIMESTAMP = r"regexp_full_match(cell, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')"
_CAST_BY_TYPE = {
    "bigint": _INTEGER_VALUE,
    "double": f"CASE WHEN {_IS_NUMBER} THEN TRY_CAST(cell AS DOUBLE) END",
    "boolean": "CASE lower(cell) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "timestamp": f"CASE WHEN {_IS_TIMESTAMP} THEN TRY_CAST(cell AS TIMESTAMPTZ) END",
    "string": "cell",
}
_COLUMN_TYPES = [field.dataType.simpleString() for field in SCRAPED_SCHEMA]
_CAST_FAILED = " OR ".join(
    f"kind = '{dtype}' AND {cast_expr} IS NULL"
    for dtype, cast_expr in _CAST_BY_TYPE.items()
)
_TYPED_CELLS = ", ".join(
    f"any_value({_CAST_BY_TYPE[dtype]}) FILTER (column_name = '{name}') AS {name}"
    for name, dtype in zip(SCRAPED_SCHEMA.names, _COLUMN_TYPES)
)
_TEXT_CELLS = ", ".join(
    f"any_value(cell) FILTER (column_name = '{name}') AS {name}"
    for name in SCRAPED_SCHEMA.names
)

WITH_FILES = rf"""
WITH files AS (SELECT * FROM scrape_files WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'),
merged AS (
    SELECT source_file AS file_path, rows_inserted FROM load_ledger
    WHERE load_target = 'prod' AND load_status = 'merged'
),
lines AS (
    SELECT file_path, generate_subscripts(texts, 1) - 1 AS record_no, unnest(texts) AS line
    FROM (SELECT *, regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:[^"\r\n]|"[^"]*")+') AS texts FROM files)
),
split AS (
    SELECT file_path, record_no, [
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS cells
    FROM lines
),
headers AS (SELECT file_path, cells AS header FROM split WHERE record_no = 0),
bound AS (
    SELECT * EXCLUDE (cells, header), nullif(cells[list_position(header, column_name)], '') AS cell
    FROM (
        SELECT *, unnest({SCRAPED_SCHEMA.names}) AS column_name, unnest({_COLUMN_TYPES}) AS kind, unnest(range(28)) AS place
        FROM split JOIN headers USING (file_path) WHERE record_no > 0
    )
),
faulty AS (
    SELECT * FROM bound
    WHERE CASE WHEN cell IS NULL THEN column_name IN ('product_id', 'scraped_at') ELSE {_CAST_FAILED} END
),
verdicts AS (
    SELECT file_path, arrived_at, coalesce(records, 0) AS records, coalesce(bad, 0) AS bad,
        [name FOR name IN {sorted(SCRAPED_SCHEMA.names)} IF NOT list_contains(coalesce(header, []), name)] AS missing,
        len(missing) = 0 AND coalesce(bad, 0) <= 100 AS loads
    FROM files LEFT JOIN headers USING (file_path)
        LEFT JOIN (SELECT file_path, max(record_no) AS records FROM lines GROUP BY 1) USING (file_path)
        LEFT JOIN (SELECT file_path, count(DISTINCT record_no) AS bad FROM faulty GROUP BY 1) USING (file_path)
),
outcomes AS (
    SELECT file_path, records, CASE WHEN loads THEN 'merged' ELSE 'failed' END AS outcome,
        CASE WHEN loads THEN records - bad ELSE 0 END AS rows_inserted, records - rows_inserted AS rows_failed
    FROM verdicts ANTI JOIN (SELECT file_path FROM merged) USING (file_path)
),
accepted AS (
    SELECT file_path, arrived_at, record_no, {_TYPED_CELLS}
    FROM bound JOIN verdicts USING (file_path) ANTI JOIN faulty USING (file_path, record_no)
    WHERE loads GROUP BY file_path, arrived_at, record_no
)"""


def build_loaded_rows_sql(target: str) -> str:
    """Build a subquery for the rows that loading the pending files would merge into ``target``."""
    return f"""({WITH_FILES}
    SELECT {SCRAPED_COLUMNS}, file_path AS _source_file, TIMESTAMPTZ '2026-05-04 00:00:00+00' AS _loaded_at
    FROM accepted ANTI JOIN load_ledger
        ON source_file = file_path AND load_target = '{target}' AND load_status = 'merged'
    {qualify_first_row("product_id, scraped_at", "file_path DESC, record_no DESC")}
    )"""


LOADED_ROWS = build_loaded_rows_sql("prod")

LOAD_CSV_FOLDER = (
    f"WITH loaded AS {LOADED_ROWS} SELECT * FROM {build_upsert_sql('loaded')}"
)

LOAD_DRY_RUN = f"""{WITH_FILES}
SELECT file_path, records AS row_count, len(missing) = 0 AS schema_valid,
    coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM verdicts ANTI JOIN merged USING (file_path)
"""

LOAD_RESUME_AFTER_STOP = f"""{WITH_FILES}
SELECT file_path AS source_file, 'prod' AS load_target, outcome AS load_status, rows_inserted, rows_failed,
    true AS attempted
FROM outcomes
UNION ALL
SELECT source_file, load_target, load_status, rows_inserted, rows_failed, false FROM load_ledger
WHERE load_target <> 'prod' OR source_file NOT IN (SELECT file_path FROM outcomes)
"""

LOAD_PENDING_FILES = f"""{WITH_FILES}
SELECT load_target, source_file AS file_path, coalesce(load_status, 'pending') AS load_status, last_error,
    coalesce(len(chunks_completed), 0)::INT AS chunks_done,
    row_number() OVER (PARTITION BY load_target ORDER BY source_file) AS load_order
FROM (SELECT file_path AS source_file, unnest(['dev', 'prod']) AS load_target FROM files)
    LEFT JOIN load_ledger USING (source_file, load_target)
WHERE load_status IS DISTINCT FROM 'merged'
"""

LOAD_RUN_METRICS = f"""{WITH_FILES},
per_file AS (
    SELECT file_path, outcome, records, rows_inserted, 0 AS rows_skipped, rows_failed FROM outcomes
    UNION ALL
    SELECT file_path, 'skipped', 0, 0, rows_inserted, 0 FROM files JOIN merged USING (file_path)
)
SELECT file_path, coalesce(outcome, 'total') AS outcome, count(*) AS files,
    count(*) FILTER (per_file.outcome = 'failed') AS files_failed,
    coalesce(sum(records), 0)::BIGINT AS rows_processed, coalesce(sum(rows_inserted), 0)::BIGINT AS rows_inserted,
    coalesce(sum(rows_skipped), 0)::BIGINT AS rows_skipped, coalesce(sum(rows_failed), 0)::BIGINT AS rows_failed
FROM per_file GROUP BY GROUPING SETS ((file_path, per_file.outcome), ())
"""

LEDGER_RECONCILIATION = """
SELECT source_file, load_status, rows_inserted AS ledger_rows, coalesce(present, 0) AS table_rows,
    CASE WHEN load_status IS NULL THEN 'no_entry'
         WHEN load_status <> 'merged' THEN CASE WHEN table_rows > 0 THEN 'unrecorded_merge' ELSE 'not_loaded' END
         WHEN table_rows = ledger_rows THEN 'ok'
         WHEN table_rows < ledger_rows THEN 'rows_missing'
         ELSE 'rows_extra' END AS verdict
FROM (SELECT * FROM load_ledger WHERE load_target = 'prod')
    FULL JOIN (SELECT _source_file AS source_file, count(*) AS present FROM raw_products GROUP BY 1)
    USING (source_file)
"""

CSV_SCAN_BY_HEADER = (
    f"{WITH_FILES} SELECT file_path, record_no, {_TEXT_CELLS} FROM bound GROUP BY 1, 2"
)

CSV_QUARANTINE = f"""{WITH_FILES}
SELECT file_path, record_no, column_name, CASE WHEN cell IS NULL THEN 'required' ELSE 'bad_value' END AS reason,
    cell, (count(*) OVER (PARTITION BY file_path, record_no))::INT AS faults, bad > 100 AS over_budget
FROM faulty JOIN verdicts USING (file_path) WHERE len(missing) = 0 {qualify_first_row("file_path, record_no", "place")}
"""

CSV_INTEGER_REPAIRS = f"""{WITH_FILES}
SELECT file_path, record_no, column_name, cell, {_INTEGER_VALUE} AS repaired FROM bound
WHERE kind = 'bigint' AND cell IS NOT NULL
    AND NOT (regexp_full_match(cell, '0|-?[1-9][0-9]*') AND TRY_CAST(cell AS BIGINT) IS NOT NULL)
"""

RAW_UPSERT = f"SELECT * FROM {build_upsert_sql(DEDUPLICATED_STAGED)}"

RAW_UPSERT_COUNTS = f"""
SELECT {DAY} AS scrape_date, sum(copies)::BIGINT AS staged_rows, count(*) - count(_source_file) AS inserted,
    count(_source_file) AS updated, sum(copies - 1)::BIGINT AS superseded
FROM (SELECT product_id, scraped_at, count(*) AS copies FROM staged_products GROUP BY 1, 2)
    LEFT JOIN {SNAPSHOTS} USING (product_id, scraped_at)
GROUP BY 1
"""

_CHANGED = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in SCRAPED_SCHEMA.names
)

RAW_UPSERT_CHANGES = f"""
SELECT product_id, scraped_at, a._source_file AS old_source_file, b._source_file AS new_source_file,
    a.price_min AS old_price, b.price_min AS new_price, concat_ws(',', {_CHANGED}) AS changed_columns
FROM {SNAPSHOTS} a JOIN {DEDUPLICATED_STAGED} b USING (product_id, scraped_at)
"""

RAW_PARTITIONED_WRITE = f"""
SELECT {DAY} AS scrape_date, count(*) AS row_count, count(DISTINCT product_id) AS products,
    count(DISTINCT category_slug) AS categories, min(scraped_at) AS first_scraped_at,
    max(scraped_at) AS last_scraped_at
FROM raw_products GROUP BY 1
"""
