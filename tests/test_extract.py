"""Tests for extraction from landed pages, using synthetic valid and deliberately malformed responses."""

import csv
import json
from collections import defaultdict
from contextlib import suppress

import pytest
from pyspark.errors import SparkRuntimeException

from shelftrace.extract.categories import create_category_table, read_category_file
from shelftrace.extract.chains import audit_chains
from shelftrace.extract.cursors import walk_cursors
from shelftrace.extract.items import validate_pages
from shelftrace.extract.job import extract_to_csv
from shelftrace.extract.products import extract_products
from shelftrace.extract.sql import CURSOR_CHAIN_WALK
from shelftrace.extract.structure import (
    PAGING_KEYWORDS,
    profile_json_paths,
    find_matching_keys,
    sample_matching_keys,
)
from shelftrace.schemas import CATEGORY_KEY, PAGES_SCHEMA, SCRAPED_SCHEMA
from shelftrace.sources.datasets import read_table
from tests.builders import (
    body,
    list_data_files,
    make_df,
    item,
    page,
    values,
    write_files,
)
from tests.comparison import assert_same_table, run_sql

VALID_BODY = body([item(1)])


def read_output_rows(folder):
    rows = []
    for file in sorted(list_data_files(folder)):
        with file.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            rows += [
                {**row, "folder": str(file.parent.relative_to(folder))}
                for row in reader
            ]
            assert reader.fieldnames == SCRAPED_SCHEMA.names
    return rows


def test_page_validation_requires_single_json_object_with_expected_structure(spark):
    bodies_by_verdict = {
        "no_response": [None],
        "invalid_json": [
            "",
            "null",
            "3",
            "<html>",
            VALID_BODY[:-1],
            VALID_BODY + "x",
            VALID_BODY + "}",
        ]
        + [f"{VALID_BODY},{VALID_BODY}", f"[{VALID_BODY}]"]
        + [
            VALID_BODY + suffix
            for suffix in (
                '],"closed":true}',
                '],"x":[1',
                "]}",
                f'],"values":[{VALID_BODY}',
            )
        ]
        + [
            VALID_BODY.replace('"Mug"', text)
            for text in ("NaN", "'Mug'", '"a\tb"', '"\\q"', "01")
        ],
        "bad_shape": [
            "{}",
            '{"sections": 3}',
            VALID_BODY.replace("paging", "Paging"),
            body([]).replace("[]", "{}"),
        ],
        "sound": [
            VALID_BODY,
            f" \n{VALID_BODY}\r\n",
            body([]),
            body([3, None, item("not a number")]),
        ],
    }
    cases = [
        (verdict, text)
        for verdict, texts in bodies_by_verdict.items()
        for text in texts
    ]
    pages_df = make_df(
        spark,
        [page(1, page_no, text) for page_no, (_, text) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    assert values(validate_pages(pages_df), "page_no", "verdict") == [
        (n, verdict) for n, (verdict, _) in enumerate(cases)
    ]


def test_chain_audit_reports_each_termination_reason(spark):
    first_body = body([], "a")
    second_body = body([], "b")
    crawls = [
        {1: first_body, 2: body([], ""), 3: second_body},
        {1: first_body, 2: second_body, 3: first_body, 4: second_body},
        {
            1: first_body,
            2: second_body,
            3: body([], "c"),
            4: body([], "d"),
            5: VALID_BODY,
        },
        {1: first_body, 3: VALID_BODY},
        {1: first_body, 2: "<html>", 3: VALID_BODY},
        {2: VALID_BODY},
    ]
    pages = [
        page(crawl_id, n, text, "a")
        for crawl_id, bodies in enumerate(crawls)
        for n, text in bodies.items()
    ]
    audit_df = audit_chains(make_df(spark, pages * 2, PAGES_SCHEMA), page_cap=4)
    assert values(audit_df, *audit_df.columns) == [
        (0, 3, 2, "complete", 0),
        (1, 4, 3, "cursor_repeated", 1),
        (2, 5, 4, "page_cap", 2),
        (3, 2, 1, "missing_page", 0),
        (4, 3, 1, "bad_page", 0),
        (5, 1, 0, "missing_page", 0),
    ]


def test_extraction_keeps_first_product_occurrence_and_uses_first_page_breadcrumbs(
    spark,
):
    breadcrumbs = [("Type", "Old"), ("Category", "Cups"), ("Type", "Home")]
    first_body = body(
        [item(5, "sponsored"), item(None), item(0, prices=[None, 8]), item(0)],
        "a",
        breadcrumbs,
    )
    second_body = body(
        [item(0), item(5, prices=[75], listing_price=100)], None, [("Type", "Other")]
    )
    products_df = extract_products(
        make_df(spark, [page(1, 2, second_body), page(1, 1, first_body)], PAGES_SCHEMA)
    )
    columns = [
        "product_id",
        "product_url",
        "price_min",
        "discount_pct",
        "is_multi_offer",
        "department_name",
    ]
    assert values(products_df, *columns) == [
        (0, None, 8.0, None, True, "Home"),
        (5, "https://shop.example/mug/PLID5", 75.0, 25.0, False, "Home"),
    ]


def test_cursor_walk_finds_shortest_path_to_each_page(spark):
    cursors = {
        1: (None, "a"),
        7: ("a", "b"),
        3: ("b", "a"),
        4: ("b", "c"),
        5: ("c", None),
        6: ("x", "x"),
    }
    pages = [
        page(1, page_no, body([], next_cursor), cursor)
        for page_no, (cursor, next_cursor) in cursors.items()
    ]
    pages += [page(1, 2, "<html>", "a"), page(2, 2, VALID_BODY, "a")]
    steps = values(
        walk_cursors(make_df(spark, pages, PAGES_SCHEMA)), "crawl_id", "page_no", "step"
    )
    assert [step for *_, step in steps] == [1, 2, 3, 3, 4, None, 2, None]


def test_join_based_cursor_walk_matches_sql_on_edge_cases(
    spark, awkward_dir, small_groups_are_heavy
):
    steps_df = walk_cursors(read_table(spark, awkward_dir, "crawl_pages"))
    assert_same_table(steps_df, run_sql(CURSOR_CHAIN_WALK, awkward_dir))


def test_extraction_partitions_by_crawl_and_is_idempotent(spark, tmp_path):
    title = ' "Big",\r\nmug \\ é '
    initial_pages = [
        page(1, 1, body([item(2, core={"title": title}), item(1)], "a")),
        page(2, 1, VALID_BODY, category_slug="tea"),
    ]
    late_pages = [page(1, 2, body([item(1), item(3)]))]
    for pages in (initial_pages, initial_pages):
        extract_to_csv(make_df(spark, pages, PAGES_SCHEMA), str(tmp_path))
    rows = read_output_rows(tmp_path)
    assert [(row["folder"], row["product_id"]) for row in rows] == [
        ("day=2026-03-02/category=cups/crawl=20260302_120000_1", "2"),
        ("day=2026-03-02/category=cups/crawl=20260302_120000_1", "1"),
        ("day=2026-03-02/category=tea/crawl=20260302_120000_2", "1"),
    ]
    assert (rows[0]["title"], rows[0]["brand"], rows[0]["scraped_at"]) == (
        title,
        "",
        "2026-03-02T12:00:00.000000Z",
    )
    extract_to_csv(
        make_df(spark, initial_pages + late_pages, PAGES_SCHEMA), str(tmp_path)
    )
    assert sorted(row["product_id"] for row in read_output_rows(tmp_path)) == [
        "1",
        "1",
        "2",
        "3",
    ]


def test_extraction_filters_by_category_and_rejects_empty_category_list(
    spark, tmp_path
):
    pages_df = make_df(
        spark,
        [page(1, 1, VALID_BODY), page(2, 1, VALID_BODY, category_slug="tea")],
        PAGES_SCHEMA,
    )
    categories_df = create_category_table(
        spark, [{"department_slug": "home", "category_slug": "tea"}]
    )
    assert values(
        extract_to_csv(pages_df, str(tmp_path), categories_df), "crawl_id"
    ) == [2]
    with pytest.raises(ValueError, match="empty"):
        extract_to_csv(pages_df, str(tmp_path), create_category_table(spark, []))


def test_reads_categories_from_text_file(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "good.txt": '# list\r\n\r\n home ,"tea, loose"\r\n',
            "bad.txt": "home,tea\nhome\n",
        },
    )
    assert values(
        read_category_file(spark, str(tmp_path / "good.txt")), *CATEGORY_KEY
    ) == [("home", "tea, loose")]
    with pytest.raises(ValueError, match="line 2"):
        read_category_file(spark, str(tmp_path / "bad.txt"))


def test_reads_categories_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    write_files(
        tmp_path,
        {
            "list.yml": "categories:\n  - {name: Tea, department_slug: home, category_slug: tea}\n"
        },
    )
    categories_df = read_category_file(spark, str(tmp_path / "list.yml"))
    assert values(categories_df, *CATEGORY_KEY, "display_name") == [
        ("home", "tea", "Tea")
    ]


def test_json_profiling_finds_nested_paths_and_keys(spark):
    bodies = [
        '{"a": [[{"\\u0062": null}], 1, 2.5], "x.y": [{"Limit": 1}, {"next": 2}]}',
        '{"a": NaN}',
        "[1]",
    ]
    pages_df = make_df(
        spark,
        [page(1, page_no, text) for page_no, text in enumerate(bodies)] * 2,
        PAGES_SCHEMA,
    )
    paths = values(
        profile_json_paths(pages_df).filter("path LIKE 'root.a%'"),
        "path",
        "json_type",
        "occurrences",
        "pages",
    )
    assert paths == [
        ("root.a", "array", 1, 1),
        ("root.a[]", "array", 1, 1),
        ("root.a[]", "number", 2, 1),
        ("root.a[][]", "object", 1, 1),
        ("root.a[][].b", "null", 1, 1),
    ]
    assert find_matching_keys(pages_df).collect() == [("root.x.y[0].Limit", "limit", 1)]


def test_json_profiling_handles_multi_pass_nesting_and_raises_beyond_parser_limit(
    spark,
):
    def make_nested_pages(depth):
        return make_df(
            spark,
            [page(1, 1, '{"a":' * depth + "[1, 1]" + "}" * depth)] * 2,
            PAGES_SCHEMA,
        )

    paths = values(
        profile_json_paths(make_nested_pages(30)),
        "path",
        "json_type",
        "occurrences",
        "pages",
    )
    assert len(paths) == 31 and paths[-1] == ("root" + ".a" * 30 + "[]", "number", 2, 1)
    with pytest.raises(SparkRuntimeException, match="nested too deeply"):
        profile_json_paths(make_nested_pages(20_000)).collect()


def test_json_profiling_accepts_duplicate_keys_and_skips_pages_with_trailing_text(
    spark,
):
    bodies = ['{"a": 1, "a": 2, "b": "{}"}', '{"c": 1} x', '{"c": 1}, {"d": 1}']
    pages_df = make_df(
        spark,
        [page(1, page_no, text) for page_no, text in enumerate(bodies)],
        PAGES_SCHEMA,
    )
    assert values(profile_json_paths(pages_df), "path", "json_type") == [
        ("root.a", "number"),
        ("root.b", "string"),
    ]


def find_paging_fields(value, path="root"):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    for key, child in value.items() if isinstance(value, dict) else ():
        if any(keyword.lower() in key.lower() for keyword in PAGING_KEYWORDS):
            yield (f"{path}.{key}", json_types.get(type(child), "number")), child
        is_list = isinstance(child, list) and child
        yield from (
            find_paging_fields(child[0], f"{path}.{key}[0]")
            if is_list
            else find_paging_fields(child, f"{path}.{key}")
        )


def test_paging_samples_are_untruncated_values_from_first_matching_page(
    spark, sample_dir
):
    edge_case_payload = {
        "Next": None,
        "page": {"total": [1, 2.5], "x": 'é"\n' * 3000},
        "a": [{"limit": "7"}, {"offset": 1}],
    }
    nested_json = '{"pages":' * 30 + "true" + "}" * 30
    bodies = [
        json.dumps(edge_case_payload),
        '{"Next": 1e-7, "page": {}}',
        nested_json,
        '[{"count": 1}]',
        '{"count": 1} x',
        None,
    ]
    pages = read_table(spark, sample_dir, "crawl_pages").toArrow().to_pylist()
    pages += [
        page(-1, page_no, text) for page_no, text in enumerate(bodies, start=1)
    ] * 2
    expected = defaultdict(dict)
    for row in pages:
        with suppress(json.JSONDecodeError):
            for field, value in find_paging_fields(json.loads(row["body"] or "")):
                expected[field][row["crawl_id"], row["page_no"]] = value

    actual = sample_matching_keys(make_df(spark, pages, PAGES_SCHEMA)).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for path, json_type, page_count, *first_page_key, sample in actual:
        by_page = expected[path, json_type]
        assert (page_count, tuple(first_page_key), json.loads(sample)) == (
            len(by_page),
            min(by_page),
            by_page[min(by_page)],
        )
