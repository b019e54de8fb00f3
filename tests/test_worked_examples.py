"""Test reports and audits against hand-calculated results, covering ties, nulls and boundary values.

Every raw row is written twice to verify that duplicates are ignored.
"""

from datetime import date

import pytest

from shelftrace.catalog import discover_queries
from tests.builders import at, body, item, page, make_snapshot, write_data_folder

MICROSECOND = 1 / 86_400e6


def day(days: int) -> date:
    return at(days).date()


def make_daily_snapshots(
    product_id: int, column: str, values_by_day: list, **overrides: object
) -> list[dict]:
    return [
        make_snapshot(product_id, days, **{column: value}, **overrides)
        for days, value in enumerate(values_by_day)
    ]


def make_ledger_entry(
    source_file: str,
    status: str,
    rows_inserted: int = 0,
    target: str = "prod",
    **overrides: object,
) -> dict:
    progress = {
        "chunks_completed": [],
        "rows_inserted": rows_inserted,
        "rows_failed": 0,
    }
    return {
        "source_file": source_file,
        "load_target": target,
        "load_status": status,
        "updated_at": at(0),
        **progress,
        **overrides,
    }


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a helper that runs the query matching the test name and checks its rows, ignoring order."""

    def assert_query_result(
        raw_products: list[dict], expected: list[tuple], **tables: list[dict]
    ) -> None:
        data_dir = write_data_folder(tmp_path, raw_products=raw_products * 2, **tables)
        result_df = discover_queries()[request.node.name.removeprefix("test_")](
            spark, data_dir
        )
        actual = [tuple(row.values()) for row in result_df.toArrow().to_pylist()]
        assert len(actual) == len(expected), actual
        for row in expected:
            assert (
                tuple(
                    pytest.approx(value) if type(value) in (int, float) else value
                    for value in row
                )
                in actual
            )

    return assert_query_result


def test_category_daily_prices(check):
    rows = [
        make_snapshot(1, 0, price_min=10.0, discount_pct=20.0, category_slug="former"),
        make_snapshot(
            1, 1 - MICROSECOND, price_min=30.0, discount_pct=0.0, is_multi_offer=True
        ),
        make_snapshot(2, 0, price_min=0.0),
        make_snapshot(3, 1, price_min=None, category_slug=None),
    ]
    check(
        rows,
        [
            ("cups", day(0), 3, 2, 1, 1, 10, 20, 20, 30, 20),
            (None, day(1), 1, 1, 0, 0, *[None] * 5),
        ],
    )


def test_price_rollup(check):
    rows = [make_snapshot(1, 0, brand="Old"), make_snapshot(1, 1, discount_pct=5.0)]
    rows += [make_snapshot(2, 0, brand="B", price_min=0.0, in_stock=None)]
    totals = (2, 1, 1, 10, 10, 10)
    expected = [("brand", "home", "cups", None, 1, 1, 1, 10, 10, 10)]
    expected += [("brand", "home", "cups", "B", 1, 0, 0, *[None] * 3)]
    expected += [
        ("category", "home", "cups", None, *totals),
        ("department", "home", None, None, *totals),
    ]
    check(rows, [*expected, ("total", None, None, None, *totals)])


def test_brand_price_position(check):
    offers = [(" ÉCO ", 10.0), ("éco", 20.0), ("NA", 40.0), ("  ", 60.0)]
    rows = [
        make_snapshot(n, 0, brand=brand, price_min=price)
        for n, (brand, price) in enumerate(offers)
    ]
    rows += [
        make_snapshot(0, 1, brand="later", price_min=0.0),
        make_snapshot(9, 0, category_slug=None),
    ]
    check(
        rows,
        [
            ("cups", "éco", 2, 0.5, 15, 0.5),
            ("cups", "na", 1, 0.25, 40, 4 / 3),
            ("cups", None, 1, 0.25, 60, 2),
        ],
    )


def test_price_change_events(check):
    rows = make_daily_snapshots(
        1, "price_min", [10.0, None, 10.0, 0.0, 15.0, 15.0, 12.0]
    ) + [make_snapshot(2, 0)]
    check(rows, [(1, at(4), at(0), 10, 15, 50), (1, at(6), at(4), 15, 12, -20)])


def test_product_price_summary(check):
    rows = make_daily_snapshots(1, "price_min", [20.0, 10.0, -1.0, 10.0, 90.0]) + [
        make_snapshot(2, 3),
        make_snapshot(3, 0, price_min=None),
    ]
    check(
        rows, [(1, 4, 20, 90, 10, 90, at(1), 12.5), (2, 1, 10, 10, 10, 10, at(3), 10)]
    )


def test_price_outliers(check):
    rows = make_daily_snapshots(1, "price_min", [2.0, 2.5, 9.0, 11.0, 49.5, 50.0])
    rows += make_daily_snapshots(2, "price_min", [1.0, 1.0, 1.0, 99.0, 0.0])
    check(rows, [(1, at(0), 2, 10, 0.2, "cups.csv"), (1, at(5), 50, 10, 5, "cups.csv")])


def test_daily_price_panel(check):
    rows = [
        make_snapshot(1, days, price_min=price)
        for days, price in [(0, 5.0), (0.5, 6.0), (1, 0.0), (2, 7.0), (3, None)]
    ]
    check(
        rows,
        [
            (1, day(0), 6, at(0.5), 0),
            (1, day(1), 6, at(0.5), 1),
            (1, day(2), 7, at(2), 0),
        ],
    )


def test_winning_offer_switches(check):
    offers = [(8, 10.0), (None, 1.0), (7, 9.0), (8, 9.0), (7, 0.0)]
    rows = [
        make_snapshot(1, days, offer_id=offer_id, price_min=price)
        for days, (offer_id, price) in enumerate(offers)
    ]
    check(
        [*rows, make_snapshot(2, 0, offer_id=3), make_snapshot(3, 0)],
        [(1, 4, 2, 3, 1, 7, 0.5), (2, 1, 1, 0, 0, 3, 1)],
    )


def test_top_discounts(check):
    rows = [make_snapshot(n, 0, discount_pct=50.0) for n in range(1, 13)] + [
        make_snapshot(1, 0.5, discount_pct=0.0)
    ]
    rows += [
        make_snapshot(20, 0, discount_pct=100.0),
        make_snapshot(21, 0, discount_pct=100.1),
    ]
    rows += [
        make_snapshot(22, 0, discount_pct=90.0, in_stock=None),
        make_snapshot(23, 0, discount_pct=90.0, price_min=0.0),
    ]
    ties = [("cups", day(0), n, n, "Mug", 10, None, 50) for n in range(2, 11)]
    check(rows, [("cups", day(0), 1, 20, "Mug", 10, None, 100), *ties])


def test_doubtful_discounts(check):
    discounts = {
        1: (30, 10.0, 11.0),
        2: (30 + MICROSECOND, 10.0, 11.0),
        3: (1, 9.0, 10.0),
        4: (1, 9.0, 10.5),
    }
    rows = [
        make_snapshot(n, days, price_min=price, listing_price=listing_price)
        for n, (days, price, listing_price) in discounts.items()
    ]
    rows += [make_snapshot(n, 0, listing_price=99.0) for n in discounts]
    check(rows, [(1, at(30), 10, 11, 10, 10, True), (4, at(1), 9, 10.5, 10, 10, False)])


def test_promotion_spells(check):
    states = [
        (0, 5.0, 9.0),
        (9, 7.0, 8.0),
        (10, None, -1.0),
        (11, 0.0, 12.0),
        (12, 1.0, 11.0),
    ]
    rows = [
        make_snapshot(1, days, discount_pct=discount, price_min=price)
        for days, discount, price in states
    ]
    check(rows, [(1, at(0), at(10), 2, 7, None, -1), (1, at(12), None, 1, 1, 12, None)])


def test_category_price_index(check):
    prices = [
        (1, 0, 99.0),
        (1, 0.5, 10.0),
        (2, 0, 1.0),
        (1, 3, 20.0),
        (2, 3, 8.0),
        (3, 4, 5.0),
        (1, 4, 0.0),
    ]
    rows = [make_snapshot(n, days, price_min=price) for n, days, price in prices]
    check(
        rows,
        [
            ("cups", day(0), 0, 1, 100),
            ("cups", day(3), 2, 4, 400),
            ("cups", day(4), 0, 1, 400),
        ],
    )


def test_stockout_spells(check):
    rows = make_daily_snapshots(1, "in_stock", [False, None, False]) + [
        make_snapshot(1, 1.5, is_preorder=True),
        make_snapshot(1, 2.25),
    ]
    rows += [make_snapshot(1, 9, in_stock=False)]
    check(rows, [(1, at(0), at(2.25), 2, 54, False), (1, at(9), None, 1, None, True)])


def test_stock_status_transitions(check):
    rows = make_daily_snapshots(1, "stock_status", [" ÜBER ", "über", "  "]) + [
        make_snapshot(1, 3, department_slug=None)
    ]
    expected = [("home", "über", "über", 1, 0.5), ("home", "über", "unknown", 1, 0.5)]
    check(rows, [*expected, (None, "unknown", "unknown", 1, 1)])


def test_category_availability(check):
    rows = [
        make_snapshot(1, 0, in_stock=False),
        make_snapshot(1, 0.5),
        make_snapshot(1, 6, in_stock=False, is_preorder=True),
    ]
    rows += [
        make_snapshot(1, 7, in_stock=None),
        make_snapshot(1, 13, in_stock=None),
        make_snapshot(2, 0, category_slug=None),
    ]
    expected = [
        ("cups", day(0), 1, 1, 0, 0, 1, 1),
        ("cups", day(6), 1, 0, 1, 1, 0, 0.5),
    ]
    check(
        rows,
        [
            *expected,
            ("cups", day(7), 1, 0, 0, 0, None, 0),
            ("cups", day(13), 1, 0, 0, 0, None, None),
        ],
    )


def test_review_growth_weekly(check):
    counts = [
        (0, 1, 0, 0),
        (7 - MICROSECOND, 2, 1, 1),
        (7, -1, 0, 0),
        (14, 6, 2, 4),
        (21, 5, 1, 9),
        (28, 5, 1, 9),
    ]
    rows = [
        make_snapshot(
            1, days, reviews=n, rating_1_star=one_star, rating_5_star=five_star
        )
        for days, n, one_star, five_star in counts
    ]
    expected = [(1, day(0), 2, None, None, None), (1, day(14), 6, None, 4, 4)]
    check(
        rows,
        [*expected, (1, day(21), 5, None, -1, None), (1, day(28), 5, None, 0, None)],
    )


def test_product_scorecard(check):
    rows = [
        make_snapshot(1, 0, rating=5.0, reviews=7),
        make_snapshot(1, 0.5, reviews=4, in_stock=False),
    ]
    rows += [
        make_snapshot(
            1, 1, title=None, price_min=0.0, rating=5.1, reviews=-1, in_stock=None
        )
    ]
    rows += [
        make_snapshot(2, 0),
        make_snapshot(3, 0, price_min=11.0),
        make_snapshot(4, 0, price_min=None, in_stock=None),
    ]
    expected = [
        (1, None, None, "cups", 2, 10, 5, 0.5, -3, 0),
        (2, "Mug", None, "cups", 1, 10, None, 1, 0, 0),
    ]
    expected += [(3, "Mug", None, "cups", 1, 11, None, 1, 0, 2 / 3)]
    check(rows, [*expected, (4, "Mug", None, "cups", 1, None, None, None, 0, None)])


def test_assortment_churn(check):
    rows = [
        make_snapshot(n, days)
        for n, days in [(1, 0), (2, 7 - MICROSECOND), (2, 7), (3, 8), (1, 21), (3, 21)]
    ]
    check(
        rows,
        [
            ("cups", day(0), 2, 2, 0, 0, 0),
            ("cups", day(7), 2, 1, 1, 0, 1),
            ("cups", day(21), 2, 0, 1, 1, 1),
        ],
    )


def test_category_overlap(check):
    rows = (
        make_daily_snapshots(1, "category_slug", ["a", "B", None, "a"])
        + make_daily_snapshots(2, "category_slug", ["a"])
        + [make_snapshot(3, 0)]
    )
    check(rows, [("B", "a", 1, 2, 1, 0.5)])


def test_search_rank_moves(check):
    pages = [
        page(1, 1, body([item(9, "banner"), item(None), item(7)], "a")),
        page(1, 2, body([item(7), item(8)])),
    ]
    pages += [page(2, 1, body([item(8)], "a")), page(2, 3, body([item(7)]))]
    expected = [
        (1, 7, "cups", at(0.5), 1, None, None),
        (1, 8, "cups", at(0.5), 2, None, None),
    ]
    check([], [*expected, (2, 8, "cups", at(0.5), 1, 2, 1)], crawl_pages=pages * 2)


def test_crawl_file_names(check):
    pages = [
        page(1, 1, body([], crumbs=[("Category", "Old"), ("Category", " Café TV's!")])),
        page(
            2,
            1,
            body([], crumbs=[("Type", "Home"), ("Category", "")]),
            category_slug="caf-tvs",
        ),
        page(3, 1, body([]), scraped_at=at(1 - MICROSECOND)),
        page(4, 1, "<html>"),
    ]
    file_name = "caf_tvs_20260302_120000.csv"
    expected = [
        (1, None, " Café TV's!", file_name, True),
        (2, "Home", "", file_name, True),
    ]
    check(
        [],
        [*expected, (3, None, None, "cups_20260302_235959.csv", False)],
        crawl_pages=pages * 2,
    )


def test_ledger_reconciliation(check):
    rows = [make_snapshot(n, 0, _source_file=name) for n, name in enumerate("abcde")]
    entries = [
        make_ledger_entry(name, "merged", row_count)
        for name, row_count in zip("abc", (2, 3, 1))
    ]
    entries += [
        make_ledger_entry("d", "failed"),
        make_ledger_entry("e", "merged", 2, "dev"),
        make_ledger_entry("E", "pending"),
    ]
    expected = [
        ("a", "merged", 2, 2, "ok"),
        ("b", "merged", 3, 2, "rows_missing"),
        ("c", "merged", 1, 2, "rows_extra"),
    ]
    expected += [
        ("d", "failed", 0, 2, "unrecorded_merge"),
        ("e", None, None, 2, "no_entry"),
    ]
    check(rows, [*expected, ("E", "pending", 0, 0, "not_loaded")], load_ledger=entries)


def test_load_pending_files(check):
    paths = ["a.csv", "B.csv", "c.CSV", "d/e.csv"]
    files = [{"file_path": path, "arrived_at": at(0), "csv_text": ""} for path in paths]
    entries = [
        make_ledger_entry("B.csv", "merged"),
        make_ledger_entry("gone.csv", "failed"),
    ]
    entries += [
        make_ledger_entry("a.csv", "failed", chunks_completed=[0, 1], last_error="boom")
    ]
    expected = [
        ("dev", "B.csv", "pending", None, 0, 1),
        ("dev", "a.csv", "pending", None, 0, 2),
    ]
    check(
        [],
        [*expected, ("prod", "a.csv", "failed", "boom", 2, 1)],
        scrape_files=files,
        load_ledger=entries,
    )


def test_raw_upsert_changes(check):
    staged = [
        make_snapshot(1, 0, _source_file="z.csv", price_min=1.0),
        make_snapshot(2, 0, _loaded_at=at(5)),
        make_snapshot(3, 0),
    ]
    staged += [make_snapshot(1, 0, _source_file="B.csv", _loaded_at=at(5))]
    staged += [
        make_snapshot(
            1,
            0,
            _source_file="a.csv",
            _loaded_at=at(5),
            title="Mug ",
            brand="",
            price_min=None,
        )
    ]
    expected = [(1, at(0), "cups.csv", "a.csv", 10, None, "title,brand,price_min")]
    expected += [(2, at(0), "cups.csv", "cups.csv", 10, 10, "")]
    check([make_snapshot(1, 0), make_snapshot(2, 0)], expected, staged_products=staged)


def test_fact_rows_missed(check):
    loads = [(1, 1, 1.5), (2, 0, 2 - MICROSECOND), (3, 1, 2), (4, 1 + MICROSECOND, 2)]
    rows = [
        make_snapshot(n, days, _loaded_at=at(load_day)) for n, days, load_day in loads
    ]
    check(rows, [(3, at(1), "cups.csv", day(2), at(1), 1)])


def test_version_change_causes(check):
    rows = make_daily_snapshots(1, "title", ["A", None, None, "A"]) + [
        make_snapshot(2, 0),
        make_snapshot(2, 1, title="B", brand=""),
    ]
    check(
        [*rows, *make_daily_snapshots(3, "price_min", [1.0, 2.0])],
        [("title", 2, 1), ("title,brand", 1, 1)],
    )


def test_dq_price_contradictions(check):
    rows = [
        make_snapshot(1, 0, price_max=9.0, pretty_price="R 11"),
        make_snapshot(2, 0, price_max=11.0, is_multi_offer=False),
    ]
    rows += [
        make_snapshot(
            3,
            0,
            price_max=11.0,
            pretty_price="From R 10.99",
            listing_price=20.0,
            discount_pct=50.1,
        )
    ]
    rows += [make_snapshot(4, 0, listing_price=20.0, discount_pct=50.2)]
    findings = [
        (1, "lowest_above_highest"),
        (1, "displayed_price_differs"),
        (2, "range_without_several_offers"),
    ]
    check(
        rows,
        [
            (n, at(0), finding, 10, "cups.csv")
            for n, finding in [*findings, (4, "discount_differs")]
        ],
    )


def test_load_delay_profile(check):
    rows = [
        make_snapshot(n, 0.9, _loaded_at=at(load_day))
        for n, load_day in enumerate([1 - MICROSECOND, 1, 3.5, 3])
    ]
    check(rows, [(day(0), 0, 1, 0.25), (day(0), 1, 1, 0.5), (day(0), 3, 2, 1)])


def test_promotion_demand_lift(check):
    rows = [
        make_snapshot(1, 0, reviews=0, discount_pct=10.0),
        make_snapshot(1, 1, reviews=6, discount_pct=0.0),
        make_snapshot(1, 4, reviews=9, in_stock=False),
        make_snapshot(1, 5, reviews=50),
        make_snapshot(1, 6, reviews=49),
        make_snapshot(2, 0, reviews=1),
        make_snapshot(2, 1, reviews=3, discount_pct=5.0),
        make_snapshot(2, 2, reviews=4, category_slug="tea"),
        *make_daily_snapshots(3, "reviews", [0, 100], discount_pct=50.0),
        *make_daily_snapshots(4, "discount_pct", [5.0, None, None], category_slug=None),
    ]
    lift = (6 * 3 / 4 + 1 / 2) / (3 / 4 + 2 / 2)
    check(rows, [("cups", 2, 7, 2.0, 5, 4.0, lift), (None, 1, 0, 1.0, 0, 1.0, None)])


def test_extract_crawl_warnings(check):
    pages = [
        page(1, 1, body([item(1)])),
        page(2, 1, body([item(1)], "a")),
        page(
            2, 3, body([item(1), item(0), item(0), item(None), item(5, kind="banner")])
        ),
        *(page(3, page_no, body([item(page_no)], "a")) for page_no in (1, 2, 3)),
        page(4, 1, None),
        *(
            page(5, page_no, body([item(page_no)], f"c{page_no}"))
            for page_no in range(1, 203)
        ),
        page(6, 1, None, category_slug="Cups"),
    ]
    outcomes = {
        2: ("missing_page", "error", 1, 1, 1),
        3: ("cursor_repeated", "warning", 2, 2, 1),
        4: ("bad_page", "error", 0, 0, 0),
        5: ("page_cap", "warning", 200, 200, 2),
    }
    expected = [
        (crawl_id, "home", "cups", at(0.5), *outcome)
        for crawl_id, outcome in outcomes.items()
    ]
    categories = [{"department_slug": "home", "category_slug": "cups"}]
    check([], expected, crawl_pages=pages * 2, crawl_categories=categories * 2)
