"""Generate small random input tables rich in edge cases. All values are synthetic, and many are deliberately corrupt.

A third of the snapshots belong to one product. Values are sampled from short lists to produce ties and boundary cases.
"""

import json
from datetime import timedelta
from random import Random

from shelftrace.schemas import SCRAPED_SCHEMA, STAR_COLUMNS
from tests.builders import at, body, csv_text, page, make_snapshot

_EDGE_CASE_TITLES = [None, "", "NA", " Red Mug ", "red mug", "Größe 🎁", "#1"]
_EDGE_CASE_TITLES += ['Big "Red" Tea Mug, 2\r\nparts\\', "Big red tea mug 2"]
_COLUMN_CHOICES = {
    "title": _EDGE_CASE_TITLES,
    "brand": [None, "", " ", "Acme", " ACME ", "Ébène", "null"],
    "slug": [None, "", "mug"],
    "department_slug": [None, "home", "home", "Home"],
    "category_slug": [None, "", "cups", "cups", "cups", "Cups", "\U0001f375", "\uff5e"],
    "price_min": [
        None,
        0.0,
        -0.0,
        -1.0,
        2.0,
        9.0,
        10.0,
        10.0,
        10.0,
        50.0,
        19.99,
        1e7 / 3,
    ],
    "listing_price": [None, 0.0, 10.0, 55.0, 1e8],
    "discount_pct": [None, 0.0, -5.0, 10.0, 10.0, 100.0, 100.5],
    "is_multi_offer": [None, True, False],
    "in_stock": [None, True, True, False],
    "stock_status": [None, "", "Sold out", " sold out ", "unknown", "Ready"],
    "is_preorder": [None, True, False, False],
    "rating": [None, 0.0, 4.5, 5.0, 5.1, -1.0],
    **dict.fromkeys(["reviews", *STAR_COLUMNS], [None, -1, 0, 1, 1, 2, 3, 9]),
}
_EDGE_CASE_CELLS = {
    "product_id": ["", "3.0", " 4 ", "x"],
    "tsin": [
        "1e3",
        "12.00",
        "123.5",
        "007",
        "-0",
        "+5",
        "9223372036854775807",
        "9223372036854775808",
        "120e-1",
    ],
    "price_min": ["1,5", " 2.5 ", "NaN", "1d", "-1e-2"],
    "in_stock": ["TRUE", "yes", "1", " true"],
    "scraped_at": [
        "",
        "2026-02-30T00:00:00Z",
        "2026-03-03T02:00:00+02:00",
        "2026-03-03 00:00:00",
        "2026-03-03T00:00:00Z",
    ],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    raw_rows = _generate_snapshots(rng, 450)
    corrections = [
        {**row, **_sample_column_values(rng), "_source_file": "fix.csv"}
        for row in rng.sample(raw_rows, 30)
    ]
    resent_rows = [
        {**row, "price_min": 7.0, "_loaded_at": at(rng.choice([-1, 70]))}
        for row in corrections[:15]
    ]
    new_rows = [
        {**row, "_source_file": "new.csv"}
        for row in _generate_snapshots(rng, 60, products=30, last_day=64)
    ]
    files = _files(rng, raw_rows)
    return {
        "raw_products": raw_rows + rng.sample(raw_rows, 20),
        "dev_products": [
            make_snapshot(1, 0, rating_1_star=2),
            make_snapshot(1, 30, title="Cup"),
            make_snapshot(77, 1),
        ],
        "staged_products": corrections
        + resent_rows
        + new_rows
        + new_rows[:5]
        + rng.sample(raw_rows, 5),
        "crawl_pages": _generate_pages(rng),
        "scrape_files": files,
        "load_ledger": _generate_ledger_entries(
            rng, [file["file_path"] for file in files[::3]] + ["cups.csv", "gone.csv"]
        ),
        "crawl_categories": [
            {"department_slug": "home", "category_slug": slug, "display_name": name}
            for slug, name in [
                ("cups", "b"),
                ("cups", "B"),
                ("cups", None),
                ("never", None),
            ]
        ],
        "category_lines": [
            {"list_name": f"list{line_no % 3}", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(
                [
                    "a,b",
                    "",
                    ' ,"c, ""d""", e\t',
                    ",#x",
                    "a",
                    '"",a,,b,',
                    ' "a,b"',
                    "a,#b",
                ],
                1,
            )
        ],
    }


def _sample_column_values(rng: Random) -> dict:
    return {name: rng.choice(choices) for name, choices in _COLUMN_CHOICES.items()}


def _generate_snapshots(
    rng: Random, count: int, products: int = 24, last_day: int = 56
) -> list[dict]:
    days = [0, 1, 2, 6, 7, 14, 30, 31, 43, 49, 50, last_day]
    keys = {
        (
            1 if i % 3 == 0 else rng.randrange(products),
            rng.choice(days) + rng.randrange(24) / 24,
        )
        for i in range(count)
    }
    rows, state = [], _sample_column_values(rng)
    for product_id, day in sorted(keys):
        state |= {
            name: value
            for name, value in _sample_column_values(rng).items()
            if rng.random() < 0.2
        }
        row = make_snapshot(
            product_id, day, **state, _loaded_at=at(day + rng.choice([0, 0, 0.5, 11]))
        )
        row["tsin"] = rng.choice([None, product_id // 2])
        row["offer_id"] = rng.choice(
            [
                None,
                product_id // 3 if product_id > 11 else product_id + 100,
                -product_id,
            ]
        )
        row["scraped_at"] -= timedelta(microseconds=rng.choice([0, 0, 1]))
        rows.append(row)
    rng.shuffle(rows)
    return rows


def _generate_item(rng: Random) -> dict | None:
    sampled = _sample_column_values(rng)
    details = {
        "core": {
            "id": rng.choice([None, *range(9)]),
            "title": sampled["title"],
            "slug": sampled["slug"],
        },
        "buybox_summary": {
            "prices": rng.choice([None, [], [None], [0], [375], [20.5, None, 3]]),
            "listing_price": rng.choice([None, 0, -4, 400, 10.0]),
        },
        "stock_availability_summary": {
            "is_in_stock": sampled["in_stock"],
            "distribution_centres": [None, "north"],
        },
        "review_summary": rng.choice(
            [None, {"review_count": 3, "distribution": {"num_2_star_ratings": 3}}]
        ),
        "gallery": {"images": rng.choice([None, [], [None, "b.jpg"], ["a.jpg"]])},
        "badges": {
            "entries": rng.choice([[], [None], [{"type": "deal", "value": ""}]])
        },
        "enhanced_ecommerce_impression": {
            "ecommerce": {"impressions": [None, {}, {"price_cents": -1999}]}
        },
    }
    partial_details = {
        name: section for name, section in details.items() if rng.random() < 0.85
    }
    item_type = rng.choice(["product_views"] * 6 + ["Product_Views", "sponsored", None])
    return rng.choice(
        [{"type": item_type, "product_views": partial_details}] * 12
        + [None, {"type": item_type}, {"product_views": {}}]
    )


def _generate_pages(rng: Random) -> list[dict]:
    valid_body = body([])
    malformed_bodies = [
        None,
        "",
        "null",
        "<html>",
        valid_body[:-1],
        valid_body + "}",
        valid_body * 2,
        f"[{valid_body}]",
    ]
    malformed_bodies += [valid_body.replace("paging", "Paging")]
    malformed_bodies += [
        json.dumps(
            {
                "sections": {
                    "products": {"results": {}, "paging": {"limits": [[{"page": 1}]]}}
                }
            }
        )
    ]
    pages = []
    for crawl_id in range(30):
        crawl = {
            "category_slug": rng.choice(["cups", "é b/c=%[1]"]),
            "scraped_at": at(rng.choice([0, 0.99999, 1])),
        }
        for page_no in range(1, 60 if crawl_id == 9 else rng.randrange(2, 7)):
            breadcrumbs = [
                (
                    rng.choice(["Type", "Category", "type"]),
                    rng.choice(_EDGE_CASE_TITLES),
                )
                for _ in range(3)
            ]
            links_to_next_page = rng.random() < (0.95 if crawl_id == 9 else 0.75)
            next_cursor = (
                f"c{page_no + 1}"
                if links_to_next_page
                else rng.choice([None, "", "c2", "c5"])
            )
            items = [_generate_item(rng) for _ in range(rng.randrange(5))]
            text = body(
                items,
                next_cursor,
                breadcrumbs,
                total_num_found=rng.choice([None, 0, 50]),
            )
            cursor = (
                f"c{page_no}"
                if rng.random() < 0.9
                else rng.choice([None, "c2", "stray"])
            )
            page_row = page(
                crawl_id, page_no, text, cursor if page_no > 1 else None, **crawl
            )
            if crawl_id != 9 and rng.random() < 0.15:
                page_row["body"] = malformed_bodies[len(pages) % len(malformed_bodies)]
            pages += [page_row] * rng.choice([1] * 10 + [0, 2])
    return pages + [page(30, 0, valid_body), page(31, 201, valid_body)]


def _files(rng: Random, raw_rows: list[dict]) -> list[dict]:
    def generate_records(count: int) -> list[dict]:
        rows = [
            {
                **rng.choice(raw_rows[:15] + [make_snapshot(90, 60)]),
                **_sample_column_values(rng),
                "extra": "x",
            }
            for _ in range(count)
        ]
        for row in rows:
            row |= {
                name: rng.choice(cells)
                for name, cells in _EDGE_CASE_CELLS.items()
                if rng.random() < 0.12
            }
        return rows

    file_contents = {f"crawl {i}.csv": csv_text(generate_records(12)) for i in range(8)}
    file_contents |= {
        "long.csv": csv_text(generate_records(120), line_end="\n"),
        "reordered.csv": "\ufeff\r\n"
        + csv_text(generate_records(9), ["extra", *reversed(SCRAPED_SCHEMA.names)])
        + '\r\n\r\n1,2\r\n""',
        "lacking.csv": csv_text(
            generate_records(5), ["Title", *SCRAPED_SCHEMA.names[4:], "tsin"]
        ),
        "at budget.csv": csv_text(
            [make_snapshot(91, 60)] + [{"title": "no key"}] * 100
        ),
        "over budget.csv": csv_text(
            [make_snapshot(92, 60)] + [{"title": "no key"}] * 101
        ),
        "empty.csv": "",
        "header.csv": csv_text([]),
        **dict.fromkeys(
            ["old/a.csv", "b.CSV", "c.csv.tmp"], csv_text([make_snapshot(93, 60)])
        ),
    }
    return [
        {"file_path": name, "arrived_at": at(rng.randrange(60, 63)), "csv_text": text}
        for name, text in file_contents.items()
    ]


def _generate_ledger_entries(rng: Random, file_names: list[str]) -> list[dict]:
    return [
        {
            "source_file": file_name,
            "load_target": target,
            "load_status": rng.choice(["merged", "pending", "in_progress", "failed"]),
            "chunks_completed": rng.choice([[], [0, 1]]),
            "rows_inserted": rng.randrange(3),
            "rows_failed": 1,
            "updated_at": at(99),
            "last_error": rng.choice([None, "timeout"]),
        }
        for file_name in file_names
        for target in ("dev", "prod")
    ]
