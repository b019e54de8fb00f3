"""Tests that traversal of landed JSON is partitioned by payload size."""

from shelftrace.extract import structure
from shelftrace.schemas import PAGES_SCHEMA
from tests.builders import make_df, page, values


def test_partition_count_scales_with_json_size(spark, monkeypatch):
    payload = '{"a": [1, 2]}'
    monkeypatch.setattr(structure, "_JSON_BYTES_PER_TASK", 10 * len(payload))
    pages_df = make_df(
        spark, [page(crawl_id, 1, payload) for crawl_id in range(115)], PAGES_SCHEMA
    )
    assert (
        structure._traverse_json(pages_df, first_elements=False).rdd.getNumPartitions()
        == 12
    )


def test_duplicate_pages_are_counted_once(spark, either_way):
    pages_df = make_df(
        spark,
        [page(1, 1, '{"a": [1, 2]}')] * 50 + [page(2, 1, '{"a": [3]}')],
        PAGES_SCHEMA,
    )
    path_counts = values(
        structure.profile_json_paths(pages_df), "path", "occurrences", "pages"
    )
    assert path_counts == [("root.a", 2, 2), ("root.a[]", 3, 2)]
