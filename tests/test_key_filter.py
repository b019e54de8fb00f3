"""Tests that filtering by key avoids shuffling non-matching rows."""

from shelftrace.operators import key_sets
from shelftrace.quality.audits import find_duplicate_keys
from tests.builders import make_df, make_incompressible_text, make_snapshot, values
from tests.costs import measure_shuffle_bytes


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(key_sets, "_WORDS", 8)
    bloom_filter = key_sets.KeyBloomFilter.of(spark.range(0, 1_000, 10))
    df = spark.range(1_000)
    candidate_ids = values(bloom_filter.candidates(df), "id")
    excluded_ids = values(bloom_filter.others(df), "id")
    assert set(candidate_ids) > set(range(0, 1_000, 10)) and len(candidate_ids) < 400
    assert sorted(candidate_ids + excluded_ids) == list(range(1_000))


def test_duplicate_key_audit_avoids_shuffling_full_rows_for_unique_keys(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = make_df(
        spark,
        [make_snapshot(n, 0, title=make_incompressible_text(n)) for n in range(500)]
        + [make_snapshot(7, 0)] * 2,
    )

    def run_audit():
        assert values(
            find_duplicate_keys({"raw": df}), "product_id", "row_count", "variants"
        ) == [(7, 3, 2)]

    assert 0 < measure_shuffle_bytes(spark, run_audit) < 100_000
