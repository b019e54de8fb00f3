"""Tests for quality metrics, rule bitmasks, policies and ablations."""

from shelftrace.llm.quality_rules import (
    BASE,
    POLICIES,
    STANDARD,
    STRICT,
    Policy,
    compute_ablations,
    apply_policy,
    filter_by_policy,
    write_quality_metrics,
)
from shelftrace.llm.queries import quality_verdicts, read_corpus_table
from shelftrace.sources.locations import Location
from tests.comparison import get_final_plan
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sort_rows,
)

# Synthetic low-quality texts, one kind per rule, plus two texts exactly at the thresholds.
CASES = [
    (0, generate_text(50, 0)),
    (1, generate_text(49, 1)),
    (2, f"{generate_text(50, 2)} {'again ' * 50}"),
    (3, f"{generate_text(50, 3)} {'again ' * 51}"),
    (4, generate_text(60, 4).replace(" ", "# ", 7)),
    (5, generate_text(60, 5).upper()),
    (6, " ".join(map(str, range(100, 160)))),
]


def test_metrics_match_hand_computed_values(spark, tmp_path):
    texts = [
        (1, "a b c a b c d\n\n \nÉ#|\nÉ#|\nÉ#|\r"),
        (2, "x x x x"),
        (3, "😀  y"),
        (4, None),
    ]
    metrics_df = write_quality_metrics(
        make_documents_df(spark, texts), Location(spark, str(tmp_path / "ledger"))
    )
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sort_rows(actual_df) == [
        (1, 10, 16, 6, 1, 6),
        (2, 4, 4, 0, 0, 4),
        (3, 2, 3, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ]


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    metrics_df = write_quality_metrics(
        make_documents_df(spark, CASES), Location(spark, str(tmp_path / "ledger"))
    )
    for policy, expected_ids in {
        BASE: {0, 2, 4, 5, 6},
        STANDARD: {0, 2},
        STRICT: {0},
    }.items():
        assert {
            row.doc_id
            for row in apply_policy(metrics_df, policy).filter("kept").collect()
        } == expected_ids

    rows = metrics_df.collect()
    ablations = compute_ablations(metrics_df).collect()
    assert len(ablations) == sum(len(policy.rules) for policy in POLICIES)
    for ablation in ablations:
        policy = POLICIES[ablation.policy_version - 1]
        ablated_policy = Policy(0, tuple(set(policy.rules) - {ablation.rule}))
        before, after = (
            [row.n_words for row in rows if not row.failed_bits & variant.mask]
            for variant in (policy, ablated_policy)
        )
        assert ablation[3:] == (len(before), len(after), sum(after) - sum(before))


def test_filter_matches_stored_metrics_and_computes_them_once(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    verdicts_df = apply_policy(
        write_quality_metrics(docs_df, Location(spark, str(tmp_path / "ledger")))
    )
    filtered_df = filter_by_policy(docs_df)
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(
        verdicts_df.filter("kept").select("doc_id")
    )
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.exceptAll(docs_df).isEmpty()
    )
    assert get_final_plan(filtered_df).count("regexp_extract_all(text") <= 4


def test_standard_policy_agrees_with_quality_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = labelled_df.filter("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.99 * len(rows)
