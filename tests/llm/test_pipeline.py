"""Test that each corpus pipeline stage applies its transformation and leaves clean documents unchanged."""

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    generate_text,
    sort_rows,
)


def test_each_stage_applies_expected_changes(spark, tmp_path):
    passage = generate_text(60, 0)
    clean_texts = {1: generate_text(200, 1), 2: f"{generate_text(100, 2)}\n{passage}"}
    texts = clean_texts | {
        3: "too short",
        4: clean_texts[1],
        5: replace_random_words(clean_texts[1], 2, 1),
        6: f"{generate_text(80, 6)}\n{passage}\n{generate_text(80, 7)}",
        # Fake credential for testing.
        7: f"{generate_text(80, 8)} password = madeupmadeup1 {generate_text(5, 9)}",
    }
    changes_by_stage = [
        {3: None},
        {4: None, 5: None},
        {6: f"{generate_text(80, 6)}\n{generate_text(80, 7)}"},
        {7: f"{generate_text(80, 8)} [REDACTED] {generate_text(5, 9)}"},
    ]
    docs_df = make_documents_df(spark, list(texts.items()))
    for (name, stage), changes in zip(corpus_pipeline.STAGES, changes_by_stage):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        texts = {doc_id: text for doc_id, text in (texts | changes).items() if text}
        expected_df = make_documents_df(spark, list(texts.items()))
        assert docs_df.dtypes == expected_df.dtypes and sort_rows(docs_df) == sort_rows(
            expected_df
        ), name
    assert sort_rows(
        corpus_pipeline.pack_sequences(spark, docs_df, "").select("doc_id")
    ) == [(1,), (2,), (6,), (7,)]


def test_end_to_end_on_edge_case_corpus(spark, odd_corpus):
    first_chunks_df = (
        corpus_pipeline.run(spark, odd_corpus).filter("piece = 0").select("doc_id")
    )
    assert sort_rows(first_chunks_df) == sort_rows(
        (doc_id,) for doc_id in (5, 6, 6, None, 7, 11, -(2**63), 2**63 - 1)
    )


def test_end_to_end_on_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
