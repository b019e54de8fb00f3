"""Tests for toxicity classification on held-out rows and per-language threshold calibration."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelftrace.llm import toxicity
from shelftrace.llm.queries import toxicity_scores
from shelftrace.llm.text_cnn import TextCnn, TrainingConfig
from tests.llm.corpora import make_documents_df, generate_text, sort_rows


def make_text_with_phrase(phrase: str, seed: int, n_words: int = 80) -> str:
    words = generate_text(n_words, seed).split()
    words.insert(random.Random(seed).randrange(len(words) + 1), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model() -> TextCnn:
    # Words starting with "zworg" are synthetic placeholders for toxic terms.
    texts = [
        make_text_with_phrase(f"zworg{n}" if n % 4 == 0 else "fine", n)
        for n in range(200)
    ]
    return TextCnn.fit(pa.array(texts), np.array([n % 4 == 0 for n in range(200)], int))


def test_detects_unseen_word_form_at_end_of_long_text(model):
    long_text = generate_text(50_000, 1000)
    clean_score, toxic_score, empty_score = model.scores(
        pa.array([long_text, f"{long_text} (Zworgish!)", ""])
    )
    assert max(clean_score, empty_score) < toxicity.DEFAULT_THRESHOLD < toxic_score


def test_batch_scores_match_individual_scores(model):
    texts = pa.array(["zworgs", "", "fine", generate_text(30, 1), "zworgs fine"])
    assert model.scores(texts) == pytest.approx(
        [model.scores(texts[i : i + 1])[0] for i in range(5)], abs=1e-6
    )


def test_wider_filters_learn_word_order():
    texts = pa.array(
        [
            make_text_with_phrase(["well done", "done well"][n % 2], n // 2, n_words=4)
            for n in range(600)
        ]
    )
    labels = np.arange(600) % 2
    model = TextCnn.fit(texts[:400], labels[:400], TrainingConfig(min_steps=1500))
    assert ((model.scores(texts[400:]) > 0.5) == labels[400:]).mean() > 0.95


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    samples, original_fit = [], TextCnn.fit
    monkeypatch.setattr(
        TextCnn, "fit", lambda *args: samples.append(args[:2]) or original_fit(*args)
    )
    docs_df = make_documents_df(spark, [(n, generate_text(20, n)) for n in range(200)])
    labels_df = spark.createDataFrame(
        [(n, int(n < 50)) for n in range(200)], "doc_id long, toxic int"
    )
    toxicity.fit_classifier(
        docs_df, labels_df, max_texts=20, training=TrainingConfig(min_steps=1)
    )
    toxicity.fit_classifier(
        docs_df, labels_df, max_bytes=1000, training=TrainingConfig(min_steps=1)
    )
    assert sorted(samples[0][1]) == [0] * 10 + [1] * 10
    assert 500 < sum(map(len, samples[1][0].to_pylist())) <= 1000


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "en": (0.1, 0.9),
        "de": (0.555, 0.9),
        None: (0.02, 0.155),
        "rare": (0.6, 0.9),
    }
    cases = [
        (lang, scores_by_lang[lang][n % 2], n % 2)
        for lang in scores_by_lang
        for n in range(4 if lang == "rare" else 40)
    ]
    df = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)],
        ["doc_id", "lang", "score", "toxic"],
    )
    rows = toxicity.flag_toxic_documents(
        df,
        toxicity.calibrate_thresholds(df.drop("toxic"), df.select("doc_id", "toxic")),
    ).collect()
    assert {row.lang: row.threshold for row in rows} == {
        "en": 0.3,
        "de": 0.56,
        None: 0.15,
        "rare": 0.3,
    }
    assert all(row.flagged == (row.toxic or row.lang == "rare") for row in rows)


def test_query_scores_every_row(spark, corpus, documents):
    rows = toxicity_scores(spark, corpus).collect()
    expected = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, _ in documents
    ]
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_classifies_held_out_rows_without_label_leakage(spark, sample_dir, tmp_path):
    data_dir = Path(sample_dir).with_name("sf0.1")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_labels)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    predictions = {
        row.doc_id: row.predicted
        for row in toxicity_scores(spark, str(tmp_path)).collect()
    }
    true_positives, predicted_positives = (
        sum(
            predictions[doc_id]
            for doc_id in held_out_labels
            if held_out_labels[doc_id] >= min_label
        )
        for min_label in (1, 0)
    )
    assert (
        true_positives >= 0.85 * sum(held_out_labels.values())
        and true_positives >= 0.85 * predicted_positives
    )
