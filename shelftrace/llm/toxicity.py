"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

The model is trained on a bounded sample and broadcast. Scores depend only on the text. The thresholds are
then calibrated in Spark on all labelled rows.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.llm.documents import (
    broadcast_if_small,
    identity,
    select_texts,
    text_or_empty,
)
from shelftrace.llm.text_cnn import TextCnn, TrainingConfig
from shelftrace.llm.words import split_batches_by_size
from shelftrace.sources.scratch import materialize
from shelftrace.sources.shipping import ship_package_to_executors

DEFAULT_THRESHOLD = 0.3
_THRESHOLD_STEPS = 100


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 12_000,
    max_bytes: int = 40 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train on untruncated texts whose ``doc_id`` has a ``toxic`` label, up to ``max_texts`` and ``max_bytes``.

    Each class gets half of both limits. Distinct texts are sampled in hash order, and the bias is then adjusted
    to the true class priors. Null ids and labels are ignored, and an id with conflicting labels counts as toxic.
    """
    texts = select_texts(docs).select("doc_id", identity(), "text")
    text_sizes = texts.select(
        "doc_id", "identity", F.octet_length("text").alias("n_bytes")
    )
    labelled = materialize(
        text_sizes.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("toxic", F.col("identity.variant").alias("variant"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"))
    )
    eligible = labelled.filter(F.col("n_bytes") <= max_bytes // 2)
    clean, toxic = (
        eligible.filter(F.col("toxic") == label)
        .orderBy("variant")
        .limit(max_texts // 2)
        for label in (0, 1)
    )
    sample_keys = (
        clean.union(toxic)
        .withColumn(
            "so_far",
            F.sum("n_bytes").over(Window.partitionBy("toxic").orderBy("variant")),
        )
        .filter(F.col("so_far") <= max_bytes // 2)
        .select(F.struct("doc_id", "variant").alias("identity"), "toxic")
    )
    sampled_texts = texts.join(F.broadcast(sample_keys), "identity").dropDuplicates(
        ["identity"]
    )
    sample = (
        sampled_texts.select("identity.variant", "toxic", "text")
        .orderBy("variant", "toxic")
        .toArrow()
    )
    targets = sample["toxic"].to_numpy()
    model = TextCnn.fit(sample["text"], targets, training)
    if targets.any() and not targets.all():
        model.bias += _log_odds(labelled.agg(F.avg("toxic")).first()[0]) - _log_odds(
            targets.mean()
        )
    return model


def score_documents(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang`` and a toxicity ``score`` from 0 to 1 for every row, without a shuffle.

    Null text is scored as an empty string. ``lang`` is passed through, or is null if the column is missing.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, 1 << 20):
            yield batch.drop_columns("text").append_column(
                "score", pa.array(broadcast_model.value.scores(batch["text"]))
            )

    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "lang": language.cast("string"),
        "text": text_or_empty(),
    }
    inputs = docs.select(*(column.alias(name) for name, column in columns.items()))
    return ship_package_to_executors(inputs).mapInArrow(
        score_partition, "doc_id long, lang string, score double"
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximizes F1 on its labelled rows, searched in steps of 0.01.

    Ties go to the threshold closest to the default. A null language forms its own group. Languages with
    fewer than ``min_examples`` rows of either class are omitted.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "toxic", score_bin)
        .count()
    )
    is_toxic = F.col("toxic") == 1
    is_flagged = F.col("step") >= F.col("cut")
    conditions = {
        "toxic": is_toxic,
        "clean": ~is_toxic,
        "flagged": is_flagged,
        "caught": is_toxic & is_flagged,
    }
    confusion_counts = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            *(
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(f"n_{name}")
                for name, cond in conditions.items()
            )
        )
        .filter(F.least("n_toxic", "n_clean") >= max(min_examples, 1))
    )
    f1 = 2 * F.col("n_caught") / (F.col("n_toxic") + F.col("n_flagged"))
    ranking_key = F.struct(
        f1, -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return confusion_counts.groupBy("lang").agg(
        F.max_by("threshold", ranking_key).alias("threshold")
    )


def flag_toxic_documents(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each language's ``threshold`` (or the default) and set ``flagged`` for scores at or above it."""
    by_language = materialize(
        thresholds.select(F.col("lang").alias("calibrated_lang"), "threshold")
    )
    by_language = broadcast_if_small(by_language, F.octet_length("calibrated_lang"))
    joined = scores.drop("threshold").join(
        by_language, F.col("lang").eqNullSafe(F.col("calibrated_lang")), "left"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return joined.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    ).drop("calibrated_lang")


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    non_null_labels = labels.filter(F.col("toxic").isNotNull())
    return non_null_labels.groupBy("doc_id").agg(
        F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
