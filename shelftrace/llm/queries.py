"""Queries that run each corpus operator with its production settings on the tables in a data directory.

Results contain digests instead of texts and token ids, which keeps them small and makes runs easy to compare.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.llm import bpe, quality_rules, toxicity
from shelftrace.llm.documents import new_scratch_location, select_texts, split_words
from shelftrace.llm.near_duplicates import NearDuplicateDetector
from shelftrace.llm.packing import SequencePacker, chunk_documents
from shelftrace.llm.secret_scan import BASE_RULES, SecretLedger
from shelftrace.llm.substrings import DuplicateSubstringDetector
from shelftrace.llm.token_files import read_token_files, write_token_files
from shelftrace.llm.tokenizing import resolve_tokenizer_path
from shelftrace.llm.warc import WarcWriter, read_archives
from shelftrace.sources.datasets import get_table_path
from shelftrace.sources.scratch import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(get_table_path(folder, name))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's finding count per base kind, a digest of those spans, and the spans of all kinds."""
    ledger = SecretLedger(new_scratch_location(spark, "secret-ledger"))
    scan_results = ledger.findings(select_texts(read_corpus_table(spark, folder)))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_results.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def range_coded_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back range-coded token files, returning each document's offset, length and token checksum."""
    location = new_scratch_location(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, folder),
        location,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    return read_token_files(location).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and its predictions at the default and per-language thresholds.

    A quarter of the ids are held out: their labels are excluded from both training and threshold calibration.
    """
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, folder)
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    scores = materialize(
        toxicity.score_documents(docs, toxicity.fit_classifier(docs, labels))
    )
    return toxicity.flag_toxic_documents(
        scores, toxicity.calibrate_thresholds(scores, labels)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        F.col("flagged").alias("above_language_threshold"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back WARC archives, returning each page's payload size, payload digest and record type."""
    location = new_scratch_location(spark, "archives")
    WarcWriter(datetime.now(UTC)).write(
        read_corpus_table(spark, folder, "pages"), location
    )
    return read_archives(location).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_corpus_table(spark, folder),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest id and the size of each document's cluster of exact and near duplicates."""
    return NearDuplicateDetector().classes(read_corpus_table(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words and those in passages seen in earlier documents, and hash the remaining words."""
    deduplicated = DuplicateSubstringDetector().find(read_corpus_table(spark, folder))
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    with_counts = deduplicated.select(
        "doc_id", n_removed.alias("n_removed"), split_words(F.col("text")).alias("kept")
    )
    return with_counts.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main stored quality metrics and its results under the base and standard policies."""
    metrics = quality_rules.write_quality_metrics(
        read_corpus_table(spark, folder), new_scratch_location(spark, "quality-ledger")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality_rules.BASE.keeps()).alias("base_failed")
    evaluated = quality_rules.apply_policy(metrics, quality_rules.STANDARD)
    return evaluated.select(
        "doc_id", *metric_cols, base_failed, "kept", "failed_bits", "policy_version"
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """For each policy and rule, count the documents the rule rejects and report retention without it."""
    metrics = quality_rules.write_quality_metrics(
        read_corpus_table(spark, folder), new_scratch_location(spark, "quality-ledger")
    )
    return quality_rules.compute_ablations(metrics)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's token checksum and its placement in a training sequence."""
    return SequencePacker().pack(
        training_pieces(read_corpus_table(spark, folder)).drop("ids")
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE into chunks that fit a training sequence, each with a checksum."""
    chunks = chunk_documents(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
        capacity=SequencePacker.capacity,
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))
