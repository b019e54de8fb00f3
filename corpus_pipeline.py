"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT``.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Null ids, duplicate ids and extra columns pass through as documented by the operators
in ``shelftrace.llm``. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from shelftrace.llm import quality_rules
from shelftrace.llm.documents import new_scratch_location
from shelftrace.llm.near_duplicates import NearDuplicateDetector
from shelftrace.llm.packing import SequencePacker, assemble_sequences
from shelftrace.llm.queries import read_corpus_table, training_pieces
from shelftrace.llm.secret_scan import SecretLedger
from shelftrace.llm.substrings import DuplicateSubstringDetector
from shelftrace.session import build_session
from shelftrace.sources.scratch import staging_area, write_and_read_back


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with the standard quality policy. Null and empty texts are dropped."""
    return quality_rules.filter_by_policy(docs, quality_rules.STANDARD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact copies and near duplicates, keeping the row with the lowest id per cluster."""
    return NearDuplicateDetector().keep_first(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document. Documents left empty are dropped."""
    return DuplicateSubstringDetector().remove(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    return SecretLedger(new_scratch_location(spark, "secret-ledger")).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and sequence position. Empty text yields only an EOS id."""
    return SequencePacker().pack(training_pieces(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, data_dir)
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    with staging_area(spark) as write_to_staging:
        for _, stage in cleaning_stages:
            docs = write_to_staging(stage(spark, docs, data_dir))
        return write_and_read_back(
            final_stage(spark, docs, data_dir),
            new_scratch_location(spark, final_stage_name),
        )


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = ArgumentParser(
        description="Clean, deduplicate, tokenize and pack a corpus."
    )
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
