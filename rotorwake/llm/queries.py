"""Queries that run the text operators with production settings on the standard tables of a data directory.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `conversations` (conv_id, turn, role, text), each stored as `NAME.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.llm.byte_pairs import encode_documents, load_tokenizer
from rotorwake.llm.chats import format_chats
from rotorwake.llm.corpus import keep_documents
from rotorwake.llm.decontamination import report_contamination
from rotorwake.llm.jaccard_join import cluster_near_duplicates
from rotorwake.llm.licences import scan_licences
from rotorwake.llm.personal_data import report_personal_data
from rotorwake.llm.quality_classifier import fit_knn_model, score_with_knn
from rotorwake.llm.quality_rules import evaluate_quality
from rotorwake.llm.repeated_passages import remove_repeated_passages
from rotorwake.llm.secret_scan import report_secrets
from rotorwake.plans.data_folder import table_path
from rotorwake.sources.tables import may_underuse_cores, repartition_to_cores

_SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def read_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the standard text tables with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the table is too small to give every core a task."""
    docs = read_text_table(spark, data_dir, "documents")
    is_small = may_underuse_cores(
        spark, table_path(data_dir, "documents"), _SMALL_TABLE_BYTES_PER_CORE
    )
    return repartition_to_cores(docs, "doc_id") if is_small else docs


def select_trusted_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter `docs` to those with quality 1 in the `labels` table."""
    return keep_documents(
        docs,
        read_text_table(docs.sparkSession, data_dir, "labels").filter(
            F.col("quality") == 1
        ),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster id and link count, at a Jaccard threshold of 0.8 over word 5-grams."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using documents labelled good as the reference."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(docs, select_trusted_documents(docs, data_dir))


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences mentioned in each document."""
    return scan_licences(read_documents(spark, data_dir))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data (PII) and the terms that would reveal it."""
    return report_personal_data(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document, treating each source as an owner and each document as a repository."""
    return report_secrets(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the kNN quality classifier, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_knn_model(
        docs, read_text_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_with_knn(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return encode_documents(
        read_documents(spark, data_dir), load_tokenizer(), decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark question, verbatim or with substituted values."""
    return report_contamination(
        read_documents(spark, data_dir), read_text_table(spark, data_dir, "benchmark")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding those that are a prefix of another."""
    return format_chats(read_text_table(spark, data_dir, "conversations"))


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for repeated passages of 200+ bytes, with a digest of the remaining bytes."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
