"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mask secrets, tokenise.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the data directory containing the `documents`, `labels` and `benchmark` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.llm.byte_pairs import encode_documents, load_tokenizer
from rotorwake.llm.corpus import materialise
from rotorwake.llm.decontamination import drop_contaminated
from rotorwake.llm.jaccard_join import drop_near_duplicates
from rotorwake.llm.quality_rules import drop_low_quality
from rotorwake.llm.queries import (
    read_documents,
    read_text_table,
    select_trusted_documents,
)
from rotorwake.llm.secret_scan import mask_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to those labelled good."""
    return drop_low_quality(docs, select_trusted_documents(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that appear in only a few sources. No documents are dropped."""
    return mask_secrets(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 hash of the decoded text."""
    encoded_df = encode_documents(docs, load_tokenizer(), decode_again=True)
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
