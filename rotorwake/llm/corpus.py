"""Shared helpers for text operators: document keys and materialisation of intermediate tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwake.operators.skew import join_lookup
from rotorwake.storage import create_scratch_dir

# The hash ensures offsets and scores join back to the right text when two rows share an id.
DOC_KEY = ["doc_id", "text_hash"]

# Matches a run of letters and digits, or a run of other non-whitespace characters.
WORD_OR_PUNCTUATION_PATTERN = r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]++"

# Applied while writing an intermediate table, unless already set on the session.
_MATERIALISE_CONF = {
    # Materialising truncates lineage, so an operator's peak disk usage is that of its largest step, not all steps combined.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process about a megabyte of text at a time; larger batches only use more memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `DOC_KEY`, `text` (empty if null) and `extra_cols` from rows with a non-null `doc_id`."""
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols,
    )


def _filter_by_doc_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return join_lookup(docs_with_id, doc_ids.select("doc_id"), ["doc_id"], how).to(
        docs.schema
    )


def keep_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `doc_ids`, preserving all columns."""
    return _filter_by_doc_id(docs, doc_ids, "left_semi")


def exclude_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is non-null and not in `doc_ids`, preserving all columns."""
    return _filter_by_doc_id(docs, doc_ids, "left_anti")


def join_skewed_aggregates(
    rows: DataFrame, aggregates: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back onto rows that may be skewed on `join_key`.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle, which
    the output of an aggregation does not. The aggregates are therefore rebalanced first.
    """
    return rows.join(aggregates.hint("rebalance"), join_key, how)


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` as Parquet to the shared scratch directory, where they survive executor loss, and read them back."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    unset_keys = [key for key in _MATERIALISE_CONF if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _MATERIALISE_CONF[key])
        rows.write.parquet(path)
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    return spark.read.schema(rows.schema).parquet(path)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it for every element of an array."""
    return F.transform(F.array(value), func)[0]
