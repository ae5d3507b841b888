"""Helpers for building small test corpora. All words, names, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = """text_hash words tokens bucket score kept kind value start end spans labels digest data
    edits document owner term label part position n_words first count""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate lowercase text with a few common words and many rare ones."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sä", "vo", "né"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def add_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Mapping | Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows and add `CLASHING_COLUMNS`."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return add_clashing_columns(
        make_df(spark, records, "doc_id BIGINT, text STRING, source STRING")
    )


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Return rows for `texts`, then null, empty, blank, Unicode and very long texts, a duplicate and a null-ID row."""
    rows = list(
        enumerate(
            [
                *texts,
                None,
                "",
                " \n\t",
                "İẞ K 😀\u0000\u00a0\u2028x",
                generate_text(99, 40_000),
            ]
        )
    )
    return [*rows, rows[0], (None, texts[0])]


def drop_null_ids(rows: Iterable[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def read_texts_by_id(data_dir: str, table: str = "documents") -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))
