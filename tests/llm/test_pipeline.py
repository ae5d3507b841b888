"""Test the pipeline end to end on known bad records, and every query on empty tables. The credential is fake."""

import struct

import pytest

import corpus_pipeline
from rotorwake.llm import queries
from tests.building import save
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import CLASHING_COLUMNS, generate_text

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, source STRING, "
    + ", ".join(f"{name} INT" for name in CLASHING_COLUMNS),
    "labels": "doc_id BIGINT, quality INT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def write_tables(data_dir, **tables):
    for table, schema in SCHEMAS.items():
        column_names = [column.split()[0] for column in schema.split(", ")]
        save(
            [dict(zip(column_names, row)) for row in tables.get(table, [])],
            schema,
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    question = generate_text(50, 30)
    clean_texts = {n: generate_text(n, 200) for n in range(30)} | {
        30: generate_text(30, 40_000)
    }
    dirty_texts = {
        40: generate_text(40, 200).replace(" ", "!! "),
        41: None,
        42: "",
        43: clean_texts[0],
        44: f"{clean_texts[1]} and more",
        45: f"{generate_text(45, 90)} {question}",
        46: f"{generate_text(46, 200)} password=made-up-4f5g6h",
    }
    rows = [
        *(clean_texts | dirty_texts).items(),
        (2, clean_texts[2]),
        (None, clean_texts[3]),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=rows,
        labels=[(n, 1) for n in clean_texts],
        benchmark=[(1, question)],
    )

    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "source", *CLASHING_COLUMNS]
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        removed_ids.append(
            {
                row.doc_id
                for row in input_df.select("doc_id")
                .subtract(docs.select("doc_id"))
                .collect()
            }
        )
    assert removed_ids == [{None, 40, 41, 42}, {43, 44}, {45}, set(), set()]

    encoder = brute_force.make_bpe_encoder()
    expected = []
    for doc_id, text in (
        clean_texts | {46: f"{generate_text(46, 200)} [secret]"}
    ).items():
        ids = encoder.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                struct.pack(f"<{len(ids)}I", *ids),
                brute_force.sha256(text),
            )
        )
    assert_same_rows(docs, expected)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.near_duplicate_classes,
        queries.quality_verdicts,
        queries.licence_findings,
        queries.personal_data_findings,
        queries.secret_findings,
        queries.quality_scores,
        queries.token_round_trips,
        queries.benchmark_contamination,
        queries.formatted_chats,
        queries.repeated_passage_removals,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
