"""Test the k-NN quality classifier for held-out accuracy and against a brute-force reference."""

from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

from rotorwake.llm.quality_classifier import KnnConfig, fit_knn_model, score_with_knn
from rotorwake.llm.queries import quality_scores
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    make_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    add_clashing_columns,
)


def labels(spark, rows):
    records = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in rows]
    return add_clashing_columns(make_df(spark, records, "doc_id BIGINT, quality INT"))


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    label_table = pq.read_table(
        f"{sample_data}/labels.parquet", columns=["doc_id", "quality"]
    )
    scores = {row[0]: row for row in collect_rows(quality_scores(spark, sample_data))}
    for label in (0, 1):
        assert (
            fmean(
                scores[n][3] == label
                for n, quality in collect_rows(label_table)
                if quality == label and scores[n][1]
            )
            > 0.9
        )

    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    pq.write_table(
        label_table.filter([not scores[n][1] for n, _ in collect_rows(label_table)]),
        tmp_path / "labels.parquet",
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), list(scores.values()))


def test_scores_match_exact_weighted_knn(spark):
    docs = make_documents_df(spark, {n: generate_text(n, 40) for n in range(300)})
    model = fit_knn_model(
        docs, labels(spark, [(n, n % 2) for n in range(300)]), KnnConfig(neighbours=3)
    )
    expected = []
    for doc_id, vector in enumerate(model.examples):
        nearest = sorted(zip(model.examples @ vector, model.labels))[-3:]
        expected.append(
            (
                doc_id,
                float(
                    sum(sim * label for sim, label in nearest)
                    / sum(sim for sim, _ in nearest)
                ),
            )
        )
    assert_same_rows(score_with_knn(docs, model).drop("predicted"), expected, 1e-4)


def test_handles_edge_case_rows_invalid_labels_and_tied_neighbours(spark):
    rows = make_edge_case_rows(
        "the same text", "the same text", "the same text", "### ### ###"
    )
    labels_df = labels(
        spark, [(0, 1), (0, 1), (1, 1), (2, 0), (3, 0), (4, None), (None, 1), (777, 1)]
    )
    model = fit_knn_model(
        make_documents_df(spark, rows), labels_df, KnnConfig(neighbours=1)
    )
    scores = sorted(collect_rows(score_with_knn(make_documents_df(spark, rows), model)))
    assert len(scores) == len(drop_null_ids(rows)) and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert [row[1:] for row in scores[:7]] == [(0.666667, 1)] * 4 + [
        (0.0, 0),
        (0.5, 1),
        (0.5, 1),
    ]


def test_training_sample_is_capped_and_may_be_empty(spark):
    docs = make_documents_df(spark, {n: generate_text(n, 9) for n in range(20)})
    model = fit_knn_model(
        docs, labels(spark, [(n, 1) for n in range(90)]), KnnConfig(max_examples=5)
    )
    assert np.allclose(np.linalg.norm(model.examples, axis=1), [1] * 5)
    default_scores_df = score_with_knn(docs, fit_knn_model(docs, labels(spark, [])))
    assert_same_rows(default_scores_df, [(n, 0.5, 1) for n in range(20)])
