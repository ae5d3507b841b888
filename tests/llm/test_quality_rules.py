"""Test quality metrics and likelihood ratios against a pure-Python reference."""

import math
import re
from collections import Counter
from statistics import fmean

import pyarrow.parquet as pq

from rotorwake.llm.quality_rules import MAX_BUCKETS, QualityConfig, evaluate_quality
from rotorwake.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.texts import (
    make_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
)


def test_metrics_for_edge_case_rows_with_empty_trusted_corpus(spark):
    phrase = " ".join("abcdefghi")
    filler = [f"w{n}" for n in range(42)]
    at_threshold, above_threshold = (
        f"{phrase} {' '.join(words)} {phrase}" for words in (filler, filler[1:])
    )
    short_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        "a " * 8,
        "a " * 9,
        "<x>\n \n<x>\n \n<x>\r\n",
    ]
    rows = make_edge_case_rows(at_threshold, above_threshold, *short_texts)
    result_df = evaluate_quality(
        make_documents_df(spark, [*rows, (0, "another text")]),
        make_documents_df(spark, []),
    )
    expected_metrics = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in [*drop_null_ids(rows), (0, "another text")]
    ]
    assert [row[-1] for row in expected_metrics[:4]] == [False, True, True, False]
    assert_same_rows(result_df, [(*row, not row[-1], 0.0) for row in expected_metrics])


def test_score_is_mean_log_ratio_and_rejects_text_missed_by_base_rules(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [
            *tokens,
            *((a, b) if a != b else () for a, b in zip(tokens, [*tokens[1:], None])),
        ]

    # The last text is deliberately corrupted.
    texts = {n: generate_text(n % 3, 30) for n in range(9)} | {
        9: generate_text(1, 30).replace(" ", "$$$ ")
    }
    trusted_texts = {n: texts[n] for n in range(6)}
    raw_counts, target_counts = (
        Counter(ngram for text in corpus.values() for ngram in extract_ngrams(text))
        for corpus in (texts, trusted_texts)
    )
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 1)
            / (n * target_counts.total() / raw_counts.total() + 1)
        )
        for ngram, n in raw_counts.items()
    }
    result_df = evaluate_quality(
        make_documents_df(spark, texts),
        make_documents_df(spark, trusted_texts),
        QualityConfig(buckets=MAX_BUCKETS),
    )
    expected = [
        (n, False, n != 9, fmean(map(log_ratios.get, extract_ngrams(text))))
        for n, text in texts.items()
    ]
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "kept", "score"), expected, 1e-6
    )


def test_quality_verdicts_match_labels_and_use_no_python_udfs(spark, sample_data):
    result_df = quality_verdicts(spark, sample_data)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    rows = collect_rows(result_df)
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in read_texts_by_id(sample_data).items()
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    labels = dict(
        collect_rows(
            pq.read_table(
                f"{sample_data}/labels.parquet", columns=["doc_id", "quality"]
            )
        )
    )
    assert all(
        kept == labels[doc_id]
        for doc_id, *_, failed, kept, _ in rows
        if doc_id in labels and not failed
    )
