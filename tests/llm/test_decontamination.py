"""Tests for detecting leaked and re-parameterised benchmark questions. All questions are synthetic."""

import pytest

from rotorwake.llm.decontamination import ContaminationConfig, report_contamination
from rotorwake.llm.queries import benchmark_contamination
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    add_clashing_columns,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to meet {}, and then {} walks {} {} back while {} waits for the bus"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "miles", "Bo", "Ada", 3, "miles", "Bo"
)
UNCONTAMINATED_RESULT = (False, 0, None, 0.0, False)


def make_benchmark_df(spark, rows):
    records = [{"item_id": item_id, "text": text} for item_id, text in rows]
    return add_clashing_columns(make_df(spark, records, "item_id BIGINT, text STRING"))


@pytest.mark.parametrize(
    "rule",
    [ContaminationConfig(), ContaminationConfig(sieve_bits=64)],
    ids=["sparse sieve", "crowded sieve"],
)
def test_detects_questions_with_consistently_substituted_values(spark, rule):
    cases = {
        f"{generate_text(1, 500)} {ORIGINAL_QUESTION}. {generate_text(2, 9)}": (
            True,
            1,
            7,
            1.0,
            False,
        ),
        ORIGINAL_QUESTION.upper().replace(" ", " \n"): (True, 1, 7, 1.0, False),
        QUESTION_TEMPLATE.format(
            "Émile", "1,200.5", "km", "Yan", "Émile", "1,200.5", "km", "Yan"
        ): (True, 1, 7, 1.0, True),
        QUESTION_TEMPLATE.format(
            "Bo", "nine", "hours", "Ada", "Bo", "nine", "hours", "Ada"
        ): (True, 1, 7, 1.0, True),
        QUESTION_TEMPLATE.format(
            "Cy", 4, "km", "Di", "Ed", 5, "feet", "Flo"
        ): UNCONTAMINATED_RESULT,
        "Ada walks 3 miles to work and Bo waits for the bus": UNCONTAMINATED_RESULT,
        "Tell me, why is the sky blue today?": (True, 1, 8, 1.0, False),
        "Add 1, 20, 3, 40 and 5": (True, 1, 10, 1.0, False),
        "Sort 6, 7, 8, 9 and 10": UNCONTAMINATED_RESULT,
    }
    benchmark_df = make_benchmark_df(
        spark,
        enumerate(
            [
                ORIGINAL_QUESTION,
                "Why is the sky blue?",
                "the bus",
                "Add 1, 20, 3, 40 and 5",
            ],
            7,
        ),
    )
    report_df = report_contamination(
        make_documents_df(spark, enumerate(cases)), benchmark_df, rule
    )
    assert_same_rows(
        report_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_handles_edge_case_inputs_and_partial_overlap(spark):
    words = generate_text(3, 52).split()
    question = " ".join(words)
    rows = make_edge_case_rows(
        f"{question} " * 50,
        " ".join(words[5:18]),
        " ".join(words[5:17]),
        " ".join(words[17:24]),
    )
    benchmark_df = make_benchmark_df(
        spark,
        [
            (2, question),
            (1, question),
            (1, question),
            (3, None),
            (4, ""),
            (None, question),
        ],
    )
    contaminated_results = {0: (True, 2, 1, 1.0, False), 1: (True, 2, 1, 0.25, False)}
    expected = [
        (doc_id, *contaminated_results.get(doc_id, UNCONTAMINATED_RESULT))
        for doc_id, _ in drop_null_ids(rows)
    ]
    assert_same_rows(
        report_contamination(make_documents_df(spark, rows), benchmark_df), expected
    )


def test_empty_benchmark_reports_no_contamination(spark):
    assert_same_rows(
        report_contamination(
            make_documents_df(spark, {1: ORIGINAL_QUESTION}),
            make_benchmark_df(spark, []),
        ),
        [(1, *UNCONTAMINATED_RESULT)],
    )


def test_sample_data_is_consistent_with_substring_search(spark, sample_data):
    texts = read_texts_by_id(sample_data)
    questions = read_texts_by_id(sample_data, "benchmark")
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(question in text for question in questions.values())
    }
    flagged_rows = (
        benchmark_contamination(spark, sample_data).filter("contaminated").collect()
    )
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged_rows}
    for row in flagged_rows:
        words = questions[row.item_id].split()
        assert any(
            " ".join(words[i : i + 6]) in texts[row.doc_id]
            for i in range(len(words) - 5)
        )
