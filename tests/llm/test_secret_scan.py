"""Test secret detection, owner-based classification and masking. All credentials are fake and grant no access."""

import random

from pyspark.sql import functions as F

from rotorwake.llm.queries import secret_findings
from rotorwake.llm.secret_scan import find_secrets, mask_secrets, report_secrets
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.texts import (
    make_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    read_texts_by_id,
)

COPIED = "api_key=made-up-0a1b2c"
PRIVATE = "secret: 'made-up-9z8y7x"
WEAK = "passwd=aaaaaaaa"

TEXTS_WITH_SOURCES = [
    *((COPIED, owner) for owner in ("a", "a", "a", "b", None)),
    *[(f"ü {PRIVATE}' ü", "a")] * 20,
    (WEAK, "b"),
    ("ftp://robot:made-up-5t6u@host and ftp://robot:your-password@host", "c"),
    (f'token = "{"0123456789abcdef" * 2}"', "c"),
    (None, "c"),
]


def make_documents_with_sources(spark):
    return make_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(TEXTS_WITH_SOURCES)]
    )


def test_detects_candidate_secrets_in_edge_case_rows(spark):
    rng = random.Random(5)
    fragments = [
        "toKen",
        "to\N{KELVIN SIGN}en",
        "ApiKey",
        "api_key",
        *"=: \"'😀",
        "AKIA",
        "ABC1234",
        "0123456789abcdef",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    rows = make_edge_case_rows(
        "😀 token=secret : abcdefgh Token\"= '12345678",
        *fuzzed_texts,
        "f" * 200_000,
        "token" + " " * 100_000,
    )
    rows.append((0, "under the same id: passwd=87654321"))
    expected = [
        (doc_id, *brute_force.scan_secrets(text))
        for doc_id, text in drop_null_ids(rows)
    ]
    assert expected[0] == (0, 1, 0, 0, brute_force.sha256("assign:26:43"))
    assert_same_rows(
        [
            row[:5]
            for row in collect_rows(report_secrets(make_documents_df(spark, rows)))
        ],
        expected,
    )


def test_verdict_depends_on_owner_count_not_occurrence_count(spark):
    verdicts_df = (
        find_secrets(make_documents_with_sources(spark))
        .select("kind", "n_owners", "n_repositories", "verdict")
        .distinct()
    )
    single_occurrence_rows = [
        ("assign", 1, 1, "weak"),
        ("url", 1, 1, "live"),
        ("assign", 1, 1, "live"),
        ("hex", 1, 1, "live"),
    ]
    assert_same_rows(
        verdicts_df,
        [
            ("assign", 3, 5, "example"),
            ("assign", 1, 20, "live"),
            *single_occurrence_rows,
        ],
    )


def test_masking_preserves_example_secrets_and_other_columns(spark):
    docs = make_documents_with_sources(spark).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    masked_df = mask_secrets(docs)
    assert masked_df.dtypes == docs.dtypes
    texts = [COPIED] * 5 + ["ü [secret]' ü"] * 20
    texts += [
        "[secret]",
        "ftp[secret]host and ftp://robot:your-password@host",
        '[secret]"',
        None,
    ]
    expected = [(text, text and len(text), "clash") for text in texts]
    assert_same_rows(masked_df.select("text", "n_chars", "edits"), expected)


def test_secret_findings_match_brute_force(spark, sample_data):
    rows = collect_rows(secret_findings(spark, sample_data))
    texts = read_texts_by_id(sample_data)
    assert_same_rows(
        [row[:5] for row in rows],
        [(n, *brute_force.scan_secrets(text)) for n, text in texts.items()],
    )
    assert all(bool(row[5]) == any(row[1:4]) for row in rows) and any(
        "live:" in row[5] for row in rows
    )
