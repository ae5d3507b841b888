"""Tests for detecting and redacting PII and quasi-identifiers. All names, addresses and numbers are synthetic."""

import math
import random
import re

from rotorwake.llm.personal_data import (
    DisclosureConfig,
    find_personal_data,
    report_personal_data,
    sanitise,
)
from rotorwake.llm.queries import personal_data_findings
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.texts import (
    make_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    read_texts_by_id,
)

NON_PII_TEXT = "please write to or ask for the one at example org today"


def test_detects_pii_in_edge_case_rows(spark):
    rng = random.Random(4)
    fragments = [
        "a@b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "25",
        "256",
        "0",
        "1.2.3",
        "4111111111111111",
        "😀",
        "é\n",
    ]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    long_texts = ["a@b" + ".c" * 50_000, "+1" + " " * 100_000, "1.1.1.1 " * 3_000]
    rows = make_edge_case_rows(
        "😀 a@b.c_d@e.f 1.2.3.4.5 999.1.2.3.4 000000000000001.2.3.4 +378282246310005",
        *random_texts,
        *long_texts,
    )
    expected = [
        (doc_id, *brute_force.scan_personal_data(text))
        for doc_id, text in drop_null_ids(rows)
    ]
    assert expected[0][1:5] == (2, 2, 1, 1)
    # These rows contain no PII, but the naive regexes would take quadratic time to scan them.
    rows += [(-1, "1" * 200_000), (-2, "a" * 200_000)]
    expected += [(doc_id, *brute_force.scan_personal_data("")) for doc_id in (-1, -2)]
    assert_same_rows(
        [
            row[:6]
            for row in collect_rows(
                report_personal_data(make_documents_df(spark, rows))
            )
        ],
        expected,
    )


def test_terms_are_removed_or_generalised_by_disclosure_score(spark):
    cases = [
        ("write to Quenby at q@example.org", "write to [name] at [email]"),
        ("ask Quenby: q@example.org", "ask [name]: [email]"),
        ("😀 q@example.org for quenby today", "😀 [email] for [word] today"),
        ("Quenby, or the Quenbys", "[name], or the Quenbys"),
        ("ask Zörbl at 10.0.0.1", "ask  at [ip]"),
        ("ask Ulm at 10.0.0.2", "ask [name] at [ip]"),
        ("to Ulm today", "to Ulm today"),
        (None, None),
        *[(NON_PII_TEXT, NON_PII_TEXT)] * 1_100,
    ]
    docs_df = make_documents_df(spark, enumerate(text for text, _ in cases))
    sanitised_df = sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    assert_same_rows(
        sanitised_df.select("doc_id", "text"),
        list(enumerate(text for _, text in cases)),
    )


def test_redacts_all_names_and_emails_in_long_contact_list(spark):
    contact_list = "".join(
        f"😀 ask Näme{n} at p{n}@example.org\n" for n in range(3_000)
    )
    sanitised_df = sanitise(
        make_documents_df(spark, enumerate([contact_list, *[NON_PII_TEXT] * 9]))
    )
    assert (
        sanitised_df.where("doc_id = 0").first().text == "😀 ask  at [email]\n" * 3_000
    )


def test_disclosure_is_pmi_divided_by_information_content(spark):
    texts = ["Vex 10.0.0.1", "10.0.0.1", "Vex", "Vex", *[NON_PII_TEXT] * 95]
    spans_df = find_personal_data(
        make_documents_df(spark, enumerate(texts)), DisclosureConfig(generalise_at=0.5)
    )
    expected = math.log((1 / 100) / (2 / 100 * 3 / 100)) / -math.log(2 / 100)
    assert_same_rows(
        spans_df.where("kind = 'term'").select("doc_id", "start", "end", "disclosure"),
        [(0, 0, 3, expected)],
    )


def test_sample_data_matches_reference_without_python_udfs(spark, sample_data):
    findings_df = personal_data_findings(spark, sample_data)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(findings_df))
    rows = collect_rows(findings_df)
    texts = read_texts_by_id(sample_data)
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (doc_id, *brute_force.scan_personal_data(text))
            for doc_id, text in texts.items()
        ],
    )
    for _, *counts, digest, spans, _, _ in rows:
        assert bool(spans) == any(counts)
        assert digest == brute_force.sha256(
            ",".join(span for span in spans.split(",") if "term" not in span)
        )
