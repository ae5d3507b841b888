"""Tests for licence detection by phrase and template matching."""

import re
import sys

from pyspark.sql import functions as F

from rotorwake.llm.licences import TEMPLATES, LicenceTemplate, scan_licences
from rotorwake.llm.queries import licence_findings
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.texts import (
    make_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
)


def test_detects_phrases_in_edge_case_rows(spark):
    near_misses = ["écc by cc byé cc", "General Public Licence"]
    rows = make_edge_case_rows(
        "CC-BY, cc_by. ALL rights\nreserved", *near_misses, "cc by " * 20_000
    )
    expected = [
        (doc_id, *brute_force.scan_licence_phrases(text))
        for doc_id, text in drop_null_ids(rows)
    ]
    assert expected[0] == (0, 7, 3, 0, 4, "cc-by,reserved")
    assert_same_rows(
        scan_licences(make_documents_df(spark, rows)),
        [(*row, row[-1], 0.0) for row in expected],
    )


def test_each_notice_matches_only_its_own_template(spark):
    texts = [
        f"{generate_text(n, n % 3 * 254)} {template.notice} {generate_text(n, n % 2)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for row in scan_licences(make_documents_df(spark, enumerate(texts))).collect():
        template_labels = set(row.labels.split(",")) - set(row.base_labels.split(","))
        assert (template_labels, row.score) == ({TEMPLATES[row.doc_id].label}, 1.0)


def test_template_match_requires_word_order_and_key_phrases(spark):
    texts = {
        1: "Distributed under the Apache License, Version 2.0",
        2: "Licensed under the Apache License, Version 1.1",
        3: "Apache License: the under licensed version, says 2.0",
        4: "Released under the MIT License, or licensed under the Apache License, Version 2.0",
    }
    findings_by_id = {
        row.doc_id: row
        for row in scan_licences(make_documents_df(spark, texts)).collect()
    }
    assert [findings_by_id[doc_id].labels for doc_id in texts] == [
        "apache-2.0",
        "",
        "",
        "apache-2.0,mit",
    ]
    assert 0.5 < findings_by_id[1].score < findings_by_id[4].score == 1


def test_missing_rare_word_lowers_score_more_than_missing_common_word(spark):
    texts = ["grant x rare", "grant common x", *["common"] * 20]
    findings_df = scan_licences(
        make_documents_df(spark, enumerate(texts)),
        [LicenceTemplate("own", "grant common rare", ("grant",))],
    )
    scores = dict(collect_rows(findings_df.select("doc_id", "score")))
    assert scores[0] > 0.85 and 0.5 < scores[1] < 0.6 and scores[2] == 0


def test_each_text_is_read_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read_text(doc_id):
        read_count.add(1)
        return "Released under the MIT License" if doc_id % 2 else "All rights reserved"

    docs_df = spark.range(6).select(
        F.col("id").alias("doc_id"), read_text("id").alias("text")
    )
    assert_same_rows(
        scan_licences(docs_df).select("labels"), [("mit",), ("reserved",)] * 3
    )
    assert read_count.value == 6


def test_non_ascii_letters_are_not_case_folded_to_ascii(spark):
    letters = [
        letter
        for letter in map(chr, range(128, sys.maxunicode + 1))
        if letter.lower() != letter
    ]
    templates = [
        LicenceTemplate(letter, letter, (letter,))
        for letter in "abcdefghijklmnopqrstuvwxyz"
    ]
    findings_df = scan_licences(
        make_documents_df(spark, enumerate(f"{letter} Q" for letter in letters)),
        templates,
    )
    assert_same_rows(findings_df.select("n_words", "labels"), [(2, "q")] * len(letters))


def test_template_match_is_case_sensitive_for_non_ascii_letters(spark):
    texts = ["LICENCE État", "licence état"]
    findings_df = scan_licences(
        make_documents_df(spark, enumerate(texts)),
        [LicenceTemplate("own", "Licence État", ("État",))],
    )
    assert_same_rows(findings_df.select("doc_id", "labels"), [(0, "own"), (1, "")])


def test_key_phrases_are_optional_and_may_appear_near_the_notice(spark):
    docs_df = make_documents_df(
        spark,
        enumerate(
            ["free to use", "free to use x y Gladly", "free to use x y z gladly"]
        ),
    )
    plain_template = LicenceTemplate("bare", "free to use", ())
    key_phrase_template = LicenceTemplate("keyed", "free to use", ("gladly",))
    assert_same_rows(
        scan_licences(docs_df, [plain_template]).select("labels"), [("bare",)] * 3
    )
    findings_df = scan_licences(docs_df, [plain_template, key_phrase_template])
    assert_same_rows(
        findings_df.select("doc_id", "labels"),
        [(0, "bare"), (1, "bare,keyed"), (2, "bare")],
    )


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    notice = "Released under the MIT License"
    rows = [(1, notice), (1, notice), (1, "MIT"), (1, None), (2, ""), (None, notice)]
    findings_df = scan_licences(make_documents_df(spark, rows)).select(
        "doc_id", "n_words", "labels", "score"
    )
    assert_same_rows(
        findings_df,
        [*[(1, 5, "mit", 1.0)] * 2, (1, 1, "", 0.0), (1, 0, "", 0.0), (2, 0, "", 0.0)],
    )
    assert scan_licences(make_documents_df(spark, [])).isEmpty()


def test_sample_data_matches_reference_without_python_udfs(spark, sample_data):
    findings_df = licence_findings(spark, sample_data)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(findings_df))
    rows = collect_rows(findings_df)
    texts = read_texts_by_id(sample_data)
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (doc_id, *brute_force.scan_licence_phrases(text))
            for doc_id, text in texts.items()
        ],
    )
    assert all(
        ("mit" in row[6]) == ("under the MIT License" in texts[row[0]]) for row in rows
    )
