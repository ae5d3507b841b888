"""Test passage deduplication against a brute-force count of every sliding window."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorwake.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from rotorwake.llm.queries import repeated_passage_removals
from rotorwake.llm.repeated_passages import PassageDedupConfig, remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import (
    make_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    parts=st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababababab"]), min_size=1
    ),
    limit=st.integers(1, 40),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(parts, limit):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    suffixes = [(data * (limit + 1))[start : start + limit] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == expected


def test_handles_edge_case_rows_and_minimum_length_duplicates(spark):
    passage = random.Random(0).randbytes(300).hex()
    at_minimum = passage[:200]
    below_minimum = passage[200:399]
    split_passage = passage[400:]
    texts = [
        generate_text(1, 99),
        f"<{at_minimum}>",
        at_minimum,
        f"<{below_minimum}>",
        f"[{below_minimum}]",
        split_passage[:100],
        split_passage[100:],
        split_passage,
    ]
    rows = make_edge_case_rows(
        *texts,
        "a" * 200,
        "b" * 201,
        "c" * 150_000,
        f"ä{generate_text(2, 60)}ö",
        f"Ĥ{generate_text(2, 60)}ü",
    )
    expected = brute_force.remove_duplicate_substrings(drop_null_ids(rows), 200)
    assert [n_bytes - len(deduped) for _, n_bytes, _, deduped in expected[1:10]] == [
        200,
        200,
        0,
        0,
        0,
        0,
        0,
        0,
        201,
    ]
    assert_same_rows(remove_repeated_passages(make_documents_df(spark, rows)), expected)


@pytest.mark.parametrize("min_bytes", [9, 24])
def test_small_slices_and_salted_anchors_preserve_results(spark, min_bytes):
    rng = random.Random(min_bytes)
    fragments = [*"abcdé", "a line that is everywhere"]
    rows = [
        (n, "".join(rng.choices(fragments, [9] * 5 + [2], k=rng.randint(0, 80))))
        for n in range(300)
    ]
    config = PassageDedupConfig(
        min_bytes, slice_windows=50, home_windows=16, anchor_bytes=100, shard_bytes=500
    )
    expected = brute_force.remove_duplicate_substrings(rows, min_bytes)
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, rows), config), expected
    )


def test_repeated_passage_removals_match_brute_force(spark, small_data):
    results = brute_force.remove_duplicate_substrings(
        list(read_texts_by_id(small_data).items()), 200
    )
    expected = [
        (doc_id, size, size - len(deduped), len(spans), brute_force.sha256(deduped))
        for doc_id, size, spans, deduped in results
    ]
    assert_same_rows(repeated_passage_removals(spark, small_data), expected)
