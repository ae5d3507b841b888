"""Tests that the serialised BPE model matches tiktoken and round-trips losslessly."""

import random
import struct
import sys

import pytest
import regex
from pyspark.errors import PythonException

from rotorwake.llm.byte_pairs import (
    build_tokenizer,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from rotorwake.llm.queries import token_round_trips
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import (
    make_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    read_texts_by_id,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, monkeypatch):
    monkeypatch.setattr("rotorwake.llm.byte_pairs._BATCH_BYTES", 2_048)
    monkeypatch.setattr("rotorwake.llm.byte_pairs._CACHE_CHARACTERS", 500)
    rng = random.Random(7)
    encoder = brute_force.make_bpe_encoder()
    vocab = [token.decode(errors="ignore") for token in encoder.token_byte_values()]
    fragments = [
        *" \t\r\n\x00\x1c\x85\xa0▁\ufeff'sé٣½語😀",
        "  ",
        "'ll",
        "e\u0301",
        "<unk>",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(source, k=100))
        for source in (vocab, fragments)
        for _ in range(200)
    ]
    rows = make_edge_case_rows(*random_texts, "a" * 20_001, " " * 5_000)
    encoded_df = encode_documents(make_documents_df(spark, rows), load_tokenizer())
    expected_tokens = [
        (doc_id, encoder.encode_ordinary(text or ""))
        for doc_id, text in drop_null_ids(rows)
    ]
    assert_same_rows(
        encoded_df,
        [
            (doc_id, packed(token_ids), len(token_ids))
            for doc_id, token_ids in expected_tokens
        ],
    )
    originals = [
        (doc_id, (text or "").encode()) for doc_id, text in drop_null_ids(rows)
    ]
    assert_same_rows(decode_documents(encoded_df, load_tokenizer()), originals)


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(spark):
    # The suffix 's stays one token after a letter or digit; otherwise its apostrophe joins the preceding character.
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "'s".join([*characters[start : start + 1_000], ""])
        for start in range(0, len(characters), 1_000)
    ]
    expected = map(packed, map(brute_force.make_bpe_encoder().encode_ordinary, texts))
    encoded_df = encode_documents(
        make_documents_df(spark, enumerate(texts)), load_tokenizer()
    )
    assert_same_rows(encoded_df.drop("n_tokens"), list(enumerate(expected)))


def test_lower_ranks_merge_first_and_exact_vocab_matches_skip_merging(spark):
    tokenizer = build_tokenizer(
        SINGLE_BYTE_RANKS | {b"bc": 300, b"ab": 301, b"aa": 302, b"xyz": 303}
    )
    cases = {
        "abc": [97, 300],
        "aaa": [302, 97],
        "xyz": [303],
        "xyzx": [120, 121, 122, 120],
    }
    encoded_df = encode_documents(make_documents_df(spark, enumerate(cases)), tokenizer)
    assert_same_rows(
        encoded_df.drop("n_tokens"), list(enumerate(map(packed, cases.values())))
    )


def test_rejects_incomplete_vocab_and_unknown_token_ids(spark):
    with pytest.raises(ValueError, match="every byte"):
        build_tokenizer({b"a": 0})
    unknown_token_df = make_df(
        spark,
        [{"doc_id": 1, "token_ids": packed([256])}],
        "doc_id BIGINT, token_ids BINARY",
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_documents(unknown_token_df, build_tokenizer(SINGLE_BYTE_RANKS)).collect()


def test_sample_data_matches_reference(spark, sample_data):
    encoder = brute_force.make_bpe_encoder()
    expected = []
    for doc_id, text in read_texts_by_id(sample_data).items():
        ids = encoder.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                brute_force.sha256(packed(ids)),
                brute_force.sha256(text),
            )
        )
    assert_same_rows(token_round_trips(spark, sample_data), expected)
