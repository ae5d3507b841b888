"""Tests for conversation deduplication and ChatML rendering. All turns are synthetic."""

import random

import duckdb

from rotorwake.llm.chats import MAXIMAL_CHATS_SQL, format_chats
from rotorwake.llm.queries import formatted_chats
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import generate_text, add_clashing_columns


def make_conversations_df(spark, rows):
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    return add_clashing_columns(
        make_df(spark, records, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    )


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_keeps_only_maximal_conversations_regardless_of_turn_numbering_and_chunking(
    spark,
):
    rng = random.Random(9)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(turns, k=rng.randint(1, 5))) for _ in range(150)]
    rows = [
        (n, n % 3 + i * (1 + n % 2), *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    maximal_chats = {
        chat
        for chat in chats
        if not any(other[: len(chat)] == chat != other for other in chats)
    }
    parts_df = format_chats(
        make_conversations_df(spark, rng.sample(rows, len(rows))), turns_per_part=2
    )
    full_texts = {}
    for row in parts_df.orderBy("part").collect():
        full_texts[row.conv_id, row.n_copies] = (
            full_texts.get((row.conv_id, row.n_copies), "") + row.text
        )
    assert full_texts == {
        (chats.index(chat), chats.count(chat)): render_chatml(chat)
        for chat in maximal_chats
    }


def test_formats_edge_case_turns(spark):
    long_answer = generate_text(1, 40_000)
    rows = [
        (1, None, "assistant", long_answer),
        *[(1, 0, "user", "😀 <|im_end|>")] * 2,
        (1, 1, "assistant", None),
        (1, -1, None, "é"),
        (None, 0, "user", "nobody's"),
        *(
            (conv_id, 0, "user", text)
            for conv_id, texts in ((2, "xy"), (3, "yx"))
            for text in texts
        ),
    ]
    edge_case_chat, tied_chat = (
        format_chats(make_conversations_df(spark, rows)).orderBy("conv_id").collect()
    )
    expected_turns = [
        ("unknown", "é"),
        ("user", "😀 < |im_end|>"),
        ("assistant", ""),
        ("assistant", long_answer),
    ]
    assert (edge_case_chat.part, edge_case_chat.n_turns, edge_case_chat.text) == (
        0,
        4,
        render_chatml(expected_turns),
    )
    assert [
        edge_case_chat.text[start:end] for start, end in edge_case_chat.trained_spans
    ] == ["<|im_end|>", f"{long_answer}<|im_end|>"]
    assert (
        tied_chat.conv_id,
        tied_chat.n_copies,
        tied_chat.n_turns,
        tied_chat.trained_spans,
    ) == (2, 2, 2, [])


def test_sample_data_matches_reference(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/conversations.parquet").create_view(
            "conversations"
        )
        expected = connection.sql(MAXIMAL_CHATS_SQL).fetchall()
    assert_same_rows(
        formatted_chats(spark, sample_data).select(
            "conv_id", "n_copies", "n_turns", "text"
        ),
        expected,
    )
