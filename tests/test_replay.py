"""Tests for which data a batched replay reads and how often. All logs, including corrupt ones, are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from rotorwake.operators import replay as operators
from rotorwake.schemas import FILE_SCHEMA
from rotorwake.sources import files
from rotorwake.sources.topics import TableTopic, open_topic
from rotorwake.streaming import replay
from tests.building import BASE_EPOCH_S, epoch_to_datetime, epoch_to_micros, save
from tests.comparing import assert_same_rows, get_physical_plan


def make_capture_csv(*offsets_s):
    return "timestamp\n" + "".join(
        f"{epoch_to_datetime(BASE_EPOCH_S + offset_s).isoformat()}\n"
        for offset_s in offsets_s
    )


def write_file_table(tmp_path, bodies):
    return save(
        [{"file_path": path, "body": body} for path, body in bodies],
        FILE_SCHEMA,
        tmp_path / "files.parquet",
    )


def attach_read_counter(listing):
    """Return the instrumented listing and an accumulator that counts the rows read from it."""
    read_counter = listing.sparkSession.sparkContext.accumulator(0)
    return (
        listing.filter(
            F.udf(
                lambda _: read_counter.add(1) is None, "boolean"
            ).asNondeterministic()("file_path")
        ),
        read_counter,
    )


def make_numbered_messages(spark, count):
    return spark.range(count).selectExpr(
        "0 AS partition_id", "id + 1 AS send_no", "'{}' AS payload"
    )


def test_replay_lists_files_once_and_parses_each_batch_once(
    spark, tmp_path, monkeypatch
):
    table_path = write_file_table(
        tmp_path, [(f"{name}.csv", make_capture_csv(0, 1)) for name in "abcd"]
    )
    listing, read_counter = attach_read_counter(files.list_files(spark, table_path))
    parse_calls = []
    original_to_records = operators.to_records
    monkeypatch.setattr(replay, "list_files", lambda *_: listing)
    monkeypatch.setattr(
        operators,
        "to_records",
        lambda *args: parse_calls.append(1) or original_to_records(*args),
    )
    ledger = replay.replay_in_batches(
        spark, table_path, f"{tmp_path}/topic", f"{tmp_path}/work", files_per_batch=2
    )
    assert_same_rows(ledger.select("total_sent"), [(2,), (4,), (6,), (8,)])
    assert (read_counter.value, len(parse_calls)) == (4, 2)


@pytest.mark.parametrize(
    ("named", "pushed", "passes"),
    [
        (2, r"In\(file_path, \[b.csv,d.csv", 2),
        (1, r"LessThanOrEqual\(file_path,d.csv", 1),
    ],
)
def test_batch_pushes_down_path_list_or_range_filter(
    spark, tmp_path, monkeypatch, named, pushed, passes
):
    monkeypatch.setattr(files, "MAX_NAMED_KEYS", named)
    table_path = write_file_table(
        tmp_path, [(f"{name}.csv", make_capture_csv(0)) for name in "abcde"]
    )
    listing, read_counter = attach_read_counter(
        files.list_files(spark, table_path, F.col("file_path").rlike("^[bd]"))
    )
    pages = files.read_listed_pages(spark, table_path, listing)
    assert_same_rows(pages.select("file_path"), [("b.csv",), ("d.csv",)])
    assert (
        re.search(f"PushedFilters: .*{pushed}", get_physical_plan(pages, "formatted"))
        and read_counter.value == 2 * passes
    )


def test_publishing_does_not_read_earlier_messages(spark, tmp_path, monkeypatch):
    topic = open_topic(spark, f"{tmp_path}/topic")
    topic.publish(make_numbered_messages(spark, 3))
    with monkeypatch.context() as patch:
        patch.setattr(
            TableTopic, "_stored", lambda *_: pytest.fail("stored messages were read")
        )
        assert [
            topic.publish(make_numbered_messages(spark, count)) for count in (2, 1)
        ] == [2, 1]
    assert_same_rows(
        topic.read().select("msg_offset"), [(offset,) for offset in range(6)]
    )


def test_offsets_stay_contiguous_after_empty_batch_or_missing_metadata(
    spark, tmp_path, monkeypatch
):
    topic = open_topic(spark, f"{tmp_path}/topic")
    topic.publish(make_numbered_messages(spark, 1))
    with monkeypatch.context() as patch:
        patch.setattr(
            "rotorwake.sources.topics.write_note", lambda *_: None, raising=False
        )
        topic.publish(make_numbered_messages(spark, 3))
    assert [
        topic.publish(make_numbered_messages(spark, count)) for count in (0, 2)
    ] == [0, 2]
    assert_same_rows(
        topic.read().select("msg_offset"), [(offset,) for offset in range(6)]
    )


def test_ledger_includes_empty_truncated_and_duplicate_files(spark, tmp_path):
    bodies = [
        ("a.csv", None),
        ("b.csv", ""),
        ("c.csv", make_capture_csv()),
        ("d.csv", make_capture_csv(5, 0) + "\n\n2024-1\n,"),
    ]
    bodies += [
        ("e.csv", "height\n1\n"),
        ("f.csv", "ts_iso\n9999-12-31 23:59:59.999999"),
        (None, make_capture_csv(0)),
    ]
    bodies += [("g.csv", make_capture_csv(1))] * 2
    ledger = replay.replay_in_batches(
        spark,
        write_file_table(tmp_path, bodies),
        f"{tmp_path}/topic",
        f"{tmp_path}/work",
    )
    assert_same_rows(
        ledger,
        [
            *(
                (f"{name}.csv", file_no, 0, 0, 0, None, None)
                for file_no, name in enumerate("abc", 1)
            ),
            (
                "d.csv",
                4,
                2,
                2,
                2,
                epoch_to_micros(BASE_EPOCH_S),
                epoch_to_micros(BASE_EPOCH_S + 5),
            ),
            ("e.csv", 5, 0, 1, 2, None, None),
            ("f.csv", 6, 1, 0, 3, *[253_402_300_799_999_999] * 2),
            ("g.csv", 7, 2, 0, 5, *[epoch_to_micros(BASE_EPOCH_S + 1)] * 2),
            ("g.csv", 8, 2, 0, 7, *[epoch_to_micros(BASE_EPOCH_S + 1)] * 2),
        ],
    )


@pytest.mark.parametrize("source", ["absent", "folder", "files.parquet"])
def test_replay_of_missing_or_empty_source_returns_empty_ledger(
    spark, tmp_path, source
):
    (tmp_path / "folder").mkdir()
    write_file_table(tmp_path, [])
    assert replay.replay_in_batches(
        spark, f"{tmp_path}/{source}", f"{tmp_path}/topic", f"{tmp_path}/work"
    ).isEmpty()
