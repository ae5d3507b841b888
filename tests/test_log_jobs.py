"""Integration tests for the jobs on directories of CSV logs. All test data is synthetic."""

import hashlib
import json
import logging

import pytest

from rotorwake.functions.file_names import is_log
from rotorwake.jobs import logs
from rotorwake.jobs.archive import export_archive, mask_archive, merge_logs
from rotorwake.jobs.chains import logs_to_windows
from rotorwake.jobs.publishing import replay_logs
from rotorwake.operators.logs import build_file_inventory, harmonise, header_variants
from rotorwake.operators.replay import replay_messages
from rotorwake.schemas import FILE_SCHEMA, LOG_COLUMNS, MESSAGE_SCHEMA, SAMPLE_SCHEMA
from rotorwake.sinks.incremental import KeyedTable
from rotorwake.sources.files import read_pages
from rotorwake.sources.topics import open_topic
from tests.building import (
    BASE_EPOCH_S,
    epoch_to_datetime,
    message,
    epoch_to_micros,
    save,
    write_files,
)
from tests.comparing import assert_same_rows, collect_rows

OLD_LOG = (
    "ts_iso,elapsed_s,height_cm,speed_cms,angle_yaw_deg,colors,front_range\r\n"
    "2024-11-03T01:59:59-04:00,0.0,10,3,-10,\"['red', 'light blue']\",55\r\n"
    "2024-11-03T01:00:00-05:00,0.5,ERR,4,0,,56\r\n"
)
NEW_LOG = (
    "﻿ts_iso,elapsed_s,front_range_cm,angle_yaw_deg,height_cm,speed_cms,color_front\n"
    "\n"
    "2024-11-03T06:00:01Z,0.0,77,10,999.9,5,grün\n"
    "2024-11-03T06:0"
)


@pytest.fixture
def folder(tmp_path):
    file_contents = {
        "old logs/flight_20241103_015959.csv": OLD_LOG,
        "übung/flight_20241103_060001.csv": NEW_LOG,
        "übung/flight_header.csv": "ts_iso,elapsed_s\n",
        "übung/flight_empty.csv": "",
        "notes.txt": "height_cm\n5\n",
    }
    return write_files(tmp_path / "logs", file_contents)


def test_summary_parses_each_file_with_its_own_header(spark, folder, capsys):
    assert_same_rows(
        logs.summarise_logs(spark, folder),
        [(504.95, 10.0, 999.9, 4.0, 3.0, 5.0, 200.0)],
    )
    assert "504.95" in capsys.readouterr().out


def test_summary_of_glob_with_one_valid_record_has_null_variance(spark, folder):
    summary_df = logs.summarise_logs(spark, f"{folder}/old*/flight_*.csv")
    assert_same_rows(summary_df, [(10.0, 10.0, 10.0, 3.0, 3.0, 3.0, None)])


def test_harmonise_rerun_overwrites_table(spark, folder, tmp_path):
    logs.harmonise_logs(spark, folder, f"{tmp_path}/table")
    harmonised_df = logs.harmonise_logs(spark, folder, f"{tmp_path}/table")
    assert_same_rows(
        harmonised_df.select(
            "schema_version",
            "record_no",
            "height_cm",
            "front_range_cm",
            "color_front",
            "color_back",
        ),
        [
            (3, 1, 10.0, 55.0, "red", "light blue"),
            (3, 2, None, 56.0, None, None),
            (5, 1, 999.9, 77.0, "grün", None),
            (5, 2, None, None, None, None),
        ],
    )


def test_harmonise_refuses_to_overwrite_non_output_directory(spark, folder, tmp_path):
    with pytest.raises(FileExistsError):
        logs.harmonise_logs(
            spark, folder, write_files(tmp_path / "other", {"notes.txt": "kept"})
        )
    with pytest.raises(ValueError, match="overlaps"):
        logs.harmonise_logs(spark, folder, folder)
    assert (tmp_path / "other" / "notes.txt").exists() and (
        tmp_path / "logs" / "notes.txt"
    ).exists()


def test_split_read_of_large_file_matches_whole_file_read(spark, tmp_path):
    records = (
        f"2024-11-03T06:00:{n % 70:02d}Z,{n},a\rb" + "\r\n" * (1 + n % 2)
        for n in range(30_000)
    )
    body = "\ufeff\nts_iso,elapsed_s,state\n" + "".join(records) + "torn"
    folder = write_files(
        tmp_path,
        {"a+b ü%/flight_long.csv": body, "flight_short.csv": OLD_LOG, "long.txt": body},
    )
    whole_df = read_pages(spark, folder, is_log())
    split_df = read_pages(spark, folder, is_log(), piece_bytes=100_000)
    assert whole_df.count() == 2 and split_df.count() > 4
    for operator in (harmonise, header_variants, replay_messages):
        assert_same_rows(operator(split_df), collect_rows(operator(whole_df)))


def test_line_parsing_is_independent_of_split_boundaries(spark, tmp_path):
    file_contents = {
        "flight_torn.csv": "\ufeff\n\nelapsed_s,temp_c\r\n\r\n\ufeff0,30\n0,30\n0,30\n1,31\r",
        "flight_header.csv": "\n\n\n\nelapsed_s\n\n\n\n",
        "flight_blank.csv": "\n" * 9,
    }
    whole_df, split_df = (
        read_pages(spark, write_files(tmp_path, file_contents), piece_bytes=size)
        for size in (1_000, 3)
    )
    expected = [(1, None, 30.0), (2, 0.0, 30.0), (3, 0.0, 30.0), (4, 1.0, None)]
    for pages_df in (whole_df, split_df):
        assert_same_rows(
            harmonise(pages_df).select("record_no", "elapsed_s", "temp_c"), expected
        )
        assert_same_rows(
            header_variants(pages_df).select("file_count", "record_count"),
            [(1, 4), (1, 0)],
        )
    assert_same_rows(
        build_file_inventory(split_df), collect_rows(build_file_inventory(whole_df))
    )


def test_inventory_includes_empty_files(spark, folder):
    inventory_df = logs.list_log_files(spark, folder)
    assert_same_rows(
        inventory_df.select("file_path", "record_count", "status"),
        [
            (f"file:{folder}/old logs/flight_20241103_015959.csv", 2, "ok"),
            (f"file:{folder}/übung/flight_20241103_060001.csv", 2, "ok"),
            (f"file:{folder}/übung/flight_header.csv", 0, "header_only"),
            (f"file:{folder}/übung/flight_empty.csv", 0, "empty"),
            (f"file:{folder}/notes.txt", None, "ignored"),
        ],
    )


def test_files_are_listed_recursively_and_read_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rotorwake.sources.files._PORTION_BYTES", 20)
    file_contents = {f"{'deep/' * (n % 4)}{n}.csv": "x" * n for n in range(30)}
    folder = write_files(tmp_path, file_contents)
    (tmp_path / "empty" / "too").mkdir(parents=True)
    expected = [
        (f"file:{folder}/{name}", body or None) for name, body in file_contents.items()
    ]
    for path in (folder, f"{folder}/*"):
        assert_same_rows(
            read_pages(spark, path).select("file_path", "header_line"), expected
        )


def test_each_record_is_either_accepted_or_quarantined(spark, folder, tmp_path, caplog):
    caplog.set_level(logging.INFO, "rotorwake")
    quarantined_df = logs.quarantine_logs(spark, folder, f"{tmp_path}/checked")
    assert_same_rows(
        quarantined_df.select("record_no", "reason"),
        [(2, "missing_measure"), (2, "cell_count")],
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/checked/verdict=accepted")
    assert_same_rows(accepted_df.select("height_cm"), [(10.0,), (999.9,)])
    assert "cell_count 1, missing_measure 1" in caplog.text


def test_upload_copies_bytes_and_is_idempotent(spark, folder, tmp_path):
    store = tmp_path / "the store"
    first_run_rows = collect_rows(logs.upload_logs(spark, folder, str(store), "raw/"))
    snapshot = {
        path.name: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in (store / "raw").iterdir()
    }
    assert len(first_run_rows) == len(snapshot) == 4
    assert (
        snapshot["flight_20241103_060001.csv"][0] == NEW_LOG.encode()
        and snapshot["flight_empty.csv"][0] == b""
    )
    assert_same_rows(
        logs.upload_logs(spark, folder, str(store), "raw/"), first_run_rows
    )
    assert {
        path.name: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in (store / "raw").iterdir()
    } == snapshot


def test_failed_uploads_are_logged_and_do_not_block_others(spark, tmp_path, caplog):
    file_contents = {
        "a/flight_1.csv": "kept",
        "b/flight_1.csv": None,
        "a/flight_2.csv": "blocked",
    }
    files = [
        {
            "file_path": path,
            "modified_at": epoch_to_datetime(BASE_EPOCH_S),
            "body": body,
        }
        for path, body in file_contents.items()
    ]
    store = write_files(tmp_path / "store", {"drone-logs/flight_2.csv/in the way": ""})
    uploaded_df = logs.upload_logs(
        spark, save(files, FILE_SCHEMA, tmp_path / "files.parquet"), store
    )
    assert_same_rows(
        uploaded_df,
        [
            (
                "drone-logs/flight_1.csv",
                "a/flight_1.csv",
                4,
                hashlib.sha256(b"kept").hexdigest(),
                1,
            )
        ],
    )
    assert (
        "upload of b/flight_1.csv failed" in caplog.text
        and "upload of a/flight_2.csv failed" in caplog.text
    )


def test_all_failed_uploads_are_logged(spark, tmp_path, caplog):
    files = [
        {"file_path": f"flight_{i}.csv", "modified_at": epoch_to_datetime(BASE_EPOCH_S)}
        for i in range(150)
    ]
    assert logs.upload_logs(
        spark, save(files, FILE_SCHEMA, tmp_path / "files.parquet"), f"{tmp_path}/store"
    ).isEmpty()
    assert caplog.text.count("failed: it cannot be read") == 150


def test_replay_appends_messages_in_file_name_order(spark, folder, tmp_path, caplog):
    caplog.set_level(logging.INFO, "rotorwake")
    for _ in range(2):
        replay_logs(spark, folder, f"{tmp_path}/topic")
    published = (
        open_topic(spark, f"{tmp_path}/topic").read().orderBy("msg_offset").collect()
    )
    assert [(row.msg_offset, row.msg_key) for row in published] == [
        (offset, None) for offset in range(6)
    ]
    assert [json.loads(row.msg_value)["height"] for row in published] == [
        10.0,
        None,
        999.9,
    ] * 2
    assert "replayed 3 messages" in caplog.text


def test_replay_without_csv_files_logs_and_publishes_nothing(spark, tmp_path, caplog):
    assert replay_logs(
        spark, write_files(tmp_path / "logs", {"notes.txt": "x"}), f"{tmp_path}/topic"
    ).isEmpty()
    assert "no CSV file" in caplog.text and not (tmp_path / "topic").exists()


def test_logs_to_windows_honours_offsets_and_ignores_other_producers(
    spark, folder, tmp_path
):
    unrelated_messages = [
        message(n, {"timestamp": BASE_EPOCH_S * 1000**n}, stored_s=BASE_EPOCH_S)
        for n in range(3)
    ]
    save(unrelated_messages, MESSAGE_SCHEMA, tmp_path / "topic" / "foreign.parquet")
    windows_df = logs_to_windows(
        spark, folder, f"{tmp_path}/topic", f"{tmp_path}/windows"
    )
    assert_same_rows(
        windows_df.select("start_time", "avg_yaw", "event_count"),
        [
            (epoch_to_micros(1730613590), -10.0, 1),
            (epoch_to_micros(1730613600), 5.0, 2),
        ],
    )


@pytest.fixture
def archive_path(spark, tmp_path):
    flight = {
        "flight_id": "flight_20241103_015959",
        "height_cm": -100.0,
        "color_front": "Unknown",
        "state": 'sü"d',
    }
    rows = [
        {**flight, "elapsed_s": seconds, "temp_c": float("nan")}
        for seconds in (0.5, 1.0, 1.0, 700.0, 700.5)
    ]
    return save(rows, SAMPLE_SCHEMA, tmp_path / "archive.parquet")


def test_interrupted_merge_can_be_retried(
    spark, archive_path, folder, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert
    table_path = tmp_path / "merged"

    def interrupted_upsert(table, rows, batch_id):
        if batch_id == 0:
            return original_upsert(table, rows, batch_id)
        write_files(table_path, {"batch=1/part-0.parquet": "half written"})
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", interrupted_upsert)
        merge_logs(spark, archive_path, folder, str(table_path))
    merged_df = merge_logs(spark, archive_path, folder, str(table_path))
    assert_same_rows(
        merged_df.groupBy("outcome").count(),
        [("kept", 3), ("matched", 1), ("inserted", 2)],
    )
    assert_same_rows(
        merged_df.filter("outcome = 'matched'").select("elapsed_s", "height_cm"),
        [(0.5, None)],
    )
    rerun_df = merge_logs(spark, archive_path, folder, str(table_path))
    assert_same_rows(rerun_df.drop("outcome"), collect_rows(merged_df.drop("outcome")))


def test_masking_is_idempotent_for_log_columns(spark, archive_path, tmp_path):
    masked_df = mask_archive(spark, archive_path, f"{tmp_path}/once")
    assert_same_rows(
        masked_df.select("height_cm", "color_front", "temp_c", "masked_count"),
        [(None, None, None, 2)] * 4,
    )
    remasked_df = mask_archive(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    assert_same_rows(
        remasked_df.drop("masked_count"), collect_rows(masked_df.drop("masked_count"))
    )


def test_job_refuses_to_overwrite_its_input(spark, archive_path, tmp_path):
    mask_archive(spark, archive_path, f"{tmp_path}/masked")
    with pytest.raises(ValueError, match="overlaps"):
        mask_archive(spark, f"{tmp_path}/masked", f"{tmp_path}/masked/")
    assert spark.read.parquet(f"{tmp_path}/masked").count() == 4


def test_export_writes_every_nth_sample_with_all_keys(spark, archive_path, tmp_path):
    export_archive(spark, archive_path, f"{tmp_path}/export", every_n=2)
    lines = [
        line
        for path in (tmp_path / "export").glob("part-*")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(json.loads(line)["elapsed_s"] for line in lines) == [1.0, 700.5]
    assert tuple(json.loads(lines[0])) == LOG_COLUMNS
    assert lines[0] == json.dumps(
        json.loads(lines[0]), separators=(",", ":"), ensure_ascii=False, allow_nan=False
    )
