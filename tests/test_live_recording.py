"""Tests for streaming recording of polls to flight logs. All polls and stop events are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from rotorwake.jobs.recording import record_logs_until_stop
from rotorwake.schemas import POLL_SCHEMA, STOP_SCHEMA
from rotorwake.sinks.incremental import KeyedTable
from rotorwake.streaming.recording import read_recorded_runs, start_recording
from rotorwake.streaming.running import wait_for
from tests.building import make_poll, save, write_files, stop
from tests.comparing import assert_same_rows

LOG_NAME = "flight_20241026_233320.csv"


@pytest.fixture
def record(spark, tmp_path):
    """Return a function that writes polls and stop events, then runs the recorder on all available input."""

    def process_batch(polls=(), stops=(), **options):
        batch_no = len(list(tmp_path.glob("polls/*")))
        save(polls, POLL_SCHEMA, tmp_path / "polls" / f"{batch_no}.parquet")
        save(stops, STOP_SCHEMA, tmp_path / "stops" / f"{batch_no}.parquet")
        paths = (
            f"{tmp_path}/{name}"
            for name in ("polls", "stops", "logs", "store", "checkpoint")
        )
        wait_for(start_recording(spark, *paths, key_prefix="raw/", **options))

    return process_batch


def read_logs_by_run(folder):
    return {
        path.parent.name: path.read_bytes()
        for path in folder.rglob("*.csv")
        if path.is_file()
    }


def count_records_by_run(folder):
    return {
        run: len(content.splitlines()) - 1
        for run, content in read_logs_by_run(folder).items()
    }


def test_logs_grow_with_each_batch_and_are_uploaded_once(
    spark, tmp_path, record, caplog
):
    write_files(tmp_path / "store", {f"raw/run_4/{LOG_NAME}/in the way": ""})
    record(
        [make_poll(1, 0.0, height=10.0), make_poll(2, 0.0, 2), make_poll(3, 0.0, 3)],
        [stop(1, 0.0, 2), stop(2, 0.0, 4)],
    )
    assert count_records_by_run(tmp_path / "logs") == {
        "run_1": 1,
        "run_2": 0,
        "run_3": 1,
        "run_4": 0,
    }
    assert (
        count_records_by_run(tmp_path / "store") == {"run_2": 0}
        and f"upload of run_4/{LOG_NAME} failed" in caplog.text
    )
    first_upload_stat = (tmp_path / "store" / "raw" / "run_2" / LOG_NAME).stat()

    record(
        [make_poll(4, 0.5, height=-100.0), make_poll(5, 1.0), make_poll(6, 0.5, 2)],
        [stop(3, 1.0), stop(4, 2.0, 2)],
    )
    assert count_records_by_run(tmp_path / "logs") == {
        "run_1": 2,
        "run_2": 0,
        "run_3": 1,
        "run_4": 0,
    }
    assert (
        tmp_path / "store" / "raw" / "run_2" / LOG_NAME
    ).stat().st_mtime_ns == first_upload_stat.st_mtime_ns
    assert_same_rows(
        read_recorded_runs(spark, f"{tmp_path}/checkpoint").drop("flight_id"),
        [
            (1, "uploaded", 2, 0.5, -45.0, 2, f"raw/run_1/{LOG_NAME}"),
            (2, "uploaded", 0, None, None, 0, f"raw/run_2/{LOG_NAME}"),
            (3, "open", 1, 0.0, None, None, None),
            (4, "upload_failed", 0, None, None, None, None),
        ],
    )


def test_streaming_logs_match_batch_job_with_stop_rules_after_crash(
    spark, tmp_path, record, monkeypatch
):
    def crash(*_):
        raise RuntimeError("made-up crash")

    landing_s_by_run = {1: 2, 2: 99, 3: 0}
    polls = [
        make_poll(
            100 * run_id + n,
            n,
            run_id,
            height=0.0 if n >= landing_s and (run_id, n) != (3, 3) else 50.0,
        )
        for run_id, landing_s in landing_s_by_run.items()
        for n in range(12)
    ]
    stop_rules = {"time_limit_s": 9.0, "stop_when_landed": True}
    record([row for row in polls if row["poll_id"] % 100 < 4], **stop_rules)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(KeyedTable, "upsert", crash)
        record([row for row in polls if row["poll_id"] % 100 >= 4], **stop_rules)
    record(**stop_rules)

    record_logs_until_stop(
        spark, f"{tmp_path}/polls", f"{tmp_path}/at once", **stop_rules
    )
    assert count_records_by_run(tmp_path / "logs") == {
        "run_1": 6,
        "run_2": 9,
        "run_3": 8,
    }
    assert (
        read_logs_by_run(tmp_path / "logs")
        == read_logs_by_run(tmp_path / "store")
        == read_logs_by_run(tmp_path / "at once")
    )
