"""Tests for converting sensor polls to CSV logs and live events, and for run stop rules."""

import csv
import math

import pytest
from pyspark import TaskContext

from rotorwake.functions.file_names import is_log
from rotorwake.jobs.chains import polls_to_summary
from rotorwake.jobs.logs import upload_logs
from rotorwake.jobs.recording import record_logs, record_logs_until_stop
from rotorwake.operators.landing import landing_triggers, truncate_after_landing
from rotorwake.operators.logs import harmonise
from rotorwake.operators.recording import build_live_messages, to_log_rows, number_polls
from rotorwake.schemas import LOG_COLUMNS, POLL_SCHEMA
from rotorwake.sinks.named_files import write_flight_logs
from rotorwake.sources.files import read_pages
from rotorwake.task_files import TaskFolder
from tests.building import make_edge_case_polls, make_df, make_poll, save
from tests.comparing import assert_same_rows, collect_rows

LOG_NAME = "flight_20241026_233320.csv"


def read_log(path):
    with open(path, encoding="utf-8", newline="") as log_file:
        return list(csv.DictReader(log_file))


def test_runs_with_same_start_time_get_separate_logs(spark, tmp_path):
    polls = [
        make_poll(
            1,
            0.5,
            height=math.nan,
            flow_velocity_x=math.inf,
            flow_x=3.0,
            flow_velocity_y=4.0,
            flow_y=9.0,
        ),
        make_poll(2, 0.0, height=-100.0, front_color=' "hell", grün'),
        make_poll(3, 0.0, run_id=2),
    ]
    record_logs(
        spark, save(polls, POLL_SCHEMA, tmp_path / "polls.parquet"), f"{tmp_path}/logs"
    )
    first, second = read_log(tmp_path / "logs" / "run_1" / LOG_NAME)
    assert (
        tuple(first) == LOG_COLUMNS and first["ts_iso"] == "2024-10-26T23:33:20-04:00"
    )
    assert (first["height_cm"], first["speed_cms"], first["color_front"]) == (
        "-100.0",
        "0.0",
        ' "hell", grün',
    )
    assert (second["elapsed_s"], second["height_cm"], second["speed_cms"]) == (
        "0.5",
        "",
        "5.0",
    )
    assert len(read_log(tmp_path / "logs" / "run_2" / LOG_NAME)) == 1


def test_run_exceeding_task_row_limit_round_trips_through_one_log(
    spark, tmp_path, limit_task_rows
):
    limit_task_rows(400)
    polls = [
        *make_edge_case_polls(),
        *(make_poll(20_000 + n, n / 2, 77) for n in range(400)),
    ]
    log_rows = to_log_rows(number_polls(make_df(spark, polls, POLL_SCHEMA)))
    written = collect_rows(write_flight_logs(log_rows, str(tmp_path), crlf=False))
    files = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*.*")
    }
    assert_same_rows(written, [(name, len(content)) for name, content in files.items()])
    assert len(files) == len(
        {row["run_id"] for row in polls}
    ) and b"\r" not in b"".join(files.values())
    loaded = harmonise(read_pages(spark, str(tmp_path), is_log()))
    expected = collect_rows(log_rows.select("flight_id", "row_no", *LOG_COLUMNS))
    assert_same_rows(loaded.select("flight_id", "record_no", *LOG_COLUMNS), expected, 0)


def test_run_with_250k_polls_is_written_to_one_log(spark, tmp_path):
    log_rows = spark.range(1, 250_011).selectExpr(
        "1 AS run_id", "'flight_1' AS flight_id", "id AS row_no", "id AS temp_c"
    )
    write_flight_logs(log_rows, str(tmp_path))
    (path,) = tmp_path.rglob("*.*")
    assert [int(record["temp_c"]) for record in read_log(path)] == list(
        range(1, 250_011)
    )


def test_polls_to_summary_uploads_all_logs_and_excludes_stale_log_after_late_poll(
    spark, tmp_path
):
    polls = [
        make_poll(1, 5.0, height=10.0, angle_z=0.0),
        make_poll(2, 5.0, run_id=2, height=20.0, angle_z=2.0),
    ]
    record_logs(
        spark, save(polls, POLL_SCHEMA, tmp_path / "early.parquet"), f"{tmp_path}/logs"
    )
    polls += [
        make_poll(3, 0.0, height=50.0, angle_z=4.0),
        make_poll(4, 5.5, run_id=3, height=40.0, angle_z=6.0, flow_x=8.0),
    ]
    polls_path = save(polls, POLL_SCHEMA, tmp_path / "all.parquet")
    summary = polls_to_summary(
        spark, polls_path, f"{tmp_path}/logs", f"{tmp_path}/store"
    )
    assert_same_rows(summary, [(30.0, 10.0, 50.0, 2.0, 0.0, 8.0, 20 / 3)])
    logs, uploaded = (
        {path.relative_to(folder): path.read_bytes() for path in folder.rglob("*.csv")}
        for folder in (tmp_path / "logs", tmp_path / "store" / "drone-logs")
    )
    assert len(logs) == 3 and uploaded == logs


def test_task_retries_produce_identical_files(spark, tmp_path, monkeypatch):
    def record_and_upload(folder):
        record_logs(spark, polls_path, f"{folder}/logs")
        uploads = upload_logs(spark, f"{folder}/logs", f"{folder}/store").drop(
            "source_path"
        )
        return sorted(collect_rows(uploads)), {
            path.relative_to(folder): path.read_bytes() for path in folder.rglob("*.*")
        }

    def write_then_fail_first_attempt(folder, name, content):
        size = original_write(folder, name, content)
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise RuntimeError("made-up loss of an executor")
        return size

    polls = [
        make_poll(100 * run_id + n, 60 * run_id + n / 2, run_id)
        for run_id in range(12)
        for n in range(9)
    ]
    polls_path = save(polls, POLL_SCHEMA, tmp_path / "polls.parquet")
    baseline = record_and_upload(tmp_path / "undisturbed")
    original_write = TaskFolder.write
    failure_marker = tmp_path / "lost"
    monkeypatch.setattr(TaskFolder, "write", write_then_fail_first_attempt)
    assert (
        record_and_upload(tmp_path / "disturbed") == baseline
        and failure_marker.exists()
    )


def test_log_columns_are_independent_of_input_schema(spark, tmp_path):
    schema = (
        "run_id BIGINT, row_no BIGINT, flight_id STRING, temp_c DOUBLE, extra STRING"
    )
    row = {
        "run_id": 1,
        "row_no": 1,
        "flight_id": "f",
        "temp_c": 30.5,
        "extra": "left out",
    }
    write_flight_logs(make_df(spark, [row], schema), str(tmp_path))
    assert read_log(tmp_path / "run_1" / "f.csv") == [
        dict.fromkeys(LOG_COLUMNS, "") | {"temp_c": "30.5"}
    ]


@pytest.mark.parametrize(
    ("options", "reason", "rows_written"),
    [
        ({}, "landed", 13),
        ({"time_limit_s": 6.0}, "time_limit", 12),
        ({"hold_s": 1.0}, "landed", 3),
        ({"max_height_cm": 80.0}, "landed", 7),
        ({"max_speed_cms": 4.0}, "time_limit", 240),
        ({"stop_when_landed": False, "time_limit_s": None}, "end_of_input", 300),
    ],
)
def test_stop_rules(spark, tmp_path, options, reason, rows_written):
    polls = [
        make_poll(n + 1, n / 2, height=80.0 if n == 5 else 5.0, flow_x=5.0)
        for n in range(300)
    ]
    polls_path = save(polls, POLL_SCHEMA, tmp_path / "polls.parquet")
    report = record_logs_until_stop(spark, polls_path, f"{tmp_path}/logs", **options)
    assert_same_rows(report, [(1, reason, rows_written, rows_written)])
    assert len(read_log(tmp_path / "logs" / "run_1" / LOG_NAME)) == rows_written


def test_live_run_ends_only_when_both_duration_and_count_are_reached(spark):
    poll_intervals = {1: 0.25, 2: 0.5, 3: 2.0}
    polls = [
        make_poll(1000 * run_id + n, n * interval_s, run_id)
        for run_id, interval_s in poll_intervals.items()
        for n in range(300)
    ]
    messages = build_live_messages(make_df(spark, polls, POLL_SCHEMA))
    assert_same_rows(messages.groupBy("run_id").count(), [(1, 240), (2, 120), (3, 120)])
    assert build_live_messages(
        make_df(spark, polls, POLL_SCHEMA), duration_s=None
    ).count() == len(polls)


def test_landing_rule_on_archived_flights(spark):
    heights = {
        "lands": [0.0] * 10,
        "hops": [0.0] * 5 + [9.0] + [-100.0] * 8,
        "blind": [0.0] * 5 + [None] + [0.0] * 4,
    }
    rows = [
        {
            "flight_id": flight_id,
            "elapsed_s": 598 + n / 2,
            "height_cm": height,
            "speed_cms": 5.0,
        }
        for flight_id, series in heights.items()
        for n, height in enumerate(series)
    ]
    assert_same_rows(
        landing_triggers(make_df(spark, rows)),
        [
            ("lands", 598.0, 601.0, 7, 3),
            ("hops", 601.0, 604.0, 13, 1),
            ("blind", None, None, 10, 0),
        ],
    )
    truncated = truncate_after_landing(make_df(spark, rows))
    assert_same_rows(truncate_after_landing(truncated), collect_rows(truncated))
