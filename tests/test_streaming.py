"""Test streaming jobs across failures, restarts and varying micro-batch boundaries."""

import json
import os
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rotorwake.jobs.publishing import replay_logs
from rotorwake.operators.events import decode_events
from rotorwake.plans import streams
from rotorwake.plans.catalogue import load_reference_sql
from rotorwake.plans.data_folder import LOG_FILES, POLLS, archive, messages, table_path
from rotorwake.schemas import MESSAGE_SCHEMA, POLL_SCHEMA
from rotorwake.session import CLUSTER_DEFAULTS
from rotorwake.sinks.incremental import AppendTable, KeyedTable
from rotorwake.sources.files import open_files
from rotorwake.sources.tables import read_polls
from rotorwake.sources.topics import open_topic
from rotorwake.streaming import alerts, drones, logs, publishing, windows
from rotorwake.streaming.feed import assign_batch_numbers, run_in_batches
from rotorwake.streaming.progress import monitor_window_averages
from rotorwake.streaming.replay import replay_in_batches
from rotorwake.streaming.running import wait_for
from tests.building import (
    BASE_EPOCH_S,
    message,
    epoch_to_micros,
    make_poll,
    save,
    write_files,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql

CRASH_MESSAGE = "made-up crash"


def by_arrival(spark, data_dir):
    return messages(spark, data_dir), F.unix_micros("record_time")


def by_steady_clock(spark, data_dir):
    return read_polls(spark, table_path(data_dir, POLLS)), F.col("monotonic_s")


def by_path(spark, data_dir):
    return open_files(spark, table_path(data_dir, LOG_FILES)), F.hash("file_path")


def by_elapsed_time(spark, data_dir):
    return archive(spark, data_dir), F.col("elapsed_s")


def read_published(spark, target):
    return (
        open_topic(spark, target)
        .read()
        .selectExpr("partition_id", "string(msg_value) AS payload")
    )


JOBS = {
    "stream_publish_events": (
        publishing.start_publishing,
        read_published,
        by_steady_clock,
    ),
    "stream_window_averages": (
        windows.start_window_averages,
        windows.read_window_averages,
        by_arrival,
    ),
    "stream_catch_up_windows": (
        windows.start_catch_up,
        windows.read_drone_windows,
        by_arrival,
    ),
    "stream_dedup_events": (
        drones.start_deduplication,
        drones.read_unique_events,
        by_arrival,
    ),
    "stream_latest_status": (
        drones.start_latest_status,
        drones.read_latest_status,
        by_arrival,
    ),
    "stream_flight_sessions": (drones.start_sessions, drones.read_sessions, by_arrival),
    "stream_low_battery_alerts": (
        alerts.start_battery_alerts,
        alerts.read_battery_alerts,
        by_arrival,
    ),
    "stream_landing_alerts": (
        alerts.start_landing_alerts,
        alerts.read_landing_alerts,
        by_steady_clock,
    ),
    "stream_log_ingest": (logs.start_log_ingest, logs.read_ingested_flights, by_path),
    "stream_running_summary": (
        logs.start_running_summary,
        logs.read_running_summary,
        by_elapsed_time,
    ),
}


@pytest.fixture
def crashes(monkeypatch):
    """Inject one failure per table after batch 1 is written, so that the batch is reprocessed."""
    failed_paths = []

    def inject_failure(write_fn):
        def write_then_fail(table, rows, batch_id, **options):
            write_fn(table, rows, batch_id, **options)
            if batch_id == 1 and table.path not in failed_paths:
                failed_paths.append(table.path)
                raise RuntimeError(CRASH_MESSAGE)

        return write_then_fail

    monkeypatch.setattr(KeyedTable, "upsert", inject_failure(KeyedTable.upsert))
    monkeypatch.setattr(AppendTable, "append", inject_failure(AppendTable.append))
    return failed_paths


def retry_until_success(action):
    while True:
        try:
            return action()
        except (StreamingQueryException, RuntimeError) as error:
            if CRASH_MESSAGE not in str(error):
                raise


@pytest.mark.parametrize(
    "name",
    ["stream_catch_up_windows", "stream_flight_sessions", "stream_landing_alerts"],
)
def test_job_resumes_from_table_snapshot(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    start_job, read_output, load_source = JOBS[name]
    monkeypatch.setattr(
        f"{start_job.__module__}.KeyedTable", partial(KeyedTable, compact_every=2)
    )
    df, order_col = load_source(spark, awkward_data)
    paths = (f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    run_in_batches(
        df,
        assign_batch_numbers(df, order_col, 5),
        str(tmp_path),
        lambda input_dir: start_job(spark, input_dir, *paths),
    )
    assert list(tmp_path.rglob("snapshot=2"))
    assert_same_rows(
        read_output(spark, paths[0]),
        collect_rows(run_sql(load_reference_sql()[name], awkward_data)),
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds an input file, runs a job until it catches up and returns its stopped queries."""

    def write_and_run(start_job, rows, schema=MESSAGE_SCHEMA):
        if rows:
            save(rows, schema, tmp_path / "inbox" / f"{time.monotonic_ns()}.parquet")
        queries = start_job(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
        )
        wait_for(queries)
        return queries

    return write_and_run


def make_event(offset, elapsed_s, delay=0, key="d1", **metrics):
    return message(
        offset,
        {"timestamp": BASE_EPOCH_S + elapsed_s, **metrics},
        key,
        BASE_EPOCH_S + elapsed_s + delay,
    )


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_closed_windows_are_written_once_and_evicted_from_state(
    spark, tmp_path, deliver
):
    deliver(
        windows.start_closed_windows,
        [
            make_event(0, 1),
            make_event(1, 11),
            make_event(2, 130),
            make_event(3, 4000, delay=-3870),
        ],
    )
    assert_same_rows(
        windows.read_closed_windows(spark, f"{tmp_path}/out").select("start_time"),
        [(epoch_to_micros(BASE_EPOCH_S),)],
    )
    initial_mtimes = get_parquet_mtimes(tmp_path / "out")

    query, _ = deliver(
        windows.start_closed_windows,
        [make_event(4, 75, delay=60), make_event(5, 1, delay=200), make_event(6, 300)],
    )
    closed_df = windows.read_closed_windows(spark, f"{tmp_path}/out").select(
        "start_time", "event_count"
    )
    assert_same_rows(
        closed_df,
        [(epoch_to_micros(BASE_EPOCH_S + start_s), 1) for start_s in (0, 10, 70, 130)],
    )
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path / "out").items()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/untimely").select("msg_offset"),
        [(3,), (5,)],
    )


@pytest.fixture(
    params=[{}, CLUSTER_DEFAULTS], ids=["state on the heap", "state in RocksDB"]
)
def any_state_store(spark, request):
    for key, value in request.param.items():
        spark.conf.set(key, value)
    yield
    for key in request.param:
        spark.conf.unset(key)


def test_deduplicates_retries_up_to_lateness_limit_then_evicts_state(
    spark, tmp_path, deliver, any_state_store
):
    deliver(
        drones.start_deduplication,
        [
            make_event(1, 0, 1, height=2),
            make_event(0, 0, height=1),
            make_event(2, 0, key=None),
        ],
    )
    deliver(drones.start_deduplication, [make_event(3, 1200, -600)])
    deliver(
        drones.start_deduplication,
        [make_event(4, 0, 600, height=3), make_event(5, 0, 600, key="d2")],
    )
    query, _ = deliver(
        drones.start_deduplication, [make_event(6, 0, 601), make_event(7, 9000)]
    )
    assert_same_rows(
        drones.read_unique_events(spark, f"{tmp_path}/out").select("msg_key", "height"),
        [("d1", 1.0), ("d1", None), ("d2", None), ("d1", None)],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/set_aside").select("msg_offset"),
        [(2,), (6,)],
    )


def test_restart_without_new_messages_leaves_output_unchanged(tmp_path, deliver):
    deliver(windows.start_catch_up, [make_event(0, 0)])
    initial_mtimes = get_parquet_mtimes(tmp_path / "out")
    deliver(windows.start_catch_up, [])
    assert get_parquet_mtimes(tmp_path / "out") == initial_mtimes


def test_late_event_merges_sessions_across_midnight(spark, tmp_path, deliver):
    midnight = -BASE_EPOCH_S % 86_400
    event_times_s = [midnight - 30.25, midnight + 29.75, midnight + 59.750001]
    deliver(
        drones.start_sessions,
        [make_event(offset, time_s) for offset, time_s in enumerate(event_times_s)],
    )
    assert drones.read_sessions(spark, f"{tmp_path}/out").count() == 3
    deliver(drones.start_sessions, [make_event(3, midnight - 0.25, delay=10**6)])
    assert_same_rows(
        drones.read_sessions(spark, f"{tmp_path}/out").select(
            "first_time", "event_count"
        ),
        [
            (epoch_to_micros(BASE_EPOCH_S + event_times_s[0]), 3),
            (epoch_to_micros(BASE_EPOCH_S + event_times_s[2]), 1),
        ],
    )


def test_landing_spanning_batches_alerts_once(spark, tmp_path, deliver):
    polls = [make_poll(n, 1.5 * n, height=50.0 if n == 4 else 0.0) for n in range(8)]
    for batch in (polls[:1], polls[1:2], polls[2:3], polls[3:7], polls[7:]):
        deliver(alerts.start_landing_alerts, batch, POLL_SCHEMA)
    alerts_df = alerts.read_landing_alerts(spark, f"{tmp_path}/out")
    assert_same_rows(
        alerts_df.select("alert_no", "poll_id", "since_poll_id"), [(1, 2, 0), (2, 7, 5)]
    )


def test_directory_ingest_replaces_log_with_newer_copy(spark, tmp_path, deliver):
    for name, content in (
        ("a/flight_1.csv", "elapsed_s,temp_c\n0,30\n1,31\n"),
        ("b/flight_1.csv", "temp_c\n32\n"),
    ):
        write_files(tmp_path / "inbox", {name: content})
        deliver(logs.start_log_ingest, [])
    records_df = logs.read_ingested_records(spark, f"{tmp_path}/out")
    assert_same_rows(
        records_df.select("flight_id", "elapsed_s", "temp_c"),
        [("flight_1", None, 32.0)],
    )


def test_log_is_reingested_after_append_or_empty_replacement(spark, tmp_path, deliver):
    versions = [
        ("a", "temp_c\n30\n", 0),
        ("a", "temp_c\n30\n31\n32\n", 0),
        ("_b", "", 1),
    ]
    counts = []
    for folder, content, mtime_offset_s in versions:
        write_files(tmp_path / "inbox" / folder, {"flight_1.csv": content})
        os.utime(
            tmp_path / "inbox" / folder / "flight_1.csv",
            (BASE_EPOCH_S, BASE_EPOCH_S + mtime_offset_s),
        )
        deliver(logs.start_log_ingest, [])
        counts.append(
            logs.read_ingested_flights(spark, f"{tmp_path}/out").first().record_count
        )
    previous_mtimes = get_parquet_mtimes(tmp_path / "out")
    deliver(logs.start_log_ingest, [])
    assert (
        counts == [1, 3, 0] and get_parquet_mtimes(tmp_path / "out") == previous_mtimes
    )


def test_running_job_processes_new_messages(spark, tmp_path):
    save([make_event(0, 0, height=1)], MESSAGE_SCHEMA, tmp_path / "inbox" / "0.parquet")
    paths = [f"{tmp_path}/{name}" for name in ("inbox", "out", "checkpoint")]
    (query,) = windows.start_window_averages(spark, *paths, every="100 milliseconds")
    try:
        query.processAllAvailable()
        payload = F.lit(json.dumps({"timestamp": BASE_EPOCH_S + 9, "height": 2}))
        late_df = (
            spark.range(1)
            .selectExpr("1 AS send_no", "0 AS partition_id")
            .withColumn("payload", payload)
        )
        open_topic(spark, paths[0]).publish(late_df)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        windows.read_window_averages(spark, paths[1]).select(
            "avg_height", "event_count"
        ),
        [(1.5, 2)],
    )


def test_replay_sends_records_exactly_once_in_order_after_stop_and_crash(
    spark, awkward_data, tmp_path, crashes
):
    log_path = table_path(awkward_data, LOG_FILES)
    paths = (log_path, f"{tmp_path}/topic", f"{tmp_path}/work")
    assert (
        replay_in_batches(spark, *paths, files_per_batch=7, max_batches=1).count() == 7
    )
    ledger_df = retry_until_success(
        lambda: replay_in_batches(spark, *paths, files_per_batch=7)
    )
    assert crashes
    assert_same_rows(
        ledger_df,
        collect_rows(run_sql(load_reference_sql()["stream_replay_logs"], awkward_data)),
    )
    expected_df = replay_logs(spark, log_path, f"{tmp_path}/other")
    expected_df = expected_df.selectExpr("send_no - 1", "binary(payload) AS msg_value")
    assert_same_rows(
        open_topic(spark, paths[1]).read().select("msg_offset", "msg_value"),
        collect_rows(expected_df),
    )


def test_resumed_replay_sends_late_files_once_in_single_query(
    spark, tmp_path, monkeypatch
):
    session, wait_calls = spark.newSession(), []
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    monkeypatch.setattr(
        "rotorwake.streaming.replay.wait_for",
        lambda queries: wait_calls.append(wait_for(queries)),
    )
    paths = (f"{tmp_path}/logs", f"{tmp_path}/topic", f"{tmp_path}/work")
    for names, max_batches in (("bc", 1), ("a", None)):
        write_files(
            tmp_path / "logs",
            {f"{name}.csv": "timestamp\n2024-11-03 06:00:00\n" for name in names},
        )
        ledger_df = replay_in_batches(
            session, *paths, files_per_batch=1, max_batches=max_batches
        )
    assert_same_rows(
        ledger_df.selectExpr("right(file_path, 5)", "total_sent"),
        [("b.csv", 1), ("c.csv", 2), ("a.csv", 3)],
    )
    assert open_topic(spark, paths[1]).count() == 3 and len(wait_calls) == 2
    assert "body" not in spark.read.parquet(f"{tmp_path}/work/queue").columns


def test_replay_sleeps_to_enforce_rate_limit(spark, tmp_path, monkeypatch):
    sleep_durations = []
    monkeypatch.setattr("rotorwake.streaming.replay.sleep", sleep_durations.append)
    log_dir = write_files(
        tmp_path / "logs",
        {"capture.csv": "timestamp\n" + "2024-11-03 06:00:00.5\n" * 100},
    )
    replay_in_batches(
        spark, log_dir, f"{tmp_path}/topic", f"{tmp_path}/work", rate_hz=0.0
    )
    assert sleep_durations == [pytest.approx(1000, abs=60)]


def test_progress_accounts_for_every_message(spark, sample_data):
    batches = (
        streams.stream_progress_report(spark, sample_data).orderBy("batch_id").collect()
    )
    messages_df = messages(spark, sample_data)
    assert (
        [batch.batch_id for batch in batches] == [0, 1, 2]
        and batches[0].is_behind
        and batches[-1].backlog == 0
    )
    assert {batch.total_messages + batch.backlog for batch in batches} == {
        messages_df.count()
    }
    assert (
        sum(batch.events_read for batch in batches)
        == decode_events(messages_df).count()
    )


def test_progress_resumes_after_restart_and_flags_batch_without_windows(
    spark, tmp_path, caplog
):
    paths = [f"{tmp_path}/{name}" for name in ("inbox", "out", "checkpoint", "report")]
    for batch_id, batch in enumerate(
        [[make_event(0, 0), make_event(1, 10)], [message(2, b"made-up junk")]]
    ):
        save(batch, MESSAGE_SCHEMA, tmp_path / "inbox" / f"{batch_id}.parquet")
        report_df = monitor_window_averages(spark, *paths)
    assert_same_rows(
        report_df.select("total_messages", "windows_written", "wrote_nothing"),
        [(2, 2, False), (3, 0, True)],
    )
    assert "wrote no window" in caplog.text


def test_progress_has_one_row_per_batch_after_crashes(spark, tmp_path, crashes):
    paths = [f"{tmp_path}/{name}" for name in ("inbox", "out", "checkpoint", "report")]
    for batch_id in range(3):
        batch = [
            make_event(batch_id, 0),
            make_event(10 + batch_id, 10 + 10 * batch_id),
            message(20 + batch_id, b"made-up junk"),
        ]
        save(batch, MESSAGE_SCHEMA, tmp_path / "inbox" / f"{batch_id}.parquet")
    report_df = retry_until_success(
        lambda: monitor_window_averages(spark, *paths, batch_limit=1)
    )
    counts_df = report_df.select(
        "batch_id",
        "messages_read",
        "events_read",
        "backlog",
        "windows_written",
        "windows_held",
    )
    assert len(crashes) == 2
    assert_same_rows(
        counts_df, [(0, 3, 2, 6, 2, 2), (1, 3, 2, 3, 2, 3), (2, 3, 2, 0, 2, 4)]
    )
    assert windows.read_window_averages(spark, paths[1]).count() == 4
