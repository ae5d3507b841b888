"""Queries that feed a whole table to a streaming job in micro-batches and return the final result."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwake.functions.file_names import is_csv
from rotorwake.plans.data_folder import (
    LOG_FILES,
    MESSAGES,
    POLLS,
    STOPS,
    archive,
    messages,
    table_path,
)
from rotorwake.schemas import FILE_SCHEMA, MESSAGE_SCHEMA, STOP_SCHEMA, SUMMARY_INPUTS
from rotorwake.sources.files import open_files
from rotorwake.sources.tables import read_polls, read_table
from rotorwake.sources.topics import open_topic
from rotorwake.storage import create_scratch_dir
from rotorwake.streaming import (
    alerts,
    drones,
    logs,
    progress,
    publishing,
    recording,
    replay,
    windows,
)
from rotorwake.streaming.feed import (
    NUM_BATCHES,
    BatchFeeder,
    assign_batch_numbers,
    run_in_batches,
)
from rotorwake.streaming.running import Queries

# Arguments: Spark session, input path, output path, checkpoint path.
StreamStarter = Callable[[SparkSession, str, str, str], Queries]


def _run_stream(start: StreamStarter, rows: DataFrame, batch_no: Column) -> str:
    """Feed the rows to a streaming job in micro-batches and return its output path."""
    spark = rows.sparkSession
    work_dir = create_scratch_dir(spark, "stream")
    run_in_batches(
        rows,
        batch_no,
        work_dir,
        lambda input_path: start(
            spark, input_path, f"{work_dir}/output", f"{work_dir}/checkpoint"
        ),
    )
    return f"{work_dir}/output"


def _run_on_topic(start: StreamStarter, spark: SparkSession, data_dir: str) -> str:
    raw_messages = read_table(spark, table_path(data_dir, MESSAGES), MESSAGE_SCHEMA)
    return _run_stream(
        start,
        messages(spark, data_dir),
        assign_batch_numbers(raw_messages, F.unix_micros("record_time")),
    )


def _run_on_polls(start: StreamStarter, spark: SparkSession, data_dir: str) -> str:
    polls = read_polls(spark, table_path(data_dir, POLLS))
    return _run_stream(start, polls, assign_batch_numbers(polls, F.col("monotonic_s")))


def _hash_bucket(*key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(NUM_BATCHES))


def stream_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-second averages maintained by the streaming job, with no windows dropped."""
    return windows.read_window_averages(
        spark, _run_on_topic(windows.start_window_averages, spark, data_dir)
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalised windows of on-time events, each appended exactly once."""
    return windows.read_closed_windows(
        spark, _run_on_topic(windows.start_closed_windows, spark, data_dir)
    )


def stream_catch_up_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catch-up job once per input batch and return the per-drone windows."""
    return windows.read_drone_windows(
        spark, _run_on_topic(windows.start_catch_up, spark, data_dir)
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time drone events, deduplicated to remove producer retries."""
    return drones.read_unique_events(
        spark, _run_on_topic(drones.start_deduplication, spark, data_dir)
    )


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each drone."""
    return drones.read_latest_status(
        spark, _run_on_topic(drones.start_latest_status, spark, data_dir)
    )


def stream_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each drone's events into flights, splitting on inactivity gaps."""
    return drones.read_sessions(
        spark, _run_on_topic(drones.start_sessions, spark, data_dir)
    )


def stream_low_battery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per discharge cycle in which a drone's battery ran low."""
    return alerts.read_battery_alerts(
        spark, _run_on_topic(alerts.start_battery_alerts, spark, data_dir)
    )


def stream_landing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each time a drone stays stationary at low height for three seconds."""
    return alerts.read_landing_alerts(
        spark, _run_on_polls(alerts.start_landing_alerts, spark, data_dir)
    )


def stream_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's polls as they arrive and return the JSON events on the topic."""
    published = open_topic(
        spark, _run_on_polls(publishing.start_publishing, spark, data_dir)
    ).read()
    return published.selectExpr(
        "partition_id AS run_id", "string(msg_value) AS payload"
    )


def stream_record_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record polls incrementally and return each run's CSV log, plus its uploaded object if the run was stopped."""
    polls = read_polls(spark, table_path(data_dir, POLLS))
    stops = read_table(spark, table_path(data_dir, STOPS), STOP_SCHEMA)
    work_dir = create_scratch_dir(spark, "stream")
    paths = (f"{work_dir}/logs", f"{work_dir}/store", f"{work_dir}/checkpoint")
    batch_no = assign_batch_numbers(polls, F.col("monotonic_s"))
    run_in_batches(
        [polls, stops],
        batch_no,
        work_dir,
        lambda *input_paths: recording.start_recording(spark, *input_paths, *paths),
    )
    return recording.read_recorded_runs(spark, paths[-1])


def stream_running_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running height, speed and yaw summary after the last batch of log rows."""
    samples = archive(spark, data_dir).select("flight_id", "elapsed_s", *SUMMARY_INPUTS)
    output_path = _run_stream(
        logs.start_running_summary, samples, _hash_bucket("flight_id", "elapsed_s")
    )
    return logs.read_running_summary(spark, output_path)


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all logs, replacing older copies with newer ones, and return the result per flight."""
    files = open_files(spark, table_path(data_dir, LOG_FILES))
    return logs.read_ingested_flights(
        spark, _run_stream(logs.start_log_ingest, files, _hash_bucket("file_path"))
    )


def stream_replay_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a replay after its first batch of files, resume it and return the replay ledger."""
    log_path = table_path(data_dir, LOG_FILES)
    work_dir = create_scratch_dir(spark, "stream")
    file_count = read_table(spark, log_path, FILE_SCHEMA).filter(is_csv()).count()
    paths = (log_path, f"{work_dir}/topic", f"{work_dir}/work")
    files_per_batch = math.ceil(file_count / NUM_BATCHES) or 1
    replay.replay_in_batches(
        spark, *paths, files_per_batch=files_per_batch, max_batches=1
    )
    return replay.replay_in_batches(spark, *paths, files_per_batch=files_per_batch)


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages read, backlog and windows written per micro-batch as the streaming job consumes the topic."""
    work_dir = create_scratch_dir(spark, "stream")
    topic = messages(spark, data_dir)
    feeder = BatchFeeder(spark, work_dir)
    feeder.fill(topic, assign_batch_numbers(topic, F.unix_micros("record_time")))
    for batch_no in feeder.waiting():
        feeder.release(batch_no)
    file_count = len(read_table(spark, feeder.inbox, MESSAGE_SCHEMA).inputFiles())
    paths = (
        feeder.inbox,
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
        f"{work_dir}/report",
    )
    return progress.monitor_window_averages(
        spark, *paths, batch_limit=math.ceil(file_count / NUM_BATCHES)
    )
