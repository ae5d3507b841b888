"""Test the batch jobs that read a topic and the charts built from their output."""

import logging
from types import SimpleNamespace

import pytest

from rotorwake.jobs.charts import chart_series, check_folders, compact_windows
from rotorwake.jobs.publishing import replay_logs
from rotorwake.jobs.topic import (
    aggregate_topic,
    backfill_windows,
    capture_topic,
    decode_topic,
    get_windows_table,
    quarantine_topic,
)
from rotorwake.operators.events import decode_events
from rotorwake.operators.windows import window_averages
from rotorwake.plans.data_folder import MESSAGES, messages, table_path
from rotorwake.schemas import MESSAGE_SCHEMA, WINDOW_COLUMNS
from rotorwake.sinks.tables import read_window_csv, write_window_csv
from rotorwake.sources.topics import KafkaTopic, from_kafka_columns, open_topic
from tests.building import (
    BASE_EPOCH_S,
    make_df,
    epoch_to_datetime,
    message,
    epoch_to_micros,
    save,
    write_files,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def source(spark, tmp_path):
    valid_messages = [
        message(n, {"timestamp": BASE_EPOCH_S + 3600 * (n * 7 % 30), "height": n / 3})
        for n in range(30)
    ]
    return save(
        [*valid_messages, message(30, b"\xff made-up junk")],
        MESSAGE_SCHEMA,
        tmp_path / "topic" / "part-0.parquet",
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_windows_are_written_in_time_order_and_overwritten_on_rerun(
    spark, source, tmp_path, capsys, single_file
):
    aggregate_topic(spark, source, f"{tmp_path}/out", window_s=86_400)
    capsys.readouterr()
    windows_df = aggregate_topic(
        spark, source, f"{tmp_path}/out", single_file=single_file
    )
    file_lines = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "out").glob("part-*.csv"))
    ]
    records = [line for lines in file_lines for line in lines[1:]]
    assert {lines[0] for lines in file_lines} == {",".join(WINDOW_COLUMNS)} and (
        len(file_lines) == 1 or not single_file
    )
    assert (
        len(records) == 30
        and records == sorted(records)
        and records[0].startswith("2024-10-27T03:33:20.000Z,")
    )
    assert_same_rows(
        read_window_csv(spark, f"{tmp_path}/out"), collect_rows(windows_df)
    )
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_empty_topic_leaves_output_unchanged(spark, source, tmp_path, caplog):
    aggregate_topic(spark, source, f"{tmp_path}/out")
    assert aggregate_topic(
        spark, save([], MESSAGE_SCHEMA, tmp_path / "empty.parquet"), f"{tmp_path}/out"
    ).isEmpty()
    assert (
        read_window_csv(spark, f"{tmp_path}/out").count() == 30
        and "is empty" in caplog.text
    )


def test_write_window_csv_reports_missing_columns(spark, tmp_path):
    with pytest.raises(ValueError, match=r"start_time.*present are \['id'\]"):
        write_window_csv(spark.range(1), f"{tmp_path}/out")


def test_every_message_is_decoded_or_quarantined(spark, source, tmp_path, caplog):
    caplog.set_level(logging.INFO, "rotorwake")
    assert decode_topic(spark, source, f"{tmp_path}/events").count() == 30
    partitions = {path.name for path in (tmp_path / "events").glob("utc_day=*")}
    assert partitions == {"utc_day=2024-10-27", "utc_day=2024-10-28"}
    quarantine_topic(spark, source, f"{tmp_path}/rejects")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejects").select("msg_value"),
        [(b"\xff made-up junk",)],
    )
    assert "malformed 1" in caplog.text


def test_backfill_covers_entire_topic_and_is_idempotent(spark, awkward_data, tmp_path):
    expected_df = window_averages(decode_events(messages(spark, awkward_data)))
    for _ in range(2):
        backfill_windows(spark, table_path(awkward_data, MESSAGES), str(tmp_path))
        assert_same_rows(
            get_windows_table(spark, str(tmp_path)).read().select(expected_df.columns),
            collect_rows(expected_df),
        )


def test_capture_is_idempotent_and_replays_losslessly(spark, tmp_path, caplog):
    events = [
        ("a/b", 0.25, 0.1 + 0.2),
        ("a/b", 0.000001, None),
        ("a/b", 0.25, 1e-7),
        ("a/B", 0, 1),
        ("a/b", 86_400, 2),
    ]
    events += [(None, 0, 999.9), ("keyless", 0, 3), ("", 0, 4)]
    rows = [
        message(n, {"timestamp": BASE_EPOCH_S + elapsed_s, "height": height}, key)
        for n, (key, elapsed_s, height) in enumerate(events)
    ]
    source = save(rows, MESSAGE_SCHEMA, tmp_path / "topic.parquet")
    capture_dir = tmp_path / "captures"
    outputs = []
    for topic in (source, source, save([], MESSAGE_SCHEMA, tmp_path / "empty.parquet")):
        capture_topic(spark, topic, str(capture_dir))
        outputs.append(
            sorted(path.read_text() for path in capture_dir.rglob("capture_*.csv"))
        )
    assert (
        len(outputs[0]) == 6
        and outputs[0] == outputs[1] == outputs[2]
        and "is empty" in caplog.text
    )
    records = [
        "20.000001,,,,,",
        "20.250000,0.30000000000000004,,,,",
        "20.250000,1.0E-7,,,,",
    ]
    assert (
        "timestamp,height,pitch,roll,yaw,battery\n"
        + "".join(f"2024-10-27 03:33:{r}\n" for r in records)
        in outputs[0]
    )

    replay_logs(spark, str(capture_dir), f"{tmp_path}/again")
    original_df, replayed_df = (
        decode_events(open_topic(spark, path).read())
        for path in (source, f"{tmp_path}/again")
    )
    assert_same_rows(
        replayed_df.select("event_time", "height"),
        collect_rows(original_df.select("event_time", "height")),
        0,
    )


def test_kafka_records_convert_to_message_schema(spark):
    schema = """
        key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT
    """
    record = {
        "key": b"d1",
        "value": b"{}",
        "topic": "test",
        "partition": 0,
        "offset": 7,
        "timestampType": 1,
    }
    converted_df = from_kafka_columns(
        make_df(
            spark, [record | {"timestamp": epoch_to_datetime(BASE_EPOCH_S)}], schema
        )
    )
    expected_df = make_df(spark, [message(7, b"{}")], MESSAGE_SCHEMA)
    assert converted_df.dtypes == expected_df.dtypes
    assert_same_rows(converted_df, collect_rows(expected_df))


def test_open_topic_parses_brokers_from_kafka_uri(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092", "polls")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "polls")
    assert topic.read_options["startingOffsets"] == "earliest"
    progress = SimpleNamespace(
        latestOffset='{"polls": {"0": 9, "1": 4}}', endOffset='{"polls": {"0": 6}}'
    )
    assert topic.backlog(progress) == 7


@pytest.fixture
def sites(tmp_path):
    file_contents = {
        "good/part-1.csv": "start_time,avg_height\n2024-11-03T01:00:10-05:00,2\n2024-11-03T06:00:00Z,\n",
        "good/part-2.csv": "avg_height,start_time\n7,2024-11-03T06:00:00Z\n8,2024-11-03T06:00:10Z\n",
        "good/part-3.csv": "",
        "good/edited.csv": "start_time,avg_yaw\n2024-11-03T07:00:00Z,1\n",
        "renamed/part-1.csv": "window_start,avg_height\n2024-11-03T06:00:00Z,1\n",
        "unused/_SUCCESS": "",
    }
    return write_files(tmp_path / "sites", file_contents)


def test_chart_series_keeps_first_row_per_window_and_reports_folder_issues(
    spark, sites, caplog
):
    series_df = chart_series(
        spark, [f"{sites}/{name}" for name in ("good", "renamed", "unused", "absent")]
    )
    start_us = epoch_to_micros(1730613600)
    expected = [
        ("avg_height", start_us, None),
        ("avg_height", start_us + epoch_to_micros(10), 2.0),
    ]
    assert (
        collect_rows(series_df.select("metric", "start_time", "metric_value"))
        == expected
    )
    assert "good lacks avg_battery, avg_pitch, avg_roll, avg_yaw" in caplog.text
    assert (
        "renamed has no start_time; its columns are: avg_height, window_start"
        in caplog.text
    )
    assert (
        "unused has no data files" in caplog.text
        and "absent has no data files" in caplog.text
    )


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_subfolder_with_only_success_marker_is_reported(spark, sites, caplog, pattern):
    chart_series(spark, [sites + pattern])
    assert "unused has no data files" in caplog.text


def test_check_folders_counts_markers_and_empty_files(spark, sites):
    assert_same_rows(
        check_folders(spark, sites).select(
            "file_count", "data_files", "empty_files", "status"
        ),
        [(4, 3, 1, "ok"), (1, 1, 0, "no_start_time"), (1, 0, 0, "no_data_files")],
    )


def test_compaction_leaves_source_files_unchanged(spark, sites, tmp_path):
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "sites").rglob("*.csv")
    }
    compacted_df = compact_windows(spark, [sites], f"{tmp_path}/table")
    assert_same_rows(
        compacted_df.select("avg_height", "copies", "conflicting"),
        [(None, 2, True), (2.0, 2, True)],
    )
    assert {
        path: path.read_bytes() for path in (tmp_path / "sites").rglob("*.csv")
    } == original_contents
