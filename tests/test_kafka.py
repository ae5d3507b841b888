"""Test jobs on `kafka://` URIs, using a fake data source in place of Spark's Kafka connector."""

import json
import pickle
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import datasource

from rotorwake.jobs.chains import logs_to_windows
from rotorwake.jobs.publishing import replay_logs
from rotorwake.sources import topics
from rotorwake.streaming.progress import monitor_window_averages
from rotorwake.streaming.running import wait_for
from rotorwake.streaming.windows import read_window_averages, start_window_averages
from tests.building import write_files
from tests.comparing import assert_same_rows, collect_rows

RECORD_SCHEMA = """
    key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT,
    headers ARRAY<STRUCT<key: STRING, value: BINARY>>
"""


def make_fake_kafka(folder: Path):
    """Return a source and sink class with the Kafka schema that stores its messages and options in `folder`."""

    def read_records(start_offset):
        records = [
            record
            for path in sorted(folder.glob("*.sent"))
            for record in pickle.loads(path.read_bytes())
        ]
        unread = enumerate(records[start_offset:], start_offset)
        return [
            (None, value, "test", 0, offset, datetime.now(UTC), 1, headers)
            for offset, (value, headers) in unread
        ]

    class Reader(datasource.DataSourceReader):
        def read(self, partition):
            return iter(read_records(0))

    class StreamReader(datasource.SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return iter(read_records(start["offset"])), {"offset": len(read_records(0))}

        def readBetweenOffsets(self, start, end):
            return iter(read_records(0)[start["offset"] : end["offset"]])

    class Writer(datasource.DataSourceWriter):
        def write(self, rows):
            partition_path = folder / f"{TaskContext.get().partitionId():05d}.sent"
            partition_path.write_bytes(
                pickle.dumps(
                    [(value, list(map(tuple, headers))) for value, headers in rows]
                )
            )
            return datasource.WriterCommitMessage()

    class StandIn(datasource.DataSource):
        def noting_options(self, component):
            (folder / f"{type(component).__name__}.json").write_text(
                json.dumps(dict(self.options))
            )
            return component

        def schema(self):
            return RECORD_SCHEMA

        def reader(self, schema):
            return self.noting_options(Reader())

        def simpleStreamReader(self, schema):
            return self.noting_options(StreamReader())

        def writer(self, schema, overwrite):
            return self.noting_options(Writer())

    return StandIn


@pytest.fixture
def options_of(spark, tmp_path, monkeypatch):
    spark.dataSource.register(make_fake_kafka(tmp_path))
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "StandIn")
    return lambda component: json.loads(
        (tmp_path / f"{component}.json").read_text()
    ).items()


def test_replayed_logs_round_trip_in_batch_and_streaming(spark, tmp_path, options_of):
    records = "".join(
        f"2024-11-03 06:00:{second:02d},{second}\n" for second in (1, 2, 13)
    )
    log_dir = write_files(
        tmp_path / "logs", {"capture.csv": f"timestamp,height\n{records}"}
    )
    brokers = "one:9092,two:9092"
    windows_df = logs_to_windows(
        spark, log_dir, f"kafka://{brokers}", f"{tmp_path}/windows", topic="fleet"
    )
    assert_same_rows(
        windows_df.select("avg_height", "event_count"), [(1.5, 2), (13.0, 1)]
    )
    published_df = (
        spark.read.format("StandIn")
        .load()
        .selectExpr(
            "string(map_from_entries(headers).send_no)",
            "get_json_object(string(value), '$.height')",
        )
    )
    assert_same_rows(published_df, [("1", "1.0"), ("2", "2.0"), ("3", "13.0")])
    assert (
        topics.open_topic(spark, f"kafka://{brokers}", "fleet")
        .read("another delivery")
        .isEmpty()
    )

    paths = (f"kafka://{brokers}", f"{tmp_path}/live", f"{tmp_path}/checkpoint")
    wait_for(start_window_averages(spark, *paths, topic="fleet", batch_limit=500))
    assert_same_rows(read_window_averages(spark, paths[1]), collect_rows(windows_df))

    read_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": "fleet",
        "startingoffsets": "earliest",
    }
    assert (
        options_of("Writer")
        >= {"kafka.bootstrap.servers": brokers, "topic": "fleet"}.items()
    )
    assert options_of("Reader") >= (read_options | {"endingoffsets": "latest"}).items()
    assert (
        options_of("StreamReader")
        >= (read_options | {"maxoffsetspertrigger": "500"}).items()
    )


def test_progress_report_uses_broker_offsets_for_backlog(
    spark, tmp_path, options_of, monkeypatch
):
    monkeypatch.setattr(topics.KafkaTopic, "backlog", lambda topic, progress: 7)
    log_dir = write_files(
        tmp_path / "logs", {"capture.csv": "timestamp\n2024-11-03 06:00:00\n"}
    )
    replay_logs(spark, log_dir, "kafka://one:9092")
    paths = (f"{tmp_path}/{name}" for name in ("live", "checkpoint", "report"))
    report_df = monitor_window_averages(spark, "kafka://one:9092", *paths)
    assert_same_rows(
        report_df.select("batch_id", "messages_read", "backlog", "is_behind"),
        [(0, 1, 7, True)],
    )
